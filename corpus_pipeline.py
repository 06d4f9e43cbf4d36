"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return documents in the same columns. Written tables between stages cut lineage, so a
lost executor costs at most the tasks of one stage. A stage can be run again from its
predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netvigil.llm import mixing, neardup, packing, pseudonyms, quality_model
from netvigil.llm.storage import materialise


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, accepts."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return neardup.drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal data."""
    return pseudonyms.pseudonymise(docs, pseudonyms.stored_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents by source weight, some of them twice."""
    return mixing.mix_whole(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_copies),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name)
    return docs
