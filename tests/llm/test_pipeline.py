"""All stages of the corpus pipeline, one after the other, on tables with nulls and repeated rows."""

import collections
import os

import pytest
from conftest import data_dir

import corpus_pipeline
from netvigil.llm import neardup
from netvigil.llm.storage import materialise


def test_each_stage_takes_effect(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    folder = data_dir("odd")
    docs = spark.read.parquet(folder + "/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, folder), name)
        after[name] = docs
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert all(after[name].columns == columns for name in names[:-1])

    ids = {name: collections.Counter(r.doc_id for r in after[name].select("doc_id").collect()) for name in names}
    given = spark.read.parquet(folder + "/documents.parquet").count()
    assert 0 < ids["near_duplicates"].total() < ids["quality"].total() < given
    left = neardup.near_duplicates(after["near_duplicates"].where("doc_id is not null"))
    assert left.where("doc_id <> component_id").count() == 0
    assert ids["personal_data"] == ids["near_duplicates"]
    assert set(ids["mixing"]) <= set(ids["personal_data"]) and max(ids["mixing"].values()) <= 2
    assert set(ids["packing"]) == set(ids["mixing"])

    filled = collections.Counter()
    for p in after["packing"].collect():
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 4096
