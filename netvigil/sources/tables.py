"""Readers for the connection tables and the de-duplicated views every query starts from.

Copies of a key (re-delivered records, repeated scores) are equal in every column, so
`dropDuplicates([key])` keeps exactly one. Spark plans it as an aggregation with a
map-side partial step, so even a key repeated millions of times is collapsed before
the shuffle. Filters are applied before de-duplication so they reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netvigil.functions.columns import CLASS_COLUMN, FEATURE_COLUMNS

# The classic input layout: 41 nullable doubles then the class string, by position.
RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), True) for c in FEATURE_COLUMNS]
    + [T.StructField(CLASS_COLUMN, T.StringType(), True)]
)

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

CONN_RECORDS_SCHEMA = T.StructType([
    T.StructField("rec_id", T.LongType(), True),
    T.StructField("sensor_id", T.LongType(), True),
    T.StructField("capture_ts", T.TimestampType(), True),
    T.StructField("ingest_ts", T.TimestampType(), True),
    *RECORD_SCHEMA.fields,
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType(), True),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("rec_id", T.LongType(), True),
    T.StructField("split", T.StringType(), True),
    T.StructField("label", T.DoubleType(), True),
    T.StructField("raw_score", T.DoubleType(), True),
    T.StructField("probability", T.DoubleType(), True),
    T.StructField("prediction", T.DoubleType(), True),
    T.StructField("scored_at", T.TimestampType(), True),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of model_scores with a label and a split, copies included."""
    return read_table(spark, data_dir, "model_scores").where(F.col("label").isNotNull() & F.col("split").isNotNull())


def unique_scores(spark: SparkSession, data_dir: str, labelled: bool = True) -> DataFrame:
    """model_scores with one row per score_id; `labelled` keeps rows with label and split."""
    df = labelled_scores(spark, data_dir) if labelled else read_table(spark, data_dir, "model_scores")
    return df.dropDuplicates(["score_id"])


def unique_records(spark: SparkSession, data_dir: str, require_class: bool = False,
                   require_features: list[str] | None = None) -> DataFrame:
    """conn_records with one row per rec_id, optionally only classed / complete rows."""
    df = read_table(spark, data_dir, "conn_records")
    return usable(df, require_class, require_features)


def usable(df: DataFrame, require_class: bool = True,
           require_features: list[str] | None = FEATURE_COLUMNS, key: str = "rec_id") -> DataFrame:
    """Keep rows with a class and the listed features, then one row per key."""
    cols = ([CLASS_COLUMN] if require_class else []) + list(require_features or [])
    if cols:
        df = df.where(all_not_null(cols))
    return df.dropDuplicates([key]) if key else df


def usable_records(spark: SparkSession, data_dir: str,
                   features: list[str] | None = None) -> DataFrame:
    """Records fit for training: one per rec_id, class and all given features present."""
    return unique_records(spark, data_dir, True, features if features is not None else FEATURE_COLUMNS)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_catalog")
