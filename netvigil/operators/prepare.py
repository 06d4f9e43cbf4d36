"""Preparing labelled records: label encoding, feature vectors, keyed splits and folds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netvigil.functions.columns import (CLASS_COLUMN, FEATURE_COLUMNS, NORMAL_CLASS, binary_label,
                                        unit_hash)

TRAIN, TEST = "train", "test"


def label_index(df: DataFrame, class_col: str = CLASS_COLUMN) -> DataFrame:
    """Class strings indexed 0.0, 1.0, ... by descending count; ties by code point order.

    Returns (class_name, n, label_index). The distinct classes are few, so ordering them
    in one partition is cheap; the counting itself is a distributed aggregation.
    """
    counts = df.where(F.col(class_col).isNotNull()).groupBy(F.col(class_col).alias("class_name")).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("class_name"))
    return counts.select("class_name", "n", (F.row_number().over(w) - 1).cast("double").alias("label_index"))


def apply_label_index(df: DataFrame, mapping: DataFrame, class_col: str = CLASS_COLUMN,
                      out: str = "label", max_classes: int | None = None) -> DataFrame:
    """Replace the class column by its index from `mapping` (a small, checked table)."""
    rows = mapping.select("class_name", "label_index").collect()
    if max_classes is not None and len(rows) > max_classes:
        raise ValueError(f"expected at most {max_classes} classes, found {len(rows)}: "
                         f"{sorted(r.class_name for r in rows)[:10]}")
    expr = F.lit(None).cast("double")
    for r in rows:
        expr = F.when(F.col(class_col) == F.lit(r.class_name), F.lit(r.label_index)).otherwise(expr)
    return df.withColumn(out, expr).drop(class_col)


def binarize(df: DataFrame, class_col: str = CLASS_COLUMN, out: str = "label",
             negative: str = NORMAL_CLASS) -> DataFrame:
    """Label 0.0 when the class is exactly `negative`, else 1.0."""
    return df.withColumn(out, binary_label(class_col, negative))


def feature_array(cols: list[str] = FEATURE_COLUMNS, on_null: str = "error"):
    """The listed columns packed in order into an array<double> column expression.

    `on_null="error"` fails the job on a record with a null feature; `"null"` yields a
    null array so the caller can drop it.
    """
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    if on_null == "error":
        return F.when(any_null, F.raise_error(F.lit("record with a null feature"))).otherwise(arr)
    return F.when(~any_null, arr)


def assemble(df: DataFrame, cols: list[str] = FEATURE_COLUMNS, out: str = "features",
             on_null: str = "error") -> DataFrame:
    """Add an array<double> of the features; `on_null` is "error" or "drop"."""
    if on_null not in ("error", "drop"):
        raise ValueError("on_null must be 'error' or 'drop'")
    res = df.withColumn(out, feature_array(cols, "error" if on_null == "error" else "null"))
    return res.where(F.col(out).isNotNull()) if on_null == "drop" else res


def keyed_split(df: DataFrame, seed: int, key: str = "rec_id", train_weight: float = 0.7,
                out: str = "split") -> DataFrame:
    """'train' / 'test' from a hash of (seed, key): independent of order, copies and partitioning."""
    return df.withColumn(out, F.when(unit_hash("split", seed, key) < F.lit(train_weight), F.lit(TRAIN))
                         .otherwise(F.lit(TEST)))


def keyed_folds(df: DataFrame, seed: int, k: int = 3, key: str = "rec_id", out: str = "fold") -> DataFrame:
    """A fold 0..k-1 from a hash of (seed, key), salted apart from the train/test split."""
    return df.withColumn(out, F.least(F.floor(unit_hash("fold", seed, key) * k), F.lit(k - 1)).cast("int"))


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Counts and shares of label 0.0 ('normal') and 1.0 ('anomaly') in one pass."""
    agg = df.agg(F.count_if(F.col(label) == 0.0).alias("normal"), F.count_if(F.col(label) == 1.0).alias("anomaly"),
                 F.count(F.lit(1)).alias("rows"))
    long = agg.select("rows", F.expr("stack(2, 'normal', normal, 'anomaly', anomaly) AS (class, n)"))
    return long.select("class", "n", F.try_divide(F.col("n") * 100.0, F.col("rows")).alias("pct"))
