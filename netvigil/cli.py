"""Command line for the two jobs.

    python -m netvigil.cli tree-job INPUT OUTPUT [--all-features] [--drop-bad-rows]
    python -m netvigil.cli logistic-job INPUT OUTPUT SEED [--drop-bad-lines]

INPUT is either a Parquet table (conn_records for the tree job, conn_lines for the
logistic job) or, as the original jobs read, headerless comma-separated text files.
The tree job writes its text report into OUTPUT, which must not exist; the logistic
job writes `roc`, `predictions/split=...` and `report` below OUTPUT, replacing them.
Rows of text files that can't be used fail a job, unless it is told to drop and count them.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.columns import FEATURE_COLUMNS
from netvigil.plans import jobs
from netvigil.session import build_session


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def tree_input(spark: SparkSession, path: str, on_bad: str = "error") -> tuple[DataFrame, str, bool]:
    """(records, key column, de-duplicate) for the tree job."""
    if _is_parquet(path):
        recs = spark.read.parquet(path)
        return recs.select("rec_id", *jobs.RECORD_SCHEMA.fieldNames()), "rec_id", True
    return jobs.read_csv_records(spark, path, on_bad), "row_key", False


def line_input(spark: SparkSession, path: str) -> DataFrame:
    """Lines with a line_id: from a conn_lines table, or text files keyed by file and text."""
    if _is_parquet(path):
        return spark.read.parquet(path)
    text = spark.read.text(path)
    key = F.md5(F.concat(F.input_file_name(), F.lit("\n"), F.col("value")))
    return text.select(key.alias("line_id"), F.input_file_name().alias("file_name"),
                       F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="netvigil")
    sub = parser.add_subparsers(dest="job", required=True)
    t = sub.add_parser("tree-job")
    t.add_argument("input")
    t.add_argument("output")
    t.add_argument("--all-features", action="store_true")
    t.add_argument("--drop-bad-rows", action="store_true")
    lg = sub.add_parser("logistic-job")
    lg.add_argument("input")
    lg.add_argument("output")
    lg.add_argument("seed", type=int)
    lg.add_argument("--drop-bad-lines", action="store_true")
    args = parser.parse_args(argv)

    started = time.time()
    spark = build_session(f"netvigil-{args.job}")
    if args.job == "tree-job":
        records, key, dedupe = tree_input(spark, args.input, "drop" if args.drop_bad_rows else "error")
        dropped = jobs.count_bad_records(spark, args.input) if args.drop_bad_rows and not _is_parquet(args.input) else {}
        features = FEATURE_COLUMNS if args.all_features else jobs.TREE_FEATURES
        jobs.run_tree_job(spark, records, args.output, features, key=key, dedupe=dedupe, started=started, dropped=dropped).show()
    else:
        on_bad = "drop" if args.drop_bad_lines else "error"
        jobs.logistic_job_from_lines(spark, line_input(spark, args.input), args.output, args.seed, on_bad,
                                     started=started).show(truncate=False)


if __name__ == "__main__":
    main()
