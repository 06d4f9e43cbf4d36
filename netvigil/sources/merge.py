"""Merging typed connection records, day by day of arrival, into a table keyed by rec_id.

The target is a Parquet table partitioned by `merge_day`, the UTC day of the batch that
first brought a record. Merging day d:

* takes the batch's records, one per rec_id;
* drops ids already present in an earlier day's partition (a left anti join);
* replaces partition `merge_day=d` with what is left (dynamic partition overwrite).

Each step only depends on earlier partitions, so merging a day again, or restarting
after a stop at any point, rewrites the same rows: the table never holds an id twice
and never loses one. Records that arrive later on a merged day join it at the next run.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.session import list_dirs

DAY_COL = "merge_day"


def _day_of(ts_col: str):
    """The UTC day of a timestamp as yyyy-MM-dd, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / 86_400_000_000).cast("int")).cast("string")


def merged_days(spark: SparkSession, target: str) -> list[str]:
    return [d.split("=", 1)[1] for d in list_dirs(spark, target) if d.startswith(f"{DAY_COL}=")]


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, day: str, key: str = "rec_id") -> None:
    """Insert the batch's ids not present in partitions before `day`; idempotent per day."""
    fresh = batch.dropDuplicates([key])
    earlier = [d for d in merged_days(spark, target) if d < day]
    if earlier:
        existing = spark.read.parquet(target).where(F.col(DAY_COL) < F.lit(day)).select(key)
        fresh = fresh.join(existing, key, "left_anti")
    (fresh.withColumn(DAY_COL, F.lit(day)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COL).parquet(target))


def merge_by_arrival_day(spark: SparkSession, records: DataFrame, target: str, ts_col: str = "ingest_ts",
                         key: str = "rec_id") -> DataFrame:
    """Merge `records` into `target` one arrival day at a time, oldest first.

    The list of days is a small driver-side loop over batch boundaries; every batch is
    a distributed anti join and write. To merge new days only, pass only their records.
    """
    days = [r.d for r in records.select(_day_of(ts_col).alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        merge_batch(spark, records.where(day_range(ts_col, day)), target, day, key)
    return spark.read.parquet(target)


def day_range(ts_col: str, day: str):
    """`ts_col` within the UTC day, as a plain range predicate that reaches the Parquet scan."""
    start = datetime.datetime.fromisoformat(day).replace(tzinfo=datetime.timezone.utc)
    end = start + datetime.timedelta(days=1)
    return (F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end))
