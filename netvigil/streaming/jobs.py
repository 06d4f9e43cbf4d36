"""Structured Streaming versions of ingestion, scoring and monitoring counts.

Every query checkpoints its progress (and state) under a caller-given folder, so a
restart resumes where it stopped:

* ingestion writes each micro-batch into its own `batch=<id>` folder with overwrite,
  so a batch replayed after a failure replaces its own output instead of adding to it;
* scoring does the same, for records that no earlier batch had;
* the monitoring counts write each batch's own counts likewise, and replace a small
  result table with their sums, so late rows update their window;
* incidents are stored by day, and a batch writes a new version of the days it touches.

Copies of a key carry the same event time. A batch is therefore compared with the keys
that earlier batches stored for the same days, on disk and not in a state store. A first
arrival counts however late it is, and memory does not grow with the ids ever seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from netvigil.functions.columns import CLASS_COLUMN, NORMAL_CLASS
from netvigil.operators.evaluation import confusion_counts
from netvigil.operators.incidents import alarm_pieces, join_chains
from netvigil.session import list_dirs
from netvigil.sources import lines as L

BATCH_COL = "batch"


def read_landing(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1,
                 fmt: str = "parquet") -> DataFrame:
    """A file stream over a landing folder: new files in arrival (modification) order."""
    return (spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_trigger)
            .load(path))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_lines_stream(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Validate and type landed lines as they arrive; good rows and bad lines go to two tables.

    Rules are those of the batch ingestion. Each micro-batch is written to
    `<table>/batch=<id>` and `<quarantine>/batch=<id>` with overwrite, so replaying a
    batch after a stop rewrites the same rows: no line is lost or written twice.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = L.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        bad = classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason", "line")
        good = classified.where(F.col("reason").isNull()).select(
            "line_id", "file_name", "line_no", *L.typed_columns(F.col("_fields")))
        good.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COL}={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/{BATCH_COL}={batch_id}")
        classified.unpersist()

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _first_arrivals(batch: DataFrame, batch_id: int, key: str, event_time: str, seen_dir: str) -> DataFrame:
    """The batch's rows, one per key, whose key no earlier batch had; cached, and remembered in `seen_dir`.

    Keys of this batch number and later ones are ignored, so a replayed batch finds the same rows.
    """
    spark = batch.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(event_time)) / 86_400_000_000).cast("int"))
    fresh = batch.dropDuplicates([key]).withColumn("_day", F.coalesce(day.cast("string"), F.lit("none")))
    if any(int(d.split("=", 1)[1]) < batch_id for d in list_dirs(spark, seen_dir) if d.startswith(f"{BATCH_COL}=")):
        seen = (spark.read.schema(f"{key} long, {BATCH_COL} long, _day string").parquet(seen_dir)
                .where(F.col(BATCH_COL) < batch_id))
        days = [r[0] for r in fresh.select("_day").distinct().collect()]  # one or a few per batch
        fresh = fresh.join(seen.where(F.col("_day").isin(days)).select(key), key, "left_anti")
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    fresh.select(key, "_day").write.mode("overwrite").partitionBy("_day").parquet(f"{seen_dir}/{BATCH_COL}={batch_id}")
    return fresh


def score_records_stream(records: DataFrame, weights, intercept: float, threshold: float, table_dir: str,
                         checkpoint: str, event_time: str = "ingest_ts", available_now: bool = True) -> StreamingQuery:
    """Score each rec_id once, at its first arrival, into `<table>/batch=<id>` (see `read_batches`)."""
    from netvigil.plans.records import score_records

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = _first_arrivals(batch, batch_id, "rec_id", event_time, f"{checkpoint}-seen")
        score_records(first, weights, intercept, threshold).write.mode("overwrite").parquet(
            f"{table_dir}/{BATCH_COL}={batch_id}")
        first.unpersist()

    return _start(records.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _running_counts(rows: DataFrame, key: str, event_time: str, groups: list[str], count: Callable[[DataFrame], DataFrame],
                    result_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep `result_dir` at the sums of `count` over the first arrivals of all batches."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = _first_arrivals(batch, batch_id, key, event_time, f"{checkpoint}-seen")
        counts_dir = f"{checkpoint}-counts"
        count(first).write.mode("overwrite").parquet(f"{counts_dir}/{BATCH_COL}={batch_id}")
        first.unpersist()
        parts = read_batches(batch.sparkSession, counts_dir)
        sums = [F.sum(c).alias(c) for c in parts.columns if c not in groups]
        parts.groupBy(*groups).agg(*sums).coalesce(1).write.mode("overwrite").parquet(result_dir)

    return _start(rows.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def hourly_class_counts_stream(records: DataFrame, result_dir: str, checkpoint: str, event_time: str = "ingest_ts",
                               available_now: bool = True) -> StreamingQuery:
    """Normal / anomaly counts per capture hour; a record counts however late it arrives.

    The result holds one row per hour with records, a small table rewritten whole
    after each batch.
    """
    def count(first: DataFrame) -> DataFrame:
        return (first.where(F.col(CLASS_COLUMN).isNotNull())
                .groupBy(F.window("capture_ts", "1 hour").start.alias("window_start")).agg(
                    F.count_if(F.col(CLASS_COLUMN) == NORMAL_CLASS).alias("normal"),
                    F.count_if(F.col(CLASS_COLUMN) != NORMAL_CLASS).alias("anomaly")))

    return _running_counts(records, "rec_id", event_time, ["window_start"], count, result_dir, checkpoint, available_now)


def confusion_counts_stream(scores: DataFrame, result_dir: str, checkpoint: str, event_time: str = "scored_at",
                            available_now: bool = True) -> StreamingQuery:
    """Running tp / fp / tn / fn per run and split as scores arrive, each score_id once."""
    def count(first: DataFrame) -> DataFrame:
        return confusion_counts(first.where(F.col("label").isNotNull() & F.col("split").isNotNull()), ["run_id", "split"])

    return _running_counts(scores, "score_id", event_time, ["run_id", "split"], count, result_dir, checkpoint, available_now)


INCIDENT_SCHEMA = f"sensor_id long, started timestamp, ended timestamp, anomalies long, day string, {BATCH_COL} long"


def _latest_pieces(versions: DataFrame) -> DataFrame:
    """The pieces of incidents in the newest version of each day."""
    newest = versions.groupBy("day").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return versions.join(newest, ["day", BATCH_COL]).drop(BATCH_COL)


def incidents_stream(records: DataFrame, incident_dir: str, checkpoint: str, gap_s: int = 600, event_time: str = "ingest_ts",
                     available_now: bool = True) -> StreamingQuery:
    """Join each sensor's anomalies into incidents as they arrive, each rec_id once (see `read_incidents`).

    A late anomaly opens an incident, lengthens one or joins two, however late it is. A batch
    reads and rewrites only the days of its own anomalies, as `day=<day>/batch=<id>`. A replayed
    batch starts from the versions before its own, so it counts nothing twice.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        alarms = batch.where(F.col(CLASS_COLUMN) != NORMAL_CLASS).select("rec_id", "sensor_id", "capture_ts", event_time)
        first = _first_arrivals(alarms, batch_id, "rec_id", event_time, f"{checkpoint}-seen")
        pieces = alarm_pieces(first, gap_s)
        days = [r.day for r in pieces.select("day").distinct().collect()]  # one or a few per batch
        if list_dirs(spark, incident_dir):
            known = spark.read.schema(INCIDENT_SCHEMA).parquet(incident_dir).where(F.col("day").isin(days) & (F.col(BATCH_COL) < batch_id))
            pieces = pieces.unionByName(_latest_pieces(known))
        (join_chains(pieces, gap_s, ["sensor_id", "day"]).withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", BATCH_COL).parquet(incident_dir))
        first.unpersist()

    return _start(records.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_incidents(spark: SparkSession, incident_dir: str, gap_s: int = 600) -> DataFrame:
    """(sensor_id, started, ended, anomalies) of every incident so far; `gap_s` is that of the stream."""
    versions = spark.read.schema(INCIDENT_SCHEMA).parquet(incident_dir)
    return join_chains(_latest_pieces(versions).drop("day"), gap_s, ["sensor_id"])


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Block until an available-now query has drained its input, then raise its error if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """A table written batch by batch, without the batch folder column."""
    return spark.read.parquet(table_dir).drop(BATCH_COL)
