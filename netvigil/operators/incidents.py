"""Incidents: chains of alarms of one sensor, each at most `gap_s` seconds after the one before.

Incidents are kept in pieces, cut at midnight UTC, so that new alarms only touch the pieces of
their own days. Pieces of the same chain join again when incidents are read. A sensor has at
most one piece per gap and day, however many alarms it raises, so no sensor is too
large for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def join_chains(pieces: DataFrame, gap_s: int, within: list[str]) -> DataFrame:
    """Join pieces (started, ended, anomalies) of a group `within` that lie at most `gap_s` apart."""
    order = Window.partitionBy(*within).orderBy("started", "ended")
    before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.unix_micros("started") - F.unix_micros(before) > gap_s * 1_000_000)
    return (pieces.withColumn("_opens", opens.cast("int")).withColumn("_chain", F.sum("_opens").over(order))
            .groupBy(*within, "_chain").agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("anomalies").alias("anomalies"))
            .drop("_chain"))


def alarm_pieces(alarms: DataFrame, gap_s: int) -> DataFrame:
    """Alarms (sensor_id, capture_ts) as pieces: those of one stretch of `gap_s` seconds and one day belong together."""
    micros = F.unix_micros("capture_ts")
    day = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int")).cast("string")
    return (alarms.where("capture_ts is not null").groupBy("sensor_id", day.alias("day"), F.floor(micros / (gap_s * 1_000_000)).alias("_stretch"))
            .agg(F.min("capture_ts").alias("started"), F.max("capture_ts").alias("ended"), F.count(F.lit(1)).alias("anomalies"))
            .drop("_stretch"))
