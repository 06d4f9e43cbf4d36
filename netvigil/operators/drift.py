"""How far the distribution of each feature has moved, week by week.

The distance is that of Kolmogorov and Smirnov: the largest gap between two cumulative
shares. Every week is compared with everything before it, from one table of counts by
feature value with a column for each week; no week's values are sorted or counted again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.functions.columns import FEATURE_COLUMNS, week_start
from netvigil.operators.bands import running_sums
from netvigil.operators.models import write_sized


def weekly_drift(records: DataFrame, features: list[str] = FEATURE_COLUMNS, time: str = "capture_ts") -> DataFrame:
    """(week, position, n, earlier, distance) for each week with records and each feature.

    n and earlier count the values, neither null nor NaN, of the week and of all weeks before
    it; distance is null when either is 0. Takes one row per record.
    """
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("value"))
                                for i, c in enumerate(features)]))
    weeks = sorted(r.week for r in records.select(week_start(F.col(time)).alias("week")).distinct().collect() if r.week)
    names = [f"w{i}" for i in range(len(weeks))]
    if not weeks:
        return records.sparkSession.createDataFrame([], "week date, position int, n bigint, earlier bigint, distance double")
    filled = F.col("value").isNotNull() & ~F.isnan("value")
    # values that don't count stay as one point a feature, so that a feature without values keeps its rows
    points = (records.select(week_start(F.col(time)).alias("week"), values).where("week is not null")
              .groupBy("position", F.when(filled, F.col("value")).alias("value"))
              .agg(*[F.count_if(filled & (F.col("week") == F.lit(w))).alias(n) for w, n in zip(weeks, names)]))
    sums = running_sums(write_sized(points), ["position"], "value", names)

    def total(i: int, what: str) -> Column:
        """Over the weeks before week i."""
        return reduce(lambda a, b: a + b, [F.col(f"{n}_{what}") for n in names[:i]], F.lit(0).cast("long"))

    gaps = [F.max(F.abs(F.try_divide(F.col(f"{n}_upto"), F.col(f"{n}_all")) - F.try_divide(total(i, "upto"), total(i, "all")))).alias(f"d{i}")
            for i, n in enumerate(names)]
    counts = [F.max(f"{n}_all").alias(f"{n}_all") for n in names]
    rows = F.inline(F.array(*[F.struct(F.lit(w).alias("week"), F.col(f"{n}_all").alias("n"), total(i, "all").alias("earlier"),
                                       F.col(f"d{i}").alias("distance")) for i, (w, n) in enumerate(zip(weeks, names))]))
    return (sums.groupBy("position").agg(*gaps, *counts).select("position", rows)
            .select("week", "position", "n", "earlier", "distance"))
