"""Running sums over the ordered values of a group, without sorting any group in one task.

Values are cut into bands that hold about equally many rows each, at approximate
quantiles. Sums run inside each band in parallel; each band then adds the totals of the
bands below it, from a table of one row per band. The results are exact wherever the cuts
fall, so a bad quantile only unbalances the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.operators.joins import join_small

_STEP = 32  # cuts are searched in two stages: whole runs of this many, then within a run


def _cuts_below(value: Column, cuts: Column) -> Column:
    """How many of the ascending `cuts` are smaller than the value."""
    ends = F.filter(cuts, lambda c, i: i % _STEP == _STEP - 1)
    runs = F.size(F.filter(ends, lambda c: c < value)) * _STEP
    return F.coalesce(runs + F.size(F.filter(F.slice(cuts, runs + 1, _STEP), lambda c: c < value)), F.lit(0))


def with_bands(rows: DataFrame, groups: list[str], value: str, bands: int = 256, name: str = "_band") -> DataFrame:
    """`rows` with a band number that never falls as the value rises, about equally many rows in each band."""
    shares = F.array(*[F.lit((i + 1) / bands) for i in range(bands - 1)])
    cuts = rows.groupBy(*groups).agg(F.array_distinct(F.percentile_approx(value, shares, F.lit(20 * bands))).alias("_cuts"))
    return join_small(rows, cuts, groups, max_rows=10_000).withColumn(name, _cuts_below(F.col(value), F.col("_cuts"))).drop("_cuts")


def running_sums(points: DataFrame, groups: list[str], value: str, columns: list[str], bands: int = 256) -> DataFrame:
    """`points` with c_upto and c_all for each column c of `columns`, given one row per group and value.

    c_upto sums c over the group's rows of this value or a smaller one, c_all over the whole group.
    """
    within = Window.partitionBy(*groups, "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower = Window.partitionBy(*groups).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    banded = with_bands(points, groups, value, bands)
    sums = banded.groupBy(*groups, "_band").agg(*[F.sum(c).alias(c) for c in columns])
    sums = sums.select(*groups, "_band", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_lower") for c in columns],
                       *[F.sum(c).over(whole).alias(f"{c}_all") for c in columns])
    running = banded.select("*", *[F.sum(c).over(within).alias(f"{c}_in") for c in columns])
    return join_small(running, sums, [*groups, "_band"]).select(
        *points.columns, *[(F.col(f"{c}_lower") + F.col(f"{c}_in")).alias(f"{c}_upto") for c in columns], *[f"{c}_all" for c in columns])
