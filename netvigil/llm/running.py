"""Running totals within groups of any size, in two levels.

A plain window per group would sort a group in one task. Here each group is cut into
parts that follow its order; rows are totalled within their part, parts within their
group. Only the parts' sums, one row each, meet in a group's window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """`df` with `name`: the sum of `value` over the rows before this one in its group.

    Rows are ordered by `part`, then by `order`. Null groups are a group of their own.
    """
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("_sum_group").orderBy("_sum_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (df.groupBy(F.col(group).alias("_sum_group"), F.col(part).alias("_sum_part")).agg(F.sum(value).alias("_sum"))
             .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))))
    return (df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(parts, F.col(group).eqNullSafe(F.col("_sum_group")) & (F.col(part) == F.col("_sum_part")))
            .withColumn(name, F.col(name) + F.col("_before")).drop("_sum_group", "_sum_part", "_sum", "_before"))
