"""Calibration: the non-decreasing function of a score that fits the labels best (isotonic regression).

Neighbouring scores whose shares of positives do not rise are pooled into blocks. The order
of pooling does not change the result, so every range partition pools its own scores first,
and only the few blocks that are left meet in one task per group: about the cube root
of the rows they come from. The function is then applied by a join on bands of the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.operators.bands import with_bands
from netvigil.operators.joins import join_small


def pool_blocks(blocks: pd.DataFrame, group: str) -> pd.DataFrame:
    """Join neighbouring blocks of a group until the share of positives rises from block to block.

    Takes blocks (group, low, high, low_band, high_band, n, pos) in the order of group and low.
    """
    while True:
        share = blocks["pos"] / blocks["n"]
        opens = (blocks[group] != blocks[group].shift()) | (share > share.shift())
        if opens.all():
            return blocks
        blocks = blocks.groupby(opens.cumsum().to_numpy(), sort=False).agg(
            {group: "first", "low": "first", "high": "last", "low_band": "first", "high_band": "last", "n": "sum", "pos": "sum"})


def _pieces(blocks: pd.DataFrame, group: str, bands: int) -> pd.DataFrame:
    """The function as pieces from one block's start to the next one's: flat, then a straight line."""
    blocks = pool_blocks(blocks.sort_values("low", ignore_index=True), group).reset_index(drop=True)
    value = blocks["pos"] / blocks["n"]
    start, first_band = blocks["low"].copy(), blocks["low_band"].copy()
    start.iloc[0], first_band.iloc[0] = -np.inf, 0
    return pd.DataFrame({
        group: blocks[group], "start": start, "flat_to": blocks["high"], "value": value,
        "end": blocks["low"].shift(-1, fill_value=np.inf), "next_value": value.shift(-1).fillna(value),
        "first_band": first_band, "last_band": blocks["low_band"].shift(-1, fill_value=bands)})


def calibrate(scored: DataFrame, group: str, fit_on: Column, positive: Column, score: str = "probability",
              bands: int = 256) -> DataFrame:
    """`scored` with a column calibrated: the share of positives to expect at a row's score.

    Each group's function is fitted on its rows where `fit_on` is true; groups without such
    rows are left out. Between fitted scores it is a straight line, outside them constant.
    A score that is null or NaN is not fitted and gets null.
    """
    usable = F.col(score).isNotNull() & ~F.isnan(score)
    rows = with_bands(scored.withColumn("_at", F.when(usable, F.col(score)).otherwise(float("-inf"))), [group], "_at", bands)
    points = (rows.where(fit_on & usable).groupBy(group, F.col("_at").alias("low"), F.col("_band").alias("low_band"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("pos"))
              .select(group, "low", F.col("low").alias("high"), "low_band", F.col("low_band").alias("high_band"), "n", "pos"))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unfinished = None
        for b in batches:
            if b.empty:
                continue
            blocks = pool_blocks(b if unfinished is None else pd.concat([unfinished, b], ignore_index=True), group)
            last = blocks[group] == blocks[group].iloc[-1]
            unfinished = blocks[last]
            yield blocks[~last]
        if unfinished is not None:
            yield unfinished

    blocks = points.repartitionByRange(group, "low").sortWithinPartitions(group, "low").mapInPandas(pool, points.schema)
    kind = scored.schema[group].dataType.simpleString()
    pieces = blocks.groupBy(group).applyInPandas(
        lambda b: _pieces(b, group, bands),
        f"{group} {kind}, start double, flat_to double, value double, end double, next_value double, first_band int, last_band int")
    pieces = pieces.withColumn("_band", F.explode(F.sequence("first_band", "last_band"))).drop("first_band", "last_band")
    names = {c: f"_{c}" for c in ("start", "flat_to", "value", "end", "next_value")}
    rise = (F.col("_next_value") - F.col("_value")) * (F.col("_at") - F.col("_flat_to")) / (F.col("_end") - F.col("_flat_to"))
    line = F.least(F.col("_value") + rise, F.col("_next_value"))  # rounding must not lift it above the next block
    return (join_small(rows, pieces.withColumnsRenamed(names), [group, "_band"])
            .where((F.col("_at") >= F.col("_start")) & (F.col("_at") < F.col("_end")))
            .select(*scored.columns, F.when(usable, F.when(F.col("_at") <= F.col("_flat_to"), F.col("_value")).otherwise(line)).alias("calibrated")))
