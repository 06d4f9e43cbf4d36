"""Joins against small derived tables (per-run thresholds, per-group ranges, catalogs).

A per-run or per-group table is usually tiny, while the big side can hold one run with
a third of all rows; a shuffle join on that key would put the hot run in one task.
`join_small` measures the small side first and broadcasts it only under a row bound;
beyond the bound it falls back to a shuffle join, which adaptive execution can still
split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a small side is broadcast; a few MB for the narrow tables used here.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join `big` with `small`, broadcasting `small` only when it has at most `max_rows`.

    A small table is computed once and its rows kept in the plan, so nothing stays cached.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return big.join(small, on, how)
    side = small.sparkSession.createDataFrame(rows, small.schema, verifySchema=False)
    return big.join(F.broadcast(side), on, how)
