"""Column expressions shared by the whole library.

Everything here builds Spark `Column`s, so it runs inside whole-stage codegen on the
executors; nothing is evaluated in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Connection records carry 41 numeric features named _c0 .. _c40 and a class in _c41.
N_FEATURES = 41
FEATURE_COLUMNS = [f"_c{i}" for i in range(N_FEATURES)]
CLASS_COLUMN = "_c41"

# The exact class string that marks normal traffic; every other class is an anomaly.
NORMAL_CLASS = "normal"

# A plain ASCII number: optional sign, digits with an optional decimal point, optional
# exponent; no spaces, no hex, no NaN / Infinity, no non-ASCII digits. `\z` anchors at the
# very end of the text (`$` would also match before a final line break).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A line that is empty or holds only white space.
BLANK_PATTERN = r"^\s*\z"

# 2^52: the first 13 hex digits of an md5 digest give a 52-bit integer, divided by this
# it becomes a uniform double in [0, 1).
_UNIT_SCALE = float(1 << 52)


def binary_label(class_col: Column | str, negative: str = NORMAL_CLASS) -> Column:
    """0.0 when the class equals `negative` exactly, else 1.0; null stays null."""
    c = F.col(class_col) if isinstance(class_col, str) else class_col
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c == F.lit(negative), 0.0).otherwise(1.0)


def is_number(text: Column) -> Column:
    """True when `text` is a plain ASCII number (see NUMBER_PATTERN)."""
    return text.rlike(NUMBER_PATTERN)


def to_double_or_null(text: Column) -> Column:
    """The number as a double when it is a plain ASCII number, else null."""
    return F.when(is_number(text), text.cast("double"))


def unit_hash(salt: str, seed: int, key: Column | str) -> Column:
    """A uniform double in [0, 1) that depends only on (salt, seed, key).

    md5 over the text `salt:seed:key` keeps the value identical on every engine and
    under any partitioning, copy or recomputation, so splits survive executor loss.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:{int(seed)}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(_UNIT_SCALE)


def unit_hash_sql(salt: str, seed: int, key_sql: str) -> str:
    """The DuckDB SQL text of `unit_hash`, for SQL statements of the same results."""
    return (
        f"(('0x' || substr(md5('{salt}:{int(seed)}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
        f" / {_UNIT_SCALE!r})"
    )


def week_start(ts: Column) -> Column:
    """The Monday of a timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int")  # day 0 was a Thursday
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + F.lit(3), F.lit(7)))


def sigmoid(margin: Column) -> Column:
    """Logistic function 1 / (1 + e^-margin)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def linear_margin(weights: dict[int, float] | list[float], intercept: float,
                  columns: list[str] | None = None) -> Column:
    """intercept + sum(w_i * column_i) as one codegen expression.

    `weights` is either a list aligned with `columns` or a mapping from feature position
    to weight (positions not given weigh 0).
    """
    cols = columns if columns is not None else FEATURE_COLUMNS
    if isinstance(weights, dict):
        pairs = [(cols[p], float(w)) for p, w in sorted(weights.items())]
    else:
        pairs = list(zip(cols, (float(w) for w in weights)))
    expr = F.lit(float(intercept))
    for name, w in pairs:
        if w != 0.0:
            expr = expr + F.lit(w) * F.col(name)
    return expr
