"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime
import math
import os

import duckdb


def duck(data_dir: str, sql: str, extra: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    for name, df in (extra or {}).items():
        con.register(name, df)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), places) for x in v.toArray())
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), places)
    except Exception:
        pass
    return v


def rows_of(df, places=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr)


def assert_same(df, data_dir, sql, places=6, extra=None):
    cols, got = rows_of(df, places)
    dcols, raw = duck(data_dir, sql, extra)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    want = sorted((tuple(_norm(v, places) for v in r) for r in raw), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
