"""Landed-line queries against their SQL statements, and small hand-made lines."""

import pytest

from conftest import data_dir
from netvigil.plans import lines as q
from oracle import assert_same

CASES = [
    (q.parse_connection_lines, q.PARSE_CONNECTION_LINES_SQL),
    (q.quarantine_bad_lines, q.QUARANTINE_BAD_LINES_SQL),
    (q.typed_line_read, q.TYPED_LINE_READ_SQL),
    (q.file_validation_summary, q.FILE_VALIDATION_SUMMARY_SQL),
    (q.class_token_counts, q.CLASS_TOKEN_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, folder):
    assert_same(fn(spark, data_dir(folder)), data_dir(folder), sql)


def _lines(spark, texts):
    rows = [(i, "f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


GOOD = ",".join(["1"] * 41)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_observations(spark, scratch_dir, folder):
    d = data_dir(folder)
    got = q.distinct_observations(spark, d, scratch_dir)
    assert_same(got, d, q.DISTINCT_OBSERVATIONS_SQL)
    assert spark.read.parquet(scratch_dir).count() == got.count()
