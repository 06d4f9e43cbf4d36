"""Queries over raw landed lines (`conn_lines`): parsing, typing, quarantine, file checks.

The `*_SQL` constants state the same results in plain SQL over tables registered
under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.columns import FEATURE_COLUMNS, NORMAL_CLASS
from netvigil.session import output_path_for
from netvigil.sources import lines as L
from netvigil.sources.tables import read_table, table_path

# Number test and clean-up rules of a landed line, in SQL.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_LINES_CTE = r"""c AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t0
  FROM conn_lines
),
d AS (
  SELECT *, string_split(regexp_replace(t0, ',+$', ''), ',') AS f,
         regexp_full_match(line, '\s*') AS blank
  FROM c
),
r AS (
  SELECT *, CASE WHEN blank THEN 'blank'
                 WHEN len(f) <> 42 THEN 'width'
                 WHEN NOT list_bool_and(list_transform(f[1:41], lambda x: regexp_full_match(x, '""" + _NUM + r"""')))
                 THEN 'number' END AS reason
  FROM d
)"""

_TYPED_COLS = ", ".join(f"CAST(f[{i + 1}] AS DOUBLE) AS _c{i}" for i in range(41))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_lines")


def parse_connection_lines(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Each raw line of any width as a vector of doubles and its class string.

    Registered with `on_error="drop"`, as the landed files do hold broken lines.
    """
    return L.parse_any_width(_lines(spark, data_dir), on_error=on_error)


PARSE_CONNECTION_LINES_SQL = r"""WITH c AS (
  SELECT line_id, string_split(regexp_replace(
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',+$', ''), ',') AS f
  FROM conn_lines
)
SELECT line_id, list_transform(f[1:len(f) - 1], lambda x: CAST(x AS DOUBLE)) AS "values", f[len(f)] AS class_name
FROM c
WHERE len(f) >= 2 AND f[len(f)] <> ''
  AND list_bool_and(list_transform(f[1:len(f) - 1], lambda x: regexp_full_match(x, '""" + _NUM + r"""')))"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cannot be loaded as 41 numbers and a class, with the reason."""
    return L.bad_lines(_lines(spark, data_dir))


QUARANTINE_BAD_LINES_SQL = f"""WITH {_LINES_CTE}
SELECT line_id, file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL"""


def typed_line_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines read as headerless CSV under the fixed 42-column schema."""
    return L.typed_read(_lines(spark, data_dir))


TYPED_LINE_READ_SQL = r"""WITH c AS (
  SELECT line_id, string_split(
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM conn_lines WHERE NOT regexp_full_match(line, '\s*')
)
SELECT line_id, """ + ", ".join(
    f"CASE WHEN regexp_full_match(f[{i + 1}], '{_NUM}') THEN CAST(f[{i + 1}] AS DOUBLE) END AS _c{i}"
    for i in range(41)) + """, CASE WHEN f[42] <> '' THEN f[42] END AS _c41
FROM c"""


def file_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, good lines, bad lines by reason, re-sent lines, bad first line.

    Lines are first grouped by file and a 128-bit hash of the text, so no text is shuffled:
    identical texts share a verdict, and all but the first copy of a text in a file are re-sends. Partial aggregation keeps a
    file holding a third of all lines from landing in one task before the second,
    much smaller, per-file aggregation.
    """
    df = L.classify_lines(_lines(spark, data_dir))
    first_bad = (F.col("line_no") == 1) & F.coalesce(F.col("reason").isin(L.WIDTH, L.NUMBER), F.lit(False))
    per_text = df.groupBy("file_name", F.unhex(F.md5("line")).alias("text_hash")).agg(
        F.count(F.lit(1)).alias("n"), F.first("reason").alias("reason"),
        F.max(first_bad.cast("int")).alias("first_bad"))
    r = F.col("reason")
    return per_text.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(r.isNull(), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(r == L.BLANK, F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(r == L.WIDTH, F.col("n")).otherwise(0)).alias("width"),
        F.sum(F.when(r == L.NUMBER, F.col("n")).otherwise(0)).alias("number"),
        F.sum(F.col("n") - 1).alias("resent"),
        (F.max("first_bad") == 1).alias("first_line_bad"),
    ).select("file_name", *[F.col(c).cast("bigint").alias(c)
                            for c in ["lines", "good", "blank", "width", "number", "resent"]],
             "first_line_bad")


FILE_VALIDATION_SUMMARY_SQL = f"""WITH {_LINES_CTE}
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'width') AS width,
       count(*) FILTER (WHERE reason = 'number') AS number,
       count(*) - count(DISTINCT line) AS resent,
       coalesce(bool_or(line_no = 1 AND reason IN ('width', 'number')), false) AS first_line_bad
FROM r GROUP BY file_name"""


def class_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw class spellings with their counts and the label the exact-match rule gives."""
    tokens = L.class_tokens(_lines(spark, data_dir))
    return tokens.groupBy("class_token").agg(F.count(F.lit(1)).alias("n")).select(
        "class_token", "n", F.when(F.col("class_token") == NORMAL_CLASS, 0.0).otherwise(1.0).alias("label"))


CLASS_TOKEN_COUNTS_SQL = f"""WITH {_LINES_CTE}
SELECT f[len(f)] AS class_token, count(*) AS n,
       (CASE WHEN f[len(f)] = 'normal' THEN 0.0 ELSE 1.0 END)::DOUBLE AS label
FROM r WHERE NOT blank GROUP BY f[len(f)]"""


def ingest_connection_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate landed lines once, write the typed and quarantined lines, return the typed rows.

    The output folder holds `kind=good` (typed rows) and `kind=bad` (quarantine, with the
    reason) and is replaced as a whole, so a rerun, or a restart after a stop, neither
    duplicates nor loses a line. The typed rows are read back from where they were written.
    """
    out = output_dir or output_path_for(spark, table_path(data_dir, "conn_lines"), "ingest")
    L.write_ingested(_lines(spark, data_dir), out)
    return L.read_typed(spark, out)


INGEST_CONNECTION_LINES_SQL = f"""WITH {_LINES_CTE}
SELECT line_id, file_name, line_no, {_TYPED_COLS}, f[42] AS _c41
FROM r WHERE reason IS NULL"""


def distinct_observations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each distinct observation of the good lines once, as a written training table.

    Lines are one observation when their 41 numbers are equal, however they are written and
    whatever their class. So a re-sent line can't fall into both train and test, and an
    observation that was labelled both ways shows as a conflict: its label is null.
    """
    out = output_dir or output_path_for(spark, table_path(data_dir, "conn_lines"), "observations")
    L.distinct_observations(L.good_lines(_lines(spark, data_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DISTINCT_OBSERVATIONS_SQL = f"""WITH {_LINES_CTE},
t AS (SELECT line_id, {_TYPED_COLS.replace(" AS _c", " + 0.0 AS _c")}, f[42] = 'normal' AS normal FROM r WHERE reason IS NULL)
SELECT min(line_id) AS line_id, {", ".join(FEATURE_COLUMNS)}, count(*) AS lines, count(*) FILTER (WHERE normal) AS normal,
       count(*) FILTER (WHERE NOT normal) AS anomaly,
       CASE WHEN bool_and(normal) THEN 0.0 WHEN NOT bool_or(normal) THEN 1.0 END::DOUBLE AS label
FROM t GROUP BY {", ".join(FEATURE_COLUMNS)}"""

TYPED_COLUMNS = ["line_id", "file_name", "line_no", *FEATURE_COLUMNS, "_c41"]
