"""Queries over typed connection records (`conn_records`, `feature_catalog`).

Copies of a rec_id count once unless a query says otherwise. The `*_SQL` constants
state the same results in plain SQL over tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.columns import (CLASS_COLUMN, FEATURE_COLUMNS, NORMAL_CLASS, binary_label, linear_margin,
                                        sigmoid, unit_hash_sql)
from netvigil.operators import prepare as P
from netvigil.operators import selection as S
from netvigil.operators.drift import weekly_drift
from netvigil.operators.likeness import clusters, rank_correlations
from netvigil.sources.tables import feature_catalog, read_table, table_path, unique_records, usable_records

DEFAULT_SEED = 1

_RECORDS_CTE = "r AS (SELECT DISTINCT * FROM conn_records)"
_USABLE_CTE = ("u AS (SELECT DISTINCT * FROM conn_records WHERE _c41 IS NOT NULL AND "
               + " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS) + ")")


def label_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class string with its record count and index by descending frequency."""
    return P.label_index(unique_records(spark, data_dir, require_class=True))


LABEL_INDEX_MAP_SQL = f"""WITH {_RECORDS_CTE}
SELECT _c41 AS class_name, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, _c41) - 1)::DOUBLE AS label_index
FROM r WHERE _c41 IS NOT NULL GROUP BY _c41"""


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0/1 label per record: exactly 'normal' is 0.0, any other class 1.0."""
    return unique_records(spark, data_dir, require_class=True).select("rec_id", binary_label(CLASS_COLUMN).alias("label"))


BINARIZE_LABELS_SQL = f"""WITH {_RECORDS_CTE}
SELECT rec_id, (CASE WHEN _c41 = 'normal' THEN 0.0 ELSE 1.0 END)::DOUBLE AS label FROM r WHERE _c41 IS NOT NULL"""


def assemble_feature_vectors(spark: SparkSession, data_dir: str, on_null: str = "drop") -> DataFrame:
    """Each complete record's 41 features, in position order, beside its 0/1 label.

    Registered with `on_null="drop"`; the library default fails on a null feature.
    """
    recs = unique_records(spark, data_dir, require_class=True)
    out = P.assemble(recs, FEATURE_COLUMNS, "features", on_null=on_null)
    return out.select("rec_id", binary_label(CLASS_COLUMN).alias("label"), "features")


ASSEMBLE_FEATURE_VECTORS_SQL = f"""WITH {_USABLE_CTE}
SELECT rec_id, (CASE WHEN _c41 = 'normal' THEN 0.0 ELSE 1.0 END)::DOUBLE AS label,
       [{", ".join(FEATURE_COLUMNS)}]::DOUBLE[] AS features
FROM u"""


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids delivered more than once, with their number of rows."""
    return (read_table(spark, data_dir, "conn_records").groupBy("rec_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_RECORD_REPORT_SQL = """SELECT rec_id, count(*) AS copies FROM conn_records
GROUP BY rec_id HAVING count(*) > 1"""


def _feature_cells(df: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    return df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value"))
                                        for i, c in enumerate(features)])))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled / null counts, distinct values, min, max and mean of each feature.

    Cells are first collapsed to (position, value) counts with a partial aggregation,
    so the per-feature step sees one row per distinct value, not per record.
    """
    per_value = _feature_cells(unique_records(spark, data_dir)).groupBy("position", "value").agg(
        F.count(F.lit(1)).alias("cnt"))
    v = F.col("value")
    prof = per_value.groupBy("position").agg(
        F.sum(F.when(v.isNotNull(), F.col("cnt")).otherwise(0)).alias("filled"),
        F.sum(F.when(v.isNull(), F.col("cnt")).otherwise(0)).alias("nulls"),
        F.count(v).alias("distinct_values"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.sum(v * F.col("cnt")).alias("_sum"))
    cat = F.broadcast(feature_catalog(spark, data_dir).select("position", "column_name", "feature_name"))
    return prof.join(cat, "position").select(
        F.col("position").cast("int"), "column_name", "feature_name",
        F.col("filled").cast("bigint"), F.col("nulls").cast("bigint"), F.col("distinct_values").cast("bigint"),
        "min", "max", F.try_divide(F.col("_sum"), F.col("filled")).alias("mean"))


FEATURE_PROFILE_SQL = f"WITH {_RECORDS_CTE},\nc AS (" + "\nUNION ALL ".join(
    f"SELECT {i} AS position, {c} AS value FROM r" for i, c in enumerate(FEATURE_COLUMNS)) + """)
SELECT c.position::INTEGER AS position, f.column_name, f.feature_name,
       count(value) AS filled, count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values,
       min(value) AS min, max(value) AS max, avg(value) AS mean
FROM c JOIN feature_catalog f ON f.position = c.position
GROUP BY c.position, f.column_name, f.feature_name"""


def approx_feature_distinct(spark: SparkSession, data_dir: str, limit: int = 10_000,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each feature's distinct values, flagging those above `limit`.

    One pass over all rows with mergeable sketches; copies cannot change the estimate.
    """
    recs = read_table(spark, data_dir, "conn_records")
    agg = recs.agg(*[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(FEATURE_COLUMNS)])
    stack = ", ".join(f"{i}, d{i}" for i in range(len(FEATURE_COLUMNS)))
    long = agg.select(F.expr(f"stack({len(FEATURE_COLUMNS)}, {stack}) AS (position, approx_distinct)"))
    return long.select(F.col("position").cast("int"), F.col("approx_distinct").cast("double"),
                       (F.col("approx_distinct") > limit).alias("too_varied"))


def select_class_rows(spark: SparkSession, data_dir: str, class_value: str = NORMAL_CLASS) -> DataFrame:
    """Every record whose class equals `class_value` exactly, copies kept (the filter reaches the scan)."""
    return read_table(spark, data_dir, "conn_records").where(F.col(CLASS_COLUMN) == F.lit(class_value))


SELECT_CLASS_ROWS_SQL = "SELECT * FROM conn_records WHERE _c41 = 'normal'"


def class_balance_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal and anomaly records per capturing sensor, with the anomaly share."""
    recs = unique_records(spark, data_dir, require_class=True)
    agg = recs.groupBy("sensor_id").agg(F.count_if(F.col(CLASS_COLUMN) == NORMAL_CLASS).alias("normal"),
                                        F.count_if(F.col(CLASS_COLUMN) != NORMAL_CLASS).alias("anomaly"))
    return agg.select("sensor_id", "normal", "anomaly",
                      (F.col("anomaly") * 100.0 / (F.col("normal") + F.col("anomaly"))).alias("anomaly_pct"))


CLASS_BALANCE_BY_SENSOR_SQL = f"""WITH {_RECORDS_CTE}
SELECT sensor_id, count(*) FILTER (WHERE _c41 = 'normal') AS normal,
       count(*) FILTER (WHERE _c41 <> 'normal') AS anomaly,
       (count(*) FILTER (WHERE _c41 <> 'normal')) * 100.0 / count(*) AS anomaly_pct
FROM r WHERE _c41 IS NOT NULL GROUP BY sensor_id"""


def keyed_train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           train_weight: float = 0.7) -> DataFrame:
    """train / test for every distinct rec_id, from a hash of the seed and the id."""
    ids = read_table(spark, data_dir, "conn_records").select("rec_id").distinct()
    return P.keyed_split(ids, seed, "rec_id", train_weight)


def keyed_split_sql(seed: int = DEFAULT_SEED, train_weight: float = 0.7) -> str:
    return (f"SELECT rec_id, CASE WHEN {unit_hash_sql('split', seed, 'rec_id')} < {train_weight} "
            "THEN 'train' ELSE 'test' END AS split FROM (SELECT DISTINCT rec_id FROM conn_records)")


KEYED_TRAIN_TEST_SPLIT_SQL = keyed_split_sql()


def assign_cv_folds(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = 3) -> DataFrame:
    """A validation fold 0..k-1 for every training rec_id, from a hash of the seed and the id."""
    train = keyed_train_test_split(spark, data_dir, seed).where(F.col("split") == P.TRAIN).select("rec_id")
    return P.keyed_folds(train, seed, k)


ASSIGN_CV_FOLDS_SQL = f"""SELECT rec_id, LEAST(FLOOR({unit_hash_sql('fold', DEFAULT_SEED, 'rec_id')} * 3), 2)::INTEGER AS fold
FROM ({KEYED_TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train'"""

# Default model for scoring without training: weights by feature position and an
# intercept. They are an illustration only; pass the weights of a fitted model.
DEFAULT_WEIGHTS = {3: 0.5, 11: 0.2, 22: 0.02, 28: 2.0, 33: -1.5}
DEFAULT_INTERCEPT = -2.0


def score_records(records: DataFrame, weights, intercept: float, threshold: float = 0.5) -> DataFrame:
    """margin, probability and strict-threshold prediction for complete records."""
    complete = records.where(F.forall(F.array(*[F.col(c) for c in FEATURE_COLUMNS]), lambda x: x.isNotNull()))
    m = linear_margin(weights, intercept)
    scored = complete.select("rec_id", m.alias("margin"))
    return scored.select("rec_id", "margin", sigmoid(F.col("margin")).alias("probability"),
                         F.when(sigmoid(F.col("margin")) > F.lit(threshold), 1.0).otherwise(0.0).alias("prediction"))


def score_with_given_weights(spark: SparkSession, data_dir: str, weights=None, intercept: float | None = None,
                             threshold: float = 0.5) -> DataFrame:
    """Score every complete record with a given logistic model, without training."""
    w = DEFAULT_WEIGHTS if weights is None else weights
    b = DEFAULT_INTERCEPT if intercept is None else intercept
    return score_records(unique_records(spark, data_dir), w, b, threshold)


def _margin_sql(weights: dict[int, float], intercept: float) -> str:
    return " + ".join([repr(float(intercept))] + [f"{float(w)!r} * _c{p}" for p, w in sorted(weights.items())])


SCORE_WITH_GIVEN_WEIGHTS_SQL = f"""WITH {_RECORDS_CTE},
m AS (SELECT rec_id, {_margin_sql(DEFAULT_WEIGHTS, DEFAULT_INTERCEPT)} AS margin FROM r
      WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS)})
SELECT rec_id, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
       (CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END)::DOUBLE AS prediction
FROM m"""


def _labelled_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_records(spark, data_dir).withColumn("label", binary_label(CLASS_COLUMN))


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of each feature against the 0/1 label, over usable records."""
    return S.chi_square_scores(_labelled_usable(spark, data_dir), FEATURE_COLUMNS, "label")


# The statistic and degrees of freedom in SQL (the p-value needs the incomplete gamma function).
CHI_SQUARE_STATISTIC_SQL = f"""WITH {_USABLE_CTE},
l AS (SELECT CASE WHEN _c41 = 'normal' THEN 0.0 ELSE 1.0 END AS label, * FROM u),
c AS (""" + "\nUNION ALL ".join(f"SELECT {i} AS position, {c} AS value, label FROM l"
                                for i, c in enumerate(FEATURE_COLUMNS)) + """),
o AS (SELECT position, value, label, count(*) AS o FROM c GROUP BY ALL),
rt AS (SELECT position, value, sum(o) AS r FROM o GROUP BY ALL),
ct AS (SELECT position, label, sum(o) AS cc FROM o GROUP BY ALL),
n AS (SELECT position, sum(o) AS n, count(DISTINCT value) AS nv, count(DISTINCT label) AS nl FROM o GROUP BY ALL)
SELECT o.position::INTEGER AS position,
       CASE WHEN max(nv) > 1 AND max(nl) > 1 THEN greatest(max(n) * (sum(o * o / (r * cc)) - 1), 0) ELSE 0 END
         AS statistic,
       ((max(nv) - 1) * (max(nl) - 1))::BIGINT AS dof
FROM o JOIN rt USING (position, value) JOIN ct USING (position, label) JOIN n USING (position)
GROUP BY o.position"""


def select_top_features(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The k features with the smallest chi-square p-values, named, ranked and slotted."""
    top = S.top_features(chi_square_scores(spark, data_dir), k)
    cat = F.broadcast(feature_catalog(spark, data_dir).select("position", "column_name", "feature_name"))
    return top.join(cat, "position").select(F.col("position").cast("int"), "column_name", "feature_name",
                                            F.col("rank").cast("int"), "slot")


def select_features_fpr(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Every feature whose chi-square p-value is below `alpha`."""
    return S.fpr_features(chi_square_scores(spark, data_dir), alpha).select("position", "p_value")


def selected_feature_vectors(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Each usable record's chosen features (ascending position) beside its label."""
    df = _labelled_usable(spark, data_dir)
    chosen = S.chosen_positions(S.chi_square_scores(df, FEATURE_COLUMNS, "label"), k)
    return df.select("rec_id", "label", F.array(*[F.col(FEATURE_COLUMNS[p]) for p in chosen]).alias("selected"))


def merge_connection_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge records day by day of arrival into a table holding each rec_id once.

    The default target lives in the shared output folder, named after the input, so a
    rerun resumes or leaves it unchanged.
    """
    from netvigil.session import output_path_for
    from netvigil.sources.merge import merge_by_arrival_day

    target = output_dir or output_path_for(spark, table_path(data_dir, "conn_records"), "merged")
    recs = read_table(spark, data_dir, "conn_records")
    merged = merge_by_arrival_day(spark, recs, target)
    return merged.select(*recs.columns)


MERGE_CONNECTION_RECORDS_SQL = "SELECT DISTINCT * FROM conn_records"


def late_arrival_by_sensor(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per sensor: records, records arriving more than `late_after_s` after capture, their share
    and the longest delay in hours; the figures to size a streaming watermark by."""
    recs = unique_records(spark, data_dir)
    delay = (F.unix_micros(F.col("ingest_ts")) - F.unix_micros(F.col("capture_ts"))) / 1e6
    agg = recs.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(delay > F.lit(late_after_s)).alias("late"),
        F.max(delay).alias("_max"))
    return agg.select("sensor_id", "records", "late", (F.col("late") * 100.0 / F.col("records")).alias("late_pct"),
                      (F.col("_max") / 3600.0).alias("max_delay_hours"))


LATE_ARRIVAL_BY_SENSOR_SQL = f"""WITH {_RECORDS_CTE},
d AS (SELECT sensor_id, (epoch_us(ingest_ts) - epoch_us(capture_ts)) / 1e6 AS delay FROM r)
SELECT sensor_id, count(*) AS records, count(*) FILTER (WHERE delay > 3600) AS late,
       (count(*) FILTER (WHERE delay > 3600)) * 100.0 / count(*) AS late_pct,
       max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY sensor_id"""


def feature_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution in a week lies from all earlier traffic: is it time to retrain?"""
    moved = weekly_drift(unique_records(spark, data_dir))
    names = feature_catalog(spark, data_dir).select("position", "feature_name")
    return (moved.join(F.broadcast(names), "position", "left")
            .select("week", "position", "feature_name", "n", "earlier", "distance"))


FEATURE_DRIFT_BY_WEEK_SQL = """WITH r AS (
  SELECT DISTINCT ON (rec_id) *, date_trunc('week', capture_ts)::DATE AS week FROM conn_records
),
v AS (
""" + " UNION ALL ".join(f"SELECT week, {i} AS position, _c{i} AS value FROM r" for i in range(41)) + """
),
w AS (SELECT DISTINCT week FROM r),
c AS (
  SELECT w.week, position, value, count(*) FILTER (WHERE v.week = w.week AND value IS NOT NULL AND NOT isnan(value)) AS now,
         count(*) FILTER (WHERE v.week < w.week AND value IS NOT NULL AND NOT isnan(value)) AS before
  FROM v JOIN w ON v.week <= w.week GROUP BY w.week, position, value
),
s AS (
  SELECT week, position, sum(now) OVER u / nullif(sum(now) OVER a, 0) - sum(before) OVER u / nullif(sum(before) OVER a, 0) AS gap,
         sum(now) OVER a AS n, sum(before) OVER a AS earlier
  FROM c WINDOW u AS (PARTITION BY week, position ORDER BY value NULLS LAST), a AS (PARTITION BY week, position)
)
SELECT week, position::INTEGER AS position, feature_name, max(n)::BIGINT AS n, max(earlier)::BIGINT AS earlier, max(abs(gap)) AS distance
FROM s LEFT JOIN feature_catalog USING (position) GROUP BY week, position, feature_name"""


def _finite_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rec_id with 41 finite features, whatever its class; NaN counts as larger than any number."""
    finite = " and ".join(f"abs({c}) < double('Infinity')" for c in FEATURE_COLUMNS)
    return read_table(spark, data_dir, "conn_records").where(finite).dropDuplicates(["rec_id"])


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely do every two features move together: which of them repeat each other?"""
    numbers = " and ".join(f"not isnan({c})" for c in FEATURE_COLUMNS)
    return rank_correlations(unique_records(spark, data_dir, require_features=FEATURE_COLUMNS).where(numbers))


FEATURE_RANK_CORRELATIONS_SQL = """WITH r AS (
  SELECT DISTINCT ON (rec_id) * FROM conn_records WHERE """ + " AND ".join(f"_c{i} IS NOT NULL AND NOT isnan(_c{i})" for i in range(41)) + """
),
v AS (
""" + " UNION ALL ".join(f"SELECT rec_id, {i} AS position, _c{i} AS value FROM r" for i in range(41)) + """
),
k AS (
  SELECT rec_id, position, rank() OVER (PARTITION BY position ORDER BY value)
         + (count(*) OVER (PARTITION BY position, value) - 1) / 2 - (count(*) OVER (PARTITION BY position) + 1) / 2 AS rank
  FROM v
)
SELECT a.position::INTEGER AS first, b.position::INTEGER AS second,
       CASE WHEN min(a.rank) < max(a.rank) AND min(b.rank) < max(b.rank)
            THEN sum(a.rank * b.rank) / sqrt(sum(a.rank * a.rank) * sum(b.rank * b.rank)) END AS correlation
FROM k a JOIN k b ON a.rec_id = b.rec_id AND a.position < b.position GROUP BY a.position, b.position"""


def traffic_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Which kinds of traffic are there, by the 41 features alone, and how many anomalies does each hold?"""
    return clusters(_finite_records(spark, data_dir), k)
