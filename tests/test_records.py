"""Record queries against their SQL statements, chi-square checks and the merge."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from netvigil.functions.chisq import chi2_p_value
from netvigil.operators import prepare as P
from netvigil.operators import selection as S
from netvigil.plans import records as q
from oracle import assert_same

CASES = [
    (q.feature_drift_by_week, q.FEATURE_DRIFT_BY_WEEK_SQL),
    (q.feature_rank_correlations, q.FEATURE_RANK_CORRELATIONS_SQL),
    (q.label_index_map, q.LABEL_INDEX_MAP_SQL),
    (q.binarize_labels, q.BINARIZE_LABELS_SQL),
    (q.assemble_feature_vectors, q.ASSEMBLE_FEATURE_VECTORS_SQL),
    (q.duplicate_record_report, q.DUPLICATE_RECORD_REPORT_SQL),
    (q.feature_profile, q.FEATURE_PROFILE_SQL),
    (q.select_class_rows, q.SELECT_CLASS_ROWS_SQL),
    (q.class_balance_by_sensor, q.CLASS_BALANCE_BY_SENSOR_SQL),
    (q.keyed_train_test_split, q.KEYED_TRAIN_TEST_SPLIT_SQL),
    (q.assign_cv_folds, q.ASSIGN_CV_FOLDS_SQL),
    (q.score_with_given_weights, q.SCORE_WITH_GIVEN_WEIGHTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, folder):
    assert_same(fn(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chi_square_statistic(spark, folder):
    d = data_dir(folder)
    got = q.chi_square_scores(spark, d)
    assert_same(got.select("position", "statistic", "dof"), d, q.CHI_SQUARE_STATISTIC_SQL, places=4)
    for r in got.collect():
        assert r.statistic >= 0 and 0.0 <= r.p_value <= 1.0
        assert r.p_value == pytest.approx(chi2_p_value(r.statistic, r.dof))


def test_p_values_known():
    # chi-square tail values: P(X > 3.841 | 1) = 0.05, P(X > 18.307 | 10) = 0.05
    assert chi2_p_value(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_p_value(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert chi2_p_value(0.0, 0) == 1.0
    assert chi2_p_value(20000.0, 1) == 0.0


def test_tied_p_values_rank_by_position(spark):
    # 20,000 rows, label = i % 2; feature 0 is the label flipped on i % 10 < 2, feature 1 the label
    rows = [(float(i % 2) if i % 10 >= 2 else float(1 - i % 2), float(i % 2), float(i % 2)) for i in range(20000)]
    df = spark.createDataFrame(rows, "_c0 double, _c1 double, label double")
    scores = {r.position: r for r in S.chi_square_scores(df, ["_c0", "_c1"]).collect()}
    assert scores[0].statistic == pytest.approx(7200.0) and scores[1].statistic == pytest.approx(20000.0)
    assert scores[0].p_value == 0.0 and scores[1].p_value == 0.0
    top = S.top_features(S.chi_square_scores(df, ["_c0", "_c1"]), 1).collect()
    assert [r.position for r in top] == [0]


def test_many_categories_are_allowed(spark):
    rows = [(float(i), float(i % 2)) for i in range(30000)]
    df = spark.createDataFrame(rows, "_c0 double, label double")
    r = S.chi_square_scores(df, ["_c0"]).collect()[0]
    assert r.dof == 29999 and r.statistic == pytest.approx(30000.0)


def test_top_and_fpr(spark):
    d = data_dir("sf0.01")
    scores = {r.position: r.p_value for r in q.chi_square_scores(spark, d).collect()}
    ranked = sorted(scores, key=lambda p: (scores[p], p))
    top = q.select_top_features(spark, d).collect()
    assert sorted(r.position for r in top) == sorted(ranked[:30])
    assert [r.slot for r in sorted(top, key=lambda r: r.position)] == list(range(30))
    assert {r.position: r.rank for r in top} == {p: i + 1 for i, p in enumerate(ranked[:30])}
    assert {r.position for r in q.select_features_fpr(spark, d).collect()} == {p for p, v in scores.items() if v < 0.05}
    assert len(q.select_top_features(spark, d, k=50).collect()) == 41
    vecs = q.selected_feature_vectors(spark, d)
    one = vecs.orderBy("rec_id").first()
    rec = spark.read.parquet(d + "/conn_records.parquet").where(F.col("rec_id") == one.rec_id).first()
    assert one.selected == [rec[f"_c{p}"] for p in sorted(ranked[:30])]


def test_approx_distinct_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = {r.position: r for r in q.approx_feature_distinct(spark, d).collect()}
    exact = {r.position: r.distinct_values for r in q.feature_profile(spark, d).collect()}
    for p, n in exact.items():
        assert abs(approx[p].approx_distinct - n) <= 0.05 * n
        assert approx[p].too_varied == (approx[p].approx_distinct > 10000)


def test_split_is_keyed(spark):
    d = data_dir("sf0.01")
    a = q.keyed_train_test_split(spark, d, seed=9876543210123)
    b = P.keyed_split(spark.read.parquet(d + "/conn_records.parquet").repartition(7).select("rec_id"),
                      9876543210123).distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    other = q.keyed_train_test_split(spark, d, seed=2)
    assert a.join(other, ["rec_id", "split"]).count() < a.count()
    share = a.where(F.col("split") == "train").count() / a.count()
    assert abs(share - 0.7) < 0.02


def test_assemble_fails_on_null_by_default(spark):
    df = spark.createDataFrame([(1, 1.0, None)], "rec_id long, _c0 double, _c1 double")
    with pytest.raises(Exception):
        P.assemble(df, ["_c0", "_c1"]).collect()
    assert P.assemble(df, ["_c0", "_c1"], on_null="drop").count() == 0


def test_merge_is_idempotent(spark, scratch_dir):
    d = data_dir("odd")
    target = scratch_dir + "/merged"
    got = q.merge_connection_records(spark, d, target)
    assert_same(got, d, q.MERGE_CONNECTION_RECORDS_SQL)
    from netvigil.sources.merge import merge_batch, merged_days
    days = merged_days(spark, target)
    recs = spark.read.parquet(d + "/conn_records.parquet")
    day = days[len(days) // 2]
    merge_batch(spark, recs.where(F.date_format("ingest_ts", "yyyy-MM-dd") == day), target, day)
    assert_same(spark.read.parquet(target).select(*recs.columns), d, q.MERGE_CONNECTION_RECORDS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_sql(spark, folder):
    assert_same(q.late_arrival_by_sensor(spark, data_dir(folder)), data_dir(folder), q.LATE_ARRIVAL_BY_SENSOR_SQL)


def test_merge_resumes_after_a_stop(spark, scratch_dir):
    from netvigil.sources.merge import day_range, merge_batch, merge_by_arrival_day
    d = data_dir("odd")
    recs = spark.read.parquet(d + "/conn_records.parquet")
    days = sorted(r.d for r in recs.select(F.date_format("ingest_ts", "yyyy-MM-dd").alias("d")).distinct().collect())
    target = scratch_dir + "/merged"
    for day in days[:3]:  # a run that stopped after three days
        merge_batch(spark, recs.where(day_range("ingest_ts", day)), target, day)
    merged = merge_by_arrival_day(spark, recs, target)
    assert_same(merged.select(*recs.columns), d, q.MERGE_CONNECTION_RECORDS_SQL)


def test_merge_adds_records_of_a_day_that_grew(spark, scratch_dir):
    from netvigil.sources.merge import merge_by_arrival_day
    day = "timestamp '2026-03-02 10:00:00' as ingest_ts"
    first = spark.sql(f"select 1L as rec_id, {day}")
    merge_by_arrival_day(spark, first, scratch_dir + "/merged")
    grown = merge_by_arrival_day(spark, first.union(spark.sql(f"select 2L as rec_id, {day}")), scratch_dir + "/merged")
    assert sorted(r.rec_id for r in grown.collect()) == [1, 2]
