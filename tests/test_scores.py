"""Stored-score queries against their SQL statements, plus the hand-worked tie case."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from netvigil.operators import evaluation as ev
from netvigil.plans import scores as q
from oracle import assert_same

CASES = [
    (q.prediction_pairs, q.PREDICTION_PAIRS_SQL),
    (q.misclassified_rows, q.MISCLASSIFIED_ROWS_SQL),
    (q.accuracy_error, q.ACCURACY_ERROR_SQL),
    (q.multiclass_accuracy, q.MULTICLASS_ACCURACY_SQL),
    (q.confusion_counts, q.CONFUSION_COUNTS_SQL),
    (q.roc_curve, q.ROC_CURVE_SQL),
    (q.f_measure_by_threshold, q.F_MEASURE_BY_THRESHOLD_SQL),
    (q.best_f1_threshold, q.BEST_F1_THRESHOLD_SQL),
    (q.area_under_roc, q.AREA_UNDER_ROC_SQL),
    (q.auc_confidence_intervals, q.AUC_CONFIDENCE_INTERVALS_SQL),
    (q.rethreshold_predictions, q.RETHRESHOLD_PREDICTIONS_SQL),
    (q.preview_predictions, q.PREVIEW_PREDICTIONS_SQL),
    (q.compare_model_runs, q.COMPARE_MODEL_RUNS_SQL),
    (q.split_counts, q.SPLIT_COUNTS_SQL),
    (q.class_balance, q.CLASS_BALANCE_SQL),
    (q.score_label_audit, q.SCORE_LABEL_AUDIT_SQL),
    (q.run_threshold_drift, q.RUN_THRESHOLD_DRIFT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, folder):
    assert_same(fn(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_round_trip(spark, scratch_dir, folder):
    d = data_dir(folder)
    out = scratch_dir + "/pred"
    assert_same(q.export_predictions(spark, d, out), d, q.EXPORT_PREDICTIONS_SQL)
    # a rerun replaces the folders instead of appending
    assert_same(q.export_predictions(spark, d, out), d, q.EXPORT_PREDICTIONS_SQL)
    back = spark.read.option("header", True).csv(out)
    assert back.columns[:2] == ["label", "prediction"]
    roc_out = scratch_dir + "/roc"
    assert_same(q.export_roc_curves(spark, d, roc_out), d, q.EXPORT_ROC_CURVES_SQL)
    q.export_roc_curves(spark, d, roc_out)
    one = spark.read.option("header", True).csv(roc_out).columns
    assert one[:2] == ["FPR", "TPR"]


def test_binned_auc_close_to_exact(spark):
    d = data_dir("sf0.01")
    exact = {(r.run_id, r.split): r.auc for r in q.area_under_roc(spark, d).collect()}
    binned = {(r.run_id, r.split): r.auc for r in q.binned_area_under_roc(spark, d).collect()}
    assert exact.keys() == binned.keys()
    for k, v in exact.items():
        assert abs(binned[k] - v) <= 0.01 * v


def _tie_case(spark):
    # (score, label) pairs with one tie at 0.8
    rows = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.4, 1.0), (0.3, 0.0), (0.1, 0.0)]
    return spark.createDataFrame([("g", s, y) for s, y in rows], "g string, probability double, label double")


@pytest.mark.parametrize("buckets", [1, 4, 1 << 16])
def test_tie_case(spark, buckets):
    df = _tie_case(spark)
    f = {r.threshold: r.f_measure for r in ev.f_measure_by_threshold(df, ["g"], buckets=buckets).collect()}
    assert f == pytest.approx({0.9: 1 / 2, 0.8: 2 / 3, 0.4: 6 / 7, 0.3: 3 / 4, 0.1: 2 / 3})
    auc = ev.area_under_roc(df, ["g"], buckets=buckets).collect()[0].auc
    assert auc == pytest.approx(5 / 6)
    best = ev.best_threshold(ev.f_measure_by_threshold(df, ["g"]), ["g"]).collect()[0]
    assert (best.threshold, best.f_measure) == (0.4, pytest.approx(6 / 7))
    roc = ev.roc_curve(df, ["g"], buckets=buckets).orderBy("point").collect()
    assert [r.point for r in roc] == list(range(7))
    assert [(r.fpr, r.tpr) for r in roc][0] == (0.0, 0.0) and (roc[-1].fpr, roc[-1].tpr) == (1.0, 1.0)
    fprs = [r.fpr for r in roc]
    assert fprs == sorted(fprs)


def test_degenerate_groups(spark):
    # one group with a constant score, one with a single class
    rows = [("c", 0.5, 1.0), ("c", 0.5, 0.0), ("c", 0.5, 1.0), ("one", 0.7, 1.0), ("one", 0.2, 1.0)]
    df = spark.createDataFrame(rows, "g string, probability double, label double")
    auc = {r.g: r.auc for r in ev.area_under_roc(df, ["g"]).collect()}
    assert auc == {"c": 0.5, "one": None}
    b = {r.g: r.auc for r in ev.binned_area_under_roc(df, ["g"]).collect()}
    assert b == {"c": 0.5, "one": None}
    roc = ev.roc_curve(df, ["g"]).where(F.col("g") == "one").collect()
    assert all(r.fpr is None for r in roc)
    acc = ev.accuracy_error(df.withColumn("prediction", F.lit(1.0)), ["g"]).collect()
    assert all(abs(r.accuracy + r.error - 1) < 1e-12 for r in acc)


def test_auc_interval_of_the_tie_case(spark):
    got = ev.auc_intervals(_tie_case(spark), ["g"], buckets=4).first()
    assert got.auc == pytest.approx(5 / 6) and got.std_error == pytest.approx((1 / 27) ** 0.5)
    assert got.low == pytest.approx(5 / 6 - 1.96 / 27 ** 0.5) and got.high == 1.0
    # a strictly increasing change of the scores changes nothing
    moved = _tie_case(spark).withColumn("probability", F.pow("probability", F.lit(5)))
    assert tuple(ev.auc_intervals(moved, ["g"]).first()) == pytest.approx(tuple(got), abs=1e-12)


def test_auc_intervals_of_small_classes(spark):
    rows = [("one", 0.9, 1.0), ("one", 0.1, 0.0), ("one", 0.2, 0.0), ("none", 0.5, 0.0), ("apart", 0.9, 1.0), ("apart", 0.8, 1.0),
            ("apart", 0.2, 0.0), ("apart", 0.1, 0.0)]
    got = {r.g: tuple(r)[1:] for r in ev.auc_intervals(spark.createDataFrame(rows, "g string, probability double, label double"), ["g"]).collect()}
    assert got == {"one": (1.0, None, None, None), "none": (None,) * 4, "apart": (1.0, 0.0, 1.0, 1.0)}


def test_binned_auc_of_scores_close_together(spark):
    # made-up scores that all lie within a thousandth of each other, but for one
    df = spark.range(20_000).selectExpr("'g' g", "if(id = 19999, 1.0D, 0.1D + id * 1e-8D) probability", "if(id >= 10000, 1.0D, 0.0D) label")
    assert ev.binned_area_under_roc(df, ["g"]).first().auc == pytest.approx(1.0, abs=0.002)
