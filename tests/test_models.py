"""Invariants of the fitted models and the grid search (fits are not bit-stable, so no
fitted numbers are pasted here)."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from netvigil.operators import evaluation as ev
from netvigil.operators import models as M
from netvigil.operators import selection as S
from netvigil.plans import training as q

RULE = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-0-9.Ee]+)\)$|^( *)Predict: ([0-9.]+)$")


def _parse(rules):
    """Rules as a nested tree: ('split', feature, threshold, left, right) or ('leaf', value)."""
    lines = [(len(r) - len(r.lstrip(" ")), r.strip()) for r in rules]
    pos = 0

    def node(depth):
        nonlocal pos
        d, text = lines[pos]
        assert d == depth
        pos += 1
        if text.startswith("Predict"):
            return ("leaf", float(text.split(":")[1]))
        m = re.match(r"If \(feature (\d+) <= ([-0-9.Ee]+)\)", text)
        left = node(depth + 1)
        d2, els = lines[pos]
        assert d2 == depth and els.startswith(f"Else (feature {m.group(1)} > {m.group(2)})")
        pos += 1
        right = node(depth + 1)
        return ("split", int(m.group(1)), float(m.group(2)), left, right)

    tree = node(0)
    assert pos == len(lines)
    return tree


def _apply(tree, x):
    while tree[0] == "split":
        tree = tree[3] if x[tree[1]] <= tree[2] else tree[4]
    return tree[1]


def _depth(tree):
    return 0 if tree[0] == "leaf" else 1 + max(_depth(tree[3]), _depth(tree[4]))


def test_tree_rules_reproduce_predictions(spark):
    d = data_dir("sf0.01")
    rules = [r.rule for r in q.decision_tree_rules(spark, d).orderBy("line_no").collect()]
    assert all(RULE.match(r) for r in rules)
    tree = _parse(rules)
    assert _depth(tree) <= 10
    pred = q.predict_tree(spark, d)
    recs = spark.read.parquet(d + "/conn_records.parquet").dropDuplicates(["rec_id"])
    rows = pred.join(recs, "rec_id").orderBy("rec_id").limit(2000).collect()
    for r in rows:
        assert _apply(tree, [r[f"_c{i}"] for i in range(40)]) == r.prediction
    train = pred.where(F.col("split") == "train")
    acc = train.where(F.col("label") == F.col("prediction")).count() / train.count()
    majority = max(r["count"] for r in train.groupBy("label").count().collect()) / train.count()
    assert acc >= majority and set(r.prediction for r in pred.select("prediction").distinct().collect()) <= {0.0, 1.0}


def test_separable_table_learned_exactly(spark):
    # made-up separable rows: the class is 1 exactly when feature 0 is above 5
    rows = [(float(i % 11), float(i % 3), 1.0 if i % 11 > 5 else 0.0) for i in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    vec = M.vectors(df, ["a", "b"], keep=["label"])
    model = M.train_decision_tree(vec)
    assert model.transform(vec).where(F.col("prediction") != F.col("label")).count() == 0


def test_logistic_model_invariants(spark, scratch_dir):
    d = data_dir("sf0.01")
    coef = q.logistic_coefficients(spark, d).collect()
    assert len(coef) == 31
    w = {r.term: r.weight for r in coef}
    assert sum(1 for r in coef if r.term != "intercept" and r.weight == 0.0) >= 10
    assert [r.slot for r in sorted((r for r in coef if r.slot is not None), key=lambda r: r.slot)] == list(range(30))
    scored = q.predict_logistic(spark, d, scratch_dir + "/pred")
    recs = spark.read.parquet(d + "/conn_records.parquet").dropDuplicates(["rec_id"])
    some = scored.join(recs, "rec_id").limit(300).collect()
    for r in some:
        m = w["intercept"] + sum(v * r[t] for t, v in w.items() if t != "intercept")
        assert r.margin == pytest.approx(m, abs=1e-9)
        assert r.probability == pytest.approx(1 / (1 + math.exp(-m)), abs=1e-12)
        assert list(r.raw_prediction) == [-r.margin, r.margin]
    hist = [r.loss for r in q.logistic_objective_history(spark, d).orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 11 and all(v > 0 for v in hist)
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))
    fit = q.fit_logistic(spark, d)
    train = fit.linear.score(fit.data.where(F.col("split") == "train"), ["label"]).withColumn("g", F.lit(1))
    exact = ev.area_under_roc(train, ["g"]).first().auc
    assert abs(q.training_summary_auc(spark, d).first().auc - exact) <= 0.005
    thr = ev.best_threshold(ev.f_measure_by_threshold(train, ["g"]), ["g"]).first().threshold
    at = scored.where(F.col("probability") == thr).collect()
    assert all(r.prediction == 0.0 for r in at)
    assert scored.where((F.col("probability") > thr) != (F.col("prediction") == 1.0)).count() == 0
    back = spark.read.option("header", True).csv(scratch_dir + "/pred")
    assert back.count() == scored.count()


SMALL_GRID = {"elasticNetParam": [0.0, 1.0], "fitIntercept": [True], "maxIter": [10], "regParam": [0.01, 2.0]}


def test_grid_search_invariants(spark):
    d = data_dir("sf0.01")
    res = q.run_cv(spark, d, grid=SMALL_GRID)
    assert len(res.means) == 4 and len(res.metrics) == 12
    means = {c.index: v for c, v in res.means}
    for c, v in res.means:
        folds = [a for i, f, a in res.metrics if i == c.index]
        assert v == pytest.approx(sum(folds) / 3) and 0 <= v <= 1
    assert means[res.best.index] == max(means.values())
    # elastic-net 1.0 with regularisation 2.0 zeroes every weight: a constant score
    zero = [c for c, _ in res.means if c.settings["elasticNetParam"] == 1.0 and c.settings["regParam"] == 2.0][0]
    assert means[zero.index] == pytest.approx(0.5)
    # one candidate by hand: fit on folds 1 and 2, exact AUC on fold 0
    from netvigil.operators import prepare as P
    train = P.keyed_folds(res.data.where(F.col("split") == "train"), 1, 3)
    vec = M.vectors(train, res.columns, keep=["label", "fold"])
    c = res.grid[0].settings
    model = M.train_logistic(vec.where(F.col("fold") != 0), max_iter=c["maxIter"], reg_param=c["regParam"],
                             elastic_net=c["elasticNetParam"], fit_intercept=c["fitIntercept"])
    valid = M.LinearModel.of(model, res.columns).score(train.where(F.col("fold") == 0), ["label"])
    by_hand = ev.area_under_roc(valid.withColumn("g", F.lit(1)), ["g"], score="margin", score_range=None).first().auc
    assert by_hand == pytest.approx([a for i, f, a in res.metrics if i == 0 and f == 0][0], abs=1e-6)


def test_features_are_chosen_for_all_folds_in_one_count(spark, monkeypatch):
    data = q.P.keyed_folds(q.labelled_split(spark, data_dir("sf0.001")), 1, 3)
    apart = [S.chosen_positions(S.chi_square_scores(data.where(F.col("fold") != f)), 12) for f in range(3)]
    assert S.chosen_of_parts(data, [F.col("fold") != f for f in range(3)], k=12) == apart
    counts, count = [], S.chi_square_of_parts
    monkeypatch.setattr(S, "chi_square_of_parts", lambda *args: counts.append(1) or count(*args))
    q.run_cv(spark, data_dir("sf0.001"), grid={"elasticNetParam": [0.0], "maxIter": [2], "regParam": [1.0], "fitIntercept": [True]}, select_in_folds=True)
    assert len(counts) == 1


def test_compared_detectors_share_the_records_of_the_search(spark, monkeypatch):
    d, prepared, split = data_dir("sf0.001"), [], q.labelled_split
    search = q.run_cv(spark, d, grid={"elasticNetParam": [0.0], "maxIter": [2], "regParam": [1.0], "fitIntercept": [True]})
    monkeypatch.setattr(q, "labelled_split", lambda *args: prepared.append(1) or split(*args))
    assert q.compare_detectors(spark, d, search).count() == 6 and not prepared


def test_full_grid_queries(spark):
    d = data_dir("sf0.01")
    search = q.run_cv(spark, d)
    cv = q.cross_validate_logistic(spark, d, search).collect()
    assert len(cv) == 54 and all(0 <= r.mean_auc <= 1 for r in cv)
    folds = q.cv_fold_metrics(spark, d, search).collect()
    assert len(folds) == 162
    best = {r.param: r.value for r in q.best_cv_params(spark, d, search).collect()}
    top = max(cv, key=lambda r: r.mean_auc)
    assert best["maxIter"] == str(top.max_iter) and float(best["regParam"]) == top.reg_param
    tuned = {r.split: r for r in q.evaluate_tuned_model(spark, d, search).collect()}
    assert set(tuned) == {"train", "test"} and all(0 <= r.auc <= 1 for r in tuned.values())


def test_tree_importance(spark):
    d = data_dir("sf0.01")
    imp = {r.position: r.importance for r in q.tree_feature_importance(spark, d).collect()}
    assert len(imp) == 40 and all(v >= 0 for v in imp.values()) and sum(imp.values()) == pytest.approx(1.0)
    used = {int(m.group(1)) for m in (re.match(r"\s*If \(feature (\d+)", r.rule)
                                      for r in q.decision_tree_rules(spark, d).collect()) if m}
    assert {p for p, v in imp.items() if v > 0} <= used


def test_feature_count_curve(spark):
    d = data_dir("sf0.001")
    curve = sorted(q.feature_count_curve(spark, d).collect())
    assert [r.k for r in curve] == list(range(1, 42)) and len({r.added for r in curve}) == 41
    for r in curve:
        assert r.nonzero <= r.k and (r.nonzero or r.train_auc == r.test_auc == 0.5)
    fit = q.fit_logistic(spark, d)
    assert {r.added for r in curve[:30]} == set(fit.linear.columns)
    assert curve[29].nonzero == sum(w != 0 for w in fit.linear.weights)
    auc = {r.split: r.auc for r in ev.area_under_roc(fit.linear.score(fit.data, ["split", "label"]), ["split"]).collect()}
    assert (curve[29].train_auc, curve[29].test_auc) == pytest.approx((auc["train"], auc["test"]), abs=1e-6)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()  # no table stays cached


def test_scoring_leaves_nothing_cached(spark, scratch_dir):
    spark.catalog.clearCache()
    q.predict_logistic(spark, data_dir("odd"), scratch_dir + "/pred").count()
    q.evaluate_tuned_model(spark, data_dir("odd"), q.run_cv(spark, data_dir("odd"), grid=SMALL_GRID)).count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_detectors_are_measured_on_the_same_rows(spark):
    d = data_dir("odd")
    search = q.run_cv(spark, d, grid=SMALL_GRID)
    got = {(r.model, r.split): r for r in q.compare_detectors(spark, d, search).collect()}
    assert len(got) == 6
    for split in ("train", "test"):
        assert len({got[m, split].n for m in ("tree", "logistic", "tuned")}) == 1
    for r in q.evaluate_tuned_model(spark, d, search).collect():
        assert got["tuned", r.split].auc == pytest.approx(r.auc) and got["tuned", r.split].n == r.n
    wrong = q.predict_tree(spark, d).where("prediction <> label").groupBy("split").count().collect()
    for r in wrong:
        assert got["tree", r.split].missed + got["tree", r.split].false_alarms == r["count"]
    assert all(r.accuracy == pytest.approx(1 - (r.missed + r.false_alarms) / r.n) and r.auc > 0.5 for r in got.values())
