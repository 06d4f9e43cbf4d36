"""Model queries over usable connection records: trees, logistic regression and tuning.

Usable records are one per rec_id with a class and all 41 features. The train/test
split is keyed on rec_id with seed 1, and folds are keyed the same way, so every query
here sees the same rows whatever the partitioning. Feature selection is fitted on the
training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.columns import CLASS_COLUMN, FEATURE_COLUMNS, NORMAL_CLASS, binary_label
from netvigil.operators import evaluation as ev
from netvigil.operators import joint_fits as J
from netvigil.operators import models as M
from netvigil.operators import prepare as P
from netvigil.operators import selection as S
from netvigil.operators import tuning as T
from netvigil.session import output_path_for
from netvigil.sources.sinks import write_csv_folders
from netvigil.sources.tables import all_not_null, feature_catalog, read_table, table_path, unique_records, usable_records

SEED = 1
TREE_FEATURES = FEATURE_COLUMNS[:40]  # the classic tree job leaves out the last feature


def _split_records(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return P.keyed_split(usable_records(spark, data_dir), seed)


# ---------------------------------------------------------------- decision tree


@dataclass
class TreeFit:
    model: object
    data: DataFrame  # rec_id, split, label, features (written)


def fit_tree(spark: SparkSession, data_dir: str, seed: int = SEED, features: list[str] = TREE_FEATURES) -> TreeFit:
    recs = _split_records(spark, data_dir, seed)
    mapping = P.label_index(unique_records(spark, data_dir, require_class=True))
    labelled = P.apply_label_index(recs, mapping, max_classes=2)
    data = M.vectors(labelled, features, keep=["rec_id", "split", "label"], rows_per_partition=M.TREE_ROWS_PER_PARTITION)
    model = M.train_decision_tree(data.where(F.col("split") == P.TRAIN), seed=seed)
    return TreeFit(model, data)


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained Gini tree (depth <= 10, 32 bins, features _c0.._c39) as if/else rules."""
    fit = fit_tree(spark, data_dir)
    rules = M.tree_rules(fit.model)
    return spark.createDataFrame(rules, "line_no int, rule string")


def predict_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable record with its split, indexed label and the tree's predicted class."""
    fit = fit_tree(spark, data_dir)
    return fit.model.transform(fit.data).select("rec_id", "split", "label", "prediction")


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini importance of each feature in the trained tree, by name; importances sum to 1."""
    fit = fit_tree(spark, data_dir)
    imp = fit.model.featureImportances.toArray()
    rows = [(i, float(v)) for i, v in enumerate(imp)]
    df = spark.createDataFrame(rows, "position int, importance double")
    cat = F.broadcast(feature_catalog(spark, data_dir).select("position", "column_name", "feature_name"))
    return df.join(cat, "position").select("position", "column_name", "feature_name", "importance")


# ---------------------------------------------------------------- logistic regression


@dataclass
class LogisticFit:
    model: object
    linear: M.LinearModel
    positions: list[int]
    data: DataFrame  # rec_id, split, label, all feature columns (written)


def labelled_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    complete = read_table(spark, data_dir, "conn_records").where(all_not_null([CLASS_COLUMN, *FEATURE_COLUMNS]))
    # one array instead of 42 columns: a short aggregation, which is compiled and runs fast from the start
    recs = complete.select("rec_id", F.array(binary_label(CLASS_COLUMN), *FEATURE_COLUMNS).alias("_row")).dropDuplicates(["rec_id"])
    values = [F.col("_row")[i].alias(c) for i, c in enumerate(["label", *FEATURE_COLUMNS])]
    return P.keyed_split(recs, seed).select("rec_id", "split", *values)


def fit_logistic(spark: SparkSession, data_dir: str, seed: int = SEED, k: int = 30, **params) -> LogisticFit:
    data = M.write_sized(labelled_split(spark, data_dir, seed))
    train = data.where(F.col("split") == P.TRAIN)
    return fit_chosen(data, S.chosen_positions(S.chi_square_scores(train, FEATURE_COLUMNS, "label"), k), **params)


def fit_chosen(data: DataFrame, positions: list[int], **params) -> LogisticFit:
    """The logistic model on the chosen features of written records."""
    cols = [FEATURE_COLUMNS[p] for p in positions]
    vec = M.vectors(data.where(F.col("split") == P.TRAIN), cols, keep=["label"])
    model = M.train_logistic(vec, **params)
    return LogisticFit(model, M.LinearModel.of(model, cols), positions, data)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the fitted elastic-net model by feature name, plus the intercept."""
    fit = fit_logistic(spark, data_dir)
    rows = [(FEATURE_COLUMNS[p], slot, float(w)) for slot, (p, w) in enumerate(zip(fit.positions, fit.linear.weights))]
    rows.append(("intercept", None, fit.linear.intercept))
    coef = spark.createDataFrame(rows, "term string, slot int, weight double")
    cat = F.broadcast(feature_catalog(spark, data_dir).select(F.col("column_name").alias("term"), "feature_name"))
    return coef.join(cat, "term", "left").select("term", "slot", "feature_name", "weight")


def logistic_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regularised training loss after each optimiser iteration (iteration 0 is the start)."""
    fit = fit_logistic(spark, data_dir)
    hist = list(fit.model.summary.objectiveHistory)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)], "iteration int, loss double")


def _threshold(scored_train: DataFrame) -> float:
    curve = ev.f_measure_by_threshold(scored_train.withColumn("_g", F.lit(1)), ["_g"])
    row = ev.best_threshold(curve, ["_g"]).first()
    return float(row.threshold) if row is not None else 0.5


def score_fit(fit: LogisticFit, threshold: float | None = None) -> tuple[DataFrame, float]:
    """Score every usable record; the cut is the best-F1 threshold on training probabilities."""
    if threshold is None:
        probs = fit.linear.score(fit.data.where(F.col("split") == P.TRAIN), ["label"])
        threshold = _threshold(probs)
    return fit.linear.score(fit.data, ["rec_id", "split", "label"], threshold), threshold


def predict_logistic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Margins, probabilities and best-F1-threshold predictions for every usable record.

    Also writes the (label, prediction) pairs as CSV, one folder per split.
    """
    fit = fit_logistic(spark, data_dir)
    scored, _ = score_fit(fit)
    out = output_dir or output_path_for(spark, table_path(data_dir, "conn_records"), "predict_logistic")
    write_csv_folders(scored.select("split", "label", "prediction"), out, ["split"])
    return scored


def training_summary_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the fitted model on its own training rows, from the binned training summary."""
    fit = fit_logistic(spark, data_dir)
    auc = float(fit.model.summary.areaUnderROC)
    return spark.createDataFrame([(auc,)], "auc double")


def feature_count_curve(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The logistic model on the best 1, 2, ... 41 features: do a few do as well as all?

    One row per number of features k: the feature that joins, how many weights aren't 0, and the
    exact AUC on train and test. All models are fitted together, each pass over the training rows
    serving all of them, and those that differ score the records together in one pass.
    """
    data = M.write_sized(labelled_split(spark, data_dir, seed), M.JOINT_ROWS_PER_PARTITION)
    train = data.where(F.col("split") == P.TRAIN)
    ranked = S.rank_features(S.chi_square_scores(train, FEATURE_COLUMNS, "label")).orderBy("rank").collect()
    order = [r.position for r in ranked]

    steps = M.LOGISTIC_MAX_ITER
    fits = [[J.Fit(M.LOGISTIC_REG_PARAM, M.LOGISTIC_ELASTIC_NET, limits=[steps], chosen=sorted(order[:k]))] for k in range(1, len(order) + 1)]
    vectors = M.vectors(data, FEATURE_COLUMNS, keep=["split", "label"], write=False)
    blocks = J.pack(vectors.where(F.col("split") == P.TRAIN), "features", "label")
    try:
        fitted = {k: models[steps] for k, (models,) in enumerate(J.fit_together(blocks, fits), start=1)}
    finally:
        blocks.unpersist()
    same = T.first_alike(fitted)
    scored = T.score_candidates(vectors, "features", "label", {k: fitted[k] for k in set(same.values())}, ["split"])
    auc = {(r.candidate, r.split): r.auc for r in
           ev.area_under_roc(scored, ["candidate", "split"], score="score", score_range=None).collect()}
    rows = [(k, FEATURE_COLUMNS[order[k - 1]], sum(x != 0.0 for x in fitted[k][0]), auc.get((same[k], P.TRAIN)), auc.get((same[k], P.TEST)))
            for k in sorted(fitted)]
    return spark.createDataFrame(rows, "k int, added string, nonzero int, train_auc double, test_auc double")


# ---------------------------------------------------------------- tuning


@dataclass
class CvResult:
    grid: list
    metrics: list  # (candidate index, fold, auc)
    means: list  # (candidate, mean auc)
    best: object
    data: DataFrame  # rec_id, split, label, all feature columns (written)
    columns: list[str]


def _cv_estimator():
    return M.logistic_estimator(features="features", label="label")


def run_cv(spark: SparkSession, data_dir: str, seed: int = SEED, k: int = 30, folds: int = 3,
           parallelism: int | None = None, grid: dict | None = None, select_in_folds: bool = False) -> CvResult:
    """One search. The queries below can share it; each makes its own otherwise."""
    base = M.write_sized(labelled_split(spark, data_dir, seed), M.JOINT_ROWS_PER_PARTITION)
    train = P.keyed_folds(base.where(F.col("split") == P.TRAIN), seed, folds)
    cands = T.candidates(grid or T.GRID)
    if not select_in_folds:
        positions = S.chosen_positions(S.chi_square_scores(train, FEATURE_COLUMNS, "label"), k)
        cols = [FEATURE_COLUMNS[p] for p in positions]
        data = M.vectors(train, cols, keep=["label", "fold"], write=False)
        metrics = T.fold_metrics(data, _cv_estimator, cands, "fold", folds, "label", parallelism)
    else:
        parts = [*[F.col("fold") != f for f in range(folds)], F.lit(True)]  # each fold's training rows, then all of them
        *of_folds, positions = S.chosen_of_parts(train, parts, FEATURE_COLUMNS, "label", k)
        data = M.vectors(train, FEATURE_COLUMNS, keep=["label", "fold"], write=False)
        metrics = T.fold_metrics(data, _cv_estimator, cands, "fold", folds, "label", parallelism, of_folds)
        cols = [FEATURE_COLUMNS[p] for p in positions]
    means = T.mean_metrics(metrics, cands)
    best = T.best_candidate(means)
    return CvResult(cands, metrics, means, best, base, cols)


_CV_SCHEMA = "elastic_net double, fit_intercept boolean, max_iter int, reg_param double"


def _settings(c) -> tuple:
    s = c.settings
    return (float(s["elasticNetParam"]), bool(s["fitIntercept"]), int(s["maxIter"]), float(s["regParam"]))


def cross_validate_logistic(spark: SparkSession, data_dir: str, search: CvResult | None = None) -> DataFrame:
    """Mean 3-fold validation AUC of each of the 54 logistic candidates (selection fitted once).

    Up to two candidates are fitted at the same time.
    """
    res = search or run_cv(spark, data_dir, parallelism=2)
    return spark.createDataFrame([(*_settings(c), v) for c, v in res.means], _CV_SCHEMA + ", mean_auc double")


def cv_fold_metrics(spark: SparkSession, data_dir: str, search: CvResult | None = None) -> DataFrame:
    """Validation AUC of every candidate on every fold (162 rows)."""
    res = search or run_cv(spark, data_dir)
    by_index = {c.index: c for c in res.grid}
    rows = [(*_settings(by_index[i]), f, a) for i, f, a in res.metrics]
    return spark.createDataFrame(rows, _CV_SCHEMA + ", fold int, auc double")


def _param_text(name: str, v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def best_cv_params(spark: SparkSession, data_dir: str, search: CvResult | None = None) -> DataFrame:
    """The four settings of the candidate with the highest mean validation AUC."""
    res = search or run_cv(spark, data_dir)
    s = res.best.settings
    names = [("elasticNet", "elasticNetParam"), ("fitIntercept", "fitIntercept"), ("maxIter", "maxIter"),
             ("regParam", "regParam")]
    return spark.createDataFrame([(n, _param_text(n, s[k])) for n, k in names], "param string, value string")


def refit_best(res: CvResult) -> DataFrame:
    """Every usable record scored by the winning candidate, refitted on all training rows."""
    data = M.vectors(res.data, res.columns, keep=["rec_id", "split", "label"])
    s = res.best.settings
    model = M.train_logistic(data.where(F.col("split") == P.TRAIN), max_iter=s["maxIter"], reg_param=s["regParam"],
                             elastic_net=s["elasticNetParam"], fit_intercept=s["fitIntercept"])
    return M.LinearModel.of(model, res.columns).score(res.data, ["split", "label"])


def refit_and_score(res: CvResult) -> DataFrame:
    """Refit the winning candidate on all training rows and return (split, n, auc)."""
    scored = refit_best(res)
    counts = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    auc = ev.area_under_roc(scored, ["split"])
    splits = scored.sparkSession.createDataFrame([(P.TRAIN,), (P.TEST,)], "split string")
    return (splits.join(counts, "split", "left").join(auc, "split", "left")
            .select("split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "auc"))


def evaluate_tuned_model(spark: SparkSession, data_dir: str, search: CvResult | None = None) -> DataFrame:
    """AUC on train and test of the winning candidate refitted on all training rows."""
    return refit_and_score(search or run_cv(spark, data_dir))


def cross_validate_with_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation with the chi-square selection refitted inside every fold."""
    res = run_cv(spark, data_dir, select_in_folds=True)
    refit_and_score(res).collect()
    return spark.createDataFrame([(*_settings(c), v) for c, v in res.means], _CV_SCHEMA + ", mean_auc double")


# ---------------------------------------------------------------- choosing a detector


def compare_detectors(spark: SparkSession, data_dir: str, search: CvResult | None = None) -> DataFrame:
    """The tree, the logistic model and the tuned one, trained and measured on the same rows.

    One row per model and split: its records, missed anomalies, false alarms, accuracy and exact AUC.
    The tree is trained during the grid search, and both logistic models use the search's records and features.
    """
    normal = [r.label_index for r in P.label_index(unique_records(spark, data_dir, require_class=True)).collect() if r.class_name == NORMAL_CLASS]
    index = F.lit(normal[0] if normal else None).cast("double")  # null: every record is an anomaly

    def anomaly(label: str) -> Column:
        return F.when(F.col(label) == index, 0.0).otherwise(1.0)

    with ThreadPoolExecutor(1) as pool:
        tree_fit = pool.submit(fit_tree, spark, data_dir)
        search = search or run_cv(spark, data_dir)
        fit = tree_fit.result()
    logistic = fit_chosen(search.data, [FEATURE_COLUMNS.index(c) for c in search.columns])
    share = F.when(index == 0.0, M.anomaly_share()).when(index == 1.0, 1.0 - M.anomaly_share()).otherwise(1.0)
    tree = fit.model.transform(fit.data).select("split", anomaly("label").alias("label"), share.alias("probability"), anomaly("prediction").alias("prediction"))
    scored = {"tree": tree, "logistic": score_fit(logistic)[0], "tuned": refit_best(search)}
    rows = M.write_sized(reduce(DataFrame.union, [df.select(F.lit(name).alias("model"), "split", "label", "probability", "prediction")
                                                  for name, df in scored.items()]))
    groups = ["model", "split"]
    counts = ev.confusion_counts(rows, groups).select(*groups, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("n"), "fn", "fp")
    every = spark.createDataFrame([(name, split) for name in scored for split in (P.TRAIN, P.TEST)], "model string, split string")
    n, missed, false_alarms = (F.coalesce(c, F.lit(0)) for c in ("n", "fn", "fp"))
    return (every.join(counts, groups, "left").join(ev.area_under_roc(rows, groups), groups, "left")
            .select(*groups, n.alias("n"), missed.alias("missed"), false_alarms.alias("false_alarms"),
                    (1.0 - F.try_divide(missed + false_alarms, n)).alias("accuracy"), "auc"))
