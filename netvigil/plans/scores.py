"""Queries over stored model scores (`model_scores`, `model_runs`).

Each query takes a SparkSession and a data folder and returns a DataFrame. Copies of a
score_id count once; the evaluation queries keep rows with a label and a split. The
`*_SQL` constants state the same results in plain SQL over tables registered under
their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netvigil.operators import evaluation as ev
from netvigil.operators.calibration import calibrate
from netvigil.operators.joins import join_small
from netvigil.session import output_path_for
from netvigil.sources.sinks import write_csv_folders
from netvigil.sources.tables import labelled_scores, read_table, table_path, unique_scores

GROUP = ["run_id", "split"]

# De-duplicated, labelled scores, shared by the SQL statements below.
_SCORES_CTE = """s AS (
  SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL AND split IS NOT NULL
)"""

# Cumulative counts at every distinct probability of a (run_id, split) group.
_CUM_CTE = _SCORES_CTE + """,
pts AS (
  SELECT run_id, split, probability AS v,
         count(*) FILTER (WHERE label = 1.0) AS pos,
         count(*) FILTER (WHERE label <> 1.0) AS neg
  FROM s GROUP BY run_id, split, probability
),
cum AS (
  SELECT run_id, split, v, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS k,
         sum(pos) OVER g AS P, sum(neg) OVER g AS N, count(*) OVER g AS m
  FROM pts
  WINDOW w AS (PARTITION BY run_id, split ORDER BY v DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY run_id, split)
)"""


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted class of every scored row, per run and split."""
    return unique_scores(spark, data_dir).select("score_id", "run_id", "split", "label", "prediction")


PREDICTION_PAIRS_SQL = f"WITH {_SCORES_CTE} SELECT score_id, run_id, split, label, prediction FROM s"


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows whose predicted class differs from the actual class."""
    return ev.misclassified(unique_scores(spark, data_dir)).select(
        "score_id", "run_id", "rec_id", "split", "label", "prediction", "probability")


MISCLASSIFIED_ROWS_SQL = f"""WITH {_SCORES_CTE}
SELECT score_id, run_id, rec_id, split, label, prediction, probability
FROM s WHERE prediction <> label"""


def accuracy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error rate of each run's stored predictions, per split."""
    return ev.accuracy_error(unique_scores(spark, data_dir), GROUP)


ACCURACY_ERROR_SQL = f"""WITH {_SCORES_CTE}
SELECT run_id, split, count(*) AS n,
       count(*) FILTER (WHERE prediction <> label) AS errors,
       1.0 - (count(*) FILTER (WHERE prediction <> label)) / count(*) AS accuracy,
       (count(*) FILTER (WHERE prediction <> label)) / count(*) AS error
FROM s GROUP BY run_id, split"""


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall accuracy of each run's stored predictions across both splits."""
    agg = unique_scores(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("_ok"))
    acc = F.col("_ok").cast("double") / F.col("n").cast("double")
    return agg.select("run_id", "n", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"))


MULTICLASS_ACCURACY_SQL = f"""WITH {_SCORES_CTE}
SELECT run_id, count(*) AS n,
       (count(*) FILTER (WHERE prediction = label)) / count(*) AS accuracy,
       1.0 - (count(*) FILTER (WHERE prediction = label)) / count(*) AS error
FROM s GROUP BY run_id"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True / false positives and negatives per run and split (anomaly = 1.0 positive)."""
    return ev.confusion_counts(unique_scores(spark, data_dir), GROUP)


CONFUSION_COUNTS_SQL = f"""WITH {_SCORES_CTE}
SELECT run_id, split,
       count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
       count(*) FILTER (WHERE label <> 1.0 AND prediction = 1.0) AS fp,
       count(*) FILTER (WHERE label <> 1.0 AND prediction <> 1.0) AS tn,
       count(*) FILTER (WHERE label = 1.0 AND prediction <> 1.0) AS fn
FROM s GROUP BY run_id, split"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each run and split at every distinct probability."""
    return ev.roc_curve(unique_scores(spark, data_dir), GROUP)


ROC_CURVE_SQL = f"""WITH {_CUM_CTE}
SELECT run_id, split, 0 AS point, NULL::DOUBLE AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr
FROM cum WHERE k = 1
UNION ALL
SELECT run_id, split, k::INTEGER, v, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END
FROM cum
UNION ALL
SELECT run_id, split, (m + 1)::INTEGER, NULL::DOUBLE,
       CASE WHEN N > 0 THEN 1.0 END, CASE WHEN P > 0 THEN 1.0 END
FROM cum WHERE k = 1"""


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of each run and split at every distinct probability used as a cut."""
    return ev.f_measure_by_threshold(unique_scores(spark, data_dir), GROUP)


F_MEASURE_BY_THRESHOLD_SQL = f"""WITH {_CUM_CTE}
SELECT run_id, split, v AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN tp > 0 THEN 2.0 * tp / (tp + fp + P) ELSE 0.0 END AS f_measure
FROM cum"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability cut with the highest F1 per run and split."""
    curve = ev.f_measure_by_threshold(unique_scores(spark, data_dir), GROUP)
    return ev.best_threshold(curve, GROUP)


BEST_F1_THRESHOLD_SQL = f"""WITH {_CUM_CTE},
f AS (SELECT run_id, split, v AS threshold,
             CASE WHEN tp > 0 THEN 2.0 * tp / (tp + fp + P) ELSE 0.0 END AS f_measure FROM cum)
SELECT run_id, split, threshold, f_measure FROM f
QUALIFY row_number() OVER (PARTITION BY run_id, split ORDER BY f_measure DESC, threshold DESC) = 1"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of each run and split (ties count one half)."""
    return ev.area_under_roc(unique_scores(spark, data_dir), GROUP)


AREA_UNDER_ROC_SQL = f"""WITH {_CUM_CTE}
SELECT run_id, split,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS auc
FROM cum GROUP BY run_id, split"""


def auc_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each run and split with its standard error and 95% interval: is one run really better?"""
    return ev.auc_intervals(unique_scores(spark, data_dir), GROUP)


AUC_CONFIDENCE_INTERVALS_SQL = f"""WITH {_CUM_CTE},
t AS (SELECT run_id, split, pos, neg, P, N, (N - fp + neg / 2.0) / nullif(N, 0) AS a, (tp - pos / 2.0) / nullif(P, 0) AS b FROM cum),
m AS (SELECT run_id, split, max(P) AS P, max(N) AS N, sum(pos * a) / nullif(max(P), 0) AS auc FROM t GROUP BY run_id, split),
v AS (SELECT run_id, split, m.auc,
             CASE WHEN m.P > 1 AND m.N > 1 THEN sqrt(sum(pos * (a - auc) ** 2) / (m.P - 1) / m.P
                                                     + sum(neg * (b - auc) ** 2) / (m.N - 1) / m.N) END AS std_error
      FROM t JOIN m USING (run_id, split) GROUP BY run_id, split, m.auc, m.P, m.N)
SELECT run_id, split, auc, std_error,
       CASE WHEN std_error IS NOT NULL THEN greatest(auc - 1.96 * std_error, 0.0) END AS low,
       CASE WHEN std_error IS NOT NULL THEN least(auc + 1.96 * std_error, 1.0) END AS high
FROM v"""


def binned_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC per run and split from a curve of at most 1,000 score bins."""
    return ev.binned_area_under_roc(unique_scores(spark, data_dir), GROUP, bins=1000)


def _split_threshold(scores: DataFrame, split: str = "train") -> DataFrame:
    curve = ev.f_measure_by_threshold(scores.where(F.col("split") == split), GROUP)
    return ev.best_threshold(curve, GROUP).select("run_id", "threshold")


def rethreshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-predict every row of a run at its best-F1 training threshold, strictly (>)."""
    scores = unique_scores(spark, data_dir)
    thr = _split_threshold(scores)
    out = join_small(scores, thr, "run_id")
    return out.select(
        "score_id", "run_id", "split", "label", "threshold",
        F.when(F.col("probability") > F.col("threshold"), 1.0).otherwise(0.0).alias("prediction"))


RETHRESHOLD_PREDICTIONS_SQL = f"""WITH {_CUM_CTE},
f AS (SELECT run_id, split, v AS threshold,
             CASE WHEN tp > 0 THEN 2.0 * tp / (tp + fp + P) ELSE 0.0 END AS f_measure FROM cum),
t AS (SELECT run_id, threshold FROM f WHERE split = 'train'
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f_measure DESC, threshold DESC) = 1)
SELECT s.score_id, s.run_id, s.split, s.label, t.threshold,
       (CASE WHEN s.probability > t.threshold THEN 1.0 ELSE 0.0 END)::DOUBLE AS prediction
FROM s JOIN t USING (run_id)"""


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first `n` scored rows of each run by score id.

    Ids are ranked before copies are removed, so that Spark keeps only the lowest `n` ids of
    each run in every input partition and shuffles no more than those.
    """
    w = Window.partitionBy("run_id").orderBy("score_id")
    return (labelled_scores(spark, data_dir)
            .withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).dropDuplicates(["score_id"])
            .select("run_id", "score_id", "split", "label", "probability", "prediction"))


PREVIEW_PREDICTIONS_SQL = f"""WITH {_SCORES_CTE}
SELECT run_id, score_id, split, label, probability, prediction FROM s
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY score_id) <= 10"""


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every model run by exact test AUC, with its kind, test size and accuracy."""
    test = unique_scores(spark, data_dir).where(F.col("split") == "test")
    acc = ev.accuracy_error(test, ["run_id"]).select(
        "run_id", F.col("n").alias("test_rows"), F.col("accuracy").alias("test_accuracy"))
    auc = ev.area_under_roc(test, ["run_id"]).select("run_id", F.col("auc").alias("test_auc"))
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "model_kind")
    joined = runs.join(acc, "run_id", "left").join(auc, "run_id", "left")
    w = Window.orderBy(F.col("test_auc").desc_nulls_last(), F.col("run_id"))
    return joined.select(
        "run_id", "model_kind", F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        "test_auc", "test_accuracy", F.row_number().over(w).alias("rank"))


COMPARE_MODEL_RUNS_SQL = f"""WITH {_CUM_CTE},
auc AS (SELECT run_id, CASE WHEN max(P) > 0 AND max(N) > 0
                            THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS test_auc
        FROM cum WHERE split = 'test' GROUP BY run_id),
acc AS (SELECT run_id, count(*) AS test_rows,
               1.0 - (count(*) FILTER (WHERE prediction <> label)) / count(*) AS test_accuracy
        FROM s WHERE split = 'test' GROUP BY run_id)
SELECT r.run_id, r.model_kind, coalesce(acc.test_rows, 0)::BIGINT AS test_rows, auc.test_auc,
       acc.test_accuracy,
       (row_number() OVER (ORDER BY auc.test_auc DESC NULLS LAST, r.run_id))::INTEGER AS rank
FROM model_runs r LEFT JOIN acc USING (run_id) LEFT JOIN auc USING (run_id)"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scored rows per run and split, a null split counted as its own row."""
    return (unique_scores(spark, data_dir, labelled=False)
            .groupBy("run_id", "split").agg(F.count(F.lit(1)).alias("n")))


SPLIT_COUNTS_SQL = """SELECT run_id, split, count(DISTINCT score_id) AS n
FROM model_scores GROUP BY run_id, split"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal and anomaly label counts and shares of each run's training rows."""
    train = unique_scores(spark, data_dir).where(F.col("split") == "train")
    agg = train.groupBy("run_id").agg(
        F.count_if(F.col("label") == 0.0).alias("normal"), F.count_if(F.col("label") == 1.0).alias("anomaly"),
        F.count(F.lit(1)).alias("_rows"))
    long = agg.select("run_id", "_rows", F.expr("stack(2, 'normal', normal, 'anomaly', anomaly) AS (class, n)"))
    return long.select("run_id", "class", F.col("n").cast("bigint").alias("n"),
                       (F.col("n").cast("double") / F.col("_rows") * 100.0).alias("pct"))


CLASS_BALANCE_SQL = f"""WITH {_SCORES_CTE},
t AS (SELECT run_id, count(*) FILTER (WHERE label = 0.0) AS normal,
             count(*) FILTER (WHERE label = 1.0) AS anomaly, count(*) AS rows
      FROM s WHERE split = 'train' GROUP BY run_id)
SELECT run_id, 'normal' AS class, normal AS n, normal / rows * 100.0 AS pct FROM t
UNION ALL
SELECT run_id, 'anomaly', anomaly, anomaly / rows * 100.0 FROM t"""


def export_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write (label, prediction) CSV folders per run and split; return rows written.

    Folders are `run_id=<run>/split=<split>` with a `label,prediction` header; a rerun
    replaces the whole output. Files are written in parallel, not funnelled into one
    task. The returned counts are read back from what was written.
    """
    out = output_dir or output_path_for(spark, table_path(data_dir, "model_scores"), "exports", "predictions")
    pairs = unique_scores(spark, data_dir).select("run_id", "split", "label", "prediction")
    write_csv_folders(pairs, out, ["run_id", "split"])
    back = spark.read.option("header", True).schema("label double, prediction double").csv(out)
    return back.groupBy(F.col("run_id").cast("bigint").alias("run_id"), F.col("split")).agg(
        F.count(F.lit(1)).alias("rows"))


EXPORT_PREDICTIONS_SQL = f"""WITH {_SCORES_CTE}
SELECT run_id, split, count(*) AS rows FROM s GROUP BY run_id, split"""


def export_roc_curves(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each run's training ROC curve as FPR,TPR CSV, one folder per run.

    Rows are range-partitioned by (run, point) and sorted inside each file, so the part
    files of a folder, read in name order, list the points in order.
    """
    out = output_dir or output_path_for(spark, table_path(data_dir, "model_scores"), "exports", "roc")
    train = unique_scores(spark, data_dir).where(F.col("split") == "train")
    roc = ev.roc_curve(train, ["run_id"]).select(
        "run_id", "point", F.col("fpr").alias("FPR"), F.col("tpr").alias("TPR"))
    ordered = roc.repartitionByRange("run_id", "point").sortWithinPartitions("run_id", "point")
    write_csv_folders(ordered.drop("point"), out, ["run_id"])
    back = spark.read.option("header", True).schema("FPR double, TPR double").csv(out)
    return back.groupBy(F.col("run_id").cast("bigint").alias("run_id")).agg(F.count(F.lit(1)).alias("points"))


EXPORT_ROC_CURVES_SQL = f"""WITH {_CUM_CTE}
SELECT run_id, (count(DISTINCT v) + 2)::BIGINT AS points FROM cum WHERE split = 'train' GROUP BY run_id"""


def score_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores whose stored label disagrees with their record's class, or whose record is missing."""
    from netvigil.functions.columns import binary_label

    scores = unique_scores(spark, data_dir, labelled=False).select("score_id", "run_id", "rec_id", "label")
    recs = (read_table(spark, data_dir, "conn_records").select("rec_id", "_c41").dropDuplicates(["rec_id"])
            .select("rec_id", binary_label("_c41").alias("record_label"), F.lit(True).alias("_found")))
    j = scores.join(recs, "rec_id", "left")
    issue = (F.when(F.col("_found").isNull(), F.lit("missing"))
             .when(~F.col("label").eqNullSafe(F.col("record_label")), F.lit("mismatch")))
    return j.select("score_id", "run_id", "rec_id", F.col("label").alias("stored_label"),
                    "record_label", issue.alias("issue")).where(F.col("issue").isNotNull())


SCORE_LABEL_AUDIT_SQL = """WITH s AS (SELECT DISTINCT score_id, run_id, rec_id, label FROM model_scores),
r AS (SELECT DISTINCT rec_id,
             (CASE WHEN _c41 IS NULL THEN NULL WHEN _c41 = 'normal' THEN 0.0 ELSE 1.0 END)::DOUBLE AS record_label
      FROM conn_records)
SELECT s.score_id, s.run_id, s.rec_id, s.label AS stored_label, r.record_label,
       CASE WHEN r.rec_id IS NULL THEN 'missing' ELSE 'mismatch' END AS issue
FROM s LEFT JOIN r USING (rec_id)
WHERE r.rec_id IS NULL OR s.label IS DISTINCT FROM r.record_label"""


def run_threshold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's stored threshold beside the best-F1 threshold of its training scores.

    stored_f1 is the F1 of the run's stored training predictions, best_f1 the best F1
    any cut reaches on the same rows (score >= cut); drift = best_threshold − stored.
    Runs without training rows keep nulls.
    """
    train = unique_scores(spark, data_dir).where(F.col("split") == "train")
    best = ev.best_threshold(ev.f_measure_by_threshold(train, ["run_id"]), ["run_id"]).select(
        "run_id", F.col("threshold").alias("best_threshold"), F.col("f_measure").alias("best_f1"))
    conf = ev.confusion_counts(train, ["run_id"])
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    stored = conf.select("run_id", F.when(den > 0, 2.0 * F.col("tp") / den).alias("stored_f1"))
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "model_kind",
                                                            F.col("threshold").alias("stored_threshold"))
    return runs.join(best, "run_id", "left").join(stored, "run_id", "left").select(
        "run_id", "model_kind", "stored_threshold", "stored_f1", "best_threshold", "best_f1",
        (F.col("best_threshold") - F.col("stored_threshold")).alias("drift"))


RUN_THRESHOLD_DRIFT_SQL = f"""WITH {_CUM_CTE},
f AS (SELECT run_id, v AS threshold,
             CASE WHEN tp > 0 THEN 2.0 * tp / (tp + fp + P) ELSE 0.0 END AS f_measure
      FROM cum WHERE split = 'train'),
b AS (SELECT run_id, threshold AS best_threshold, f_measure AS best_f1 FROM f
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f_measure DESC, threshold DESC) = 1),
c AS (SELECT run_id,
             CASE WHEN 2 * count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0)
                       + count(*) FILTER (WHERE label <> 1.0 AND prediction = 1.0)
                       + count(*) FILTER (WHERE label = 1.0 AND prediction <> 1.0) > 0
                  THEN 2.0 * count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0)
                       / (2 * count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0)
                          + count(*) FILTER (WHERE label <> 1.0 AND prediction = 1.0)
                          + count(*) FILTER (WHERE label = 1.0 AND prediction <> 1.0)) END AS stored_f1
      FROM s WHERE split = 'train' GROUP BY run_id)
SELECT r.run_id, r.model_kind, r.threshold AS stored_threshold, c.stored_f1, b.best_threshold, b.best_f1,
       b.best_threshold - r.threshold AS drift
FROM model_runs r LEFT JOIN b USING (run_id) LEFT JOIN c USING (run_id)"""


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score with the share of anomalies that its run's training rows show at such a score."""
    scores = unique_scores(spark, data_dir, labelled=False).select("score_id", "run_id", "split", "label", "probability")
    return calibrate(scores, "run_id", (F.col("split") == "train") & F.col("label").isNotNull(), F.col("label") == 1.0)
