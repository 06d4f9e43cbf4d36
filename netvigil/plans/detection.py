"""The trained detector in service: saved and reloaded, tested over time, turned into rules.

Usable records are one per rec_id with a class and the features of the tree job; a class
other than exactly 'normal' is an anomaly, label 1.0. Each query writes its training
vectors once, however many trees it trains on parts of them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.columns import CLASS_COLUMN, binary_label, week_start
from netvigil.operators import models as M
from netvigil.operators import prepare as P
from netvigil.plans.training import SEED, TREE_FEATURES, fit_tree
from netvigil.session import output_path, path_exists
from netvigil.sources import lines as L
from netvigil.sources.tables import read_table, unique_records, usable_records


def tree_vectors(records: DataFrame, *keep: Column | str) -> DataFrame:
    """`records` as written vectors of the tree's features, with their label and the columns `keep`."""
    rows = records.select(*keep, binary_label(CLASS_COLUMN).alias("label"), *TREE_FEATURES)
    return M.vectors(rows, TREE_FEATURES, keep=rows.columns[:-len(TREE_FEATURES)], rows_per_partition=M.TREE_ROWS_PER_PARTITION)


# ---------------------------------------------------------------- a saved detector


def train_detector(records: DataFrame, model_dir: str) -> None:
    """Train the tree on all usable `records` and save it, with the step that packs its features.

    The folder must not exist yet, so a model in use is never replaced under its readers.
    """
    tree = M.train_decision_tree(tree_vectors(records))
    packer = VectorAssembler(inputCols=TREE_FEATURES, outputCol="features", handleInvalid="error")
    PipelineModel([packer, tree]).save(model_dir)


def classify_lines(lines: DataFrame, model_dir: str) -> DataFrame:
    """(line_id, file_name, line_no, probability, predicted_class) of each good line, by a saved detector."""
    detector = PipelineModel.load(model_dir)
    share = F.col("share")
    return (detector.transform(L.good_lines(lines)).select("line_id", "file_name", "line_no", M.anomaly_share().alias("share"))
            .select("line_id", "file_name", "line_no", share.alias("probability"),
                    F.when(share > 0.5, "anomaly").otherwise("normal").alias("predicted_class")))


def classify_landed_lines(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Which landed connections are anomalies, by their numbers alone?

    A detector saved in `model_dir` is used as it is. If there is none, one is trained on all
    labelled records and saved there, or in a new folder of the shared storage.
    """
    model_dir = model_dir or output_path(spark, "detector", unique=True)
    if not path_exists(spark, model_dir):
        train_detector(usable_records(spark, data_dir, TREE_FEATURES), model_dir)
    return classify_lines(read_table(spark, data_dir, "conn_lines"), model_dir)


# ---------------------------------------------------------------- tests of the detector


def time_ordered_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's records judged by a tree trained on what had arrived before that week.

    A record is known from the first week after both its capture and its arrival, so a late
    one helps no earlier week. Returns null results for a week before both classes are known.
    """
    week, arrived = week_start(F.col("capture_ts")), week_start(F.col("ingest_ts"))
    data = tree_vectors(usable_records(spark, data_dir, TREE_FEATURES), week.alias("week"), F.greatest(week, arrived).alias("known_after"))
    counts = data.groupBy("week", "known_after", "label").agg(F.count(F.lit(1)).alias("n")).collect()
    rows = []
    for at in sorted({r.week for r in counts}):
        known = {y: sum(r.n for r in counts if r.known_after < at and r.label == y) for y in (0.0, 1.0)}
        tested = sum(r.n for r in counts if r.week == at)
        if not all(known.values()):
            rows.append((at, sum(known.values()), tested, None, None, None))
            continue
        model = M.train_decision_tree(data.where(F.col("known_after") < F.lit(at)))
        wrong = (model.transform(data.where(F.col("week") == F.lit(at))).where("prediction <> label")
                 .agg(F.count_if(F.col("label") == 1.0).alias("missed"), F.count_if(F.col("label") == 0.0).alias("false_alarms")).first())
        rows.append((at, sum(known.values()), tested, wrong.missed, wrong.false_alarms, 1 - (wrong.missed + wrong.false_alarms) / tested))
    return spark.createDataFrame(rows, "week date, train_rows bigint, test_rows bigint, missed bigint, false_alarms bigint, accuracy double")


def out_of_fold_label_check(spark: SparkSession, data_dir: str, seed: int = SEED, folds: int = 3) -> DataFrame:
    """Every record's class judged by a tree that never saw the record: which classes are probably wrong?

    own_share is the share of the record's own class in the leaf it reaches; below a half the
    record is suspect.
    """
    return check_labels(usable_records(spark, data_dir, TREE_FEATURES), seed, folds)


def check_labels(records: DataFrame, seed: int = SEED, folds: int = 3) -> DataFrame:
    """`out_of_fold_label_check` of any usable records, one row per rec_id."""
    data = tree_vectors(P.keyed_folds(records, seed, folds), "rec_id", F.col(CLASS_COLUMN).alias("stored_class"), "fold")
    judged = None
    for fold in range(folds):
        model = M.train_decision_tree(data.where(F.col("fold") != fold))
        part = model.transform(data.where(F.col("fold") == fold)).withColumn("share", M.anomaly_share())
        judged = part if judged is None else judged.union(part)
    own = F.when(F.col("label") == 1.0, F.col("share")).otherwise(1.0 - F.col("share"))
    return judged.select("rec_id", "stored_class", "fold", own.alias("own_share"), (own < 0.5).alias("suspect"))


def detection_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf of the tree as one rule with bounds, and how often it is right on held-out records."""
    fit = fit_tree(spark, data_dir)
    classes = {r.label_index: r.class_name for r in P.label_index(unique_records(spark, data_dir, require_class=True)).collect()}
    rules = [(i, [(f, *bounds) for f, bounds in leaf.bounds.items()], classes[leaf.prediction])
             for i, leaf in enumerate(M.tree_leaves(fit.model), start=1)]
    rules = spark.createDataFrame(rules, "rule int, conditions array<struct<position:int,above:double,up_to:double>>, predicted_class string")
    right = F.col("prediction") == F.col("label")
    tallies = []
    for split in (P.TRAIN, P.TEST):
        here = F.col("split") == split
        tallies += [F.count_if(here).alias(f"{split}_rows"), F.count_if(here & right).alias(f"{split}_right")]
    reached = fit.model.copy().setLeafCol("leaf").transform(fit.data).groupBy((F.col("leaf") + 1).cast("int").alias("rule")).agg(*tallies)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("train_rows", "train_right", "test_rows", "test_right")]
    return (rules.join(reached, "rule", "left").select("rule", "conditions", "predicted_class", *counts)
            .withColumn("precision", F.try_divide("test_right", "test_rows")))
