"""Model building blocks on `pyspark.ml`: decision trees and elastic-net logistic regression.

Training data is assembled into an ML vector column once and written, because every
tree level and every optimiser iteration is a distributed pass over it. Scoring with
fitted logistic weights is a plain column expression, so it stays in whole-stage
codegen instead of going through vector UDFs.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, LogisticRegressionModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.functions.columns import linear_margin, sigmoid
from netvigil.session import output_path

# Default tree settings: Gini impurity, depth 10, 32 bins.
TREE_IMPURITY = "gini"
TREE_MAX_DEPTH = 10
TREE_MAX_BINS = 32

# Default logistic settings: 10 iterations, regularisation 0.3, elastic-net mix 0.8.
LOGISTIC_MAX_ITER = 10
LOGISTIC_REG_PARAM = 0.3
LOGISTIC_ELASTIC_NET = 0.8


# Rows per partition of training data. Every optimiser iteration is one job with one task
# per partition: many tiny partitions cost more in scheduling than they save, few large ones
# leave cores idle.
ROWS_PER_PARTITION = 125_000
# Trees make few passes, each heavy (binning and histograms per node), so they get
# smaller partitions and more parallelism.
TREE_ROWS_PER_PARTITION = 25_000
# Many models fitted together do the work of all of them in each pass.
JOINT_ROWS_PER_PARTITION = 25_000


def vectors(df: DataFrame, cols: list[str], out: str = "features", keep: list[str] | None = None,
            write: bool = True, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Assemble `cols` into an ML vector column (failing on nulls); write it, sized to its rows."""
    va = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")
    res = va.transform(df)
    if keep is not None:
        res = res.select(*keep, out)
    return write_sized(res, rows_per_partition) if write else res


def write_sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Write `df` to the shared folder and read it as about one partition per `rows_per_partition` rows.

    Learners keep their own cached form of the data while they train, so nothing stays
    cached here; a lost executor reads the table again. Only partitions that are too small
    are merged, so their number grows with the data.
    """
    spark = df.sparkSession
    path = output_path(spark, "training", unique=True)
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    return written.coalesce(max(1, math.ceil(written.count() / rows_per_partition)))


def train_decision_tree(train: DataFrame, features: str = "features", label: str = "label",
                        impurity: str = TREE_IMPURITY, max_depth: int = TREE_MAX_DEPTH,
                        max_bins: int = TREE_MAX_BINS, seed: int = 1) -> DecisionTreeClassificationModel:
    """A classification tree; every feature is continuous (no categorical metadata)."""
    dt = DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity=impurity, maxDepth=max_depth,
                                maxBins=max_bins, seed=seed)
    return dt.fit(train)


_RULE = re.compile(r"^( *)(If|Else|Predict)(.*)$")


def tree_rules(model: DecisionTreeClassificationModel) -> list[tuple[int, str]]:
    """The tree as nested if/else rules, one (line_no, rule) per line, one space per depth level."""
    lines = [ln for ln in model.toDebugString.splitlines()[1:] if ln.strip()]
    parsed = [_RULE.match(ln) for ln in lines]
    base = min(len(m.group(1)) for m in parsed if m)
    out = []
    for i, m in enumerate(parsed, start=1):
        depth = len(m.group(1)) - base
        out.append((i, " " * depth + (m.group(2) + m.group(3)).strip()))
    return out


_TEST = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass
class Leaf:
    """A leaf of a tree: the bounds (above, up_to) of each feature tested on the way, and its class."""

    bounds: dict[int, tuple[float | None, float | None]]
    prediction: float


def tree_tests(model: DecisionTreeClassificationModel) -> list[int]:
    """The feature of every test in the tree, in the order of its rules."""
    found = (_TEST.search(rule) for _, rule in tree_rules(model))
    return [int(m[2]) for m in found if m and m[1] == "If"]


def tree_leaves(model: DecisionTreeClassificationModel) -> list[Leaf]:
    """The leaves in the order of the tree's rules, which is also that of the model's leaf numbers."""
    leaves, way = [], []
    for _, rule in tree_rules(model):
        del way[len(rule) - len(rule.lstrip(" ")):]
        if m := _TEST.search(rule):
            way.append((int(m[2]), m[3], float(m[4])))
            continue
        bounds = {}
        for feature in sorted({f for f, _, _ in way}):
            bounds[feature] = (max((v for f, sign, v in way if f == feature and sign == ">"), default=None),
                               min((v for f, sign, v in way if f == feature and sign == "<="), default=None))
        leaves.append(Leaf(bounds, float(rule.rpartition(":")[2])))
    return leaves


def anomaly_share(probability: str = "probability") -> Column:
    """The share of label 1.0 among the training rows of the leaf that a row reaches."""
    return F.coalesce(F.get(vector_to_array(F.col(probability)), 1), F.lit(0.0))


def train_logistic(train: DataFrame, features: str = "features", label: str = "label",
                   max_iter: int = LOGISTIC_MAX_ITER, reg_param: float = LOGISTIC_REG_PARAM,
                   elastic_net: float = LOGISTIC_ELASTIC_NET, fit_intercept: bool = True,
                   standardization: bool = True) -> LogisticRegressionModel:
    """Binomial logistic regression minimising mean log-loss + reg * (a*L1 + (1-a)/2*L2)."""
    lr = logistic_estimator(features, label, max_iter, reg_param, elastic_net, fit_intercept, standardization)
    return lr.fit(train)


def logistic_estimator(features: str = "features", label: str = "label", max_iter: int = LOGISTIC_MAX_ITER,
                       reg_param: float = LOGISTIC_REG_PARAM, elastic_net: float = LOGISTIC_ELASTIC_NET,
                       fit_intercept: bool = True, standardization: bool = True) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, family="binomial", maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=elastic_net, fitIntercept=fit_intercept,
                              standardization=standardization)


@dataclass
class LinearModel:
    """Fitted logistic weights on the original feature scale."""

    columns: list[str]
    weights: list[float]
    intercept: float

    @classmethod
    def of(cls, model: LogisticRegressionModel, columns: list[str]) -> "LinearModel":
        return cls(list(columns), [float(w) for w in model.coefficients.toArray()], float(model.intercept))

    def margin(self):
        return linear_margin(self.weights, self.intercept, self.columns)

    def score(self, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
        """margin, raw_prediction [-m, m], probability and strict-threshold prediction."""
        m = F.col("margin")
        p = sigmoid(m)
        return (df.select(*keep, self.margin().alias("margin"))
                .select(*keep, "margin", F.array(-m, m).alias("raw_prediction"), p.alias("probability"),
                        F.when(p > F.lit(threshold), 1.0).otherwise(0.0).alias("prediction")))
