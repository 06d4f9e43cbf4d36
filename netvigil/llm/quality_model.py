"""Document quality by histogram gradient-boosted trees over statistics of the text.

`fit` learns from a bounded sample of labelled rows: the `max_rows` labelled documents
with the smallest hash of their id. Their statistics (a few numbers a document) are
binned once and the trees grow level by level from histograms. The fitted trees are
flat arrays of a fixed size, which travel with the scoring tasks; scoring walks all
trees at once for a whole batch of documents, reads each text once and shuffles nothing.

Odd rows: a null or empty text has all-zero statistics and gets a score like any other;
rows without a label or an id are not learned from; with no labelled row, or one class
only, every score is the share of label 1 (0.5 without labels). Repeated rows are scored
each on their own, and columns other than the named ones pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netvigil.llm.storage import free_name

N_STATS = 16
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "stop": b".,;:?",
    "bang": b"!",
    "symbol": b"#*$%&|<>{}[]\\^~=+_@/",
}


def text_statistics(text: str | None) -> np.ndarray:
    """Sixteen statistics of a whole text: lengths, character classes and repetition."""
    out = np.zeros(N_STATS)
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, k = len(data), len(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    shares = [counts[list(c)].sum() / n for c in _CLASSES.values()]
    unique = set(words)
    out[:] = [
        np.log1p(k), n / k, *shares,
        counts[0xC0:].sum() / n, counts[10] / k,
        len(unique) / k, len(unique) / np.sqrt(k),
        1 - len(set(lines)) / len(lines),
        max(map(len, words)) / n,
        sum(map(len, unique)) / len(unique),
    ]
    return out


@dataclass
class Trees:
    """Complete binary trees of one depth: node i's children are 2i+1 and 2i+2."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray       # trees x leaves
    base: float            # log odds before any tree

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        if len(self.leaf) and len(x):
            rows, trees = np.arange(len(x))[:, None], np.arange(len(self.leaf))[None, :]
            node = np.zeros((len(x), len(self.leaf)), dtype=np.int64)
            while node[0, 0] < self.feature.shape[1]:
                right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total += self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4,
               bins: int = 64, rate: float = 0.2, penalty: float = 1.0) -> Trees:
    """Boosted trees on the log loss, each level split from one histogram of gradients."""
    inner, leaves = 2 ** depth - 1, 2 ** depth
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    n_features = x.shape[1]
    cuts = np.quantile(x, np.arange(1, bins) / bins, axis=0).T  # features x (bins - 1)
    binned = np.stack([np.searchsorted(cuts[f], x[:, f]) for f in range(n_features)], axis=1)
    feature = np.zeros((n_trees, inner), dtype=np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    leaf = np.zeros((n_trees, leaves))
    margin = np.full(len(y), base)
    rows = np.arange(len(y))
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * n_features + np.arange(n_features)) * bins + binned
            shape = (width, n_features, bins)
            sums = [np.bincount(cell.ravel(), np.repeat(v, n_features), width * n_features * bins)
                    .reshape(shape).cumsum(axis=2) for v in (gradient, curve)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = (g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
                    - all_g ** 2 / (all_h + penalty))[:, :, :-1]
            best = gain.reshape(width, -1).argmax(axis=1)
            f, cut = best // (bins - 1), best % (bins - 1)
            useful = gain.reshape(width, -1).max(axis=1) > 1e-9
            feature[t, first:first + width] = f
            threshold[t, first:first + width] = np.where(useful, cuts[f, cut], np.inf)
            node = 2 * node + 1 + (x[rows, feature[t, node]] > threshold[t, node])
        node -= inner
        g, h = (np.bincount(node, v, leaves) for v in (gradient, curve))
        leaf[t] = rate * g / (h + penalty)
        margin += leaf[t, node]
    return Trees(feature, threshold, leaf, base)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 40_000) -> Trees:
    """Trees for `label` (0 or 1) of `labels`, over the texts of `docs`; joined by doc_id.

    At most `max_rows` labelled rows are used. Only their ids reach the join with the
    documents, and only their statistics the driver.
    """
    sample = (labels.select("doc_id", F.col(label).cast("double").alias("_label"))
              .where("doc_id is not null and _label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_rows))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            stats = [text_statistics(t).tolist() for t in b["text"]]
            yield pd.DataFrame({"label": b["_label"], "stats": stats})

    rows = known.mapInPandas(measure, "label double, stats array<double>").limit(max_rows).collect()
    x = np.array([r["stats"] for r in rows]).reshape(-1, N_STATS)
    y = np.array([r["label"] for r in rows])
    order = np.lexsort([*x.T, y])  # the order of arrival must not matter
    return grow_trees(x[order], y[order])


def score(docs: DataFrame, trees: Trees, name: str = "score") -> DataFrame:
    """`docs` with `name`, the probability of label 1; it replaces a column of that name."""
    docs = docs.drop(name)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array([text_statistics(t) for t in b.column("text").to_pylist()]).reshape(-1, N_STATS)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(trees.score(x), pa.float64())], [*b.schema.names, name])

    return docs.mapInArrow(apply, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def in_fold(key: str, parts: int, part: int):
    """Whether the CRC-32 of the id, as text, falls into one of `parts` folds."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document to be marked as good? A third of the ids is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    trees = fit(docs, labels.where(~in_fold("doc_id", 3, 1)))
    return score(docs, trees).select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, in their own columns."""
    name = free_name(docs, "score")
    return score(docs, fit(docs, labels), name).where(F.col(name) >= 0.5).select(*docs.columns)
