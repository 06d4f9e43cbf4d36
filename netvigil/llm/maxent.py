"""Language-model scores of texts: a smoothed unigram baseline and a maximum-entropy model.

Tokens are lower-cased words (A-Z only) and one end per text. The model factors a token's
probability: P(class | context) * P(bucket | class, context) * P(token | bucket). There are
64 classes of 64 word buckets. Class and bucket are each found in two choices among eight,
and every choice is a softmax over hashed features of the words before: one word, two, and
words skipped over. A choice starts from how often each branch was counted, so the features
learn only what the context changes. Buckets mostly hold one frequent word and rare ones;
within them a token has an add-one share of the counts.

1. `count_tokens` counts every token of every training text, in a written table.
2. `train` sweeps over all training texts: each task makes gradient updates on its own
   partition, and the weights are averaged, `fan_in` at a time. The number of weights grows
   with the distinct tokens, up to what a task can hold (2 ** `MAX_BITS` rows of eight).
3. `score` reads each text once. Tokens that make up at least a millionth of all (at most
   a million, whatever the corpus) are looked up within the task; the others, none of them
   frequent, are joined with the counts.

Odd rows: a null or empty text is one end token; repeated rows are scored each on their
own; without training texts every token is unknown and has baseline probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.storage import materialise
from netvigil.llm.words import CHUNK_BYTES, constants, hash_words, mix

WIDTH = 8             # branches of a choice
LEVELS = 4            # choices from the top to a bucket: two for its class, two within it
BUCKETS = WIDTH ** LEVELS
MAX_BITS = 18
BATCH = 16384
TASK_TOKENS = 4_000_000  # a task learns from about this many at least, so that its weights are worth averaging
FREQUENT = 1_000_000  # a token is frequent from one in this many on
END = np.uint64(0x5EED)
_SEEN = 2_000_000     # distinct tokens that a task gathers before it passes them on
_TOP = np.cumsum([0] + [WIDTH ** k for k in range(LEVELS)])  # the first choice of each level, and their number
_CHOICE = constants(int(_TOP[-1]), seed=8)


@dataclass(frozen=True)
class Model:
    """`shares`: log share of each branch by choice; `weights`: what a feature adds to them, by hashed slot."""

    shares: np.ndarray
    weights: np.ndarray


def token_chunks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of texts: token hashes and offsets (tokens of text i: offsets[i] to offsets[i + 1])."""
    size, parts = 0, []
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "replace"))
        size += len(parts[-1]) + 1
        if size < CHUNK_BYTES and i < len(texts) - 1:
            continue
        hashes, start, _ = hash_words(b" ".join(parts) + b" ", lower=True)
        words = np.searchsorted(start, np.cumsum([len(p) + 1 for p in parts]))
        yield np.insert(hashes, words, END), np.concatenate(([0], words + np.arange(1, len(words) + 1)))
        size, parts = 0, []


def features(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Four hashes for each token: the word before, the two before, and the second and third before."""
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    before = []
    for k in (1, 2, 3):
        shifted = np.concatenate((np.zeros(min(k, len(tokens)), dtype=np.uint64), tokens[:-k]))[:len(tokens)]
        before.append(np.where(place >= k, shifted, np.uint64(0)))
    a, b, c, d = constants(4, seed=7)
    return mix(np.stack([before[0] * a, before[0] * a + before[1] * d, before[1] * b, before[2] * c]))


def choices(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The choices that lead to each token's bucket and the branches taken, one level after the other."""
    bucket = (tokens % np.uint64(BUCKETS)).astype(np.int64)
    above = [bucket // WIDTH ** (LEVELS - k) for k in range(LEVELS + 1)]
    return (np.concatenate([_TOP[k] + above[k] for k in range(LEVELS)]),
            np.concatenate([above[k + 1] % WIDTH for k in range(LEVELS)]))


def slots(found: np.ndarray, choice: np.ndarray, size: int) -> np.ndarray:
    """For each feature and choice, its row among `size` (a power of two) rows of weights."""
    mixed = (np.tile(found, (1, LEVELS)) ^ _CHOICE[choice]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - size.bit_length())).astype(np.intp)


def branch_chances(model: Model, rows: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """The softmax over the branches of each choice."""
    scores = model.shares.take(choice, 0)
    part = np.empty_like(scores)
    for r in rows:
        scores += model.weights.take(r, 0, out=part, mode="clip")
    np.clip(scores, -40, 40, out=scores)
    np.exp(scores, out=scores)
    scores /= np.einsum("ij->i", scores)[:, None]
    return scores


def bucket_chances(model: Model, tokens: np.ndarray, found: np.ndarray) -> np.ndarray:
    """log10 of the probability of each token's bucket in its context."""
    logs = []
    for i in range(0, len(tokens), BATCH):
        choice, branch = choices(tokens[i:i + BATCH])
        chances = branch_chances(model, slots(found[:, i:i + BATCH], choice, len(model.weights)), choice)
        taken = np.log10(np.maximum(1e-30, chances[np.arange(len(branch)), branch]))
        logs.append(taken.reshape(LEVELS, -1).sum(axis=0, dtype=float))
    return np.concatenate(logs)


def update(model: Model, squares: np.ndarray, seen: np.ndarray, tokens: np.ndarray, found: np.ndarray, rate: float) -> None:
    """One gradient step on the log loss, with a step size for each weight; `seen` counts the uses of a row."""
    choice, branch = choices(tokens)
    rows = slots(found, choice, len(model.weights))
    error = branch_chances(model, rows, choice)
    error[np.arange(len(branch)), branch] -= 1
    used = np.zeros(len(seen), dtype=bool)
    used[rows.ravel()] = True
    touched = np.flatnonzero(used)
    place = np.zeros(len(seen), dtype=np.int32)
    place[touched] = np.arange(len(touched))
    place = place.take(rows.ravel()).astype(np.intp)
    each = np.tile(error.T.astype(float), (1, len(rows)))
    gradient = np.stack([np.bincount(place, e, len(touched)) for e in each], axis=1).astype(np.float32)
    total = squares.take(touched, 0) + gradient ** 2
    squares[touched] = total
    model.weights[touched] -= rate * gradient / np.sqrt(total + 1)
    seen[touched] += np.bincount(place, minlength=len(touched))


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, n) for all tokens of the texts, in a written table."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            tokens, n = (np.concatenate(x) for x in zip(*parts))
            unique, inverse = np.unique(tokens, return_inverse=True)
            return unique, np.bincount(inverse, n, len(unique)).astype(np.int64)

        def table(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
            tokens, n = merged(parts)
            return pd.DataFrame({"token": tokens.astype(np.int64), "n": n})

        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for b in batches:
            for tokens, _ in token_chunks(list(b["text"])):
                parts.append(np.unique(tokens, return_counts=True))
                if sum(len(p[0]) for p in parts) > _SEEN:
                    parts = [merged(parts)]
                    if len(parts[0][0]) > _SEEN // 2:
                        yield table(parts)
                        parts = []
        if parts:
            yield table(parts)

    counted = docs.select("text").mapInPandas(run, "token long, n long")
    return materialise(counted.groupBy("token").agg(F.sum("n").alias("n")), "token_counts")


def bucket_totals(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counted tokens and distinct tokens of each bucket."""
    totals = np.zeros((2, BUCKETS), dtype=np.int64)
    bucket = F.col("token").bitwiseAND(F.lit(BUCKETS - 1))
    for r in counts.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[:, r["bucket"]] = r["n"], r["v"]
    return totals[0], totals[1]


def branch_shares(n: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The log share of each branch by choice, from the buckets' totals with one unseen token each."""
    sizes = [(n + v + 1).reshape(WIDTH ** k, WIDTH, -1).sum(axis=2) for k in range(LEVELS)]
    return np.concatenate([np.log(x / x.sum(axis=1, keepdims=True)) for x in sizes]).astype(np.float32)


def train(docs: DataFrame, counts: DataFrame, rate: float = 0.1, fan_in: int = 16) -> Model:
    """A model from gradient updates over all texts, whose tokens are counted in `counts`."""
    n, v = bucket_totals(counts)
    shares = branch_shares(n, v)
    size = 1 << min(MAX_BITS, max(12, int(8 * v.sum()).bit_length()))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, squares = np.zeros((2, size, WIDTH), dtype=np.float32)
        model, seen = Model(shares, weights), np.zeros(size, dtype=np.float32)
        for b in batches:
            for tokens, offsets in token_chunks(list(b["text"])):
                found = features(tokens, offsets)
                for i in range(0, len(tokens), BATCH):
                    update(model, squares, seen, tokens[i:i + BATCH], found[:, i:i + BATCH], rate)
        if seen.any():
            yield pd.DataFrame({"seen": [seen.tobytes()], "weights": [weights.astype(np.float16).tobytes()]})

    def average(part: pd.DataFrame) -> pd.DataFrame:
        total, mean = np.zeros(size, dtype=np.float32), np.zeros((size, WIDTH), dtype=np.float32)
        for seen, weights in zip(part["seen"], part["weights"]):
            uses = np.frombuffer(seen, np.float32)
            total += uses
            mean += np.frombuffer(weights, np.float16).reshape(size, WIDTH) * uses[:, None]
        mean /= np.maximum(total, 1)[:, None]
        return pd.DataFrame({"seen": [total.tobytes()], "weights": [mean.astype(np.float16).tobytes()]})

    schema = "seen binary, weights binary"
    texts = docs.select("text").coalesce(max(1, int(n.sum()) // TASK_TOKENS))
    models = materialise(texts.mapInPandas(sweep, schema), "weights")
    count = models.count()
    while count > 1:
        count = -(-count // fan_in)
        models = materialise(models.groupBy(F.pmod(F.xxhash64("seen", "weights"), F.lit(count))).applyInPandas(
            lambda part: average(part), schema), "weights")
    rows = models.collect()
    weights = np.frombuffer(rows[0]["weights"], np.float16) if rows else np.zeros(size * WIDTH)
    return Model(shares, weights.reshape(size, WIDTH).astype(np.float32))


def score(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_tokens, n_known, train_tokens, base_score and score (log10)."""
    n, v = bucket_totals(counts)
    total, distinct = int(n.sum()), int(v.sum())
    frequent = F.col("n") * FREQUENT >= total
    top = counts.where(frequent).select("token", "n").toPandas()
    tokens = top["token"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(tokens)
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokens[order], np.log10(top["n"].to_numpy(float)[order] + 1), np.log10(n + v + 1), model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent_tokens, logs, bucket_logs, learned = shared.value
        for b in batches:
            rows = []
            for tokens, offsets in token_chunks(list(b["text"])):
                chance = (bucket_chances(learned, tokens, features(tokens, offsets))
                          - bucket_logs[(tokens % np.uint64(BUCKETS)).astype(np.intp)])
                if len(frequent_tokens):
                    at = np.minimum(np.searchsorted(frequent_tokens, tokens), len(frequent_tokens) - 1)
                    known = frequent_tokens[at] == tokens
                    log_count = np.where(known, logs[at], 0.0)
                else:
                    known, log_count = np.zeros(len(tokens), bool), np.zeros(len(tokens))
                starts = offsets[:-1]
                sums = [np.add.reduceat(x, starts) for x in (chance, log_count, known.astype(np.int64))]
                rows += zip(np.diff(offsets), *sums, (tokens[a:z][~known[a:z]].astype(np.int64) for a, z in zip(starts, offsets[1:])))
            yield pd.concat([b[["doc_id"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_tokens", "chance", "log_count", "n_known", "others"])], axis=1)

    read = materialise(docs.select("doc_id", "text").mapInPandas(run, (
        "doc_id long, n_tokens long, chance double, log_count double, n_known long, others array<long>"))
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    others = (read.select("row", F.explode("others").alias("token")).join(counts.where(~frequent).select("token", "n"), "token")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more_log"), F.count("*").alias("more_known")))
    log_count = F.col("log_count") + F.coalesce("more_log", F.lit(0.0))
    return (read.drop("others").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_count - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (log_count + F.col("chance")).alias("score")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each whole text? A seventh of the ids is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    known = docs.where(~held_out)
    counts = count_tokens(known)
    return score(docs, counts, train(known, counts)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
