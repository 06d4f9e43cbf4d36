"""Drawing documents that resemble a target collection, by importance resampling.

Features are runs of one and two words, hashed to a fixed number of buckets by CRC-32. A
bucket's gain is the log ratio of its share in the target texts to its share in the
documents; a document's weight is the mean gain of its features. Adding Gumbel noise to
the weights and taking the largest draws without replacement, in proportion to exp(weight).

Words are read by an Aho-Corasick automaton: each distinct word of a task's texts, with a
delimiter on both sides, carries its CRC and length. One scan of a chunk of texts yields
the payloads in order. The CRC of two words together follows from the payloads alone, since
a CRC is linear: no pair of words is ever built or hashed. Dictionaries belong to a task and
start afresh when full, so memory is bounded whatever the vocabulary of the corpus.

Only counts by bucket, one row each, reach the driver. Ranks are counted per score first, so
no task sorts all documents.

Odd rows: a null text has no features and weight 0. Repeated rows each take part, next to each
other in rank. A document without an id has no noise and is never drawn (score null). An empty
target or an empty corpus counts as no features; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netvigil.llm.storage import materialise

#: A-Z as a-z; digits, letters and bytes beyond ASCII as they are; all others delimit words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                for c in range(256))
_CHUNK_BYTES = 4_000_000
_KNOWN_WORDS = 500_000
_LONG_WORD = 200  # bytes; longer ones enter the dictionary under a short name


@functools.lru_cache(maxsize=4096)
def _advance(length: int) -> np.ndarray:
    """What `length` more bytes do to a CRC: four tables, one for each of its bytes."""
    zeros = bytes(length)
    start = zlib.crc32(zeros, 0)
    bits = [zlib.crc32(zeros, 1 << i) ^ start for i in range(32)]
    tables = np.zeros((4, 256), dtype=np.uint32)
    for i, moved in enumerate(bits):
        byte, bit = divmod(i, 8)
        tables[byte, (np.arange(256) >> bit & 1).astype(bool)] ^= np.uint32(moved)
    return tables


def joined_crc(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of texts put together from a text of CRC `left` and one of CRC `right` and that length."""
    distinct, which = np.unique(lengths, return_inverse=True)
    if not len(distinct):
        return np.zeros(0, dtype=np.uint32)
    tables = np.stack([_advance(int(n)) for n in distinct])
    moved = right.copy()
    for byte in range(4):
        moved ^= tables[which, byte, left >> np.uint32(8 * byte) & np.uint32(255)]
    return moved


class WordDictionary:
    """Distinct words with their CRC and length, found in texts by one automaton."""

    def __init__(self) -> None:
        self._restart()

    def _restart(self) -> None:
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.known: set[bytes] = set()
        self.names: dict[bytes, bytes] = {}
        self.crc, self.length = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) > _KNOWN_WORDS:
            self._restart()
        new = set(words) - self.known
        if not new:
            return
        at = len(self.known)
        for i, word in enumerate(new, at):
            name = word
            if len(word) > _LONG_WORD:  # delimiters can't be in words, so no word has such a name
                name = self.names[word] = b"\x01%d\x01" % i
            self.automaton.add_word(" " + name.decode("latin-1") + " ", i)
        self.known |= new
        self.crc = np.concatenate([self.crc, np.fromiter(map(zlib.crc32, new), np.uint32, len(new))])
        self.length = np.concatenate([self.length, np.fromiter(map(len, new), np.int64, len(new))])
        self.automaton.make_automaton()

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(CRC, length, text) of every word of normalised texts, in order."""
        text = b" " + b" ".join(texts) + b" "
        words = text.split()
        self._learn(words)
        if any(len(w) > _LONG_WORD for w in words):
            texts = [b" ".join(self.names.get(w, w) for w in t.split()) for t in texts]
            text = b" " + b" ".join(texts) + b" "
        hits = np.fromiter(self.automaton.iter(text.decode("latin-1")) if words else (), dtype=[("end", "i8"), ("word", "i8")])
        ends = np.cumsum([len(t) + 1 for t in texts])
        return self.crc[hits["word"]], self.length[hits["word"]], np.searchsorted(ends, hits["end"], side="left")


def text_buckets(texts: list[str | None], dictionary: WordDictionary, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number of words, buckets of all features) of each text."""
    space = np.uint32(zlib.crc32(b" "))
    plain, size = [], 0
    for k, text in enumerate(texts):
        plain.append((text or "").encode("utf-8", "replace").translate(_NORMAL))
        size += len(plain[-1])
        if size < _CHUNK_BYTES and k < len(texts) - 1:
            continue
        crc, length, owner = dictionary.scan(plain)
        with_space = joined_crc(crc, np.full(len(crc), space), np.ones(len(crc), dtype=np.int64))
        pairs = joined_crc(with_space[:-1], crc[1:], length[1:])[owner[:-1] == owner[1:]]
        words = np.bincount(owner, minlength=len(plain))
        singles, pairs = crc % np.uint32(buckets), pairs % np.uint32(buckets)
        at, pair_at = np.cumsum(words) - words, np.cumsum(np.maximum(words - 1, 0)) - np.maximum(words - 1, 0)
        for n, i, j in zip(words.tolist(), at.tolist(), pair_at.tolist()):
            yield n, np.concatenate([singles[i:i + n], pairs[j:j + max(n - 1, 0)]])
        plain, size = [], 0


def hashed_features(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, n_words, features): the bucket of each feature of `docs` (doc_id, text), as 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = WordDictionary()
        for b in batches:
            found = list(text_buckets(b.column("text").to_pylist(), dictionary, buckets))
            yield pa.record_batch([b.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                                   pa.array([f.astype("<u4").tobytes() for _, f in found], pa.binary())],
                                  ["doc_id", "n_words", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows lie in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for b in batches:
            for own in b.column("features"):
                total += np.bincount(np.frombuffer(own.as_py(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for r in features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight), the weight being the floored mean gain of all features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = [gain[np.frombuffer(f.as_py(), "<u4")] for f in b.column("features")]
            yield pa.record_batch([b.column("doc_id"), b.column("n_words"), pa.array([len(g) for g in own], pa.int64()),
                                   pa.array([int(g.sum()) // max(len(g), 1) for g in own], pa.int64())],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000,
             seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of all `docs` (doc_id, text); rank is null for those not drawn.

    Draws `percent` of the documents that have at least `min_words` words, to resemble the texts of `target`.
    """
    features = materialise(hashed_features(docs, buckets), "features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets)
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / float(1 << 32)
    scored = materialise(weigh(features, gain).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    return ranked(scored, (F.col("n_words") >= min_words) & F.col("score").isNotNull(), percent).select(
        "doc_id", "n_features", "weight", "score", "rank")


def ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """`scored` with `rank`, from 1, for the `percent` of the eligible rows with the highest scores.

    Scores are whole numbers within a few ten thousands of each other, so their counts are a
    small table and the documents of one score are few.
    """
    able = scored.where(eligible)
    levels = able.groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("_n"))
    higher = Window.orderBy(F.col("_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (levels.withColumn("_before", F.coalesce(F.sum("_n").over(higher), F.lit(0)))
              .withColumn("_drawn", F.floor(F.sum("_n").over(everything) * percent / 100)).where("_before < _drawn"))
    place = F.row_number().over(Window.partitionBy("score", "_able").orderBy("doc_id"))
    rank = F.when(F.col("_able") & (F.col("_before") + F.col("_place") <= F.col("_drawn")), F.col("_before") + F.col("_place"))
    return (scored.withColumn("_able", F.coalesce(eligible, F.lit(False))).withColumn("_place", place)
            .join(levels, F.col("_able") & (F.col("score") == F.col("_score")), "left")
            .withColumn("rank", rank.cast("long")).drop("_able", "_place", "_score", "_n", "_before", "_drawn"))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which quarter of the documents resembles the benchmark texts, weighted by likeness?"""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
