"""Language identification by n-gram Bloom filters with language bitmasks.

One filter serves all languages: a slot holds a bit for each of them, so the slots of an
n-gram, combined by AND, name every language that has the n-gram. A text's count of
n-grams per language, corrected for the filter's false positives, decides.

`fit` learns from at most `max_rows` documents of each language, those with the smallest
hashes of their id. A language has an n-gram if it makes up at least `least_share` of the
language's n-grams, so there are at most 1 / least_share per language and length, and the
filter's size is bounded. It travels with the scoring tasks, which read each text once and
shuffle nothing.

Odd rows: a null text and one without letters are `und` with score 0; a text with none of
the known n-grams gets the language with most documents, with score 0; with nothing to
learn from, every text is `und`. Repeated rows are predicted each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netvigil.llm.words import constants, mix

LENGTHS = (2, 3, 4)
PROBES = 3
_CHUNK = 1_000_000  # characters hashed at a time
_LETTER = np.array([chr(i).isalpha() for i in range(65536)])


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams of a text, in chunks; all but letters count as a space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _LETTER[np.minimum(codes, 65535)]
    high = codes > 65535
    if high.any():
        distinct, at = np.unique(codes[high], return_inverse=True)
        letter[high] = np.array([chr(c).isalpha() for c in distinct])[at]
    if not letter.any():
        return
    codes = np.where(letter, codes, 32).astype(np.uint64)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    place = constants(sum(LENGTHS), seed=6)
    for i in range(0, len(codes), _CHUNK):
        part, used = codes[i:i + _CHUNK + max(LENGTHS) - 1], 0
        for n in LENGTHS:
            if len(part) >= n:
                yield mix(sum((part[k:len(part) - n + 1 + k] * place[used + k] for k in range(n)), np.uint64(n)))
            used += n


@dataclass
class Filter:
    """A Bloom filter of n-grams with a bit for each language."""

    languages: list[str]  # by number of learned documents, most first
    slots: np.ndarray     # slots x words of 64 languages

    def __post_init__(self) -> None:
        self.bits = np.arange(len(self.languages))
        filled = self._per_language(self.slots) / len(self.slots)
        self.chance = filled ** PROBES  # that a language has an n-gram by mistake

    def _per_language(self, masks: np.ndarray) -> np.ndarray:
        return np.array([((masks[:, b // 64] >> np.uint64(b % 64)) & np.uint64(1)).sum() for b in self.bits], dtype=float)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with most of the text's n-grams, and its share among all languages' counts."""
        counts, total = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            masks = self.slots[_slot(grams, 0, len(self.slots))]
            for probe in range(1, PROBES):
                masks = masks & self.slots[_slot(grams, probe, len(self.slots))]
            counts += self._per_language(masks)
            total += len(grams)
        if not total or not self.languages:
            return "und", 0.0
        held = np.maximum(0, (counts - total * self.chance) / (1 - self.chance))
        best = int(held.argmax())
        return self.languages[best], float(held[best] / held.sum()) if held.sum() else 0.0


def _slot(grams: np.ndarray, probe: int, n: int) -> np.ndarray:
    return ((grams >> np.uint64(20 * probe)) ^ (grams << np.uint64(7 * probe))) & np.uint64(n - 1)


def fit(docs: DataFrame, max_rows: int = 5_000, least_share: float = 2e-5) -> Filter:
    """A filter from the `text` and `lang` of documents; rows without a language are left out."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    languages = [r["lang"] for r in counts.orderBy(F.desc("n"), "lang").collect()]
    # Hashes below a bound that leaves a little over `max_rows` ids of each language are ranked,
    # so the task that ranks a language's ids gets as few of them at any size.
    place = F.xxhash64("doc_id")
    near = known.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(
        (place / 2.0 ** 64 + 0.5) * F.col("n") <= max_rows + 10 * max_rows ** 0.5 + 100)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    chosen = near.withColumn("rank", rank).where(F.col("rank") <= max_rows).select("doc_id", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for lang, texts in b.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *(g for t in texts for g in ngrams(t))]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    grams = (known.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"]).mapInPandas(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    frequent = grams.withColumn("share", share).where(F.col("share") >= least_share).select("lang", "gram").toPandas()
    size = 1 << max(10, int(np.ceil(np.log2(12 * len(frequent) + 1))))
    slots = np.zeros((size, -(-max(1, len(languages)) // 64)), dtype=np.uint64)
    for lang, own in frequent.groupby("lang")["gram"]:
        bit = languages.index(lang)
        for probe in range(PROBES):
            slots[_slot(own.to_numpy().astype(np.uint64), probe, size), bit // 64] |= np.uint64(1 << bit % 64)
    return Filter(languages, slots)


def identify(docs: DataFrame, languages: Filter) -> DataFrame:
    """(doc_id, lang_pred, score) of each document (doc_id, text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [languages.predict(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"].to_numpy(), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which language is each document? A quarter of the ids is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
