"""Document quality by rules, within a text and across the documents of a host.

Within a text: too few words, or too many words in repeated five-word windows.

Across documents: lines are normalised (case, digits and spacing aside) and hashed; a line
that more than `line_share` of a host's documents have (and more than `line_documents`) is
boilerplate, and so is one on more than `line_limit` documents, however large the host. A document is depleted if fewer than `least_words` words or `least_share` of
its words remain without boilerplate.

Copies count as one document for a line: documents are told apart by a hash of the whole
text, case and spacing aside. So a much-copied page does not turn its own lines into
boilerplate, while different documents around one long block all count.

Only hashes and counts are shuffled. Both counts aggregate before the shuffle, so a line
on a third of all documents is no heavier than others.

Odd rows: a null text has no words and fails the base rules; a null host is a host of its
own; repeated rows are judged each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.storage import materialise
from netvigil.llm.words import constants, hash_words, mix, word_chunks

WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
_DIGITS = re.compile(rb"[0-9]+")
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content"]


def window_statistics(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """(words, words in repeated windows) of each text."""
    place = constants(WINDOW, seed=5)
    for _, hashes, offsets in word_chunks(texts):
        rolled = np.zeros(max(0, len(hashes) - WINDOW + 1), dtype=np.uint64)
        for k in range(WINDOW if len(rolled) else 0):
            rolled += hashes[k:len(hashes) - WINDOW + 1 + k] * place[k]
        rolled = mix(rolled)
        for start, end in zip(offsets[:-1], offsets[1:]):
            n = int(end - start)
            if n < WINDOW:
                yield n, 0
                continue
            own = rolled[start:end - WINDOW + 1]
            order = np.argsort(own, kind="stable")
            same = own[order][1:] == own[order][:-1]
            repeated = 0
            if same.any():
                steps = np.zeros(n + 1, dtype=np.int64)
                twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
                np.add.at(steps, twice, 1)
                np.add.at(steps, twice + WINDOW, -1)
                repeated = int((np.cumsum(steps) > 0).sum())
            yield n, repeated


def content_hash(text: str) -> int:
    """The same for texts that differ in case and spacing at most."""
    plain = b" ".join(text.lower().encode("utf-8", "replace").split())
    return int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little", signed=True)


def line_words(text: str) -> dict[int, int]:
    """Words on each distinct normalised line, by the line's hash."""
    found: dict[bytes, int] = {}
    for line in text.split("\n"):
        words = line.lower().encode("utf-8", "replace").split()  # bytes are split at the same characters as words
        if words:
            key = _DIGITS.sub(b"0", b"\x01".join(words))
            found[key] = found.get(key, 0) + len(words)
    if not found:
        return {}
    hashes, _, _ = hash_words(b"\n".join(found))  # each line is one word now
    return dict(zip(hashes.astype(np.int64).tolist(), found.values()))


def measure(docs: DataFrame, host: str) -> DataFrame:
    """Statistics and line hashes of each document, in a written table."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [t or "" for t in b["text"]]
            rows = []
            for text, (n, repeated) in zip(texts, window_statistics(texts)):
                lines = [x for x in text.split("\n") if x.strip(SPACE)]
                own = line_words(text)
                rows.append((n, len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
                             len(lines) - len(set(lines)), repeated, content_hash(text), list(own), list(own.values())))
            yield pd.concat([b[["doc_id", host]].set_axis(["doc_id", "host"], axis=1).reset_index(drop=True),
                             pd.DataFrame(rows, columns=[*_STATS, "lines", "line_words"])], axis=1)

    measured = docs.select("doc_id", host, "text").mapInPandas(run, (
        "doc_id long, host string, " + ", ".join(f"{c} long" for c in _STATS) + ", lines array<long>, line_words array<long>"))
    return materialise(measured.withColumn("row", F.monotonically_increasing_id()), "document_lines")


def judge(docs: DataFrame, host: str = "source", min_words: int = 10, repeat_percent: int = 20,
          line_share: float = 0.05, line_documents: int = 10, line_limit: int = 1000,
          least_words: int = 5, least_share: float = 0.2) -> DataFrame:
    """Statistics and verdicts of each document (doc_id, text and `host`).

    Adds boilerplate_words, the words on boilerplate lines, to the statistics; base_failed
    for the rules within the text; kept for the verdict.
    """
    measured = measure(docs, host)
    lines = measured.select("row", "host", "content", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        "row", "host", "content", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    hosts = measured.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    often = (lines.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
             .where(F.col("n") > line_documents)
             .join(hosts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")))
             .where((F.col("n") > line_share * F.col("documents")) | (F.col("n") > line_limit)).select(F.col("host").alias("_host"), F.col("line").alias("_line")))
    removed = (lines.join(often, (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")))
               .groupBy("row").agg(F.sum("words").alias("boilerplate_words")))
    left = F.col("n_words") - F.col("boilerplate_words")
    return (measured.drop("lines", "line_words", "content").join(removed, "row", "left").drop("row")
            .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
            .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (left >= least_words) & (left >= least_share * F.col("n_words"))))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the rules, and on what counts?"""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words")
