"""Packing examples into fixed-length token sequences under several limits at once.

A sequence holds at most `tokens` tokens, `segments` pieces and `loss_tokens` tokens that
bear loss (an instruction's prompt bears none). Each task packs the documents of its own
partition as they stream by, holding a pool of pieces. It fills one sequence at a time,
always with the piece whose demands have the largest dot product with what the sequence
has left, so pieces heavy in one resource meet room in it. When no piece fits, one is cut
to fill the rest. A sequence that still isn't full (the last of a partition, mostly) is
split at powers of two, which need no padding.

Texts are neither shuffled nor gathered; memory is bounded by the pool and the longest
text. A repeated task packs its whole partition anew, so pieces never mix between attempts.

Odd rows: a null text counts as empty and still gives its end token; repeated rows are
packed as documents of their own; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHED_WORDS = 500_000  # in each of two generations
_BETWEEN = "<|startoftext|>"


class WordEncoder:
    """Token ids of texts, for a tokenizer that never joins tokens across white space.

    The ids of words are remembered in two generations: when the newer one is full, it
    becomes the older one, from which words still in use move on. New words are encoded
    together, several times faster than one by one: words of letters apart by spaces, as
    each ends in a token marked as a word's last; others apart by a special token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.tokenizer.token_to_id(_BETWEEN)
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        """The words in neither generation; those in the older one move to the newer."""
        words = {w for w in words if w not in self.known}
        again = {w for w in words if w in self.older}
        self.known.update((w, self.older[w]) for w in again)
        return words - again

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words, a closing punctuation mark apart from the word before it."""
        parts = {w: _body(w) for w in self._unknown(words)}
        tails = {w[len(b):] for w, b in parts.items()} - {b""}
        plain = [w for w in self._unknown(tails.union(parts.values())) if b"<|" not in w]
        letters = [w for w in plain if w.decode().isalpha()]
        ids = self._ids(" ".join([w.decode() for w in letters]))
        ends = np.flatnonzero(self.is_last[ids]) + 1
        if len(ends) == len(letters):  # else normalising has split a word
            self._remember(letters, ids, np.append(0, ends[:-1]), ends)
        others = [w for w in plain if w not in self.known]
        for i in range(0, len(others), 1000):
            some = others[i:i + 1000]
            ids = self._ids(_BETWEEN.join([w.decode() for w in some]))
            ends = np.flatnonzero(ids == self.between)
            self._remember(some, ids, np.append(0, ends + 1), np.append(ends, len(ids)))
        for w, body in parts.items():
            if b"<|" in w:
                self.known[w] = self._ids(w.decode()).tobytes()
            elif len(body) < len(w):
                self.known[w] = self.known[body] + self.known[w[len(body):]]

    def _remember(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, (4 * starts).tolist(), (4 * ends).tolist()))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            if b"<|" not in data:  # the tokenizer ignores case, except in special tokens
                data = data.lower()
            words = data.split()
            try:
                yield b"".join(map(self.known.__getitem__, words))
            except KeyError:
                if len(self.known) > CACHED_WORDS:
                    self.known, self.older = {}, self.known
                self._learn(set(words))
                yield b"".join(map(self.known.__getitem__, words))


def _body(word: bytes) -> bytes:
    """A word without the punctuation after its last letter; the tokenizer splits there anyway."""
    body = word.rstrip(b".,;:!?#*$%&")
    return body if body[-1:].isalpha() and b"<|" not in word else word


class Packer:
    """Packs pieces of documents, given by number, into sequences."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, first_sequence: int, pool: int = 256):
        self.limits = np.array([tokens, segments, loss_tokens], dtype=float)
        self.tokens, self.loss = tokens, loss_tokens
        self.sequence = first_sequence
        self.waiting: list[tuple[int, int, int, int] | None] = [None] * pool  # document, start, length, loss tokens
        self.demand = np.full((pool, 3), np.inf)  # of each waiting piece; infinite where none waits
        self.free = list(range(pool))
        self.done: list[tuple[int, int, int, int, int, int]] = []

    def add(self, doc: int, prompt: int, total: int) -> None:
        """A document of `total` tokens, the first `prompt` of which bear no loss."""
        start = 0
        while start < total:
            free = max(0, prompt - start)
            length = min(self.tokens, total - start, free + self.loss)
            self._wait((doc, start, length, max(0, length - free)))
            start += length
            if not self.free:
                self._fill()

    def finish(self) -> None:
        while len(self.free) < len(self.waiting):
            self._fill()

    def _wait(self, piece: tuple[int, int, int, int]) -> None:
        place = self.free.pop()
        self.waiting[place], self.demand[place] = piece, (piece[2], 1, piece[3])

    def _take(self, place: int) -> tuple[int, int, int, int]:
        piece = self.waiting[place]
        self.waiting[place], self.demand[place] = None, np.inf
        self.free.append(place)
        return piece

    def _fill(self) -> None:
        left, chosen = self.limits.copy(), []
        while left[0] > 0 and left[1] > 0:
            fits = np.flatnonzero((self.demand <= left).all(axis=1))
            if left[1] == 1:  # the last place goes to a piece that fills the sequence
                fits = fits[self.demand[fits, 0] == left[0]]
            if len(fits):
                best = int(fits[(self.demand[fits] @ (left / self.limits ** 2)).argmax()])
                left -= self.demand[best]
                chosen.append(self._take(best))
                continue
            lengths = np.where(np.isinf(self.demand[:, 0]), -1, self.demand[:, 0])
            longest = int(lengths.argmax())
            if lengths[longest] > 0:
                _, _, length, loss = self.waiting[longest]
                cut = int(min(left[0], length, length - loss + left[2]))
                if cut > 0:
                    doc, start, length, loss = self._take(longest)
                    borne = max(0, cut - (length - loss))
                    chosen.append((doc, start, cut, borne))
                    if cut < length:
                        self._wait((doc, start + cut, length - cut, loss - borne))
            break
        self._close(chosen)

    def _close(self, pieces: list[tuple[int, int, int, int]]) -> None:
        used = sum(p[2] for p in pieces)
        sizes = [used] if used == self.tokens else [1 << b for b in range(used.bit_length() - 1, -1, -1) if used >> b & 1]
        offset = 0
        for doc, start, length, loss in pieces:
            while length:
                part = min(length, sizes[0] - offset)
                borne = max(0, part - (length - loss))
                self.done.append((doc, start, part, borne, self.sequence, offset))
                start, length, loss, offset = start + part, length - part, loss - borne, offset + part
                if offset == sizes[0]:
                    sizes, offset, self.sequence = sizes[1:], 0, self.sequence + 1


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, tokens: int = 4096, segments: int = 256,
         loss_tokens: int = 4096, prompt: str | None = None) -> DataFrame:
    """The pieces of all documents (doc_id, text), each with its place in a sequence.

    Returns doc_id, start, length, loss_tokens, doc_tokens, sequence_id, offset and ids
    (little-endian unsigned 32-bit). `prompt` names a column of text that comes before the
    document's own and bears no loss.
    """
    columns = ["doc_id", "text"] + ([prompt] if prompt else [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        packer = Packer(tokens, segments, loss_tokens, TaskContext.get().partitionId() << 33)
        held: dict[int, list] = {}  # document number: id, ids, tokens not yet given out
        end = np.array([end_id], dtype="<u4").tobytes()

        def ready() -> pd.DataFrame:
            rows = []
            for doc, start, length, loss, sequence, offset in packer.done:
                entry = held[doc]
                ids = entry[1]
                rows.append((entry[0], start, length, loss, len(ids) // 4, sequence, offset, ids[4 * start:4 * (start + length)]))
                entry[2] -= length
                if not entry[2]:
                    del held[doc]
            packer.done = []
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "ids"])
            return out.astype({"doc_id": "Int64"})

        number = 0
        for b in batches:
            prompts = encoder.encode(list(b[prompt])) if prompt else (b"" for _ in range(len(b)))
            for doc_id, before, own in zip(b["doc_id"], prompts, encoder.encode(list(b["text"]))):
                ids = before + own + end
                held[number] = [None if pd.isna(doc_id) else int(doc_id), ids, len(ids) // 4]
                packer.add(number, len(before) // 4, len(ids) // 4)
                number += 1
                if len(packer.done) >= 2000:
                    yield ready()
        packer.finish()
        yield ready()

    return docs.select(*columns).mapInPandas(
        run, "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary")


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each token of every document lie in the packed sequences?"""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
