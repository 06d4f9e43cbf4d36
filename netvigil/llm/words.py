"""Words of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing works on the UTF-8 bytes of a chunk of texts, so a
task spends no Python step per word. Chunks hold a few megabytes of text (or one text,
if that is longer), which bounds a task's memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: The same characters in a pattern for Spark's regular-expression functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 4_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int = 0) -> np.ndarray:
    """n fixed odd 64-bit multipliers."""
    start = np.uint64(seed * 1_000_003 + 1)
    steps = np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(start + steps) | np.uint64(1)


_BYTE = constants(256, seed=1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = constants(65536, seed=2)


def hash_words(buffer: bytes, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, length in bytes) of every word; `lower` takes A-Z as a-z."""
    data = np.frombuffer(buffer, dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    start, length = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return np.zeros(0, dtype=np.uint64), start, length
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    table = _BYTE_LOWER if lower else _BYTE
    weight = _PLACE[place & 0xFFFF]
    if length.max() > 0xFFFF:
        weight = weight + (place >> 16).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD92)
    return mix(np.add.reduceat(table[data[inside]] * weight, first)), start, length


def word_chunks(texts: list[str | None], lower: bool = False
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: (index of its first text, word hashes, offsets).

    The words of the chunk's text i are hashes[offsets[i]:offsets[i + 1]]. Null texts
    have no words.
    """
    begin, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "replace"))
        size += len(parts[-1]) + 1
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            hashes, start, _ = hash_words(b" ".join(parts), lower)
            ends = np.cumsum([len(p) + 1 for p in parts])
            yield begin, hashes, np.concatenate(([0], np.searchsorted(start, ends)))
            begin, size, parts = i + 1, 0, []
