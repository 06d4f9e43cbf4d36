"""The tree of conversation beginnings: what conversations share, and what sharing would save.

A node is a distinct sequence of first turns. Its members are the conversations that start
with it; all start with the root, which has no turns.

1. Every prefix of every conversation gets a 128-bit digest, a running sum of mixed turn
   hashes, so a conversation of any length streams through a task. Grouping the digests
   enumerates the nodes, with their members counted before the shuffle.
2. What a node adds to the totals of its ancestors lies with its smallest member, whose
   prefixes lead from it to the root. Conversations are dealt to shards. In each shard a minimal
   perfect hash gives every digest a slot, checked against the stored digests; counts are
   scattered into flat arrays by slot and added up through an array of parent slots, deepest
   nodes first. A shard's table is bounded: a long conversation goes on in the next one.
3. The tables' sums for a node are added up, so a node that most conversations share is one
   row from each table, whatever the number of its members.

Odd rows: null roles and texts count as empty; turns without a number come first; ties go by
a hash of role and text; repeated rows are turns of their own. Turns without a conv_id belong
to no conversation and are left out. No conversations at all give an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.storage import materialise
from netvigil.llm.words import WORD_PATTERN, constants, mix

TABLE_ROWS = 1_000_000
_TEXT = 1_000_000  # characters of joined ids in one row
_PLACE = constants(2, seed=11)
_NODE = ["a", "b"]  # the two halves of a digest


class SlotTable:
    """A minimal perfect hash: n distinct 128-bit digests to the slots 0 to n - 1.

    Each level gives a slot to the digests that have a place of its array for themselves, and
    leaves the rest to the next level. Digests that aren't in the table are told by comparison.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.digests = np.empty_like(digests)
        self.levels: list[np.ndarray] = []
        left, used = digests, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            own = slots[place]
            self.digests[own[own >= 0]] = left[own >= 0]
            used += int(alone.sum())
            left = left[own < 0]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = constants(1, seed=100 + level)[0]
        return (mix(mix(digests[:, 0] ^ seed) + digests[:, 1]) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that aren't in the table."""
        found = np.full(len(digests), -1, dtype=np.int64)
        left = np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            found[left] = slots[self._place(digests[left], level, len(slots))]
            left = left[found[left] < 0]
        found[(self.digests[found] != digests).any(axis=1)] = -1
        return found


def _lanes(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in _NODE])


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, words, ends): every prefix of every conversation.

    a and b are the prefix's digest, up_a and up_b its parent's; words counts those of its last
    text; ends marks whole conversations.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("place"), F.col("turn").cast("long").alias("turn"), said.alias("said"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    roots = (turns.select("conv_id").union(conversations.select("conv_id")).where("conv_id is not null").distinct()
             .selectExpr("conv_id", "0 place", "cast(null as long) turn", "unhex(repeat('00', 16)) said", "0L words"))
    names = ["conv_id", "depth", "a", "b", "up_a", "up_b", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, len(names)), dtype=np.int64)  # the last row: it ends if the next one begins a conversation
        for b in batches:
            conv, root = b.column("conv_id").to_numpy(), b.column("place").to_numpy() == 0
            n = len(conv)
            if not n:
                continue
            # the rows' conversations begin at `begin`; the first may have begun in an earlier batch
            begin = np.maximum.accumulate(np.where(root, np.arange(n), -1))
            depth = np.arange(n) - np.maximum(begin, 0) + np.where(begin < 0, held[-1, 1] + 1 if len(held) else 0, 0)
            hashes = np.frombuffer(b"".join(b.column("said").to_pylist()), dtype="<u8").reshape(n, 2)
            sums = mix(hashes + depth.astype(np.uint64)[:, None] * _PLACE)
            sums[root] = 0
            sums = np.cumsum(sums, axis=0, dtype=np.uint64)
            before = held[-1, 2:4].view(np.uint64) if len(held) else np.zeros(2, dtype=np.uint64)
            sums = np.where((begin < 0)[:, None], sums + before, sums - sums[np.maximum(begin, 0)])
            up = np.vstack([before, sums[:-1]])
            new = np.column_stack([conv, depth, sums.view(np.int64), up.view(np.int64), b.column("words").to_numpy()])
            rows = np.vstack([held, new])
            held = rows[-1:]
            yield _prefix_batch(rows[:-1], rows[1:, 1] == 0)
        yield _prefix_batch(held, np.ones(len(held), dtype=bool))

    def _prefix_batch(rows: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([*(pa.array(np.ascontiguousarray(c)) for c in rows.T), pa.array(ends)], [*names, "ends"])

    return (rows.union(roots).repartition("conv_id").sortWithinPartitions("conv_id", "place", F.col("turn").asc_nulls_first(), "said")
            .mapInArrow(run, ", ".join(f"{c} long" for c in names) + ", ends boolean"))


def subtree_sums(paths: DataFrame, nodes: DataFrame, table_rows: int = TABLE_ROWS) -> DataFrame:
    """(a, b, n_children, n_leaves, saved_tokens): parts of each node's totals, one row or more a node."""
    own = nodes.select("conv_id", "depth", *_NODE, F.lit(1).alias("owns"), (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    both = paths.select("conv_id", "depth", *_NODE, F.lit(0).alias("owns"), F.lit(0).cast("long").alias("leaf"),
                        F.lit(0).cast("long").alias("saved")).union(own)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for b in batches:
            waiting.append(b)
            rows += len(b)
            if rows >= table_rows:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting, rows = [], 0
        if rows:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on = None  # (conv_id, depth, sums) of a prefix whose parent comes in the next table
        for b in tables(batches):
            conv, depth, digests = b.column("conv_id").to_numpy(), b.column("depth").to_numpy(), _lanes(b)
            order = np.lexsort((digests[:, 1], digests[:, 0]))
            first = np.ones(len(order), dtype=bool)
            first[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
            table = SlotTable(digests[order[first]])
            slot, n = table.find(digests), int(first.sum())
            own = b.column("owns").to_numpy() == 1
            level, parent, owned = np.zeros(n, dtype=np.int64), np.full(n, -1), np.zeros(n, dtype=np.int64)
            level[slot] = depth
            owned[slot[own]] = 1
            # rows go from a conversation's end to its root
            step = np.flatnonzero((conv[1:] == conv[:-1]) & (depth[1:] < depth[:-1]))
            parent[slot[step]] = slot[step + 1]
            sums = np.zeros((n, 3), dtype=np.int64)  # children, leaves, saved
            sums[slot[own], 1] = b.column("leaf").to_numpy()[own]
            sums[slot[own], 2] = b.column("saved").to_numpy()[own]
            if on:
                sums[slot[np.flatnonzero((conv == on[0]) & (depth == on[1] - 1))[:1]]] += on[2]
            by_level = np.argsort(-level, kind="stable")
            for group in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1):
                group = group[parent[group] >= 0]
                np.add.at(sums, parent[group], np.column_stack([owned[group], sums[group, 1:]]))
            last = slot[-1]
            on = (conv[-1], depth[-1], np.array([owned[last], *sums[last, 1:]])) if depth[-1] and parent[last] < 0 else None
            some = sums.any(axis=1)
            yield pa.record_batch([*(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in table.digests[some].T),
                                   *(pa.array(np.ascontiguousarray(c)) for c in sums[some].T)], [*_NODE, "n_children", "n_leaves", "saved_tokens"])

    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"), F.desc("owns"))
            .mapInArrow(run, "a long, b long, n_children long, n_leaves long, saved_tokens long"))


def member_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of each node's conv_ids in `ends` (a, b, conv_id), ascending, comma-joined.

    Ids are joined in the tasks of a range partition; only the joined texts of a node meet.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, node = b.column("conv_id").to_numpy(), _lanes(b)
            cuts = np.flatnonzero((node[1:] != node[:-1]).any(axis=1)) + 1
            spans = [(i, min(i + _TEXT // 20, end)) for start, end in zip([0, *cuts], [*cuts, len(ids)]) for i in range(start, end, _TEXT // 20)]
            at = np.array([i for i, _ in spans], dtype=np.int64)
            yield pa.record_batch([*(pa.array(np.ascontiguousarray(c[at]).view(np.int64)) for c in node.T), pa.array(ids[at]),
                                   pa.array([",".join(map(str, ids[i:j].tolist())) for i, j in spans], pa.string())], [*_NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for b in batches:
            done = []
            for a, c, ids in zip(b.column("a").to_pylist(), b.column("b").to_pylist(), b.column("ids").to_pylist()):
                if (a, c) == last:
                    state.update(b",")
                else:
                    if last:
                        done.append((*last, state.hexdigest()))
                    last, state = (a, c), hashlib.sha256()
                state.update(ids.encode())
            yield _digest_batch(done)
        yield _digest_batch([(*last, state.hexdigest())] if last else [])

    def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [*_NODE, "ends_sha256"])

    return (ends.repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id")
            .mapInArrow(join, "a long, b long, first long, ids string")
            .repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(digest, "a long, b long, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, table_rows: int = TABLE_ROWS) -> DataFrame:
    """One row per node of the prefix tree of `turns` (conv_id, turn, role, text).

    conv_id: its smallest member; depth: turns; parent_conv_id: the parent's smallest member;
    n_convs: members; n_children; n_leaves: childless nodes at or below it; saved_tokens: words that
    reading each shared turn once would save, at or below it; ends_sha256: digest of the ids of
    conversations that end there. `conversations` (conv_id) adds those that may have no turns.
    """
    paths = materialise(prefixes(turns, turns.limit(0) if conversations is None else conversations), "prefixes")
    nodes = materialise(paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
        F.min("words").alias("words"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")), "nodes")
    sums = subtree_sums(paths, nodes, table_rows).withColumn("ends_sha256", F.lit(None).cast("string"))
    names = ["n_children", "n_leaves", "saved_tokens"]
    facts = (sums.unionByName(member_digests(paths.where("ends").select(*_NODE, "conv_id")), allowMissingColumns=True)
             .groupBy(*_NODE).agg(*[F.sum(c).alias(c) for c in names], F.max("ends_sha256").alias("ends_sha256")))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(facts, _NODE, "left").join(parents, ["up_a", "up_b", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *[F.coalesce(c, F.lit(0)).alias(c) for c in names],
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
