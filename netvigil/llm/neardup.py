"""Groups of near-duplicate documents by a MinHash LSH forest.

1. Each document's set of word shingles gives MinHash values, `depth` for each of
   `trees` orders. Documents with equal sets form a class, represented by one of them.
2. Every order sorts the representatives by their MinHash values. Documents that are near
   each other in an order and share a long enough prefix are candidates. A region of
   documents with a common prefix deepens while it holds more than `region_docs`, so
   sparse regions accept short prefixes and crowded ones ask for long ones. Each document
   meets at most 2 * `neighbours` others per order: this work grows with the number of
   documents, not with the square of a group's size.
   A parity sketch of each set turns away pairs that can't be alike enough, and no others.
3. Candidates are confirmed on their full shingle sets, and links joined to groups.
4. Steps 2 and 3 run again with a wider view (`far_neighbours`), now only for pairs of
   different groups. That finds a document whose few links lead into a crowd of copies.
   In a region too crowded for this view, each document also meets the region's centre,
   the one that shares most regions with others: mostly the original of edited copies.
5. Crowded regions that still hold several groups may hide links. Their documents are
   joined on their rarest shingles, as many as two sets that are alike enough cannot both
   differ in. So no such pair is missed, however large the region. The join itself passes over
   pairs that too few shingles are left for after the shared one, or that their sketches rule out.

The range partitions of step 2 break ties by a hash of the document id and the order, so
thousands of alike documents spread over tasks like any others, and have new neighbours in
each order. A pair at the edge of two partitions is missed in that one order only.

Odd rows: a null text or one without words has an empty set and stands alone. A text with
fewer words than a shingle is one shingle as a whole. Repeated rows of one id are one node.
A document without an id links with nothing but documents of equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.components import components
from netvigil.llm.storage import free_name, materialise
from netvigil.llm.words import constants, mix, word_chunks

LEAST_DEPTH = 2
_ROWS = 4096
SKETCH_BITS = 512
_SLOTS = 1 << 20  # for shingle counts, which only order the shingles: shared slots cost time, not links
_SPLIT = 512      # rows of one shingle on one side of a task's join


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of `SKETCH_BITS` slots: whether an odd number of shingles falls there.

    Shared shingles cancel out, so two sets differ in at least as many shingles as sketch bits.
    """
    return np.packbits((np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1).astype(bool))


def least_shared(total, percent: int):
    """How many shingles two sets of `total` shingles together must share to be alike enough."""
    return -(-percent * total // (100 + percent))


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z."""
    place = constants(size, seed=3)
    for _, hashes, offsets in word_chunks(texts, lower=True):
        rolled = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
        for k in range(size if len(rolled) else 0):
            rolled += hashes[k:len(hashes) - size + 1 + k] * place[k]
        rolled = mix(rolled)
        for start, end in zip(offsets[:-1], offsets[1:]):
            if end - start >= size:
                yield np.unique(rolled[start:end - size + 1])
            elif end > start:  # too short for a shingle: the whole sequence, marked by its length
                few = (hashes[start:end] * place[:end - start]).sum(dtype=np.uint64)
                yield mix(np.array([few + np.uint64(end - start)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def minhash(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 16-bit value for each factor, of the smallest product with any shingle."""
    low = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(top), _ROWS):
        np.minimum(low, (top[i:i + _ROWS, None] * factors).min(axis=0), out=low)
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")


def signatures(docs: DataFrame, size: int, trees: int, depth: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, minhashes, sketch): equal sets have equal set_a and set_b."""
    factors = (constants(trees * depth, seed=4) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for s in shingle_sets(b.column("text").to_pylist(), size):
                sums = s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)
                out.append((len(s), *(int(x.astype(np.int64)) for x in sums), minhash(s, factors).tobytes(), parity_sketch(s).tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.record_batch([b.column("doc_id"), *(pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds))],
                                  ["doc_id", "n_shingles", "set_a", "set_b", "minhashes", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, minhashes binary, sketch binary")


def candidates(signed: DataFrame, trees: int, depth: int, neighbours: int, region_docs: int,
               percent: int) -> DataFrame:
    """Distinct pairs (a, b) of nodes of different groups that are prefix neighbours in an order."""
    width = 2 * depth
    orders = (signed.select("node", "group", "n", "minhashes", "sketch", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
              .select("tree", F.expr(f"substring(minhashes, tree * {width} + 1, {width})").alias("prefix"), "node", "group", "n", "sketch",
                      F.xxhash64("tree", "node").alias("tie"))
              .repartitionByRange("tree", "prefix", "tie").sortWithinPartitions("tree", "prefix", "tie"))

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for b in batches:
            rows = b if last is None else pd.concat([last, b], ignore_index=True)
            last = rows.iloc[-neighbours:]
            n = len(rows)
            keys = np.column_stack([rows["tree"].to_numpy(np.uint16),
                                    np.frombuffer(b"".join(rows["prefix"]), dtype=">u2").reshape(n, depth)])
            node, group, count = rows["node"].to_numpy(), rows["group"].to_numpy(), rows["n"].to_numpy()
            sketch = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint64).reshape(n, -1)

            def shared(gap: int) -> np.ndarray:
                """Length of the common prefix of each row and the one `gap` rows on."""
                return np.cumprod(keys[gap:] == keys[:-gap], axis=1).sum(axis=1) - 1

            need = np.full(n, depth)
            after = shared(1)
            for level in range(depth - 1, LEAST_DEPTH - 1, -1):
                region = np.concatenate(([0], np.cumsum(after < level)))
                need[np.bincount(region)[region] <= region_docs] = level
            for gap in range(1, min(neighbours, n - 1) + 1):
                close = (shared(gap) >= need[gap:]) & (group[gap:] != group[:-gap])
                close = np.flatnonzero(close)
                differ = np.bitwise_count(sketch[close + gap] ^ sketch[close]).sum(axis=1)
                total = count[close + gap] + count[close]
                close = close[differ <= total - 2 * least_shared(total, percent)]
                a, c = node[close + gap], node[close]
                yield pd.DataFrame({"a": np.minimum(a, c), "b": np.maximum(a, c)})

    return orders.mapInPandas(pair, "a long, b long").distinct()


def crowded_regions(signed: DataFrame, trees: int, depth: int, neighbours: int) -> DataFrame:
    """(region, node, group, n) of regions with several groups and too many nodes to all meet."""
    start = f"substring(minhashes, tree * {2 * depth} + 1, {2 * LEAST_DEPTH})"
    rows = (signed.select("node", "group", "minhashes", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
            .select(F.expr(f"xxhash64(tree, {start})").alias("region"), "node", "group"))
    crowded = (rows.groupBy("region").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
               .where((F.col("n") > neighbours + 1) & (F.col("low") < F.col("high"))).select("region", "n"))
    return rows.join(crowded, "region")


def to_centres(crowded: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node and the centre of each of its regions, if of different groups."""
    weights = crowded.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = (crowded.join(weights, "node").groupBy("region")
               .agg(F.max(F.struct("weight", "node", "group")).alias("centre")))
    return (crowded.join(centres, "region").where("group <> centre.group")
            .select(F.expr("least(node, centre.node)").alias("a"), F.expr("greatest(node, centre.node)").alias("b")).distinct())


def still_apart(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, group) of the crowded regions that hold several of the new groups."""
    rows = (crowded.select("region", "node", F.col("group").alias("old")).join(groups, "node", "left")
            .select("region", "node", F.coalesce("component", "old").alias("group")))
    mixed = rows.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return rows.join(mixed.select("region"), "region").select("node", "group").distinct()


def rare_pairs(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of `nodes` (node, group) of different groups that share one of their rarest shingles.

    Every pair whose sets share at least `percent` of their union is among them.
    """
    def to_set(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"node": b["doc_id"].to_numpy(), "group": b["group"].to_numpy(), "shingles": [
                s.tobytes() for s in shingle_sets(list(b["text"]), size)]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            slots, n = np.unique(np.frombuffer(b"".join(b["shingles"]), np.uint64) % np.uint64(_SLOTS), return_counts=True)
            yield pd.DataFrame({"slot": slots.astype(np.int64), "n": n})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"slots": [b["slot"].to_numpy(np.int64).tobytes()], "counts": [b["n"].to_numpy(np.int64).tobytes()]})

    sets = materialise(docs.select("doc_id", "text").join(nodes.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id")
                       .mapInPandas(to_set, "node long, group long, shingles binary"), "shingle_sets")
    counted = sets.select("shingles").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = np.zeros(_SLOTS, dtype=np.int64)
    for r in counted.mapInPandas(pack, "slots binary, counts binary").toLocalIterator():
        counts[np.frombuffer(r["slots"], np.int64)] = np.frombuffer(r["counts"], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    words = SKETCH_BITS // 64

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for node, group, own in zip(b["node"], b["group"], b["shingles"]):
                own = np.frombuffer(own, np.uint64)
                often = shared.value[own % np.uint64(_SLOTS)]
                first = np.lexsort((own, often))[:len(own) + 1 - least_share(len(own), percent)]
                place = np.flatnonzero(often[first] > 1)  # the others are in no second set
                first = first[place]
                yield pd.DataFrame({"shingle": own[first].astype(np.int64), "splits": 1 + often[first] // _SPLIT, "node": node, "group": group,
                                    "n": len(own), "left": len(own) - place} | dict(zip(sketch, parity_sketch(own).view(np.int64))))

    sketch = [f"s{i}" for i in range(words)]
    rare = materialise(sets.mapInPandas(rarest, "shingle long, splits long, node long, group long, n long, left long, "
                                        + ", ".join(f"{c} long" for c in sketch)), "rare_shingles")
    one = rare.select("shingle", F.expr("pmod(xxhash64(node), splits)").alias("split"), "node", "group", "n", "left", *sketch).alias("one")
    two = rare.select("shingle", F.explode(F.expr("sequence(0L, splits - 1)")).alias("split"), "node", "group", "n", "left", *sketch).alias("two")
    need = f"(({percent} * (one.n + two.n) + {99 + percent}) div {100 + percent})"
    differ = " + ".join(f"bit_count(one.{c} ^ two.{c})" for c in sketch)
    return (one.join(two, F.expr("one.shingle = two.shingle and one.split = two.split and one.node < two.node and one.group <> two.group"
                                 f" and least(one.left, two.left) >= {need} and {differ} <= one.n + two.n - 2 * {need}"))
            .select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct())


def least_share(n: int, percent: int) -> int:
    """How many of its n shingles a set must share with any other to be alike enough."""
    return -(-percent * n // 100)


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets share at least `percent` of their union."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def to_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = list(shingle_sets(b.column("text").to_pylist(), size))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
            values = np.concatenate([np.zeros(0, dtype=np.uint64), *sets]).view(np.int64)
            yield pa.record_batch([b.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))], ["node", "shingles"])

    # The ids grow with the table, so they are joined by a shuffle at any size.
    sets = docs.select("doc_id", "text").join(involved.hint("merge"), "doc_id").mapInArrow(to_set, "node long, shingles array<long>")
    sets = materialise(sets, "shingle_sets")
    common = F.size(F.array_intersect("left_set", "right_set"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left_set")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right_set")), "b")
            .where((100 + percent) * common >= percent * (F.size("left_set") + F.size("right_set"))).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, trees: int = 20,
                    depth: int = 6, neighbours: int = 2, far_neighbours: int = 16,
                    region_docs: int = 64) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_shingles, component_id and kept.

    component_id is the smallest doc_id that links of at least `percent` similarity reach;
    kept marks that document.
    """
    signed = materialise(signatures(docs, shingle_words, trees, depth), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n"), F.min("minhashes").alias("minhashes"),
                    F.min("sketch").alias("sketch")))
    classes = materialise(classes, "classes")
    nodes = classes.where("node is not null").select("node", F.col("node").alias("group"), "n", "minhashes", "sketch")
    pairs = materialise(candidates(nodes, trees, depth, neighbours, region_docs, percent), "pairs")
    groups = components(confirm(pairs, docs, shingle_words, percent))
    nodes = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("group"), "n", "minhashes", "sketch")
    crowded = materialise(crowded_regions(nodes, trees, depth, far_neighbours), "crowded")
    pairs = candidates(nodes, trees, depth, far_neighbours, region_docs, percent).union(to_centres(crowded)).distinct()
    more = confirm(materialise(pairs, "pairs"), docs, shingle_words, percent)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    apart = materialise(still_apart(crowded, groups), "apart")
    if not apart.isEmpty():
        pairs = materialise(rare_pairs(apart, docs, shingle_words, percent), "pairs")
        more = confirm(pairs, docs, shingle_words, percent)
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    found = (classes.select("set_a", "set_b", "node").join(groups, "node", "left")
             .select("set_a", "set_b", F.coalesce("component", "node").alias("component")))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, on four-word shingles?"""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns."""
    name = free_name(docs, "kept_id")
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(name))).select(*docs.columns).dropDuplicates(["doc_id", "text"])
