"""Exact nearest vectors by tiled matrix products.

Queries and candidates are packed into blocks, one row each. Every pair of a query block
and a candidate shard is a tile: one matrix product, from which only each query's best
candidates go on. Lists of a query's tiles are merged `fan_in` at a time, so no task sees
more than fan_in * k rows of a query, however many shards there are.

The work is queries times candidates by nature; tiles bound the memory of a task, and a
block is copied once for each block of the other side.

Odd rows: vectors that are null, or hold a null or non-finite component, take no part;
vectors only meet vectors of the same length; equal scores go to the smaller id; a repeated
id counts once, with its smallest vector; a null id takes no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.storage import materialise

EXACT = 2 ** 53


def packed(matrix: np.ndarray) -> bytes:
    """A matrix of whole numbers in the smallest type that holds them all."""
    low, high = int(matrix.min()), int(matrix.max())
    fits = next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return matrix.astype(fits).tobytes()


def unpacked(data: bytes, rows: int, dim: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * dim)}").reshape(rows, dim).astype(np.int64)


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """(dim, block, ids, matrix) with about `rows` vectors of whole numbers each."""
    counted = vectors.groupBy("dim").agg(F.greatest(F.lit(1), F.ceil(F.count("*") / rows)).alias("blocks"))
    keyed = vectors.join(counted, "dim").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))

    def together(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        return pd.DataFrame({"dim": part["dim"].iloc[:1], "block": part["block"].iloc[:1],
                             "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                             "matrix": [packed(np.stack(part["vector"].to_list()).astype(np.int64))]})

    blocks = keyed.select("dim", "block", "vec_id", "vector").groupBy("dim", "block").applyInPandas(
        together, "dim int, block long, ids binary, matrix binary")
    return materialise(blocks, name)


def _for_each_block(blocks: DataFrame, others: DataFrame, name: str) -> DataFrame:
    last = others.groupBy("dim").agg(F.max("block").alias("_last"))
    return blocks.join(last, "dim").withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), "_last"))).drop("_last")


def tile_best(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, candidate, score) of each query's k best candidates but itself; c_ids ascend."""
    if len(q) and len(c) and float(np.abs(q).max()) * float(np.abs(c).max()) * q.shape[1] < EXACT:
        scores = np.rint(q.astype(float) @ c.astype(float).T).astype(np.int64)
    else:
        scores = q @ c.T
    lowest = np.iinfo(np.int64).min
    scores[q_ids[:, None] == c_ids[None, :]] = lowest
    k = min(k, len(c))
    edge = np.partition(scores, len(c) - k, axis=1)[:, len(c) - k, None]
    above, level = scores > edge, scores == edge
    chosen = (above | (level & (level.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))) & (scores > lowest)
    row, column = np.nonzero(chosen)
    return q_ids[row], c_ids[column], scores[row, column]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, query_rows: int = 1024, shard_rows: int = 8192,
          fan_in: int = 32) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product, for each query.

    `vectors` has vec_id and vector, an array of whole numbers; `is_query` marks queries.
    """
    sound = (vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
             .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector")).where("dim > 0"))
    queries = _blocks(sound.where(is_query), query_rows, "query_blocks")
    shards = _blocks(sound, shard_rows, "shards")
    # each side once for every block of the other, so that tiles spread over all tasks
    tiles = _for_each_block(shards, queries, "q_block").join(
        _for_each_block(queries.select("dim", F.col("block").alias("q_block"), F.col("ids").alias("q_ids"),
                                       F.col("matrix").alias("q_matrix")), shards, "block"), ["dim", "block", "q_block"])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for t in b.itertuples(index=False):
                q_ids, ids = np.frombuffer(t.q_ids, np.int64), np.frombuffer(t.ids, np.int64)
                found = tile_best(q_ids, unpacked(t.q_matrix, len(q_ids), t.dim), ids, unpacked(t.matrix, len(ids), t.dim), k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found))).assign(shard=t.block)

    lists = (tiles.select("dim", "block", "ids", "matrix", "q_ids", "q_matrix")
             .mapInPandas(best, "query_id long, vec_id long, score long, shard long")
             .groupBy("query_id", "shard").agg(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")).alias("best")))
    count = shards.groupBy("dim").count().agg(F.max("count")).first()[0] or 1
    while True:
        count = -(-count // fan_in)
        lists = (lists.groupBy("query_id", F.floor(F.col("shard") / fan_in).alias("shard") if count > 1 else F.lit(0).alias("shard"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
        if count == 1:
            return lists.select("query_id", F.posexplode("best").alias("rank", "b")).select(
                "query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.minus")).alias("score"))


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """An array of numbers as whole multiples of 1 / scale; null if a component is null or not finite."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, on exact fixed-point scores."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
