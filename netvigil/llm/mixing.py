"""Mixing document sources to target weights by a low-discrepancy schedule.

1. `targets` turns weights into words per source. No source gives more than `most` times
   its size; what it cannot give goes to the others by weight.
2. `schedule` deals slots to sources: slot i has the golden-ratio point frac(i * phi), and
   the source whose stretch of the cumulated targets holds the point gets the slot. Any
   run of slots so has the sources close to their shares. Slots are ranked per source.
3. `mix` lays each source's documents, shuffled by a hash of their id, end to end (and
   round again, where the target exceeds the size), cuts this line into as many equal
   blocks as the source has slots, and joins blocks to slots by rank.

Only ids and sizes are shuffled, never texts. A source with most of the documents or of
the slots is totalled in parts (see `running`). Sources themselves, one row each, are
sorted in one window.

Odd rows: documents without words take no part (taken 0); a null source is a source of
its own; repeated rows are documents of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netvigil.llm.running import running_total
from netvigil.llm.storage import free_name, materialise
from netvigil.llm.words import WORD_PATTERN

GOLDEN = 0.6180339887498949
_PARTS = 1024    # of a source's shuffled documents
_RUN = 65536     # slots in one part of the schedule
_CELLS = 256     # of the unit interval, to join points with sources on equal keys


def sized(docs: DataFrame) -> DataFrame:
    """`docs` with `size`, the number of words of the whole text."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"))


def targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`sources` (source, source_size, weight) with `target`, in words.

    The targets sum to `share` of all sizes. Sources are capped in the order in which a
    rising common level, times their weight, would meet `most` times their size.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_limit", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cap = most * F.col("source_size")
    return (sources.withColumn("_limit", cap / F.col("weight"))
            .withColumn("_left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
            .withColumn("_level", F.col("_left") / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("_free", F.when(F.col("_level") < F.col("_limit"), F.col("_level")))
            .withColumn("target", F.coalesce(F.least(cap, F.max("_free").over(everything) * F.col("weight")), cap))
            .drop("_limit", "_left", "_level", "_free"))


def schedule(spark: SparkSession, shares: DataFrame, n_slots: int) -> DataFrame:
    """(source, slot, rank, n_slots): the slots of each source, ranked from 0.

    A source too small for any point gets one slot, after the others.
    """
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (shares.where("target > 0").withColumn("high", F.sum("target").over(upto) / F.sum("target").over(total))
                 .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy(F.col("source").asc_nulls_last())), F.lit(0.0)))
                 .withColumn("last", F.row_number().over(Window.orderBy(F.col("source").desc_nulls_first())) == 1)
                 .select("source", "low", F.when(F.col("last"), 2.0).otherwise(F.col("high")).alias("high")))
    cells = stretches.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))))
    points = (spark.range(n_slots).select(F.col("id").alias("slot"), F.expr(f"(id * {GOLDEN}D) % 1").alias("point"))
              .withColumn("cell", F.floor(F.col("point") * _CELLS)))
    dealt = points.join(cells, "cell").where("point >= low and point < high").select("source", "slot")
    missed = (stretches.join(dealt.groupBy(F.col("source").alias("_dealt")).agg(F.count("*").alias("n")),
                             F.col("source").eqNullSafe(F.col("_dealt")), "left").where("n is null")
              .select("source", (F.lit(n_slots) + F.row_number().over(Window.orderBy("low")) - 1).cast("long").alias("slot")))
    slots = dealt.union(missed).withColumn("_run", F.floor(F.col("slot") / _RUN))
    ranked = running_total(slots, "source", "_run", ["slot"], F.lit(1), "rank").drop("_run")
    counts = ranked.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("n_slots"))
    return ranked.join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix(sizes: DataFrame, shares: DataFrame, block_words: int = 4096) -> DataFrame:
    """The pieces that the mix takes of each document, and one empty piece for those it passes over.

    `sizes`: doc_id, source, size. `shares`: source, target. Returns doc_id, source, size,
    row (a number that tells repeated rows apart), lap (times round the source), slot,
    start and length (in words, within the document); slot is null in an empty piece.
    The mix reads the pieces by slot, lap and row.
    """
    spark = sizes.sparkSession
    words = shares.agg(F.sum("target")).first()[0] or 0.0
    slots = materialise(schedule(spark, shares, max(1, round(words / block_words))), "slots")
    line = (sizes.withColumn("_hash", F.xxhash64("doc_id")).withColumn("_part", F.pmod("_hash", F.lit(_PARTS))))
    order = ["_hash", "doc_id", "size"]
    place = F.row_number().over(Window.partitionBy("source", "_part").orderBy(*order))
    line = (running_total(line, "source", "_part", order, F.col("size"), "begin")
            .withColumn("row", F.col("_part") * 2 ** 40 + place).drop("_hash", "_part"))
    plan = (shares.join(slots.groupBy(F.col("source").alias("_source")).agg(F.first("n_slots").alias("n_slots")),
                        F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "source_size", F.floor("target").alias("_words"),
                    F.coalesce("n_slots", F.lit(0)).alias("_blocks")))
    # [from, to): the document's place on its source's line, lap by lap, up to the target
    laps = (line.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("lap", F.explode_outer(F.expr(
                "filter(sequence(0L, greatest(0L, _words div greatest(source_size, 1L))),"
                " k -> size > 0 and begin + k * source_size < _words)")))
            .withColumn("_from", F.col("begin") + F.col("lap") * F.col("source_size"))
            .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_words"))))
    # block r of b spans the words from ceil(r * words / b) on
    pieces = (laps.withColumn("rank", F.explode_outer(F.expr(
        "sequence(cast(floor(_from * _blocks / _words) as long), cast(floor((_to - 1) * _blocks / _words) as long))")))
        .withColumn("_first", F.greatest("_from", F.expr("cast(ceil(rank * _words / _blocks) as long)")))
        .withColumn("_end", F.least("_to", F.expr("cast(ceil((rank + 1) * _words / _blocks) as long)"))))
    slots = slots.select(F.col("source").alias("_slot_source"), F.col("rank").alias("_rank"), "slot")
    return (pieces.join(slots, F.col("source").eqNullSafe(F.col("_slot_source")) & (F.col("rank") == F.col("_rank")), "left")
            .select("doc_id", "source", "size", "row", "lap", "slot",
                    F.coalesce(F.col("_first") - F.col("_from"), F.lit(0)).alias("start"),
                    F.greatest(F.coalesce(F.col("_end") - F.col("_first"), F.lit(0)), F.lit(0)).alias("length")))


def repeating_weights(sizes: DataFrame) -> DataFrame:
    """Sources of `sizes` by code point, null last, with the weights 5, 2, 1, 5, 2, 1 and so on."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (place % 3 + 1).cast("int"))))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document does a mix of one and a half times the corpus take?"""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = materialise(sized(docs).select("doc_id", "source", "size"), "sizes")
    shares = materialise(targets(repeating_weights(sizes)), "targets")
    taken = mix(sizes, shares).groupBy("doc_id", "source", "size", "row").agg(F.sum("length").alias("taken"))
    return (taken.join(shares.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mix_whole(docs: DataFrame) -> DataFrame:
    """The mix in whole documents: one row each time that the mix takes a document's middle word.

    Rows come in the order of the schedule, so that any run of them has the sources close to their shares.
    """
    sizes = materialise(sized(docs).select("doc_id", "source", "size"), "sizes")
    shares = materialise(targets(repeating_weights(sizes)), "targets")
    middle = F.floor(F.col("size") / 2)
    taken = (mix(sizes, shares).where((F.col("start") <= middle) & (middle < F.col("start") + F.col("length")))
             .groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(F.struct("slot", "lap", "row"))).alias("places"))
             .groupBy("doc_id").agg(F.max(F.struct(F.size("places").alias("n"), "places")).alias("most")))
    key, place = free_name(docs, "taken_id"), free_name(docs, "place")
    taken = taken.select(F.col("doc_id").alias(key), F.col("most.places").alias(place))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col(key))).withColumn(place, F.explode(place))
            .repartitionByRange(place).sortWithinPartitions(place).select(*docs.columns))
