"""Judging URLs by a list of allowed and blocked hosts and paths, in Spark expressions only.

An entry (host, path, verdict) covers its host and all subdomains, where the URL's path
starts with the entry's. Where several cover a URL, the longest decides.

1. The listed hosts and listed host-path pairs make a blocked Bloom filter: each key sets one
   bit in each of four words of one block. The blocks, whose number is bounded, are broadcast.
2. A URL's host and its parent domains are looked up there, then, for possible hits, the starts
   of its path. Only numbers of labels and path lengths that the list has are tried.
3. Possible hits are joined with the list itself, on equal host and path. That removes the
   filter's false positives, so the filter's size affects speed, never the result.

Each distinct URL is judged once. A list beyond the filter's intended size fills it, which
leaves more work to the exact join.

Odd rows: a null URL, or one without `://`, has an empty host and path, which nothing covers.
Entries without a host cover nothing; a null path counts as empty. Of entries that are equal
but for the verdict, `block` holds. Repeated rows are judged alike, and an empty list leaves
every URL with the default verdict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 12   # at 256 bits a block, about 0.1% of other keys pass
MOST_BLOCKS = 1 << 18  # 40 bytes each
_BROADCAST_ENTRIES = 100_000
_WORDS = ["_w0", "_w1", "_w2", "_w3"]


def url_host(url: Column) -> Column:
    """From the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _key_hash(host: Column, path: Column | None = None) -> Column:
    return F.xxhash64(F.lit("host"), host) if path is None else F.xxhash64(F.lit("path"), host, path)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(blocks))


def _bit(key: Column, word: int) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 6 * word).bitwiseAND(63).cast("int"))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """(_block, four words of 64 bits) of the blocks in use, from `keys` (key)."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("_block")).agg(
        *[F.bit_or(_bit(F.col("key"), i)).alias(w) for i, w in enumerate(_WORDS)])


def possible(rows: DataFrame, blocks: DataFrame, n: int) -> DataFrame:
    """The rows whose `key` may be in the filter."""
    bits = [F.col(w).bitwiseAND(_bit(F.col("key"), i)) != 0 for i, w in enumerate(_WORDS)]
    return (rows.withColumn("_block", _block(F.col("key"), n)).join(F.broadcast(blocks), "_block")
            .where(reduce(lambda a, b: a & b, bits)).select(*rows.columns))


def covering_entries(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of each of the distinct `urls` (host, path) that an entry covers.

    `entries`: host, path, verdict. `rule` is the entry's host and path together.
    """
    listed = (entries.where("host is not null and host <> ''").select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
              .groupBy("host", "path").agg(F.max(F.col("verdict") == "block").alias("blocked"), F.min("verdict").alias("verdict"))
              .select(F.col("host").alias("listed_host"), F.col("path").alias("listed_path"),
                      F.when(F.col("blocked"), "block").otherwise(F.col("verdict")).alias("verdict")))
    about = listed.agg(F.count("*").alias("n"), F.collect_set(F.size(F.split("listed_host", r"\."))).alias("labels"),
                       F.collect_set(F.length("listed_path")).alias("lengths")).first()
    keys = listed.select(F.explode(F.array(_key_hash(F.col("listed_host")), _key_hash(F.col("listed_host"), F.col("listed_path")))).alias("key"))
    n = max(1, min(MOST_BLOCKS, 2 * about.n // KEYS_PER_BLOCK))
    blocks = bloom_filter(keys, n)

    def numbers(found: list[int]) -> Column:
        return F.array(*[F.lit(i) for i in sorted(found)]) if found else F.array().cast("array<int>")

    domains = F.filter(numbers(about.labels), lambda i: i <= F.size(F.split("host", r"\.")))
    domain = F.explode(F.transform(domains, lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i)))
    hosts = possible(urls.select("host", "path", domain.alias("listed_host")).withColumn("key", _key_hash(F.col("listed_host"))), blocks, n)
    starts = F.filter(numbers(about.lengths), lambda i: i <= F.length("path"))
    start = F.explode(F.transform(starts, lambda i: F.left(F.col("path"), i)))
    starts = hosts.select("host", "path", "listed_host", start.alias("listed_path"))
    hits = possible(starts.withColumn("key", _key_hash(F.col("listed_host"), F.col("listed_path"))), blocks, n).drop("key")
    exact = F.broadcast(listed) if about.n <= _BROADCAST_ENTRIES else listed.hint("shuffle_hash")
    longest = F.struct(F.length("listed_host") + F.length("listed_path"), F.length("listed_host"))
    return (hits.join(exact, ["listed_host", "listed_path"]).groupBy("host", "path")
            .agg(F.max_by(F.struct(F.concat("listed_host", "listed_path").alias("rule"), "verdict"), longest).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) of each row of `pages`; where no entry covers a URL, rule is null."""
    parts = pages.select(key, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    found = covering_entries(parts.select("host", "path").where("host <> ''").distinct(), entries)
    return (parts.join(found, ["host", "path"], "left")
            .select(key, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
