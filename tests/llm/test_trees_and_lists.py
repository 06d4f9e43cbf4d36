"""The prefix tree, the URL list and the resampling of documents against brute force."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from conftest import data_dir

from netvigil.llm import prefix_trie, resampling, url_filter

TURNS = "conv_id long, turn long, role string, text string"


def _tree(convs):
    """Brute force: convs maps a conv_id to its turns (role, text)."""
    members = collections.defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        kids = [below(k) for k in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        out[node] = (sum(k[0] for k in kids) if kids else 1, sum(k[1] for k in kids) + (len(members[node]) - 1) * words)
        return out[node]

    out = {}
    below(())
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *out[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


def _got(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect())


@pytest.mark.parametrize("table_rows", [1, 40, 1_000_000])
def test_prefix_tree_matches_brute_force(spark, table, table_rows):
    rng = np.random.default_rng(3)
    # made-up turns: few different texts, so that beginnings repeat; one long conversation and its copy
    convs = {c: [("user", ["", "a b", "b", "c  d\te"][rng.integers(4)]) for _ in range(rng.integers(0, 6))] for c in range(200)}
    convs[-5] = convs[1000] = [("bot", f"x{i % 3}") for i in range(300)]
    turns = table([(c, i, r, t or None) for c, own in convs.items() for i, (r, t) in enumerate(own)], TURNS)
    ids = table([(c,) for c in convs] + [(None,)], "conv_id long")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(min(10_000, max(3, table_rows // 4))))
    try:
        assert _got(prefix_trie.prefix_nodes(turns, ids, table_rows)) == _tree(convs)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_prefix_tree_of_odd_rows(table):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", ""), (None, 0, "user", "lost")]
    got = _got(prefix_trie.prefix_nodes(table(rows, TURNS)))
    assert got == _tree({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]})
    assert prefix_trie.prefix_nodes(table([], TURNS)).count() == 0


def test_slots_are_a_minimal_perfect_hash():
    keys = np.random.default_rng(0).integers(0, 50, (5000, 2)).astype(np.uint64)
    keys = np.unique(keys, axis=0)
    slots = prefix_trie.SlotTable(keys)
    assert sorted(slots.find(keys)) == list(range(len(keys)))
    assert set(slots.find(keys + np.uint64(50))) == {-1}
    assert len(prefix_trie.SlotTable(keys[:0]).digests) == 0


def _judge(url, entries):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in entries if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *((max(fits)[2:]) if fits else (None, "allow"))


@pytest.mark.parametrize("most_blocks", [1, 1 << 18])
def test_urls_match_brute_force(spark, table, monkeypatch, most_blocks):
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", most_blocks)
    # a made-up list, large enough for several blocks
    entries = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.com", "", "block"), ("", "/", "block"), ("net", "/fr", "block")]
    entries += [(f"h{i}.example", f"/{i}", "block") for i in range(300)]
    made_up = [None, "", "no scheme", "http://", "x://EXAMPLE.Com", "http://notexample.com/", "http://h7.example/7/a", "http://h7.example/8",
               "http://a." * 3000 + "example.org/es/", "http://example.org/es/" + "y" * 50_000, "http://a.org://b.net/fr", "http://..org/?://"]
    pages = spark.read.parquet(data_dir("odd") + "/pages.parquet").select("page_id", "url", "html")
    pages = pages.union(table([(10_000 + i, u, "") for i, u in enumerate(made_up)] * 2, "page_id long, url string, html string"))
    got = url_filter.judge_urls(pages.withColumnRenamed("html", "verdict"), table(entries, "host string, path string, verdict string"))
    want = [(r.page_id, *_judge(r.url, entries)) for r in pages.select("page_id", "url").collect()]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_url_lists_of_odd_entries(table):
    pages = table([(1, "http://a.b/c"), (2, None)], "page_id long, url string")
    kind = "host string, path string, verdict string"
    assert {r.verdict for r in url_filter.judge_urls(pages, table([], kind)).collect()} == {"allow"}
    got = url_filter.judge_urls(pages, table([("b", None, "allow"), ("b", "", "block"), (None, "/", "block")], kind)).collect()
    assert {(r.page_id, r.rule, r.verdict) for r in got} == {(1, "b", "block"), (2, None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), table([("b", "", "block")], kind)).count() == 0


def _features(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in [*words, *(" ".join(p) for p in zip(words, words[1:]))]]


def _resampled(docs, target):
    found = {i: _features(t) for i, t in docs}
    s, t = (collections.Counter(b for _, f in x for b in f) for x in (found.values(), map(_features, target)))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = {}
    for i, (n, own) in found.items():
        gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in own]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[:25 * len(able) // 100], 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows.values()))


def test_resampling_matches_brute_force(spark, table, monkeypatch):
    monkeypatch.setattr(resampling, "_CHUNK_BYTES", 200_000)
    monkeypatch.setattr(resampling, "_KNOWN_WORDS", 5000)
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"]).where("doc_id is not null")
    # made-up texts: one word of 100,000 letters between others, the same without spaces, control characters
    docs = docs.union(table([(-1, "a " + "Xy" * 50_000 + " b " + "Xy" * 50_000), (-2, "\u6f22" * 900), (-3, "\x01 1 \x01 a_b\x00c"), (-4, None), (-5, "")],
                            "doc_id long, text string"))
    target = spark.read.parquet(data_dir("odd") + "/benchmark.parquet")
    got = sorted(map(tuple, resampling.resample(docs.selectExpr("*", "1 rank", "2 score"), target).collect()))
    assert got == _resampled([tuple(r) for r in docs.collect()], [r.text for r in target.collect()])
    assert got == sorted(map(tuple, resampling.resample(docs.repartition(3), target).collect()))


def test_resampling_of_odd_rows(table):
    text = " ".join(f"w{i}" for i in range(30))
    docs = table([(1, text), (1, text), (2 ** 60 + 1, text), (None, text)], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert {r.doc_id for r in got} == {1, 2 ** 60 + 1, None} and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resampling.resample(docs.limit(0), docs).count() == 0
