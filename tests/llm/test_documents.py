"""Operators on whole documents against brute force, on given tables and odd rows."""

import collections
import itertools
import os
import re

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from netvigil.llm import components, mixing, neardup, packing, pseudonyms, quality_model, quality_rules, topk

SCHEMA = "doc_id long, text string"
# Made-up texts: null, empty, blank, very short, very long, repeated rows, no id.
ODD = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "a b c d e " * 50_000), (6, "x y z w v u"), (6, "x y z w v u"),
       (None, "one two")]


def _words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_match_brute_force(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").select("doc_id", "text").collect()
    sets = {}
    for d in docs:
        w = _words(d.text)
        sets[d.doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    having = collections.defaultdict(list)
    for i, s in sets.items():
        for x in s:
            having[x].append(i)
    common = collections.Counter(p for ids in having.values() for p in itertools.combinations(sorted(ids), 2))
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for (a, b), n in common.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            a, b = root(a), root(b)
            group[max(a, b)] = min(a, b)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.document_groups(spark, data_dir("odd")).collect()}
    assert got == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_duplicates_of_odd_rows(table):
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in neardup.near_duplicates(table(ODD, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 5, 5), (6, 2, 6), (6, 2, 6), (None, 1, 4)], key=str)
    kept = neardup.drop_near_copies(table(ODD, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6]
    assert neardup.near_duplicates(table([], SCHEMA)).count() == 0


def _edited_copies(n):
    """Made-up texts: an original and copies with eight other words each, 82% like it and 68% like each other."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(words))]
    for i in range(1, n + 1):
        own = list(words)
        for k in range(8):
            own[50 * k + int(rng.integers(5, 45))] = f"new{i}x{k}"
        rows.append((i, " ".join(own)))
    return rows


def test_copies_edited_independently_join_their_original(table):
    got = neardup.near_duplicates(table(_edited_copies(400), SCHEMA)).collect()
    assert {r.component_id for r in got} == {0}


def test_rare_shingles_find_every_alike_pair(table):
    docs = table(_edited_copies(60), SCHEMA)
    nodes = docs.select("doc_id", "doc_id").toDF("node", "group")
    pairs = neardup.rare_pairs(nodes, docs, 5, 80)
    assert {(0, i) for i in range(1, 61)} <= {(r.a, r.b) for r in pairs.collect()}


def test_components_of_a_long_chain(table):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3), (101, 100)]
    got = {r.node: r.component for r in components.components(table(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_rules_match_plain_python(spark):
    got = {r.doc_id: r for r in quality_rules.document_rules(spark, data_dir("odd")).collect()}
    for d in spark.read.parquet(data_dir("odd") + "/documents.parquet").collect():
        text = d.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {p for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for p in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[d.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_boilerplate_depletes_documents(table):
    footer = "all rights reserved by the owner of this page today ok"
    rows = [(i, "h", f"{footer}\n" + " ".join(chr(97 + i // 5) * (k + 1) + chr(97 + i % 5) for k in range(40))) for i in range(30)]
    rows += [(100, "h", footer), (101, None, footer), (102, "h", None)]
    got = {r.doc_id: r for r in quality_rules.judge(table(rows, "doc_id long, source string, text string")).collect()}
    assert all(got[i].kept and got[i].boilerplate_words == 11 for i in range(30))
    assert not got[100].kept and not got[100].base_failed and got[101].kept and got[102].base_failed


def test_documents_around_one_block_count_each(table):
    block = " ".join(f"b{'x' * k}" for k in range(85))
    # made-up texts: 40 documents that are mostly one block, 360 others, and 40 copies of one page
    rows = [(i, "h", block + "\n" + " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{'y' * k}" for k in range(15))) for i in range(40)]
    rows += [(i, "h", " ".join(f"{'z' * (i % 20 + 1)}{'v' * (i // 20)}{'u' * k}" for k in range(30))) for i in range(100, 460)]
    rows += [(i, "h", " ".join(f"c{'w' * k}" for k in range(30)) + " " * (i % 3)) for i in range(500, 540)]
    got = {r.doc_id: r for r in quality_rules.judge(table(rows, "doc_id long, source string, text string")).collect()}
    assert not any(got[i].kept for i in range(40))
    assert all(r.kept for i, r in got.items() if i >= 100)


def test_lines_of_a_large_host_have_an_absolute_limit(table):
    block = " ".join(f"b{'x' * k}" for k in range(40))

    def text(i):
        own = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}{'y' * k}" for k in range(10))
        return f"{block}\n{own[:7]}" if i < 1100 else own

    # a third of all rows are of one host, and 4.4% of those are mostly one block
    rows = table([(i, text(i)) for i in range(1100)], SCHEMA).selectExpr("doc_id", "'big' source", "text")
    rest = rows.sparkSession.range(1100, 75000).selectExpr(
        "id doc_id", "if(id < 25000, 'big', concat('s', id % 50)) source", "concat_ws(' ', transform(sequence(1, 12), k -> md5(concat(id, '-', k)))) text")
    got = quality_rules.judge(rows.union(rest)).where("doc_id < 1100")
    assert got.where("kept").count() == 0 and got.where("boilerplate_words = 40").count() == 1100


def test_mix_meets_targets(spark, table):
    got = mixing.mixed_documents(spark, data_dir("odd")).collect()
    assert all(r.taken <= 2 * r.size for r in got)
    assert abs(sum(r.taken for r in got) - 1.5 * sum(r.size for r in got)) < 25  # under a word a source
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed_documents(spark, data_dir("odd")).collect()))
    docs = table([(*r, None) for r in ODD], SCHEMA + ", source string")
    whole = mixing.mix_whole(docs)
    assert whole.columns == docs.columns and {r.doc_id for r in whole.collect()} <= {4, 5, 6, None}
    assert mixing.mix_whole(docs.limit(0)).count() == 0


def test_whole_documents_come_interleaved_by_source(table):
    docs = table([(i, "w " * 2000, "abc"[i // 60]) for i in range(180)], SCHEMA + ", source string")
    got = [r.source for r in mixing.mix_whole(docs).collect()]
    assert len(got) > 250 and all(set(got[i:i + 40]) == set("abc") for i in range(len(got) - 40))


def test_search_matches_full_products(table):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [None] * 8), (1002, [1]), (None, [1] * 8)]
    found = topk.top_k(table(rows, "vec_id long, vector array<long>"), topk.F.col("vec_id") % 20 == 0, k=5,
                       query_rows=7, shard_rows=30, fan_in=3)
    got = collections.defaultdict(list)
    for r in sorted(found.collect()):
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        assert got[q] == [(i, scores[i]) for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]


@pytest.mark.parametrize("largest", [0, 127, 128, 40_000, 2 ** 31, 2 ** 62])
def test_packed_matrices_come_back(largest):
    matrix = np.array([[largest, -largest, 1], [0, 5, -7]], dtype=np.int64)
    assert (topk.unpacked(topk.packed(matrix), 2, 3) == matrix).all()


def test_packing_round_trip(table):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    from tokenizers import Tokenizer
    file = packing.tokenizer_path()
    texts = [*ODD[:5], (7, "Hello, World! it's <|endoftext|> 42 <|im_start|>"), (8, "Ünïcode… straße 漢字 I'LL")]
    pieces = packing.pack(table([(*t, "Say it:") for t in texts], SCHEMA + ", prompt string"), file, tokens=512,
                          segments=4, loss_tokens=400, prompt="prompt").collect()
    ids = collections.defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) // 4
        ids[p.doc_id] += p.ids
    plain = Tokenizer.from_file(file)
    for i, text in texts:
        want = [*plain.encode("Say it:", add_special_tokens=False).ids, *plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(ids[i], "<u4").tolist() == want
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        own = list(own)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 512 and len(own) <= 4 and sum(p.loss_tokens for p in own) <= 400


def test_pseudonyms_keep_format_and_links(table):
    # Made-up personal data.
    texts = ["call +1 (017) 555-7713", "card 4111111111111111 or 4111 1111 1111 1111", "not one 4111111111111112", "31.02.2001",
             "born 1984-02-29", "at 10.20.30.40.", "to ann.lee7@mail.example.com", None, "", "no data, 3 apples"]
    got = [r.text for r in pseudonyms.pseudonymise(table(list(enumerate(texts)), SCHEMA), "k").orderBy("doc_id").collect()]
    assert got[2:4] == texts[2:4] and got[7:] == texts[7:]
    for i in (0, 1, 4, 5, 6):
        assert got[i] != texts[i]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", got[0])
    plain, spaced = re.fullmatch(r"card (\d{16}) or ([\d ]{19})", got[1]).groups()
    assert plain == spaced.replace(" ", "")


def test_number_permutation_is_one_to_one(spark):
    moved = spark.range(72).select(pseudonyms.permute_number(pseudonyms.F.col("id"), pseudonyms.F.lit(8), pseudonyms.F.lit(9), "k").alias("n"))
    assert sorted(r.n for r in moved.collect()) == list(range(72))


def test_remembered_words_give_the_tokenizers_ids(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)  # so that words pass from one generation to the next
    encoder = packing.WordEncoder(packing.tokenizer_path())
    # made-up texts with letters that normalising splits or joins, marks, digits and special tokens
    texts = ["plain words, plain words!", "\u0958\u0958 abc \u0130x", "e\u0301a \u1100\u1161 don't 's", "A<|endoftext|>b C",
             "", None, "x1y2 (942) \u00df***", "Plain WORDS again"]
    for text in texts + texts:
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == ids


def test_slashed_dates_keep_apart(spark):
    days = spark.range(36524).selectExpr("date_add(date'1900-01-01', cast(id as int)) d")
    dates = days.selectExpr("date_format(d, 'MM/dd/yyyy') text").union(days.selectExpr("date_format(d, 'dd/MM/yyyy')")).distinct()
    moved = pseudonyms.pseudonymise(dates.withColumn("old", F.col("text")), "k").cache()
    n = moved.count()
    assert moved.select("text").distinct().count() == n == 58_648
    assert moved.join(dates, "text", "left_anti").count() == 0 and moved.where("text = old").count() < 50
    moved.unpersist()


def test_sketches_never_rule_out_alike_sets():
    rng = np.random.default_rng(2)
    for n in (3, 10, 100, 3000):
        a = rng.integers(0, 2 ** 63, n).astype(np.uint64)
        for edits in {0, 1, n // 10, n // 5, n}:
            b = np.concatenate([a[edits:], rng.integers(0, 2 ** 63, edits).astype(np.uint64)])
            apart = int(np.bitwise_count(neardup.parity_sketch(a) ^ neardup.parity_sketch(b)).sum())
            shared = n - edits
            assert apart <= 2 * edits
            assert (100 * shared >= 80 * (2 * n - shared)) == (shared >= neardup.least_shared(2 * n, 80))


@pytest.mark.parametrize("before", ["", "long " * 900_000])
def test_texts_of_few_words(table, before):
    # made-up texts of 0 to 6 words, alone and after a chunk of their own
    for n in range(7):
        rows = [(1, before)] * bool(before) + [(2, "a b c d e f"[:2 * n])]
        docs = table(rows, SCHEMA)
        got = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
        assert got[2].n_shingles == (0 if not n else max(1, n - 4))
        rules = {r.doc_id: r for r in quality_rules.judge(docs.selectExpr("*", "'h' source")).collect()}
        assert (rules[2].n_words, rules[2].n_repeat_words) == (n, 0)


def test_boilerplate_words_are_split_like_all_words(table):
    # made-up pages whose footer has ideographic spaces, which don't part words
    footer = "\u3000".join(f"f{'x' * k}" for k in range(30))
    rows = [(i, "h", footer + "\n" + " ".join(chr(97 + i) * (k + 1) for k in range(20))) for i in range(20)]
    got = quality_rules.judge(table(rows, "doc_id long, source string, text string")).collect()
    assert all(r.kept and r.boilerplate_words == 1 and r.n_words == 21 for r in got)


def test_stages_keep_clashing_columns_and_large_ids(table):
    # made-up columns with the names that operators might give their own
    text = " ".join(f"word{i}" for i in range(40))
    names = ["score", "predicted", "_kept", "kept_id", "_place", "place", "taken_id", "size"]
    docs = table([(i, None if i == 5 else f"{text} {i}" * (i + 1), "s", *range(8)) for i in range(6)] + [(2 ** 60 + 1, "other " + text[::-1], None, *range(8)), (None, text[5:99], "s", *range(8))],
                 SCHEMA + ", source string, " + ", ".join(f"{n} int" for n in names))
    known = {tuple(r) for r in docs.collect()}
    labels = table([(0, 1)], "doc_id long, quality int")
    stages = [lambda d: quality_model.keep_good(d, labels), neardup.drop_near_copies, lambda d: pseudonyms.pseudonymise(d, "k"), mixing.mix_whole]
    for stage in stages:
        out = stage(docs)
        rows = {tuple(r) for r in out.collect()}
        assert out.columns == docs.columns and rows and rows <= known and 2 ** 60 + 1 in {r[0] for r in rows}
