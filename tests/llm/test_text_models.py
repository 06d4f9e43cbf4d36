"""Classifiers and language models: held-out accuracy, exact counts, and odd rows."""

import collections
import math
import zlib

import numpy as np
import pytest
from conftest import data_dir

from netvigil.llm import langid, maxent, quality_model

SCHEMA = "doc_id long, text string"
# Made-up texts: null, empty, blank, without letters, one very long, repeated.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "12 34 !!"), (5, "a " * 200_000), (6, "the end"), (6, "the end"), (None, "x")]


def test_quality_on_held_out_labels(spark):
    got = quality_model.document_quality(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").where("quality is not null")
    rows = got.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_of_odd_rows(spark, table):
    docs = table([(*r, 7.0) for r in ODD], SCHEMA + ", score double")  # a clashing column name
    nothing = quality_model.fit(docs, table([], "doc_id long, quality int"))
    assert [r.score for r in quality_model.score(docs, nothing).collect()] == [0.5] * len(ODD)
    assert quality_model.score(docs.limit(0), nothing).count() == 0


def test_trees_learn_a_step():
    x = np.random.default_rng(0).random((2000, 3))
    y = (x[:, 1] > 0.5).astype(float)
    p = quality_model.grow_trees(x, y, n_trees=10).score(x)
    assert ((p > 0.5) == y).mean() > 0.98


def test_languages_on_held_out_documents(spark):
    got = langid.document_languages(spark, data_dir("sf0.1"))
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").where("lang is not null")
    rows = got.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_only_letters_beyond_the_basic_plane_count():
    assert not list(langid.ngrams("\U0001F600 \U0001F680\U0001F600"))
    assert list(langid.ngrams("\U00010330\U00010331"))  # Gothic letters


def test_language_of_odd_rows(spark, table):
    learned = langid.fit(table([(1, "the cat sat", "en"), (2, "le chat dort", "fr"), (3, "x", None)], SCHEMA + ", lang string"))
    got = [r.lang_pred for r in langid.identify(table(ODD, SCHEMA), learned).collect()]
    assert got[:4] == ["und"] * 4 and got[5] == got[6] == "en"
    nothing = langid.fit(table([], SCHEMA + ", lang string"))
    assert {r.lang_pred for r in langid.identify(table(ODD, SCHEMA), nothing).collect()} == {"und"}


@pytest.mark.parametrize("folder", ["odd"])
def test_likelihoods_match_plain_counts(spark, folder):
    got = {r.doc_id: r for r in maxent.document_likelihoods(spark, data_dir(folder)).collect()}
    docs = spark.read.parquet(data_dir(folder) + "/documents.parquet").select("doc_id", "text").collect()
    words = {d.doc_id: [*(d.text or "").encode().lower().split(), None] for d in docs}
    known = collections.Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total, distinct = sum(known.values()), len(known)
    for i, ws in words.items():
        base = sum(math.log10((known[w] + 1) / (total + distinct + 1)) for w in ws)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in known for w in ws), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, abs(base))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_likelihood_without_training_texts(spark, table):
    none = table([], SCHEMA)
    counts = maxent.count_tokens(none)
    got = maxent.score(table(ODD, SCHEMA), counts, maxent.train(none, counts)).collect()
    assert len(got) == len(ODD) and all(r.base_score == 0 and r.n_known == 0 for r in got)


def test_chances_of_all_words_sum_to_one_and_follow_the_context(spark, table):
    docs = table([(i, "salt pepper " * 200 + "up down " * 200) for i in range(400)], SCHEMA)
    counts = maxent.count_tokens(docs)
    model = maxent.train(docs, counts)
    tokens, offsets = next(maxent.token_chunks(["salt pepper salt pepper"]))
    found = maxent.features(tokens, offsets)
    buckets = np.arange(maxent.BUCKETS, dtype=np.uint64)  # a token of each bucket
    for k in range(len(tokens)):
        logs = maxent.bucket_chances(model, buckets, np.repeat(found[:, k:k + 1], len(buckets), axis=1))
        assert abs((10 ** logs).sum() - 1) < 1e-3
    pepper_salt, after_salt = tokens[[3, 2]], found[:, [3, 3]]
    untrained = maxent.Model(model.shares, np.zeros_like(model.weights))
    gain = maxent.bucket_chances(model, pepper_salt, after_salt) - maxent.bucket_chances(untrained, pepper_salt, after_salt)
    assert gain[0] > 0.4 and gain[1] < -0.4
    n, v = maxent.bucket_totals(counts)
    inside = [(r.n + 1, r.token % maxent.BUCKETS) for r in counts.collect()]
    shares = np.bincount([b for _, b in inside], [x for x, _ in inside], maxent.BUCKETS) + 1  # and one unseen word
    assert (shares == n + v + 1).all()
