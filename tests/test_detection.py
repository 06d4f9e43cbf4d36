"""The saved detector, its tests over time and by folds, its rules, and the drift of features."""

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from netvigil.operators.bands import running_sums
from netvigil.operators.drift import weekly_drift
from netvigil.plans import detection as q
from netvigil.plans import training
from netvigil.sources.tables import usable_records


def _line(i, cls="normal", last="0"):
    # made-up lines: the class follows feature 3
    return ",".join([str(float(i % 50 if k == 3 else k)) for k in range(40)] + [last, cls])


def test_saved_detector_classifies_later_lines_without_training(spark, scratch_dir, monkeypatch):
    schema = "rec_id long, " + ", ".join(f"_c{i} double" for i in range(41)) + ", _c41 string"
    records = spark.createDataFrame([(i, *(float(i % 50 if k == 3 else k) for k in range(41)), "normal" if i % 50 < 20 else "odd") for i in range(500)], schema)
    q.train_detector(records, scratch_dir + "/detector")
    monkeypatch.setattr(q, "train_detector", None)
    later = spark.newSession()
    lines = later.createDataFrame([(i, "f", i, _line(i, "x" if i % 2 else "normal", str(i))) for i in range(100)] + [(200, "f", 9, "x,y")],
                                  "line_id long, file_name string, line_no long, line string")
    lines.write.parquet(scratch_dir + "/conn_lines.parquet")
    got = {r.line_id: r for r in q.classify_landed_lines(later, scratch_dir, scratch_dir + "/detector").collect()}
    assert set(got) == set(range(100))
    assert all((r.probability, r.predicted_class) == ((0.0, "normal") if i % 50 < 20 else (1.0, "anomaly")) for i, r in got.items())


def test_detector_beats_the_commoner_class(spark):
    d = data_dir("sf0.01")
    lines = spark.read.parquet(d + "/conn_lines.parquet")
    own = F.regexp_extract("line", r",(normal|anomaly),*\r?$", 1)
    got = q.classify_landed_lines(spark, d).join(lines.select("line_id", own.alias("own")), "line_id").where("own <> ''")
    counts = got.groupBy("own").agg(F.count("*").alias("n"), F.count_if(F.col("own") == F.col("predicted_class")).alias("right")).collect()
    assert sum(r.right for r in counts) > 1.2 * max(r.n for r in counts)


def test_backtest_knows_only_what_had_arrived(spark):
    d = data_dir("sf0.01")
    rows = sorted(q.time_ordered_backtest(spark, d).collect())
    usable = usable_records(spark, d, training.TREE_FEATURES).select("capture_ts", "ingest_ts").toPandas()
    assert sum(r.test_rows for r in rows) == len(usable)
    for r in rows:
        start = datetime.datetime.combine(r.week, datetime.time())
        assert r.week.weekday() == 0
        assert r.train_rows == ((usable.capture_ts < start) & (usable.ingest_ts < start)).sum()
        assert r.test_rows == ((usable.capture_ts >= start) & (usable.capture_ts < start + datetime.timedelta(days=7))).sum()
        assert (r.accuracy is None) == (r.train_rows == 0)
        assert r.accuracy is None or r.accuracy > 0.8 and r.accuracy == pytest.approx(1 - (r.missed + r.false_alarms) / r.test_rows)


def test_flipping_a_class_flips_its_share(spark):
    records = usable_records(spark, data_dir("sf0.001"), training.TREE_FEATURES)
    one = records.where("_c41 = 'normal'").agg(F.min("rec_id")).first()[0]
    flipped = records.withColumn("_c41", F.when(F.col("rec_id") == one, "anomaly").otherwise(F.col("_c41")))
    a, b = ({r.rec_id: r for r in q.check_labels(x).collect()} for x in (records, flipped))
    assert set(a) == set(b) and {r.fold for r in a.values()} == {0, 1, 2}
    assert b[one].fold == a[one].fold and b[one].own_share == pytest.approx(1 - a[one].own_share)
    assert all(0 <= r.own_share <= 1 and r.suspect == (r.own_share < 0.5) for r in a.values())
    assert sum(r.suspect for r in a.values()) < 0.2 * len(a)


def test_rules_cover_every_record_once(spark):
    d = data_dir("sf0.001")
    rules = q.detection_rules(spark, d).orderBy("rule").collect()
    predicted = training.predict_tree(spark, d)
    records = usable_records(spark, d).join(predicted.select("rec_id", "split"), "rec_id").collect()
    assert [r.rule for r in rules] == list(range(1, len(rules) + 1))

    def meets(rec, rule):
        return all((c.above is None or rec[f"_c{c.position}"] > c.above) and (c.up_to is None or rec[f"_c{c.position}"] <= c.up_to)
                   for c in rule.conditions)

    counts = {r.rule: [0, 0, 0, 0] for r in rules}
    for rec in records:
        (rule,) = [r for r in rules if meets(rec, r)]
        at = 0 if rec.split == "train" else 2
        counts[rule.rule][at] += 1
        counts[rule.rule][at + 1] += rec["_c41"] == rule.predicted_class
    for r in rules:
        assert counts[r.rule] == [r.train_rows, r.train_right, r.test_rows, r.test_right] and 2 * r.train_right >= r.train_rows
        assert (r.precision is None) if not r.test_rows else r.precision == pytest.approx(r.test_right / r.test_rows)


def test_drift_of_hand_made_weeks(spark):
    monday = datetime.datetime(2026, 3, 2)
    nan = float("nan")
    # made-up values: a moves by half, b not at all, c lies apart, d is never filled
    rows = [(monday, 2.0, 1.0, 5.0, None), (monday, 3.0, 2.0, 6.0, nan), (monday + datetime.timedelta(days=7), 1.0, 1.0, -7.0, None),
            (monday + datetime.timedelta(days=13, hours=23), 2.0, 2.0, 0.0, nan)]
    df = spark.createDataFrame(rows, "capture_ts timestamp, a double, b double, c double, d double")
    got = {(str(r.week), r.position): (r.n, r.earlier, r.distance) for r in weekly_drift(df, ["a", "b", "c", "d"]).collect()}
    first, second = "2026-03-02", "2026-03-09"
    assert got == {**{(first, i): (2, 0, None) for i in range(3)}, (first, 3): (0, 0, None), (second, 0): (2, 2, 0.5),
                   (second, 1): (2, 2, 0.0), (second, 2): (2, 2, 1.0), (second, 3): (0, 0, None)}
    assert weekly_drift(df.limit(0), ["a"]).count() == 0


@pytest.mark.parametrize("bands", [2, 40, 256])
def test_running_sums_match_plain_sums(spark, bands):
    df = spark.range(1000).selectExpr("id % 3 g", "id * id % 997 / 7 v", "id % 5 n").groupBy("g", "v").agg(F.sum("n").alias("n"))
    rows = df.collect()
    for r in running_sums(df, ["g"], "v", ["n"], bands).collect():
        assert r.n_upto == sum(x.n for x in rows if x.g == r.g and x.v <= r.v) and r.n_all == sum(x.n for x in rows if x.g == r.g)
