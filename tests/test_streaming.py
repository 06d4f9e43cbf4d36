"""Streams over small landing folders built here: stop, land more, restart, compare with batch."""

import datetime as dt

from netvigil.plans.records import score_records
from netvigil.sources.tables import CONN_RECORDS_SCHEMA, MODEL_SCORES_SCHEMA
from netvigil.streaming import jobs as S

T0 = dt.datetime(2026, 3, 1, 0, 0)
GOOD = ",".join(["1"] * 41)


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _record(rec_id, capture, ingest, cls, value=1.0):
    return (rec_id, 7, capture, ingest, *([value] * 41), cls)


def test_score_and_hourly_streams_count_each_record_once(spark, scratch_dir):
    late = T0 + dt.timedelta(days=2)
    first = [_record(1, T0, T0, "normal"), _record(2, T0, T0, "anomaly"), _record(2, T0, T0, "anomaly")]
    second = [_record(3, T0 + dt.timedelta(hours=1), late, "normal", 0.5),
              _record(4, T0, late, None), _record(3, T0 + dt.timedelta(hours=1), late, "normal", 0.5),
              _record(5, T0, late, "normal", 2.0)]  # late into an hour already counted
    landing = scratch_dir + "/landing"
    weights, b = {0: 0.5, 3: -1.0}, 0.2
    _land(spark, first, CONN_RECORDS_SCHEMA, landing)

    def start_scores(s):
        return S.score_records_stream(s, weights, b, 0.5, scratch_dir + "/scores", scratch_dir + "/ck1")

    def start_hours(s):
        return S.hourly_class_counts_stream(s, scratch_dir + "/hours", scratch_dir + "/ck2")

    for start in (start_scores, start_hours):
        S.run_to_end(start(S.read_landing(spark, landing, CONN_RECORDS_SCHEMA)))
    _land(spark, second, CONN_RECORDS_SCHEMA, landing)
    for start in (start_scores, start_hours):
        S.run_to_end(start(S.read_landing(spark, landing, CONN_RECORDS_SCHEMA)))
    scores = S.read_batches(spark, scratch_dir + "/scores")
    expected = score_records(spark.createDataFrame(first + second, CONN_RECORDS_SCHEMA).dropDuplicates(["rec_id"]),
                             weights, b)
    assert scores.count() == 5 and scores.exceptAll(expected).count() == 0
    hours = {r.window_start: (r.normal, r.anomaly) for r in spark.read.parquet(scratch_dir + "/hours").collect()}
    assert hours == {T0: (2, 1), T0 + dt.timedelta(hours=1): (1, 0)}


def test_confusion_stream(spark, scratch_dir):
    rows = [(i, 1, i, "train" if i % 2 else "test", float(i % 3 == 0), 0.0, 0.5, float(i % 2 == 0),
             T0 + dt.timedelta(minutes=i)) for i in range(12)]
    rows.append(rows[3])  # a repeated score row
    landing = scratch_dir + "/landing"
    _land(spark, rows[:6], MODEL_SCORES_SCHEMA, landing)
    run = lambda: S.run_to_end(S.confusion_counts_stream(S.read_landing(spark, landing, MODEL_SCORES_SCHEMA),
                                                         scratch_dir + "/res", scratch_dir + "/ck"))
    run()
    _land(spark, rows[6:], MODEL_SCORES_SCHEMA, landing)
    run()
    got = {r.split: (r.tp, r.fp, r.tn, r.fn) for r in spark.read.parquet(scratch_dir + "/res").collect()}
    from netvigil.operators.evaluation import confusion_counts
    want = {r.split: (r.tp, r.fp, r.tn, r.fn) for r in confusion_counts(
        spark.createDataFrame(rows, MODEL_SCORES_SCHEMA).dropDuplicates(["score_id"]), ["run_id", "split"]).collect()}
    assert got == want


def test_late_first_arrivals_count(spark, scratch_dir):
    """A record that lands after much newer ones is scored and counted once, also after a restart."""
    def day(n):
        return T0 + dt.timedelta(days=n)

    landing = scratch_dir + "/landing"
    for rows in ([_record(1, T0, T0, "normal")], [_record(2, day(4), day(4), "normal")],
                 [_record(3, day(0), day(1), "anomaly"), _record(1, T0, T0, "normal")]):
        _land(spark, rows, CONN_RECORDS_SCHEMA, landing)
        stream = S.read_landing(spark, landing, CONN_RECORDS_SCHEMA)
        S.run_to_end(S.score_records_stream(stream, {0: 1.0}, 0.0, 0.5, scratch_dir + "/scores", scratch_dir + "/ck1"))
        S.run_to_end(S.hourly_class_counts_stream(stream, scratch_dir + "/hours", scratch_dir + "/ck2"))
    assert sorted(r.rec_id for r in S.read_batches(spark, scratch_dir + "/scores").collect()) == [1, 2, 3]
    hours = {r.window_start: (r.normal, r.anomaly) for r in spark.read.parquet(scratch_dir + "/hours").collect()}
    assert hours == {T0: (1, 1), day(4): (1, 0)}


def test_late_anomaly_joins_incidents(spark, scratch_dir):
    """Also across midnight, after a restart, and with copies and normal records between."""
    def at(minutes, rec_id, cls="anomaly", days=0):
        return _record(rec_id, T0 + dt.timedelta(minutes=minutes), T0 + dt.timedelta(days=days), cls)

    landing, incidents = scratch_dir + "/landing", scratch_dir + "/incidents"
    found = []
    for rows in ([at(0, 1), at(10, 2), at(21, 3), at(5, 4, "normal"), at(6, 5, None)],
                 [at(15, 6, days=1), at(0, 1), at(-8, 7, days=1), at(500, 8, days=1)], [at(490, 9, "normal", 2)]):
        _land(spark, rows, CONN_RECORDS_SCHEMA, landing)
        S.run_to_end(S.incidents_stream(S.read_landing(spark, landing, CONN_RECORDS_SCHEMA), incidents, scratch_dir + "/ck"))
        found.append(sorted((int((r.started - T0).total_seconds() // 60), int((r.ended - T0).total_seconds() // 60), r.anomalies)
                            for r in S.read_incidents(spark, incidents).collect()))
    assert found == [[(0, 10, 2), (21, 21, 1)], [(-8, 21, 5), (500, 500, 1)], [(-8, 21, 5), (500, 500, 1)]]
