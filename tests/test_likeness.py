"""Calibration, rank correlations and clusters on small tables with known answers."""

import math
import random

import pytest

from conftest import data_dir
from netvigil.operators.calibration import calibrate
from netvigil.plans import records, scores
from pyspark.sql import functions as F


def _fit(pairs):
    """The best non-decreasing fit at each distinct score, by its max-min formula."""
    xs = sorted({x for x, _ in pairs})
    sums = [(sum(y for x, y in pairs if x == v), sum(x == v for x, _ in pairs)) for v in xs]

    def mean(a, b):
        return sum(s for s, _ in sums[a:b + 1]) / sum(n for _, n in sums[a:b + 1])

    return {v: max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1)) for i, v in enumerate(xs)}


def _calibrated(table, rows):
    df = table(rows, "run_id long, split string, label double, probability double")
    fit_on = (F.col("split") == "train") & F.col("label").isNotNull()
    return calibrate(df, "run_id", fit_on, F.col("label") == 1.0, bands=8).collect()


def test_calibration_of_a_small_run(table):
    rows = [(1, "train", y, p) for p, y in ((0.2, 0.0), (0.4, 1.0), (0.6, 0.0), (0.8, 1.0))]
    rows += [(1, "test", None, p) for p in (0.3, 0.1, 0.9, float("nan"), None)] + [(2, "test", 1.0, 0.5)]
    got = {r.probability if r.probability == r.probability else "nan": r.calibrated and round(r.calibrated, 9) for r in _calibrated(table, rows)}
    assert got == {0.2: 0.0, 0.4: 0.5, 0.6: 0.5, 0.8: 1.0, 0.3: 0.25, 0.1: 0.0, 0.9: 1.0, "nan": None, None: None}
    assert _calibrated(table, rows[-1:]) == []


def test_calibration_is_the_best_fit(table):
    rng = random.Random(3)
    rows = []
    for run in range(1, 4):
        for _ in range(80 * run):
            p = round(rng.random(), 2)
            rows.append((run, "train", float(rng.random() < p), p))
    want = {run: _fit([(p, y) for r, _, y, p in rows if r == run]) for run in range(1, 4)}
    got = _calibrated(table, rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.calibrated == pytest.approx(want[r.run_id][r.probability])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_keeps_each_runs_mean(spark, folder):
    df = scores.calibrate_probabilities(spark, data_dir(folder)).where("split = 'train' and label is not null")
    for r in df.groupBy("run_id").agg(F.avg("calibrated").alias("c"), F.avg(F.expr("int(label = 1)")).alias("y")).collect():
        assert r.c == pytest.approx(r.y)


def test_traffic_clusters_hold_all_records(spark):
    got = records.traffic_clusters(spark, data_dir("odd"), k=6).collect()
    assert len(got) == 6 and all(r.n >= r.normal + r.anomaly > 0 for r in got)
    assert sum(r.n for r in got) == records._finite_records(spark, data_dir("odd")).count()
