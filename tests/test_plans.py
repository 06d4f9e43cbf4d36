"""Physical-plan properties the queries rely on at scale."""

import re

from conftest import data_dir
from netvigil.plans import records, scores


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark):
    plan = _plan(records.select_class_rows(spark, data_dir("sf0.01")))
    assert "EqualTo(_c41,normal)" in plan
    plan = _plan(scores.prediction_pairs(spark, data_dir("sf0.01")))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "raw_score" not in scan and "scored_at" not in scan
    assert "IsNotNull(label)" in scan and "IsNotNull(split)" in scan


def test_top_n_is_cut_before_the_shuffle(spark):
    plan = _plan(scores.preview_predictions(spark, data_dir("sf0.01")))
    final = plan.split("Initial Plan")[0]
    limit = re.search(r"WindowGroupLimit .* Partial", final)
    assert limit and final.rfind("Exchange ") < limit.start()  # nodes nearer to the scan are printed later


def test_per_run_threshold_is_broadcast(spark):
    plan = _plan(scores.rethreshold_predictions(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin [run_id" in plan


def test_curves_never_window_a_whole_group(spark):
    plan = _plan(scores.roc_curve(spark, data_dir("sf0.01")))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        if "probability" in spec and "DESC" in spec:
            assert "_band" in spec
