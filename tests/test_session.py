"""Shared-folder paths and input signatures."""

import os

from netvigil import session


def test_paths_live_under_the_checkpoint_folder(spark):
    root = session.shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a = session.output_path(spark, "x", "y")
    b = session.output_path(spark, "x", unique=True)
    assert a == root + "/netvigil/x/y" and b.startswith(root + "/netvigil/x/") and b != a


def test_input_signature_tracks_changes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    assert session.input_signature(spark, path)[1] is None
    spark.range(10).write.parquet(path)
    first = session.input_signature(spark, path)
    spark.range(20).write.mode("overwrite").parquet(path)
    assert session.input_signature(spark, path) != first
    assert session.path_exists(spark, path) and session.list_dirs(spark, scratch_dir) == ["t"]
