"""Session helpers: building a session for the command line, and shared storage paths.

Outputs that a job writes by default (reports, exports, merged tables, streaming
checkpoints) go below the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
or the warehouse folder when no checkpoint folder is configured, never a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the library is tuned for: adaptive execution re-plans joins from runtime
# sizes (a broadcast only when the built side really is small) and splits skewed
# shuffle partitions; Arrow speeds the few pandas UDFs. The web UI stays off unless a
# caller turns it on through `extra`.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "netvigil", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (used by the command line)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the configured checkpoint folder, else the warehouse.

    The setting itself is used, not the folder that Spark makes below it for each
    application, so a later run finds what an earlier one wrote.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; `unique` appends a fresh run id."""
    pieces = [shared_root(spark), "netvigil", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def output_path_for(spark: SparkSession, input_path: str, *parts: str) -> str:
    """A path below the shared folder that belongs to one state of one input.

    A rerun over the same files finds its folder again; other or changed inputs get their own.
    """
    name = hashlib.md5(repr(input_signature(spark, input_path)).encode()).hexdigest()
    return output_path(spark, *parts, name)


def input_signature(spark: SparkSession, path: str) -> tuple:
    """(path, total size, latest modification time) of a file or folder, to key cached results."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return (path, None, None)
    summary = fs.getContentSummary(p)
    latest = max((s.getModificationTime() for s in fs.listStatus(p)), default=0)
    return (path, int(summary.getLength()), int(latest))
