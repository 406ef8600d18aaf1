"""Session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC calendar, adaptive execution (runtime
# broadcast decisions, partition coalescing and skew-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "trayline",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the session settings the operators rely on (UTC above all)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  A session without that setting
    uses the checkpoint folder it was given, or else its warehouse folder, which
    executors share as well.
    """
    given = spark.sparkContext.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or given or spark.conf.get("spark.sql.warehouse.dir")
    if given is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Path of a folder under the shared folder that no other run uses.

    Spark's writers create it; it may lie in any file system Spark can reach.
    """
    return f"{shared_dir(spark).rstrip('/')}/trayline-{label}-{uuid.uuid4().hex[:12]}"
