"""Session construction and the shared working folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# partition coalescing and skew-join splitting, Arrow for pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "laurel",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one shuffle partition stays around 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and reliable checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When a
    session has none, a folder inside the session's warehouse location (which
    a cluster keeps on shared storage) becomes its checkpoint folder.  Jobs
    never write to a machine-local temporary path.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = warehouse.rstrip("/") + "/laurel-checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    import uuid

    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise a DataFrame that several branches of a plan reuse.

    Uses a reliable checkpoint in the shared folder (``spark.checkpoint.dir``),
    so the data survives the loss of executors, later stages do not recompute
    it, and its partitioning and sort order are kept.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
