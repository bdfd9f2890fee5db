"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects; a cluster launcher may pass them with
# ``--conf``. AQE re-plans joins with runtime sizes (broadcasting small sides,
# splitting skewed partitions) and coalesces small shuffle partitions toward
# the advisory size, so ``spark.sql.shuffle.partitions`` only needs to be an
# upper bound (about input bytes / 256 MB on large tables). Scan splits of
# 256 MB keep the number of tasks per terabyte near 4,000.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rosterflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and checkpoints go there so that every executor can read
    them back after another one is lost."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under :func:`shared_root`."""
    return f"{shared_root(spark)}/rosterflow/{job}-{uuid.uuid4().hex[:12]}"
