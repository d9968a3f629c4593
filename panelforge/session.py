"""Session settings and the shared output folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "panelforge", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the operators assume.

    UTC session time (event times without a zone are UTC), AQE with
    partition coalescing and skew-join splitting, and the UI off.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode).
        b = b.config("spark.driver.memory", driver_memory)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder that driver and executors share, from ``spark.checkpoint.dir``.

    Without that setting, the context's own checkpoint folder is used. A local
    session that has neither gets a temporary folder; on a cluster that is an
    error, since executors would not see a folder of the driver's machine.
    """
    context = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_KEY, None):
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if not context.getCheckpointDir():
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="panelforge-"))
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/panelforge/{name}-{uuid.uuid4().hex[:12]}"
