"""Session helpers: a SparkSession configured for the jobs, and the shared
folder that jobs use to cut lineage and keep intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zoneless timestamps are used throughout, so
# the session zone only matters for the load manifest; AQE re-plans joins
# and coalesces small shuffle partitions at run time and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pricetide", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so
    they survive the loss of any executor. It must be set by the cluster (or
    by the caller in tests); a machine-local default would not be visible to
    other executors, so none is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's
    intermediate tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df, purpose: str):
    """``df`` written once as Parquet into a new folder below the checkpoint
    root and read back. For results that several branches of a plan read, and
    of which each may need other columns."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the
    checkpointed DataFrame. Used where one intermediate result feeds several
    branches of a plan: each branch then reads the saved result instead of
    recomputing it, and a lost executor costs only the work after it."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
