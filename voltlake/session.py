"""Spark session defaults and shared output locations."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
}


def build_session(app_name: str = "voltlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that land intermediate tables or cut lineage write below this
    folder, which on a cluster must be shared storage visible to every
    executor. It is read from the session; a job never invents one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables")
    return root


def stage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root for one job stage."""
    return os.path.join(checkpoint_root(spark), *parts)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame that reads it back, so iterative jobs (model fits, search
    rounds) neither recompute nor re-analyse the plan that produced it.
    A checkpoint survives the loss of the executors that wrote it."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            # No shared folder named: keep the rows in executor storage
            # instead (recomputed from lineage if an executor is lost).
            kept = df.persist()
            kept.count()
            return kept
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)
