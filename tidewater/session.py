"""Session settings and run folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC clock, ANSI SQL, adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-vessel stream state lives off-heap and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tidewater", **conf: str) -> SparkSession:
    """A session with the recommended settings (extra ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and run outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs that write intermediate tables, sinks or stream checkpoints need
    it, because executors may be lost and a machine-local folder would be
    lost with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder for run outputs and checkpoints"
        )
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "tidewater", f"{name}-{uuid.uuid4().hex[:12]}")


def stash(df, name: str):
    """Write ``df`` once as Parquet in a fresh run folder and read it back.

    This cuts the lineage like a checkpoint, but computes ``df`` a single
    time and stores it column by column; later reads prune columns.  Lost
    executors recompute nothing before the stored copy.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
