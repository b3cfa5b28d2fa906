"""Spark session settings and shared scratch locations.

The settings favour large inputs: adaptive execution re-plans joins and
coalesces shuffle partitions at run time, splits skewed join partitions, and
broadcasts a join side only when its measured size is below the threshold.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the scale settings applied (UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in SCALE_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach, so
    a missing setting is an error there.  Only a local-mode session (tests,
    a laptop) gets a fresh folder of its own, created and registered once.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example on "
            "HDFS or object storage) so checkpoints and job outputs survive lost executors"
        )
    local = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def checkpointed(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Reliable checkpoints survive lost executors, unlike local checkpoints.
    """
    root = checkpoint_root(df.sparkSession)
    df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def spread(df):
    """``df``, a checkpointed table, in at least as many partitions as there are cores, so that all take part in costly steps."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
