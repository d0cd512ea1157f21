"""Session conventions shared by every job: UTC clock and a shared scratch area."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC, the zone every date and hour in the jobs uses."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach; jobs
    cut lineage and stage intermediate tables there. Only a local session
    without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="clickstack-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a DataFrame (memory, then executor disk) while several actions
    read it; lost blocks are recomputed from its lineage."""
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def cluster_settings(shuffle_partitions: int, checkpoint_dir: str) -> dict[str, str]:
    """Session settings the jobs are planned for on a large cluster.

    ``shuffle_partitions`` should be about the shuffled bytes of the largest
    stage divided by 200 MB; adaptive execution then merges small partitions
    and splits skewed ones.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(200 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    }


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it from there.

    For a table that later steps read several times: its work isn't repeated,
    and what is stored outlives the executors that made it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
