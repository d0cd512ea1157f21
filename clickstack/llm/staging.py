"""Intermediate tables and connected components, kept in shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.session import scratch_path

#: Most bytes that Spark sends to a Python worker at a time.
SENT_BYTES = 8 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Run queries with Arrow batches of a few megabytes.

    By default a batch has up to 10,000 rows and 64 MB. With whole texts, every
    running task then needs a few times that outside the executor's heap.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(SENT_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it from there.

    Later steps then neither repeat its work nor depend on executors that hold its parts.
    """
    path = scratch_path(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` may repeat and name nodes in either order; nodes without links
    are left out. Returns ``node`` and ``component_id``. Each pass hangs a
    node's larger neighbours on its smallest one and then its smaller ones, so
    long chains shrink to stars in a few passes and no node's neighbours need
    to fit in one task.
    """
    up, down = F.greatest(a, b).alias("node"), F.least(a, b).alias("to")
    edges = staged(links.where(F.col(a) != F.col(b)).select(up, down).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        hung = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        least = hung.groupBy("node").agg(F.min("to").alias("low"))
        lower = hung.join(least, "node").where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges = staged(lower.unionByName(least.select("node", F.col("low").alias("to"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component_id")).distinct()
    return edges.select("node", F.col("to").alias("component_id")).unionByName(roots)


def lowest_reached(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each of ``ids`` reaches over links between the positions ``a`` and ``b``."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        if (low == before).all():
            return low


def in_block_pairs(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """Deal each group's rows into blocks of about ``size`` and repeat them for every pair of blocks.

    Adds ``block`` and the pair, ``i`` and ``j``; grouped by those and the
    group, any two rows of a group meet in some task, and no task gets more
    than two blocks.
    """
    blocks = rows.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    dealt = rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumns({"i": F.least("block", "with"), "j": F.greatest("block", "with")}).drop("blocks", "with")
