"""Readers for external stores and the message log.

The Cassandra, Elasticsearch and Kafka connectors are separate Spark packages;
these functions build the reads the jobs need and fail with Spark's own error
when the package is not on the classpath.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

_INTEGER = re.compile(r"^[0-9]+$")


def read_cassandra(spark: SparkSession, keyspace: str, table: str, **options: str) -> DataFrame:
    """Client demographics from a Cassandra table."""
    return (
        spark.read.format("org.apache.spark.sql.cassandra")
        .options(keyspace=keyspace, table=table, **options)
        .load()
    )


def read_elasticsearch(spark: SparkSession, index: str, **options: str) -> DataFrame:
    """Shop visits from an Elasticsearch index."""
    return spark.read.format("org.elasticsearch.spark.sql").options(**options).load(index)


def read_jdbc(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    """A table over JDBC, for example the domain-category lookup."""
    return spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()


def kafka_starting_offsets(topic: str, start: str | int | Mapping[int, int]) -> str:
    """The ``startingOffsets`` option for a bounded topic read.

    ``start`` is 'earliest', an integer (the offset of partition 0), or a
    mapping from partition to offset; anything else is rejected.
    """
    if isinstance(start, str) and start.strip() == "earliest":
        return "earliest"
    if isinstance(start, bool):
        raise ValueError(f"invalid starting offset: {start!r}")
    if isinstance(start, int) and start >= 0:
        return json.dumps({topic: {"0": start}})
    if isinstance(start, str) and _INTEGER.match(start.strip()):
        return json.dumps({topic: {"0": int(start)}})
    if isinstance(start, Mapping):
        offsets = {}
        for partition, offset in start.items():
            if isinstance(offset, bool) or not isinstance(offset, int) or offset < 0 or int(partition) < 0:
                raise ValueError(f"invalid starting offset for partition {partition!r}: {offset!r}")
            offsets[str(int(partition))] = offset
        return json.dumps({topic: offsets})
    raise ValueError(
        f"invalid starting offset {start!r}: use 'earliest', an integer or a partition mapping"
    )


def read_kafka_batch(
    spark: SparkSession,
    servers: str,
    topic: str,
    start: str | int | Mapping[int, int] = "earliest",
    end: str = "latest",
    **options: str,
) -> DataFrame:
    """A bounded slice of a topic, with Kafka's columns (key, value, partition, offset, ...)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", kafka_starting_offsets(topic, start))
        .option("endingOffsets", end)
        .options(**options)
        .load()
    )


def slice_from_offsets(messages: DataFrame, start: str | int | Mapping[int, int]) -> DataFrame:
    """The same bounded read applied to a stored copy of the log.

    Keeps every message whose offset is at least its partition's start; a
    partition not named starts at its first message. The offsets become plain
    column predicates, so a Parquet copy skips row groups below them.
    """
    kafka_starting_offsets("topic", start)  # validates the argument
    if isinstance(start, str) and start.strip() == "earliest":
        return messages
    if not isinstance(start, Mapping):
        start = {0: int(start)}
    keep = F.lit(True)
    for partition, offset in start.items():
        keep = keep & ((F.col("partition") != int(partition)) | (F.col("offset") >= int(offset)))
    return messages.where(keep)
