"""Shop event messages: parsing, quarantine and the buy/view archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickstack import tables
from clickstack.functions.events import EVENT_FIELDS
from clickstack.operators import events
from clickstack.session import scratch_path, use_utc
from clickstack.sources.files import read_event_archive
from clickstack.sources.sinks import write_partitioned_json
from clickstack.sources.stores import read_kafka_batch, slice_from_offsets

DEFAULT_START = {0: 100}


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored copy of the shop event topic."""
    use_utc(spark)
    return tables.load(spark, tables_dir, tables.EVENT_MESSAGES)


def parse_event_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as its six text fields and its event time."""
    return events.parse_event_json(messages(spark, tables_dir))


def event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC day of every message, as the archive names its folders."""
    return events.event_dates(messages(spark, tables_dir))


def events_from_offsets(
    spark: SparkSession, tables_dir: str, start: str | int | Mapping[int, int] = DEFAULT_START
) -> DataFrame:
    """Messages from the given starting offsets on, parsed into event fields."""
    sliced = slice_from_offsets(messages(spark, tables_dir), start)
    return events.parse_messages(sliced).select("partition", "offset", *EVENT_FIELDS)


def invalid_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages no shop job can use, each with the first reason it fails."""
    return events.invalid_messages(messages(spark, tables_dir))


def archive_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows per event type and day, to check what the archive holds."""
    return events.archive_day_counts(events.archive_rows(messages(spark, tables_dir)))


def write_archive(log_slice: DataFrame, root: str, replace_only_written_days: bool = False) -> None:
    """Archive buy and view events of a message slice under ``root/buy`` and
    ``root/view`` in ``p_date=yyyyMMdd`` folders.

    By default each run replaces every earlier day of both trees; with
    ``replace_only_written_days`` only the days of this slice are replaced.
    The parsed slice is staged once in shared storage for the two writes, so
    the log is read once and both trees see the same messages.
    """
    spark, path = log_slice.sparkSession, scratch_path(log_slice.sparkSession, "archive-slice")
    parsed = events.archive_rows(log_slice)
    parsed.write.parquet(path)
    rows = spark.read.schema(parsed.schema).parquet(path)
    for event_type in events.ARCHIVED_TYPES:
        write_partitioned_json(
            rows.where(F.col("event_type") == event_type),
            f"{root.rstrip('/')}/{event_type}",
            replace_only_written_days,
        )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Both archive trees as one table; ``event_type`` comes from the tree."""
    trees = [
        read_event_archive(spark, f"{root.rstrip('/')}/{t}").withColumn("event_type", F.lit(t))
        for t in events.ARCHIVED_TYPES
    ]
    return trees[0].unionByName(trees[1])


def archive_days(spark: SparkSession, root: str, event_type: str) -> list[str]:
    """Days present in one archive tree, from its folder names (no data is
    read); rows without a day are not listed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{root.rstrip('/')}/{event_type}")
    day = F.regexp_extract("path", r"/p_date=([0-9]{8})/", 1).alias("day")
    return sorted(r["day"] for r in files.select(day).distinct().collect() if r["day"])


def archive_snapshot_name(spark: SparkSession, root: str) -> str:
    """The snapshot date of an archive: its latest view day, else its latest
    buy day; an error when the archive holds no dated events."""
    for event_type in ("view", "buy"):
        days = archive_days(spark, root, event_type)
        if days:
            return days[-1]
    raise ValueError(f"no archived buy or view events with a day under {root}: nothing to snapshot")


def archive_job(
    spark: SparkSession, servers: str, topic: str, start: str | int | Mapping[int, int], root: str
) -> None:
    """The archive job on the live topic: a bounded read from ``start``."""
    use_utc(spark)
    write_archive(read_kafka_batch(spark, servers, topic, start), root)


def archive_events(
    spark: SparkSession, tables_dir: str, start: str | int | Mapping[int, int] = "earliest"
) -> DataFrame:
    """Archive the stored topic, from the earliest offsets or from ``start``,
    into a fresh folder and read the archive back."""
    root = scratch_path(spark, "archive")
    write_archive(slice_from_offsets(messages(spark, tables_dir), start), root)
    return read_archive(spark, root)


def rearchive_event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive everything, then re-archive the messages at offset 100 or
    later in every partition, replacing only the days that slice writes."""
    root = scratch_path(spark, "rearchive")
    log = messages(spark, tables_dir)
    write_archive(log, root)
    later = log.where(F.col("offset") >= 100)
    write_archive(later, root, replace_only_written_days=True)
    return read_archive(spark, root)


# DuckDB statements over a view named event_messages: message fields as text,
# days from whole epoch seconds in UTC.
_MESSAGE_FIELDS_SQL = """
WITH payloads AS (
  SELECT partition, "offset", decode(value) AS v FROM event_messages
),
objects AS (
  SELECT partition, "offset",
    try(json_extract_string(v, '$.event_type')) AS event_type,
    try(json_extract_string(v, '$.timestamp')) AS ts
  FROM payloads WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
fields AS (
  SELECT p.partition, p."offset", o.event_type, o.ts, o.partition IS NOT NULL AS is_object
  FROM payloads p LEFT JOIN objects o ON p.partition = o.partition AND p."offset" = o."offset"
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '-?[0-9]+')
    THEN strftime(make_timestamp((CAST(ts AS BIGINT) // 1000) * 1000000), '%Y%m%d') END AS day
  FROM fields
)
"""

EVENT_DATES_SQL = _MESSAGE_FIELDS_SQL + """
SELECT partition, "offset", event_type, day AS date, day AS p_date FROM dated
"""

ARCHIVE_DAY_COUNTS_SQL = _MESSAGE_FIELDS_SQL + """
SELECT event_type, day AS p_date, count(*)::BIGINT AS rows FROM dated
WHERE is_object AND event_type IN ('buy', 'view') GROUP BY ALL
"""
