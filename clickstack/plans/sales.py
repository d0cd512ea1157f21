"""Hourly sales figures from the shop event topic, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstack import tables
from clickstack.operators import events
from clickstack.plans.events import messages
from clickstack.session import scratch_path, use_utc
from clickstack.streaming import sales as stream


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.timed_events(messages(spark, tables_dir))


def hourly_sales_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue, visitor events, purchases and average order value."""
    return events.hourly_sales(_timed(spark, tables_dir))


def hourly_unique_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct identified users per hour."""
    return events.hourly_unique_visitors(_timed(spark, tables_dir))


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Broker times straight from the log: slicing needs no parsed payload.
    return messages(spark, tables_dir).select(F.col("timestamp").alias("broker_time"))


def late_sales_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages a one-message-per-batch stream would drop as late."""
    return events.late_events(_timed(spark, tables_dir), arrivals=_arrivals(spark, tables_dir))


def hourly_sales_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final hourly figures of a one-message-per-batch stream."""
    return events.hourly_sales_in_arrival_order(
        _timed(spark, tables_dir), arrivals=_arrivals(spark, tables_dir)
    )


def sales_window_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``start_ts, value``: the JSON message of each hourly window."""
    return stream.encode_messages(hourly_sales_batch(spark, tables_dir))


def stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic read as a stream of files (all present files in one batch).

    A stream source must be a folder or a pattern; as a pattern, the path
    stands for a single file and for a folder of part files alike.
    """
    schema = tables.load(spark, tables_dir, tables.EVENT_MESSAGES).schema
    path = tables.table_path(tables_dir, tables.EVENT_MESSAGES)
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def run_sales_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything the source holds now, then stop; a later call with
    the same checkpoint resumes where this one ended."""
    use_utc(spark)
    query = stream.start_folder_sink(
        stream.hourly_sales_updates(source), sink, checkpoint, available_now=True
    )
    query.awaitTermination()


def hourly_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming report over the stored topic and return, per window,
    the last figures it emitted."""
    base = scratch_path(spark, "sales-stream")
    run_sales_stream(spark, stream_messages(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")
    return stream.latest_windows(spark, f"{base}/out")


# DuckDB statement of the batch hourly report, over a view named event_messages.
HOURLY_SALES_BATCH_SQL = r"""
WITH parsed AS (
  SELECT decode(value) AS v FROM event_messages
),
fields AS (
  SELECT try(json_extract_string(v, '$.event_type')) AS event_type,
         try(json_extract_string(v, '$.item_price')) AS item_price,
         try(json_extract_string(v, '$.uid')) AS uid,
         try(json_extract_string(v, '$.timestamp')) AS ts
  FROM parsed WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
timed AS (
  SELECT *, (CAST(ts AS BIGINT) // 1000) // 3600 * 3600 AS start_ts
  FROM fields WHERE regexp_matches(ts, '^-?[0-9]+$')
)
SELECT start_ts::BIGINT AS start_ts, (start_ts + 3600)::BIGINT AS end_ts,
  coalesce(sum(CASE WHEN event_type = 'buy' AND regexp_matches(item_price, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN CAST(item_price AS DOUBLE) END), 0.0) AS revenue,
  count(uid)::BIGINT AS visitors,
  count(*) FILTER (WHERE event_type = 'buy')::BIGINT AS purchases,
  coalesce(sum(CASE WHEN event_type = 'buy' AND regexp_matches(item_price, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN CAST(item_price AS DOUBLE) END), 0.0)
    / nullif(count(*) FILTER (WHERE event_type = 'buy'), 0) AS aov
FROM timed GROUP BY start_ts
"""


def hourly_sales_job(
    spark: SparkSession, servers: str, topic: str, out_topic: str, checkpoint: str
) -> StreamingQuery:
    """The live report: subscribe to the event topic and emit every changed
    hourly window to ``out_topic`` every 5 seconds; progress is kept in
    ``checkpoint`` (shared storage), so a restart resumes where it stopped.
    Returns the running query."""
    use_utc(spark)
    report = stream.hourly_sales_updates(stream.read_kafka_stream(spark, servers, topic))
    return stream.start_kafka_sink(report, servers, out_topic, checkpoint)
