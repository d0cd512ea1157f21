"""The continuous hourly sales report.

Messages stream in from the shop event topic; event time is the payload's
``timestamp`` cut to whole seconds. Tumbling one-hour windows keep state
until the watermark (largest event time seen minus one hour) passes their
end; rows of a window that has closed are dropped as late. Every trigger
emits the windows that changed, as JSON messages without key and with NULL
fields left out; consumers keep the last message per ``start_ts``.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clickstack.functions.events import EVENT_FIELDS
from clickstack.operators.events import (
    WINDOW,
    sales_aggregates,
    sales_report,
    timed_events,
)

WATERMARK = "1 hour"
TRIGGER = "5 seconds"
# The state is keyed by hour window only, so a few open windows at a time:
# a handful of state partitions serves any input volume (input rows are
# combined per task before the stateful shuffle).
STATE_PARTITIONS = 8
REPORT_SCHEMA = StructType(
    [
        StructField("start_ts", LongType()),
        StructField("end_ts", LongType()),
        StructField("revenue", DoubleType()),
        StructField("visitors", LongType()),
        StructField("purchases", LongType()),
        StructField("aov", DoubleType()),
    ]
)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Subscribe to the topic (a new query starts at the latest offsets)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .options(**options)
        .load()
    )


def hourly_sales_updates(messages: DataFrame) -> DataFrame:
    """Streaming hourly figures with a one-hour watermark on event time."""
    windowed = (
        timed_events(messages)
        .withWatermark("event_time", WATERMARK)
        .groupBy(F.window("event_time", WINDOW))
        .agg(*sales_aggregates())
    )
    return sales_report(windowed)


def replay_free_sales(messages: DataFrame) -> DataFrame:
    """Hourly figures in which a message that comes again counts once; each hour is sent when it closes.

    A repeated message has the fields of the first one, its time among them, so
    it is either dropped as known or, after the watermark, as late. What is
    remembered of messages is thus forgotten with their hours.
    """
    first = timed_events(messages).withWatermark("event_time", WATERMARK).dropDuplicatesWithinWatermark(list(EVENT_FIELDS))
    return sales_report(first.groupBy(F.window("event_time", WINDOW)).agg(*sales_aggregates()))


def encode_messages(report: DataFrame, topic: str | None = None) -> DataFrame:
    """``start_ts`` and the JSON ``value`` of each row (NULL fields omitted),
    plus ``topic`` when given, the columns a Kafka sink takes."""
    cols = [F.col("start_ts"), F.to_json(F.struct(*report.columns)).alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return report.select(*cols)


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int):
    """Start a query with its own number of state partitions.

    A streaming query copies the session settings when it starts and keeps
    the partition count in its checkpoint, so the session value is restored
    right after.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_kafka_sink(
    report: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Emit changed windows to a topic every ``trigger``; progress in ``checkpoint``."""
    writer = (
        encode_messages(report, topic)
        .select("value", "topic")
        .writeStream.outputMode("update")
        .format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
    )
    with _state_partitions(report.sparkSession, state_partitions):
        return writer.start()


def start_folder_sink(
    report: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Emit changed windows as JSON message files, one folder per micro-batch.

    A batch replayed after a failure overwrites its own folder, so the
    folder holds every batch exactly once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        encode_messages(batch).select("value").write.mode("overwrite").text(
            f"{path.rstrip('/')}/batch_id={batch_id}"
        )

    writer = report.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    with _state_partitions(report.sparkSession, state_partitions):
        return writer.foreachBatch(write_batch).start()


def latest_windows(spark: SparkSession, path: str) -> DataFrame:
    """What a consumer keeps: the last message per ``start_ts``."""
    messages = spark.read.text(path)
    rows = messages.select("batch_id", F.from_json("value", REPORT_SCHEMA).alias("m")).select(
        "batch_id", "m.*"
    )
    newest = Window.partitionBy("start_ts").orderBy(F.col("batch_id").desc())
    return (
        rows.withColumn("pick", F.row_number().over(newest))
        .where(F.col("pick") == 1)
        .select(*[f.name for f in REPORT_SCHEMA.fields])
    )
