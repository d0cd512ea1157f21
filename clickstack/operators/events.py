"""Shop event messages: parsing, archiving, hourly sales and late arrivals.

A message is a row of the event log (``value`` bytes, ``partition``,
``offset``, broker ``timestamp``); its value is a JSON object of text fields.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

from clickstack.functions.barrier import evaluated_once
from clickstack.functions.events import (
    EVENT_FIELDS,
    event_day,
    event_time,
    integer_or_null,
    number_or_null,
    payload_fields,
    payload_map,
)
from clickstack.operators.quality import first_reason

ARCHIVED_TYPES = ("buy", "view")
WINDOW = "1 hour"
WATERMARK_SECONDS = 3600


def parse_messages(messages: DataFrame) -> DataFrame:
    """``partition, offset, broker_time, payload`` and the six text fields.

    ``payload`` is NULL when the value is not a JSON object.
    """
    # Filters on parsed fields stay above the parse instead of being pushed
    # into the scan, where they would parse every message a second time.
    parsed = messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        evaluated_once(payload_map(F.col("value"))).alias("payload"),
    )
    return parsed.select("partition", "offset", "broker_time", "payload", *payload_fields(F.col("payload")))


def parse_event_json(messages: DataFrame) -> DataFrame:
    """Every message as text fields plus ``event_time`` (whole seconds, UTC)."""
    return parse_messages(messages).select(
        "partition", "offset", *EVENT_FIELDS, event_time(F.col("timestamp")).alias("event_time")
    )


def event_dates(messages: DataFrame) -> DataFrame:
    """``partition, offset, event_type, date, p_date`` of every message."""
    day = event_day(F.col("timestamp"))
    return parse_messages(messages).select(
        "partition", "offset", "event_type", day.alias("date"), day.alias("p_date")
    )


def archive_rows(messages: DataFrame) -> DataFrame:
    """Buy and view events as archived: six text fields, ``date``, ``p_date``.

    Values that are not JSON objects and other event types are skipped;
    replayed messages are kept.
    """
    day = event_day(F.col("timestamp"))
    return (
        parse_messages(messages)
        .where(F.col("payload").isNotNull() & F.col("event_type").isin(*ARCHIVED_TYPES))
        .select(*EVENT_FIELDS, day.alias("date"), day.alias("p_date"))
    )


def archive_day_counts(archived: DataFrame) -> DataFrame:
    """``event_type, p_date, rows`` of an archive."""
    return archived.groupBy("event_type", "p_date").agg(F.count(F.lit(1)).alias("rows"))


def timed_events(messages: DataFrame) -> DataFrame:
    """Parsed messages that carry an integer event time."""
    return (
        parse_messages(messages)
        .withColumn("event_time", event_time(F.col("timestamp")))
        .where(F.col("event_time").isNotNull())
    )


def sales_aggregates() -> list:
    """revenue, visitors, purchases over a group of timed events."""
    is_buy = F.col("event_type") == "buy"
    price = number_or_null(F.col("item_price"))
    return [
        F.coalesce(F.sum(F.when(is_buy, price)), F.lit(0.0)).cast("double").alias("revenue"),
        F.count("uid").alias("visitors"),
        F.count_if(is_buy).alias("purchases"),
    ]


def sales_report(windowed: DataFrame) -> DataFrame:
    """Window bounds in epoch seconds and the average order value."""
    return windowed.select(
        F.unix_seconds(F.col("window.start")).alias("start_ts"),
        F.unix_seconds(F.col("window.end")).alias("end_ts"),
        "revenue",
        "visitors",
        "purchases",
        F.when(F.col("purchases") > 0, F.col("revenue") / F.col("purchases")).alias("aov"),
    )


def hourly_sales(events: DataFrame) -> DataFrame:
    """``start_ts, end_ts, revenue, visitors, purchases, aov`` per hour that
    holds an event; one partially aggregated shuffle of one row per hour and task."""
    windowed = events.groupBy(F.window("event_time", WINDOW)).agg(*sales_aggregates())
    return sales_report(windowed)


def hourly_unique_visitors(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``start_ts, users``: distinct uids per hour, estimated with HyperLogLog++
    (fixed-size sketches merge across tasks; 1% standard error by default)."""
    return events.groupBy(F.window("event_time", WINDOW)).agg(
        F.approx_count_distinct("uid", relative_error).alias("users")
    ).select(F.unix_seconds(F.col("window.start")).alias("start_ts"), "users")


def default_ranges(events: DataFrame) -> int:
    """Slices for the arrival scan: the session's shuffle parallelism, so
    slices shrink as the cluster and its configured partitions grow."""
    spark = events.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def arrival_slices(events: DataFrame, ranges: int, arrivals: DataFrame | None = None) -> DataFrame:
    """Events with ``slice``: consecutive, roughly equal ranges of broker time.

    The range bounds are approximate quantiles of the broker time (at most
    ``ranges - 1`` numbers reach the driver), so a burst of arrivals is split
    like any other stretch, and every use of the slices sees the same bounds.
    ``arrivals`` (a ``broker_time`` column, by default the events themselves)
    is what the quantiles are computed over; passing the raw log lets that
    pass skip payload parsing. Rows find their slice by binary search over
    the bounds (ML Bucketizer, in the JVM).
    """
    if ranges <= 1:
        return events.withColumn("slice", F.lit(0))
    micros = F.unix_micros(F.col("broker_time")).cast("double")
    probabilities = [i / ranges for i in range(1, ranges)]
    precision = min(0.001, 1.0 / (4 * ranges))
    with_time = events.withColumn("_arrival", micros)
    source = with_time if arrivals is None else arrivals.select(micros.alias("_arrival"))
    bounds = sorted(set(source.approxQuantile("_arrival", probabilities, precision)))
    splits = [-float("inf"), *bounds, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_arrival", outputCol="_slice")
    return (
        bucketizer.transform(with_time)
        .withColumn("slice", F.col("_slice").cast("int"))
        .drop("_arrival", "_slice")
    )


def flag_late(
    events: DataFrame, ranges: int | None = None, arrivals: DataFrame | None = None
) -> DataFrame:
    """Timed events with ``window_end`` and ``late``, for arrival one message
    per micro-batch.

    Arrival order is (broker time, partition, offset). Before each message
    the watermark is the largest event time of earlier arrivals minus one
    hour; a message is late when its window ends at or before it.

    The running maximum is a prefix scan without a single-task window: the
    events are cut into slices of arrival time; each slice's maximum is
    reduced to one row, the small table of slice maxima (``ranges`` rows at
    most) gets its own prefix maximum, and within a slice the window only
    spans that slice.
    """
    order = ["broker_time", "partition", "offset"]
    slices = arrival_slices(events, ranges or default_ranges(events), arrivals)
    keyed = slices.withColumn("window_end", F.window("event_time", WINDOW).end)
    slice_max = keyed.groupBy("slice").agg(F.max("event_time").alias("slice_max"))
    earlier_slices = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before_slice = slice_max.select(
        "slice", F.max("slice_max").over(earlier_slices).alias("before_slice")
    )
    within = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = keyed.withColumn("before_row", F.max("event_time").over(within))
    newest = F.greatest(F.col("before_slice"), F.col("before_row"))
    watermark = newest - F.expr(f"INTERVAL {WATERMARK_SECONDS} SECONDS")
    late = F.coalesce(F.col("window_end") <= watermark, F.lit(False))
    return (
        seen.join(F.broadcast(before_slice), "slice")
        .withColumn("late", late)
        .drop("slice", "before_slice", "before_row")
    )


def late_events(
    events: DataFrame, ranges: int | None = None, arrivals: DataFrame | None = None
) -> DataFrame:
    """``partition, offset, event_time, window_end`` of late messages."""
    return flag_late(events, ranges, arrivals).where(F.col("late")).select(
        "partition", "offset", "event_time", "window_end"
    )


def hourly_sales_in_arrival_order(
    events: DataFrame, ranges: int | None = None, arrivals: DataFrame | None = None
) -> DataFrame:
    """Final hourly figures of the stream fed one message at a time: the
    hourly sales of every message that is not late."""
    return hourly_sales(flag_late(events, ranges, arrivals).where(~F.col("late")))


def invalid_messages(messages: DataFrame) -> DataFrame:
    """``partition, offset, reason`` of messages no shop job can use."""
    parsed = parse_messages(messages)
    reason = first_reason(
        [
            ("not_json", F.col("payload").isNull()),
            ("no_event_type", F.col("event_type").isNull()),
            ("bad_timestamp", integer_or_null(F.col("timestamp")).isNull()),
            (
                "bad_price",
                (F.col("event_type") == "buy") & number_or_null(F.col("item_price")).isNull(),
            ),
        ]
    )
    return parsed.select("partition", "offset", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
