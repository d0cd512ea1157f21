"""What users did one after another: web sessions, the visit before a purchase
and carts left without one.

Histories are cut by day before they are put in order, so that the history of a
single very active user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickstack.functions.events import integer_or_null, number_or_null
from clickstack.functions.urls import lookup_domain
from clickstack.operators.events import parse_messages, timed_events

DAY_MS = 86_400_000
SESSION_PAUSE_MS = 1_800_000


def running_maximum(rows: DataFrame, value: str, name: str, until: int = 0) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows of the same ``uid``
    whose ``timestamp`` is at most the row's own plus ``until`` (0 or -1 ms).

    Each day is scanned on its own; what earlier days reached comes from one
    row per user and day. NULL values are passed over.
    """
    by_day = rows.withColumn("day", F.expr(f"timestamp div {DAY_MS}"))
    days = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_day.groupBy("uid", "day").agg(F.max(value).alias("top")).select(
        "uid", "day", F.max("top").over(days).alias("earlier")
    )
    within = Window.partitionBy("uid", "day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, until)
    reached = F.coalesce(F.max(value).over(within), F.col("earlier"))
    return by_day.join(earlier, ["uid", "day"], "left").withColumn(name, reached).drop("day", "earlier")


def web_sessions(visits: DataFrame, pause_ms: int = SESSION_PAUSE_MS) -> DataFrame:
    """``uid, start_ts, end_ts, visits, domains`` of each session.

    A visit more than ``pause_ms`` after the user's previous one starts a new
    session. Visits without a user or a time are left out.
    """
    used = visits.where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull()).select(
        "uid", "timestamp", lookup_domain(F.col("url")).alias("domain")
    )
    timed = running_maximum(used, "timestamp", "previous", until=-1)
    opens = F.col("previous").isNull() | (F.col("timestamp") - pause_ms > F.col("previous"))
    opened = timed.withColumn("opened", F.when(opens, F.col("timestamp")))
    return running_maximum(opened, "opened", "start_ts").groupBy("uid", "start_ts").agg(
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("domain").alias("domains"),
    )


def revenue_by_last_visit(messages: DataFrame, visits: DataFrame) -> DataFrame:
    """``domain, purchases, revenue``: purchases credited to the domain that
    their buyer visited last, at the time of the purchase or before.

    Of several visits in one millisecond the smallest domain counts. Purchases
    without a user or an earlier visit go to the NULL domain; all those without
    a user are added up first, so they never gather in one window.
    """
    bought = timed_events(messages).where(F.col("event_type") == "buy").select(
        "uid", integer_or_null(F.col("timestamp")).alias("timestamp"), number_or_null(F.col("item_price")).alias("price")
    )
    known_time = F.when(F.col("uid").isNotNull(), F.col("timestamp")).alias("timestamp")
    bought = bought.groupBy("uid", known_time).agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("price"))
    seen = (
        visits.where(F.col("uid").isNotNull() & F.col("timestamp").isNotNull() & F.col("url").isNotNull())
        .groupBy("uid", "timestamp").agg(F.min(lookup_domain(F.col("url"))).alias("domain"))
        .select("uid", "timestamp", F.struct("timestamp", "domain").alias("visit"))
    )
    history = bought.unionByName(seen, allowMissingColumns=True)
    credited = running_maximum(history, "visit", "last_visit").where(F.col("purchases").isNotNull())
    return credited.groupBy(F.col("last_visit.domain").alias("domain")).agg(
        F.sum("purchases").alias("purchases"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    )


def _times(event_type: str) -> Column:
    return F.count_if(F.col("event_type") == event_type)


def abandoned_carts(messages: DataFrame) -> DataFrame:
    """``uid, item_id, last_cart_ts, carts``: items put in the cart with no
    purchase of the same item by the same user at that time or later.

    Event time decides, so a purchase that arrives late still closes a cart.
    """
    key = ["uid", "item_id"]
    events = parse_messages(messages).withColumn("ts", integer_or_null(F.col("timestamp")))
    used = events.where(F.col("event_type").isin("cart", "buy")).dropna(subset=[*key, "ts"])
    times = used.groupBy(*key, "ts").agg(_times("cart").alias("carts"), _times("buy").alias("buys"))
    bought = times.where("buys > 0").groupBy(*key).agg(F.max("ts").alias("bought"))
    still_open = times.where("carts > 0").join(bought, key, "left").where("bought IS NULL OR ts > bought")
    return still_open.groupBy(*key).agg(F.max("ts").alias("last_cart_ts"), F.sum("carts").alias("carts"))
