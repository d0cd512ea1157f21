"""Shop users over time: the way to a purchase, returning weeks and distinct
visitors of any period; and the prices that items had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickstack.functions.clock import epoch_seconds, utc_date
from clickstack.functions.events import event_day, integer_or_null, number_or_null
from clickstack.functions.text import slug
from clickstack.operators.events import parse_messages
from clickstack.operators.journeys import running_maximum
from clickstack.session import stored

WEEK_MS = 7 * 86_400_000
FUNNEL_STEPS = ("view", "cart", "buy")
# 2^14 registers: a standard error of 0.8 % in at most 16 KB, however many users a day has.
SKETCH_LOG_SIZE = 14


def purchase_funnel(messages: DataFrame, within_ms: int = WEEK_MS) -> DataFrame:
    """``category, viewed, carted, bought``: users who view, then fill the cart, then buy, per shop category.

    Both later steps must come within ``within_ms`` of the view, at its time or
    later. The first cart after a view also has the earliest purchase after it,
    so it alone decides. Time runs backwards here: the latest step among the
    rows so far is then the next one to come.
    """
    events = parse_messages(messages).select(
        F.struct("uid", slug(F.col("category")).alias("category")).alias("uid"), (-integer_or_null(F.col("timestamp"))).alias("timestamp"), "event_type"
    )
    used = events.where(F.col("event_type").isin(*FUNNEL_STEPS) & F.col("uid.uid").isNotNull() & F.col("uid.category").isNotNull() & F.col("timestamp").isNotNull())
    steps = stored(used.distinct(), "funnel-steps")
    steps = steps.withColumn("bought_at", F.when(F.col("event_type") == "buy", F.col("timestamp")))
    steps = stored(running_maximum(steps, "bought_at", "buy"), "funnel-purchases")
    steps = steps.withColumn("cart_at", F.when(F.col("event_type") == "cart", F.struct("timestamp", "buy")))
    views = running_maximum(steps, "cart_at", "cart").where(F.col("event_type") == "view")
    limit = F.col("timestamp") - within_ms
    reached = [F.coalesce(F.col(c) >= limit, F.lit(False)) for c in ("cart.timestamp", "cart.buy")]
    users = views.groupBy("uid").agg(F.max(reached[0]).alias("carted"), F.max(reached[1]).alias("bought"))
    return users.groupBy("uid.category").agg(
        F.count(F.lit(1)).alias("viewed"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("bought")
    )


def weekly_retention(messages: DataFrame) -> DataFrame:
    """``first_week, weeks_later, users, share``: how many users of each first week come back later.

    Weeks start on Monday, UTC. The log shrinks to one row per user and week
    before anything else is done with it.
    """
    day = utc_date(epoch_seconds(integer_or_null(F.col("timestamp"))))
    weeks = parse_messages(messages).select("uid", F.trunc(day, "week").alias("week")).dropna().distinct()
    first = F.min("week").over(Window.partitionBy("uid"))
    later = weeks.withColumn("first", first).groupBy("first", (F.datediff("week", "first") / 7).cast("int").alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max("users").over(Window.partitionBy("first"))  # all are there in their first week
    return later.select(F.date_format("first", "yyyyMMdd").alias("first_week"), "weeks_later", "users", (F.col("users") / everyone).alias("share"))


def daily_visitors(messages: DataFrame) -> DataFrame:
    """``day, visitors``: a mergeable sketch of each day's distinct users, of bounded size."""
    dated = parse_messages(messages).select("uid", event_day(F.col("timestamp")).alias("day")).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(F.hll_sketch_agg("uid", SKETCH_LOG_SIZE).alias("visitors"))


def visitors_of_periods(daily: DataFrame) -> DataFrame:
    """``first_day, last_day, users`` for all periods between two stored days, from the daily sketches alone.

    The periods that start on one day grow by a day at a time, so each takes one merge.
    """
    starts = daily.select(F.col("day").alias("first_day"))
    periods = daily.join(starts, F.col("first_day") <= F.col("day"))
    grown = F.hll_union_agg("visitors").over(Window.partitionBy("first_day").orderBy("day"))
    return periods.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(grown).alias("users"))


def item_price_periods(messages: DataFrame) -> DataFrame:
    """``item_id, from_ts, to_ts, price``: what each item cost, and from when until when.

    A period ends where the price differs next, and the last one is open. Of
    several prices in one millisecond the highest holds.
    """
    quoted = parse_messages(messages).select(
        F.col("item_id").alias("uid"), integer_or_null(F.col("timestamp")).alias("timestamp"), number_or_null(F.col("item_price")).alias("price")
    ).dropna()
    prices = stored(quoted.groupBy("uid", "timestamp").agg(F.max("price").alias("price")), "item-prices")
    known = running_maximum(prices.withColumn("quote", F.struct("timestamp", "price")), "quote", "before", until=-1)
    changed = known.where("before IS NULL OR before.price <> price").select("uid", (-F.col("timestamp")).alias("timestamp"), "price")
    # Backwards in time, the latest change before this one is the next to come.
    periods = running_maximum(stored(changed, "price-changes").withColumn("change", F.col("timestamp")), "change", "next", until=-1)
    return periods.select(F.col("uid").alias("item_id"), (-F.col("timestamp")).alias("from_ts"), (-F.col("next")).alias("to_ts"), "price")
