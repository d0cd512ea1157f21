"""Reports on shop users and what they buy: recommendations, the way to a
purchase, returning users, prices, and live streams of single users' events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstack import tables
from clickstack.operators import baskets, domain_rank as ranks, matrix, shoppers, weblogs
from clickstack.plans.events import messages
from clickstack.plans.matrix import user_items_long
from clickstack.plans.sales import stream_messages
from clickstack.session import scratch_path, stored
from clickstack.streaming import sales as sales_stream
from clickstack.streaming import shoppers as stream


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten items for each user, judged by what buyers of the same items also bought.

    Users' items come from the stored matrix with the new events added.
    """
    base = tables.load(spark, tables_dir, tables.USER_ITEMS_BASE)
    owned = stored(baskets.bought_items(matrix.merge_long(base, user_items_long(spark, tables_dir))), "bought-items")
    return baskets.item_recommendations(owned, stored(baskets.owned_together(owned), "items-together"))


def bought_together_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules 'who bought these items also bought that one' over all buyers of the log."""
    return baskets.bought_together_rules(stored(baskets.bought_items(user_items_long(spark, tables_dir)), "bought-items"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who view, fill the cart and buy within a week, per shop category."""
    return shoppers.purchase_funnel(messages(spark, tables_dir))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new users come back in each later week."""
    return shoppers.weekly_retention(messages(spark, tables_dir))


def visitors_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of every period of days, from one stored summary per day."""
    return shoppers.visitors_of_periods(stored(shoppers.daily_visitors(messages(spark, tables_dir)), "daily-visitors"))


def item_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every shop item cost, and from when until when."""
    return shoppers.item_price_periods(messages(spark, tables_dir))


def domain_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every visited web domain by how browsing leads to it."""
    return ranks.domain_rank(ranks.browsing_steps(weblogs.flatten_visits(tables.load(spark, tables_dir, tables.WEBLOGS))))


def _streamed(rows: DataFrame, label: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, label)
    stream.append_available(rows, f"{path}/rows", f"{path}/checkpoint")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def views_to_purchases_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with the same user's views of the item in the day before, joined while both stream in."""
    views, purchases = stream_messages(spark, tables_dir), stream_messages(spark, tables_dir)
    return _streamed(stream.views_before_purchases(views, purchases), "views-to-purchases")


def cart_reminders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reminder for every cart left for a day without a purchase, from the live stream."""
    return _streamed(stream.cart_reminders(stream_messages(spark, tables_dir)), "cart-reminders")


def replay_free_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sales of the hours that have closed, with repeated messages counted once."""
    return _streamed(sales_stream.replay_free_sales(stream_messages(spark, tables_dir)), "replay-free-sales")


# DuckDB statement of the weekly retention, over a view named event_messages.
WEEKLY_RETENTION_SQL = """
WITH payloads AS (
  SELECT decode(value) AS v FROM event_messages
),
objects AS (
  SELECT v FROM payloads WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
fields AS (
  SELECT try(json_extract_string(v, '$.uid')) AS uid, try_cast(try(json_extract_string(v, '$.timestamp')) AS BIGINT) AS ms FROM objects
),
weeks AS (
  SELECT DISTINCT uid, date_trunc('week', epoch_ms(ms))::DATE AS week FROM fields WHERE uid IS NOT NULL AND ms IS NOT NULL
),
firsts AS (
  SELECT week, min(week) OVER (PARTITION BY uid) AS first FROM weeks
),
counts AS (
  SELECT first, (date_diff('day', first, week) // 7)::INTEGER AS weeks_later, count(*)::BIGINT AS users FROM firsts GROUP BY ALL
)
SELECT strftime(first, '%Y%m%d') AS first_week, weeks_later, users, users / max(users) OVER (PARTITION BY first) AS share FROM counts
"""
