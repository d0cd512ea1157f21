"""Reports on user histories: sessions, credited purchases, abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstack import tables
from clickstack.operators import journeys, weblogs
from clickstack.plans.events import messages


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.flatten_visits(tables.load(spark, tables_dir, tables.WEBLOGS))


def web_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's web history cut into sessions at pauses of over 30 minutes."""
    return journeys.web_sessions(_visits(spark, tables_dir))


def revenue_by_last_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per web domain that buyers visited last."""
    return journeys.revenue_by_last_visit(messages(spark, tables_dir), _visits(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items left in the cart and not bought since, for reminders."""
    return journeys.abandoned_carts(messages(spark, tables_dir))


# DuckDB statement of the sessions' bounds and sizes, over a view named weblogs.
SESSION_BOUNDS_SQL = """
WITH visits AS (
  SELECT uid, v.timestamp AS ts FROM (SELECT uid, unnest(visits) AS v FROM weblogs)
  WHERE uid IS NOT NULL AND v.timestamp IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS opens FROM visits
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT uid, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS visits FROM numbered GROUP BY uid, session
"""
