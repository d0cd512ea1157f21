"""Per-user web histories flattened into one row per visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickstack.functions.clock import (
    epoch_seconds,
    utc_datetime_text,
    utc_hour,
    utc_weekday,
)
from clickstack.functions.urls import feature_domain, lookup_domain


def flatten_visits(weblogs: DataFrame) -> DataFrame:
    """``uid, timestamp, url``: one row per element of every visits list.

    NULL and empty lists give no rows; a repeated weblogs row gives its
    visits again. Only the two visit fields are read from the nested column.
    """
    return weblogs.select("uid", F.inline("visits")).select("uid", "timestamp", "url")


def visit_domains_or_url(visits: DataFrame) -> DataFrame:
    """``uid, domain`` for the category lookup (the URL itself without a host)."""
    return visits.select("uid", lookup_domain(F.col("url")).alias("domain"))


def feature_domains(visits: DataFrame) -> DataFrame:
    """``uid, url, domain`` with the normalised domain of feature vectors."""
    return visits.select("uid", "url", feature_domain(F.col("url")).alias("domain"))


def visit_time_parts(visits: DataFrame) -> DataFrame:
    """``uid, timestamp, date, weekday, hour`` in UTC ('yyyy-MM-dd HH:mm:ss', 'Mon', '09')."""
    seconds = epoch_seconds(F.col("timestamp"))
    return visits.select(
        "uid",
        "timestamp",
        utc_datetime_text(seconds).alias("date"),
        utc_weekday(seconds).alias("weekday"),
        F.lpad(utc_hour(seconds).cast("string"), 2, "0").alias("hour"),
    )
