"""Data-quality checks: rows a job drops, with the first reason, and keys
that several raw values collapse into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickstack.functions.barrier import evaluated_once
from clickstack.functions.urls import MALFORMED_ESCAPE, is_web_url, log_domain, percent_decode


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, NULL when all pass."""
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def click_log_rejects(click_log: DataFrame) -> DataFrame:
    """``uid, ts, url, reason`` for every click-log row relevance ranking drops."""
    decoded = percent_decode(F.col("url"))
    reason = first_reason(
        [
            ("no_uid", F.col("uid").isNull()),
            ("no_url", F.col("url").isNull()),
            ("undecodable", F.col("url").rlike(MALFORMED_ESCAPE)),
            ("scheme", ~is_web_url(decoded)),
            ("no_host", log_domain(decoded).isNull()),
        ]
    )
    return click_log.select("uid", "ts", "url", evaluated_once(reason).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def collisions(rows: DataFrame, raw_name: str, key_of, key_name: str) -> DataFrame:
    """``<key_name>, <raw_name>, rows`` for keys reached by two or more
    distinct non-NULL raw values; ``key_of`` maps a raw column to its key.

    Raw values are counted first, so the window over a key only sees one row
    per distinct raw value, never the rows behind it.
    """
    per_raw = (
        rows.where(F.col(raw_name).isNotNull())
        .groupBy(raw_name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn(key_name, key_of(F.col(raw_name)))
    )
    spread = Window.partitionBy(key_name)
    return (
        per_raw.withColumn("raw_values", F.count(F.lit(1)).over(spread))
        .where(F.col("raw_values") >= 2)
        .select(key_name, raw_name, "rows")
    )


def duplicate_lookup_rows(categories: DataFrame) -> DataFrame:
    """``domain, category, rows`` for domains listed in more than one row."""
    pairs = (
        categories.where(F.col("domain").isNotNull())
        .groupBy("domain", "category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_domain = Window.partitionBy("domain")
    return (
        pairs.withColumn("domain_rows", F.sum("rows").over(per_domain))
        .where(F.col("domain_rows") > 1)
        .select("domain", "category", "rows")
    )
