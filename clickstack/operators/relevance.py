"""Ranking web domains by their relevance to a user segment.

relevance(domain) = s * s / (n * T), where s counts the domain's visits by
segment members, n all its visits, and T all visits by segment members.
Visits, not users, are counted throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickstack.functions.barrier import evaluated_once
from clickstack.functions.urls import is_web_url, percent_decode, strip_www, web_host_or_empty


def segment_members(segments: DataFrame) -> DataFrame:
    """The segment as a set: ``uid, flag`` with one row per distinct id."""
    return (
        segments.select(F.explode("autousers").alias("uid"))
        .where(F.col("uid").isNotNull())
        .distinct()
        .select("uid", F.lit(1).alias("flag"))
    )


def decode_log_urls(click_log: DataFrame) -> DataFrame:
    """Every click-log row with its URL percent-decoded as ``decoded``."""
    return click_log.select("uid", "ts", "url", percent_decode(F.col("url")).alias("decoded"))


def _clean(click_log: DataFrame) -> DataFrame:
    decoded = evaluated_once(percent_decode(F.col("url")))
    return click_log.where(F.col("uid").isNotNull() & F.col("url").isNotNull()).select(
        "uid", "ts", decoded.alias("url")
    ).where(is_web_url(F.col("url")))


def clean_click_log(click_log: DataFrame) -> DataFrame:
    """Rows usable for ranking, with ``url`` replaced by its decoded text."""
    return _clean(click_log)


def visit_domains(click_log: DataFrame) -> DataFrame:
    """``uid, domain`` of every click-log row with a uid and a URL; the
    domain is NULL when the decoded URL is not a web URL with a host."""
    decoded = percent_decode(F.col("url"))
    host = web_host_or_empty(decoded)
    return click_log.where(F.col("uid").isNotNull() & F.col("url").isNotNull()).select(
        "uid", F.when(host != "", strip_www(host)).alias("domain")
    )


def log_domains(click_log: DataFrame) -> DataFrame:
    """``uid, domain`` of every clean visit that has a host."""
    return visit_domains(click_log).where(F.col("domain").isNotNull())


def flag_segment_visits(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Every visit with ``flag`` 1 for segment members, else 0.

    A left join on uid: Spark broadcasts the segment when its measured size
    is small and otherwise sort-merges, splitting a hot uid's partition.
    """
    return visits.join(members, "uid", "left").select(
        "uid", "domain", F.coalesce(F.col("flag"), F.lit(0)).alias("flag")
    )


def domain_segment_counts(visits: DataFrame, members: DataFrame) -> DataFrame:
    """``domain, s, n``: segment visits and all visits per domain.

    Visits are counted per user and domain before the segment is joined, so
    the join moves one row per pair and not the log. ``visits`` may hold rows
    whose domain is NULL (``visit_domains``): they are dropped by their count
    of domains after that first aggregation. A filter on the domain itself
    would be pushed back into the scan and decode and match every URL a
    second time.
    """
    per_user = visits.groupBy("uid", "domain").agg(F.count("domain").alias("n")).where(F.col("n") > 0)
    return per_user.join(members, "uid", "left").groupBy("domain").agg(
        F.sum(F.when(F.col("flag") == 1, F.col("n")).otherwise(0)).alias("s"), F.sum("n").alias("n")
    )


def segment_visit_total(counts: DataFrame) -> DataFrame:
    """One row ``t``: visits by segment members (0 when there are none)."""
    return counts.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("t"))


def relevance(s: Column, n: Column, total: Column) -> Column:
    """s^2 / (n T) in double precision; NULL when T is 0."""
    s_d = s.cast("double")
    return F.try_divide(s_d * s_d, n.cast("double") * total.cast("double"))


def relevance_scores(counts: DataFrame) -> DataFrame:
    """``domain, s, n, rel`` for every domain.

    T is a scalar subquery over the same per-domain counts, so the shuffle
    that builds them is computed once and reused.
    """
    total = counts.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("long")).scalar()
    return counts.select("domain", "s", "n", relevance(F.col("s"), F.col("n"), total).alias("rel"))


def rank_order() -> list[Column]:
    """Highest relevance first (NULL last), then domain in binary order."""
    return [F.col("rel").desc_nulls_last(), F.col("domain").asc()]


def top_relevant_domains(scores: DataFrame, n: int = 100) -> DataFrame:
    """``rank, domain, rel`` of the ``n`` best domains.

    The limit runs as a distributed top-n (each task keeps its best n), so
    only n rows per task reach the final merge and the ranking.
    """
    top = scores.orderBy(*rank_order()).limit(n)
    ranked = Window.orderBy(*rank_order())
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"), "domain", "rel"
    )


def relevance_report(scores: DataFrame, n: int = 100) -> DataFrame:
    """The text report: ``url`` holds the domain, ``rel`` 15 decimals (half-even)."""
    return (
        scores.orderBy(*rank_order())
        .limit(n)
        .select(F.col("domain").alias("url"), F.format_number("rel", 15).alias("rel"))
    )
