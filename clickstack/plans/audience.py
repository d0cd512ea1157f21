"""Reports that estimate who users are and whom a campaign could also reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstack import tables
from clickstack.operators import audience, relevance, weblogs
from clickstack.session import scratch_path


def segment_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users outside the segment, scored by how relevant their domains are to it."""
    visits = relevance.visit_domains(tables.load(spark, tables_dir, tables.CLICK_LOG))
    return audience.segment_lookalikes(visits, relevance.segment_members(tables.load(spark, tables_dir, tables.SEGMENTS)))


def gender_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each web client is a woman, learned from browsing habits.

    The features are stored once, since training reads them many times.
    """
    path = scratch_path(spark, "browsing-shares")
    audience.browsing_shares(weblogs.flatten_visits(tables.load(spark, tables_dir, tables.WEBLOGS))).write.parquet(path)
    return audience.gender_scores(tables.load(spark, tables_dir, tables.CLIENTS), spark.read.parquet(path))
