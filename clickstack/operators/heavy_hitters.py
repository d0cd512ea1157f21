"""Heavy hitters with bounded memory, by Spark's mergeable top-k sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def frequent_values(
    values: DataFrame, column: str, support: float, exclude_below: float, error: float
) -> DataFrame:
    """``<column>, estimate`` for the frequent non-NULL values of ``column``.

    With N counted rows: every value with count >= ``support`` * N is listed,
    no value with count < ``exclude_below`` * N is, and every estimate lies
    within ``error`` * N of the true count. Needs
    ``support - error > exclude_below``. One pass over the rows gives both
    the sketch, whose size depends on ``error`` only, and N.
    """
    if not support - error > exclude_below:
        raise ValueError("support - error must exceed exclude_below")
    tracked = int(10 / error)
    listed = min(tracked, int(1 / exclude_below) + 1)
    found = values.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {listed}, {tracked})").alias("top"), F.count(column).alias("total")
    )
    # Any cut between the share of a supported value and the exclusion share
    # separates the two; take the middle.
    cut = (support + exclude_below) / 2
    return (
        found.select("total", F.explode("top").alias("hit"))
        .where(F.col("hit.count") >= F.col("total") * F.lit(cut))
        .select(F.col("hit.item").alias(column), F.col("hit.count").cast("long").alias("estimate"))
    )
