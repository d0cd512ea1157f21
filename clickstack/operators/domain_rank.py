"""Rank web domains by how users' browsing leads to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickstack.functions.urls import feature_domain
from clickstack.operators.journeys import running_maximum
from clickstack.session import stored

FOLLOWS = 0.85
# Passes over the steps between two tests whether the weights have settled.
PASSES_PER_TEST = 6


def browsing_steps(visits: DataFrame) -> DataFrame:
    """``source, target, n``: how often users went from one domain straight to another.

    Visits in one millisecond are taken in order of their domains. ``source``
    is NULL in one row per domain, which makes every visited domain known.
    """
    used = visits.select("uid", "timestamp", feature_domain(F.col("url")).alias("domain")).groupBy("uid", "timestamp").agg(F.sort_array(F.collect_set("domain")).alias("domains"))
    moments = stored(used.where("uid IS NOT NULL AND timestamp IS NOT NULL AND size(domains) > 0"), "visited-domains")
    moments = moments.withColumn("last", F.struct("timestamp", F.element_at("domains", -1).alias("domain")))
    came = running_maximum(moments, "last", "before", until=-1)
    path = F.concat(F.array("before.domain"), "domains")
    steps = came.select(F.explode(F.arrays_zip(F.slice(path, 1, F.size("domains")).alias("source"), F.col("domains").alias("target"))).alias("step")).select("step.*")
    counted = steps.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    known = counted.select(F.lit(None).cast("string").alias("source"), "target", F.lit(0).cast("long").alias("n")).distinct()
    return counted.where("source <> target").unionByName(known)


def domain_rank(steps: DataFrame, follows: float = FOLLOWS, error: float = 0.001) -> DataFrame:
    """``domain, rank``: the share of time that a random visitor spends on each domain.

    The visitor follows a step as often as users do with probability
    ``follows`` and else, or where no step leads on, goes to any domain. That is
    worked out as weights ``w = 1 + follows * (w passed on over steps)``, whose
    shares are the ranks. Each pass brings the weights nearer to the solution by
    the factor ``follows`` at least, so the last change bounds what is left;
    ranks are within ``error`` of the exact ones.
    """
    used = steps.where("source IS NOT NULL")
    leaving = used.groupBy("source").agg(F.sum("n").alias("leaving"))
    edges = stored(used.join(leaving, "source").select("source", "target", (F.col("n") / F.col("leaving")).alias("share")), "domain-steps")
    domains = stored(steps.where("source IS NULL").select(F.col("target").alias("domain")), "domains")
    count = domains.count()
    weights = domains.withColumn("weight", F.lit(1 / (1 - follows)))
    while count:
        for _ in range(PASSES_PER_TEST):
            before = weights
            passed = edges.join(weights, F.col("source") == F.col("domain")).groupBy("target").agg(F.sum(F.col("share") * F.col("weight")).alias("got"))
            got = F.coalesce("got", F.lit(0.0))
            weights = domains.join(passed, F.col("domain") == F.col("target"), "left").select("domain", (1 + follows * got).alias("weight"))
        both = stored(weights.join(before.withColumnRenamed("weight", "before"), "domain"), "domain-weights")
        change, total, earlier = both.agg(F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("weight"), F.sum("before")).first()
        if change * follows / (1 - follows) <= error / 2:
            return both.select("domain", (F.col("weight") / total).alias("rank"))
        # Scaled so that the next pass leaves the sum as it is, which saves most passes.
        weights = both.select("domain", (1 + (F.col("weight") - 1) * (count / (count + earlier - total))).alias("weight"))
    return weights.select("domain", F.col("weight").alias("rank"))
