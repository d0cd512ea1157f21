"""Estimates about users from the sites they visit."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from clickstack.operators import relevance
from clickstack.operators.features import DAY_COLUMNS, HOUR_COLUMNS, web_user_features

#: Weight of the squared coefficients against the mean loss.
PENALTY = 0.0005


def segment_lookalikes(visits: DataFrame, members: DataFrame) -> DataFrame:
    """``uid, visits, score`` of users outside the segment.

    The score is the mean relevance of the visited domains to the segment over
    the user's visits; NULL when no member has visits.
    """
    # Visits without a domain count 0 here and are dropped after the aggregation.
    pairs = visits.groupBy("uid", "domain").agg(F.count("domain").alias("n")).where("n > 0")
    flagged = pairs.join(members, "uid", "left")
    counts = flagged.groupBy("domain").agg(
        F.sum(F.when(F.col("flag") == 1, F.col("n")).otherwise(0)).alias("s"), F.sum("n").alias("n")
    )
    scores = relevance.relevance_scores(counts).select("domain", "rel")
    others = flagged.where(F.col("flag").isNull()).join(scores, "domain")
    return others.groupBy("uid").agg(
        F.sum("n").alias("visits"), (F.sum(F.col("n") * F.col("rel")) / F.sum("n")).alias("score")
    )


def browsing_shares(visits: DataFrame) -> DataFrame:
    """``uid, shares``: visits per hour, weekday and frequent domain over all of the user's visits."""
    web = web_user_features(visits)
    totals = visits.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.count(F.lit(1)).alias("total"))
    counts = F.concat(F.array(*HOUR_COLUMNS, *DAY_COLUMNS), F.col("domain_features").cast("array<bigint>"))
    return web.join(totals, "uid").select("uid", F.transform(counts, lambda n: n / F.col("total")).alias("shares"))


def gender_scores(clients: DataFrame, shares: DataFrame) -> DataFrame:
    """``uid, p_female`` of every client with web visits, by a logistic
    regression on the clients whose gender is known ('F' or 'M').

    If all of those share one gender, everyone gets it; if there are none, the
    estimate is NULL.
    """
    female = F.when(F.col("gender") == "F", 1.0).when(F.col("gender") == "M", 0.0)
    rows = clients.join(shares, "uid").select("uid", female.alias("label"), array_to_vector("shares").alias("features"))
    known = rows.where(F.col("label").isNotNull())
    low, high = known.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return rows.select("uid", F.lit(low).cast("double").alias("p_female"))
    # The library halves the penalty on squared coefficients.
    model = LogisticRegression(regParam=2 * PENALTY, standardization=False, maxIter=1000, tol=1e-12).fit(known)
    return model.transform(rows).select("uid", vector_to_array("probability")[1].alias("p_female"))
