"""Per-user features for learning: visit times, daypart shares and a
fixed-length vector of visits to the most visited domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickstack.functions.clock import WEEKDAYS_FROM_MONDAY, epoch_seconds, utc_hour, utc_weekday
from clickstack.functions.urls import feature_domain
from clickstack.operators import counts as cnt

VOCABULARY_SIZE = 1000
HOUR_COLUMNS = tuple(f"web_hour_{h}" for h in range(24))
DAY_COLUMNS = tuple(f"web_day_{d.lower()}" for d in WEEKDAYS_FROM_MONDAY)
WORK_SHARE = "web_fraction_work_hours"
EVENING_SHARE = "web_fraction_evening_hours"
WORK_HOURS = (9, 18)
EVENING_HOURS = (18, 24)


def with_domain(visits: DataFrame) -> DataFrame:
    """Visits with their feature domain."""
    return visits.withColumn("domain", feature_domain(F.col("url")))


def user_domain_counts(visits: DataFrame) -> DataFrame:
    """``uid, domain, n``: visits per (uid, domain), NULL uids and NULL
    domains included. Every domain-based feature starts from this table, so
    each URL is parsed once and a long history shrinks to one row per
    distinct domain before any shuffle."""
    return with_domain(visits).groupBy("uid", "domain").agg(F.count(F.lit(1)).alias("n"))


def domain_counts_from_pairs(pairs: DataFrame) -> DataFrame:
    """``domain, visits`` per non-NULL domain from (uid, domain) counts.

    The NULL domain's group is dropped by its (NULL) sum after the
    aggregation; a filter on the domain itself would be pushed down to the
    scan and parse every URL a second time.
    """
    visits = F.sum(F.when(F.col("domain").isNotNull(), F.col("n")))
    counts = pairs.groupBy("domain").agg(visits.cast("long").alias("visits"))
    return counts.where(F.col("visits") > 0)


def domain_visit_counts(visits: DataFrame) -> DataFrame:
    """``domain, visits`` per non-NULL feature domain, over all users."""
    return domain_counts_from_pairs(user_domain_counts(visits))


def top_domain_vocabulary(domain_counts: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """``position, domain, visits``: the ``k`` most visited domains (ties by
    domain), numbered in alphabetical order from 0.

    The top-k runs distributed (each task keeps its best k), so at most k
    rows are ever numbered; the vocabulary is bounded by k wherever it goes.
    """
    chosen = domain_counts.orderBy(F.col("visits").desc(), F.col("domain").asc()).limit(k)
    alphabetical = Window.orderBy(F.col("domain").asc())
    return chosen.select(
        (F.row_number().over(alphabetical) - 1).cast("int").alias("position"), "domain", "visits"
    )


def user_domain_lists(visits: DataFrame) -> DataFrame:
    """``uid, domains``: each user's non-NULL domains, one entry per visit.

    Visits are counted per (uid, domain) first, so a user's aggregation
    buffer holds one entry per distinct domain however long the history is;
    the repeats are laid out only in the final row.
    """
    per_domain = user_domain_counts(visits)
    entry = F.when(F.col("domain").isNotNull(), F.struct("domain", F.col("n").cast("int").alias("n")))
    lists = per_domain.groupBy("uid").agg(
        F.collect_list(entry).alias("entries"), F.count("uid").alias("uid_rows")
    ).where(F.col("uid_rows") > 0)
    repeated = F.transform("entries", lambda e: F.array_repeat(e["domain"], e["n"]))
    return lists.select("uid", F.flatten(repeated).cast("array<string>").alias("domains"))


def domain_vectors(visits: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``uid, domain_features``: per user, visits to each vocabulary entry."""
    return vectors_from_pairs(user_domain_counts(visits), vocabulary)


def vectors_from_pairs(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``uid, domain_features`` from (uid, domain) counts.

    Only vocabulary hits are kept per user (at most k entries), then laid out
    by position. The vocabulary holds at most k rows, so it is broadcast.
    Users are grouped with the NULL uid included and that group is dropped by
    its uid count afterwards, which keeps the (uid, domain) counts shared
    with the vocabulary rather than recomputed under another filter.
    """
    size = vocabulary.agg(F.count(F.lit(1)).cast("int")).scalar()
    hits = pairs.join(F.broadcast(vocabulary.select("domain", "position")), "domain", "left")
    per_user = hits.groupBy("uid").agg(
        F.array_sort(
            F.collect_list(
                F.when(F.col("position").isNotNull(), F.struct("position", F.col("n").cast("int").alias("n")))
            )
        ).alias("hits"),
        F.count("uid").alias("uid_rows"),
    )

    def after(hit):
        """The first position that a hit leaves open; 0 when there is no hit."""
        return F.coalesce(hit["position"] + 1, F.lit(0))

    # Zeros up to each hit, the hit, and zeros after the last one.
    hits = F.col("hits")
    runs = F.transform(
        hits,
        lambda hit, i: F.concat(
            F.array_repeat(F.lit(0), hit["position"] - after(F.get(hits, i - 1))), F.array(hit["n"])
        ),
    )
    rest = F.array_repeat(F.lit(0), F.col("size") - after(F.get(hits, F.size(hits) - 1)))
    return (
        per_user.where(F.col("uid_rows") > 0)
        .withColumn("size", size)
        .select("uid", F.concat(F.flatten(runs), rest).alias("domain_features"))
    )


def time_indicators(visits: DataFrame) -> DataFrame:
    """Per visit, 0/1 flags: one per UTC hour, one per weekday, and one each
    for working hours [9, 18) and the evening [18, 24). A visit without a
    timestamp has every flag 0."""
    seconds = epoch_seconds(F.col("timestamp"))
    hour = utc_hour(seconds)
    weekday = utc_weekday(seconds)

    def flag(cond):
        return F.coalesce(cond, F.lit(False)).cast("int")

    return visits.select(
        "uid",
        *[flag(hour == h).alias(name) for h, name in enumerate(HOUR_COLUMNS)],
        *[flag(weekday == d).alias(name) for d, name in zip(WEEKDAYS_FROM_MONDAY, DAY_COLUMNS)],
        flag(hour.between(WORK_HOURS[0], WORK_HOURS[1] - 1)).alias(WORK_SHARE),
        flag(hour.between(EVENING_HOURS[0], EVENING_HOURS[1] - 1)).alias(EVENING_SHARE),
    )


def hour_weekday_columns() -> list:
    """Per-user sums of the hour and weekday flags."""
    return [F.sum(c).cast("long").alias(c) for c in (*HOUR_COLUMNS, *DAY_COLUMNS)]


def share_columns() -> list:
    """Shares over all of a user's visits, those without a timestamp included."""
    total = F.count(F.lit(1))
    return [(F.sum(c) / total).cast("double").alias(c) for c in (WORK_SHARE, EVENING_SHARE)]


def _user_flags(visits: DataFrame) -> DataFrame:
    return time_indicators(visits.where(F.col("uid").isNotNull()))


def hour_weekday_counts(visits: DataFrame) -> DataFrame:
    """Per user, visits in each UTC hour and on each UTC weekday."""
    return _user_flags(visits).groupBy("uid").agg(*hour_weekday_columns())


def daypart_fractions(visits: DataFrame) -> DataFrame:
    """Per user, the share of all its visits in working hours and in the evening."""
    return _user_flags(visits).groupBy("uid").agg(*share_columns())


def web_user_features(visits: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """Hour, weekday, share and domain-vector features of every web user.

    The time features are one partially aggregated pass per user; the vector
    is a second per-user aggregation over (uid, domain) counts. Both come out
    hash-partitioned by uid, so joining them moves no more data.
    """
    times = _user_flags(visits).groupBy("uid").agg(*hour_weekday_columns(), *share_columns())
    pairs = user_domain_counts(visits)
    vocabulary = top_domain_vocabulary(domain_counts_from_pairs(pairs), k)
    return times.join(vectors_from_pairs(pairs, vocabulary), "uid", "left")


def user_features(matrix: DataFrame, web_features: DataFrame) -> DataFrame:
    """Matrix users with web visits: ``uid, counts`` (every matrix column)
    then the web features."""
    keys = [c for c in matrix.columns if c != "uid"]
    counts = F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.col(cnt.quoted(k)).cast("long") for k in keys])
    ) if keys else F.create_map().cast("map<string,bigint>")
    joined = matrix.join(web_features, "uid", "inner")
    feature_cols = [c for c in web_features.columns if c != "uid"]
    return joined.select("uid", counts.alias("counts"), *feature_cols)


def user_features_table(matrix: DataFrame, web_features: DataFrame) -> DataFrame:
    """The written feature table: every matrix column, then the web features."""
    feature_cols = [c for c in web_features.columns if c != "uid"]
    return matrix.join(web_features, "uid", "inner").select(
        *[F.col(cnt.quoted(c)) for c in matrix.columns], *feature_cols
    )
