"""Dense rating histograms: counts per rating with 1 to 5 always present."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rating values every histogram lists, even with a count of zero.
SCALE = (1, 2, 3, 4, 5)


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """One row per rating value: ``rating int, n bigint``, ordered by rating.

    The zero rows ride along in the same aggregation as the real rows, so the
    histogram costs one partially aggregated shuffle of a handful of rows per
    task; NULL ratings are not counted.
    """
    counted = ratings.where(F.col("rating").isNotNull()).select(
        F.col("rating").cast("int").alias("rating"), F.lit(1).alias("one")
    )
    spark = ratings.sparkSession
    zeros = spark.createDataFrame([(r, 0) for r in SCALE], "rating int, one int")
    return (
        counted.unionByName(zeros)
        .groupBy("rating")
        .agg(F.sum("one").cast("long").alias("n"))
        .orderBy("rating")
    )


def film_rating_histogram(ratings: DataFrame, film: str) -> DataFrame:
    """The histogram of one film, matched on the exact film id text."""
    return rating_histogram(ratings.where(F.col("film_id") == F.lit(film)))


def rating_histogram_per_film(ratings: DataFrame) -> DataFrame:
    """``film_id, rating, n`` for every film, dense over 1 to 5.

    Counts by (film, rating) are combined map-side, so a very common film
    costs no more than a rare one; a second, small shuffle gathers each film's
    handful of (rating, n) pairs and adds the missing zero buckets. A film
    whose ratings are all NULL still gets its five zero rows.
    """
    pairs = (
        ratings.where(F.col("film_id").isNotNull())
        .groupBy("film_id", F.col("rating").cast("int").alias("rating"))
        .agg(F.count("rating").alias("n"))
    )
    per_film = pairs.groupBy("film_id").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("rating").isNotNull(), F.struct("rating", "n")))
        ).alias("counts")
    )
    scale = F.array(*[F.lit(r) for r in SCALE])
    ratings_of_film = F.array_union(scale, F.map_keys("counts"))
    return per_film.select(
        "film_id", F.explode(ratings_of_film).alias("rating"), "counts"
    ).select(
        "film_id",
        "rating",
        F.coalesce(F.element_at("counts", F.col("rating")), F.lit(0)).cast("long").alias("n"),
    )


def ordered_counts(histogram: DataFrame) -> list[int]:
    """The histogram as a list of counts in rating order (a handful of values)."""
    return [row["n"] for row in histogram.orderBy("rating").collect()]
