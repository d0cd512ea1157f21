"""Rating histograms over the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstack import tables
from clickstack.operators import histograms
from clickstack.sources.files import RATINGS_SCHEMA, read_ratings_tsv

DEFAULT_FILM = "50"


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Same columns and types as the headerless TSV the job reads.
    return tables.load(spark, tables_dir, tables.RATINGS).select(
        *[f.name for f in RATINGS_SCHEMA.fields]
    )


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per rating value over all rating rows, 1 to 5 always present."""
    return histograms.rating_histogram(_ratings(spark, tables_dir))


def film_rating_histogram(spark: SparkSession, tables_dir: str, film: str = DEFAULT_FILM) -> DataFrame:
    """The histogram of one film id (exact text); an unknown film gives zeros."""
    return histograms.film_rating_histogram(_ratings(spark, tables_dir), film)


def rating_histogram_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense histograms of every film at once."""
    return histograms.rating_histogram_per_film(_ratings(spark, tables_dir))


def rating_distribution(spark: SparkSession, ratings_tsv: str, film: str | None = None) -> list[int]:
    """The ratings job: counts in rating order, for all films or for one."""
    ratings = read_ratings_tsv(spark, ratings_tsv)
    hist = (
        histograms.rating_histogram(ratings)
        if film is None
        else histograms.film_rating_histogram(ratings, film)
    )
    return histograms.ordered_counts(hist)


# DuckDB statement of the overall histogram, over a view named ratings.
RATING_HISTOGRAM_SQL = """
WITH scale(rating) AS (VALUES (1), (2), (3), (4), (5)),
counted AS (
  SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating
)
SELECT r.rating::INTEGER AS rating, coalesce(c.n, 0)::BIGINT AS n
FROM (SELECT rating FROM scale UNION SELECT rating FROM counted) r
LEFT JOIN counted c USING (rating)
ORDER BY rating
"""

# DuckDB statement of the histogram of film '50'.
FILM_RATING_HISTOGRAM_SQL = """
WITH scale(rating) AS (VALUES (1), (2), (3), (4), (5)),
counted AS (
  SELECT rating, count(*) AS n FROM ratings
  WHERE rating IS NOT NULL AND film_id = '50' GROUP BY rating
)
SELECT r.rating::INTEGER AS rating, coalesce(c.n, 0)::BIGINT AS n
FROM (SELECT rating FROM scale UNION SELECT rating FROM counted) r
LEFT JOIN counted c USING (rating)
ORDER BY rating
"""

# DuckDB statement of the per-film histograms.
RATING_HISTOGRAM_PER_FILM_SQL = """
WITH films AS (SELECT DISTINCT film_id FROM ratings WHERE film_id IS NOT NULL),
counted AS (
  SELECT film_id, rating, count(*) AS n FROM ratings
  WHERE film_id IS NOT NULL AND rating IS NOT NULL GROUP BY film_id, rating
),
grid AS (
  SELECT film_id, rating FROM films, (VALUES (1), (2), (3), (4), (5)) s(rating)
  UNION SELECT film_id, rating FROM counted
)
SELECT g.film_id, g.rating::INTEGER AS rating, coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN counted c USING (film_id, rating)
"""
