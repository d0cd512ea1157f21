"""Per-user web features and the feature table joined to the matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickstack import tables
from clickstack.operators import counts as cnt
from clickstack.operators import features, heavy_hitters, weblogs
from clickstack.plans.matrix import updated_snapshot
from clickstack.session import scratch_path
from clickstack.sources.files import read_weblogs_json
from clickstack.sources.sinks import write_parquet

# Heavy-hitter domains: listed from a 0.1% share of visits, never below 0.05%,
# counts within 0.01% of all visits.
FREQUENT_SHARE = 0.001
INFREQUENT_SHARE = 0.0005
COUNT_ERROR = 0.0001


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblogs.flatten_visits(tables.load(spark, tables_dir, tables.WEBLOGS))


def flatten_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per web visit of the nested histories."""
    return _visits(spark, tables_dir)


def feature_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised domain of every web visit, as used in feature vectors."""
    return weblogs.feature_domains(_visits(spark, tables_dir))


def visit_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date-time text, weekday and hour of every web visit."""
    return weblogs.visit_time_parts(_visits(spark, tables_dir))


def domain_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per normalised domain over all users."""
    return features.domain_visit_counts(_visits(spark, tables_dir))


def approx_domain_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent domains with bounded-memory count estimates."""
    domains = features.with_domain(_visits(spark, tables_dir))
    frequent = heavy_hitters.frequent_values(
        domains, "domain", FREQUENT_SHARE, INFREQUENT_SHARE, COUNT_ERROR
    )
    return frequent.select("domain", F.col("estimate").alias("visits"))


def top_domain_vocabulary(spark: SparkSession, tables_dir: str, k: int = features.VOCABULARY_SIZE) -> DataFrame:
    """The k most visited domains, numbered alphabetically: the vector positions."""
    return features.top_domain_vocabulary(features.domain_visit_counts(_visits(spark, tables_dir)), k)


def user_domain_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visited domains, one entry per visit."""
    return features.user_domain_lists(_visits(spark, tables_dir))


def domain_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, visits to each vocabulary domain as a fixed-length vector."""
    pairs = features.user_domain_counts(_visits(spark, tables_dir))
    vocabulary = features.top_domain_vocabulary(features.domain_counts_from_pairs(pairs))
    return features.vectors_from_pairs(pairs, vocabulary)


def hour_weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, visits in each UTC hour and on each weekday."""
    return features.hour_weekday_counts(_visits(spark, tables_dir))


def daypart_fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the share of visits in working hours and in the evening."""
    return features.daypart_fractions(_visits(spark, tables_dir))


def web_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web features of every web user, before the matrix join."""
    return features.web_user_features(_visits(spark, tables_dir))


def run_user_features(spark: SparkSession, weblogs_df: DataFrame, matrix_df: DataFrame, output: str) -> DataFrame:
    """The feature job: web features of every web user, joined to the matrix
    users, written as Parquet over earlier output; returns the written table."""
    web = features.web_user_features(weblogs.flatten_visits(weblogs_df))
    write_parquet(features.user_features_table(matrix_df, web), output)
    return spark.read.parquet(output)


def user_features_job(spark: SparkSession, weblogs_json: str, snapshot: str, output: str) -> DataFrame:
    """The feature job over its raw inputs: nested JSON web logs and a matrix
    snapshot folder; writes the feature table to ``output``."""
    return run_user_features(spark, read_weblogs_json(spark, weblogs_json), spark.read.parquet(snapshot), output)


def feature_table_as_maps(table: DataFrame, matrix_columns: list[str]) -> DataFrame:
    """The written feature table with its matrix columns folded into ``counts``."""
    keys = [c for c in matrix_columns if c != "uid"]
    counts = F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.col(cnt.quoted(k)).cast("long") for k in keys])
    )
    rest = [c for c in table.columns if c not in set(matrix_columns)]
    return table.select("uid", counts.alias("counts"), *rest)


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the stored matrix users, written to a fresh folder and read back."""
    base = tables.load(spark, tables_dir, tables.USER_ITEMS_BASE)
    out = scratch_path(spark, "user-features")
    written = run_user_features(spark, tables.load(spark, tables_dir, tables.WEBLOGS), base, out)
    return feature_table_as_maps(written, base.columns)


def user_features_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column list of the feature table the feature job writes."""
    base = tables.load(spark, tables_dir, tables.USER_ITEMS_BASE)
    web = features.web_user_features(_visits(spark, tables_dir))
    return cnt.column_list(features.user_features_table(base, web))


def features_after_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain: archive the topic, add it to the stored matrix as a new
    snapshot, then write the features of the updated matrix."""
    work = scratch_path(spark, "features-after-update")
    snapshot = updated_snapshot(spark, tables_dir, work)
    written = run_user_features(
        spark, tables.load(spark, tables_dir, tables.WEBLOGS), snapshot, f"{work}/features"
    )
    return feature_table_as_maps(written, snapshot.columns)


# DuckDB statement of the per-user hour and weekday counts, over a view named weblogs.
HOUR_WEEKDAY_COUNTS_SQL = (
    """
WITH visits AS (
  SELECT uid, v.timestamp AS ms FROM (SELECT uid, unnest(visits) AS v FROM weblogs)
),
parts AS (
  SELECT uid,
    CASE WHEN ms IS NULL THEN NULL ELSE ((ms // 1000) // 3600) % 24 END AS hour,
    CASE WHEN ms IS NULL THEN NULL ELSE strftime(make_timestamp((ms // 1000) * 1000000), '%a') END AS weekday
  FROM visits WHERE uid IS NOT NULL
)
SELECT uid, """
    + ", ".join(f"count(*) FILTER (WHERE hour = {h})::BIGINT AS web_hour_{h}" for h in range(24))
    + ", "
    + ", ".join(
        f"count(*) FILTER (WHERE weekday = '{d}')::BIGINT AS web_day_{d.lower()}"
        for d in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
    )
    + "\nFROM parts GROUP BY uid\n"
)

# DuckDB statement of the per-user daypart shares, over a view named weblogs.
DAYPART_FRACTIONS_SQL = """
WITH visits AS (
  SELECT uid, v.timestamp AS ms FROM (SELECT uid, unnest(visits) AS v FROM weblogs)
),
parts AS (
  SELECT uid, CASE WHEN ms IS NULL THEN NULL ELSE ((ms // 1000) // 3600) % 24 END AS hour
  FROM visits WHERE uid IS NOT NULL
)
SELECT uid,
  (count(*) FILTER (WHERE hour >= 9 AND hour < 18))::DOUBLE / count(*) AS web_fraction_work_hours,
  (count(*) FILTER (WHERE hour >= 18 AND hour < 24))::DOUBLE / count(*) AS web_fraction_evening_hours
FROM parts GROUP BY uid
"""

# DuckDB statement of the flattened visits, over a view named weblogs.
FLATTEN_VISITS_SQL = """
SELECT uid, v.timestamp AS timestamp, v.url AS url FROM (SELECT uid, unnest(visits) AS v FROM weblogs)
"""
