"""Domain relevance to a user segment, from the raw click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from clickstack import tables
from clickstack.operators import quality, relevance
from clickstack.session import scratch_path
from clickstack.sources.files import (
    CLICK_LOG_SCHEMA,
    read_click_log_tsv,
    read_report_tsv,
    read_segment_json,
)
from clickstack.sources.sinks import write_report_tsv

REPORT_SIZE = 100
REPORT_SCHEMA = StructType([StructField("url", StringType()), StructField("rel", StringType())])


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    segments = tables.load(spark, tables_dir, tables.SEGMENTS).select("autousers")
    log = tables.load(spark, tables_dir, tables.CLICK_LOG).select(
        *[f.name for f in CLICK_LOG_SCHEMA.fields]
    )
    return segments, log


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    segments, log = _inputs(spark, tables_dir)
    return relevance.domain_segment_counts(
        relevance.visit_domains(log), relevance.segment_members(segments)
    )


def segment_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user segment as a set of ids."""
    segments, _ = _inputs(spark, tables_dir)
    return relevance.segment_members(segments)


def decode_log_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click-log row with its percent-decoded URL."""
    _, log = _inputs(spark, tables_dir)
    return relevance.decode_log_urls(log)


def clean_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-log rows usable for ranking, URLs decoded."""
    _, log = _inputs(spark, tables_dir)
    return relevance.clean_click_log(log)


def log_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The domain of every clean click-log visit."""
    _, log = _inputs(spark, tables_dir)
    return relevance.log_domains(log)


def flag_segment_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean visit flagged 1 for segment members, else 0."""
    segments, log = _inputs(spark, tables_dir)
    return relevance.flag_segment_visits(
        relevance.log_domains(log), relevance.segment_members(segments)
    )


def segment_visit_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits by segment members, the denominator of relevance."""
    return relevance.segment_visit_total(_counts(spark, tables_dir))


def domain_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, visits by segment members and by everyone."""
    return _counts(spark, tables_dir)


def relevance_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevance of every domain to the segment, unformatted and unlimited."""
    return relevance.relevance_scores(_counts(spark, tables_dir))


def top_relevant_domains(spark: SparkSession, tables_dir: str, n: int = REPORT_SIZE) -> DataFrame:
    """The n most relevant domains with their rank."""
    return relevance.top_relevant_domains(relevance.relevance_scores(_counts(spark, tables_dir)), n)


def run_domain_relevance(
    spark: SparkSession,
    segments: DataFrame,
    click_log: DataFrame,
    output_path: str,
    n: int = REPORT_SIZE,
) -> DataFrame:
    """Rank domains for the segment, write the top ``n`` as one headerless
    TSV (replacing earlier output) and return the written report."""
    counts = relevance.domain_segment_counts(
        relevance.visit_domains(click_log), relevance.segment_members(segments)
    )
    report = relevance.relevance_report(relevance.relevance_scores(counts), n)
    write_report_tsv(report, output_path)
    return read_report_tsv(spark, output_path, REPORT_SCHEMA)


def domain_relevance_job(
    spark: SparkSession, segment_json: str, click_log_tsv: str, output_path: str, n: int = REPORT_SIZE
) -> DataFrame:
    """The relevance job over its raw files: segment JSON and the headerless TSV log."""
    return run_domain_relevance(
        spark, read_segment_json(spark, segment_json), read_click_log_tsv(spark, click_log_tsv), output_path, n
    )


def domain_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-100 relevance report over the stored tables, written to a
    fresh folder under the shared checkpoint root and read back."""
    segments, log = _inputs(spark, tables_dir)
    return run_domain_relevance(spark, segments, log, scratch_path(spark, "domain-relevance"))


def click_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-log rows the ranking drops, each with the first reason."""
    _, log = _inputs(spark, tables_dir)
    return quality.click_log_rejects(log)


# DuckDB statements over views named autousers and click_log. DuckDB's
# url_decode keeps '+' and malformed escapes, so '+' is replaced first and
# a '%' without two hex digits is tested for explicitly.
_CLEAN_VISITS_SQL = r"""
WITH members AS (
  SELECT DISTINCT u AS uid FROM (SELECT unnest(autousers) AS u FROM autousers) WHERE u IS NOT NULL
),
decoded AS (
  SELECT uid, ts, url,
    CASE WHEN regexp_matches(url, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN ''
         ELSE url_decode(replace(url, '+', ' ')) END AS dec
  FROM click_log WHERE uid IS NOT NULL AND url IS NOT NULL
),
visits AS (
  SELECT uid, regexp_replace(
    regexp_extract(dec, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(?:[/?#]|$)', 1),
    '^www\.', '') AS domain
  FROM decoded
  WHERE (starts_with(dec, 'http://') OR starts_with(dec, 'https://'))
    AND regexp_matches(dec, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(?:[/?#]|$)')
),
counts AS (
  SELECT v.domain, sum(CASE WHEN m.uid IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS s, count(*)::BIGINT AS n
  FROM visits v LEFT JOIN members m USING (uid) GROUP BY v.domain
),
total AS (SELECT coalesce(sum(s), 0)::BIGINT AS t FROM counts),
scores AS (
  SELECT domain, s, n, CASE WHEN t = 0 THEN NULL ELSE (s::DOUBLE * s) / (n::DOUBLE * t) END AS rel
  FROM counts, total
)
"""

SEGMENT_MEMBERS_SQL = _CLEAN_VISITS_SQL + "SELECT uid, 1::INTEGER AS flag FROM members"
DOMAIN_SEGMENT_COUNTS_SQL = _CLEAN_VISITS_SQL + "SELECT domain, s, n FROM counts"
SEGMENT_VISIT_TOTAL_SQL = _CLEAN_VISITS_SQL + "SELECT t FROM total"
RELEVANCE_SCORES_SQL = _CLEAN_VISITS_SQL + "SELECT domain, s, n, rel FROM scores"
TOP_RELEVANT_DOMAINS_SQL = _CLEAN_VISITS_SQL + """
SELECT row_number() OVER (ORDER BY rel DESC NULLS LAST, domain)::INTEGER AS rank, domain, rel
FROM scores ORDER BY rel DESC NULLS LAST, domain LIMIT 100
"""
LOG_DOMAINS_SQL = _CLEAN_VISITS_SQL + "SELECT uid, domain FROM visits"
CLEAN_CLICK_LOG_SQL = _CLEAN_VISITS_SQL + """
SELECT uid, ts, dec AS url FROM decoded
WHERE starts_with(dec, 'http://') OR starts_with(dec, 'https://')
"""
