"""Physical plans: no Python evaluation outside the heavy-hitter summary,
filters and column pruning reach the scans, bounded sides are broadcast."""

from __future__ import annotations

import pytest

from clickstack.plans import events, features, matrix, ratings, relevance, sales
from clickstack.operators import matrix as matrix_operators
from clickstack.operators.events import archive_rows
from clickstack.plans.events import messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def daily_snapshots(spark, tables_dir):
    return matrix_operators.daily_snapshots(archive_rows(messages(spark, tables_dir)))


PURE_QUERIES = [
    ratings.rating_histogram,
    ratings.rating_histogram_per_film,
    relevance.relevance_scores,
    relevance.top_relevant_domains,
    relevance.click_log_rejects,
    events.parse_event_json,
    events.invalid_event_messages,
    sales.hourly_sales_batch,
    sales.late_sales_events,
    sales.hourly_unique_visitors_approx,
    matrix.user_items_long,
    matrix.union_aligned,
    daily_snapshots,
    features.web_user_features,
    features.user_domain_lists,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PURE_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_heavy_hitters_need_no_python(spark, sf001):
    text = plan_text(features.approx_domain_visit_counts(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_click_log_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(relevance.log_domains(spark, sf001))
    assert "PushedFilters: [IsNotNull(uid), IsNotNull(url)]" in text
    assert "ReadSchema: struct<uid:string,url:string>" in text


def test_film_filter_reaches_the_scan(spark, sf001):
    text = plan_text(ratings.film_rating_histogram(spark, sf001, "50"))
    assert "EqualTo(film_id,50)" in text


def test_vocabulary_is_broadcast_and_top_k_is_distributed(spark, sf001):
    text = plan_text(features.domain_vectors(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "TakeOrderedAndProject" in text


def test_archive_partition_filter_prunes_folders(spark, workdir, sf001):
    from clickstack.plans.events import messages, read_archive, write_archive
    from pyspark.sql import functions as F

    write_archive(messages(spark, sf001), workdir)
    day = read_archive(spark, workdir).where(F.col("p_date") == "20260510")
    text = plan_text(day)
    assert "PartitionFilters: [isnotnull(p_date" in text


def test_matrix_updates_read_one_row_per_stored_user(spark):
    # Made-up matrices: a repeated user, a missing cell, one without cells, and a row of nobody.
    base = spark.createDataFrame([("u", 1, 2), ("u", 3, None), ("v", 0, 0), (None, 5, 5)], "uid string, buy_b int, `view_a.b` long")
    new = spark.createDataFrame([("u", "view_a.b", 4), ("w", "buy_a", 1)], "uid string, key string, n long")
    merged = matrix.merged_matrix(base, new)
    assert merged.columns == ["uid", "buy_b", "view_a.b", "buy_a"]
    assert sorted(map(tuple, merged.collect())) == [("u", 4, 6, 0), ("v", 0, 0, 0), ("w", 0, 0, 1)]
    assert "Expand" not in merged._jdf.queryExecution().toString()
