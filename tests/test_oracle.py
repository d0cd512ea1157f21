"""Spark results against independent DuckDB statements of the same reports."""

from __future__ import annotations

import duckdb
import pytest

from clickstack.plans import  ratings, relevance

TABLES = (
    "ratings", "autousers", "click_log", "weblogs", "socdem", "shop_visits",
    "domain_cats", "event_messages", "user_items_base",
)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_top_domains_keep_rank_order(spark, sf01):
    rows = relevance.top_relevant_domains(spark, sf01).orderBy("rank").collect()
    want = duckdb_rows(sf01, relevance.TOP_RELEVANT_DOMAINS_SQL)
    assert [r["domain"] for r in rows] == [w[1] for w in want]
