"""Inputs that once broke a job or changed a result; all values are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickstack import tables
from clickstack.functions.events import event_day, event_time, payload_map
from clickstack.functions.urls import log_domain
from clickstack.operators import counts, matrix
from clickstack.plans import matrix as matrix_plans
from clickstack.plans import sales
from clickstack.plans.relevance import REPORT_SCHEMA
from clickstack.sources import sinks
from clickstack.sources.files import read_report_tsv


def test_stream_reads_a_table_of_many_files(spark, sf001, workdir):
    path = os.path.join(workdir, f"{tables.EVENT_MESSAGES}.parquet")
    tables.load(spark, sf001, tables.EVENT_MESSAGES).repartition(6).write.parquet(path)
    streamed = {tuple(r) for r in sales.hourly_sales_stream(spark, workdir).select("start_ts", "visitors", "purchases").collect()}
    batch = {tuple(r) for r in sales.hourly_sales_batch(spark, sf001).select("start_ts", "visitors", "purchases").collect()}
    assert streamed == batch and batch


def test_every_key_becomes_a_column(spark):
    long = spark.range(10_001).select(F.format_string("k%05d", "id").alias("key"))
    assert len(counts.distinct_keys(long)) == 10_001


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_times_out_of_range_are_null(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["1777777777000", "1777777777000000", "1777777777000000000", "-1", "99999999999999999999", None]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(event_day(F.col("t")).alias("day"), event_time(F.col("t")).isNotNull().alias("timed")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [tuple(r) for r in rows] == [("20260503", True), (None, False), (None, False), ("19700101", True), (None, False), (None, False)]


def test_only_one_whole_json_object_is_a_payload(spark):
    cases = [
        (b'{"event_type":"buy"}', {"event_type": "buy"}),
        (b' {"a":1} ', {"a": "1"}),
        (b'{"event_type":"buy"} trailing', None),
        (b"{'event_type':'buy'}", None),
        (b'{"a":"x\xff"}', None),
        (b'{"a":1},{"a":2}', None),
        (b'[{"a":1}]', None),
        (b"12", None),
        (b"", None),
        (b'{"a":1', None),
        (b'{"a":NaN}', None),
        (b'{"a":1.2.3}', None),
        (b'{"p":12.50,"q":1e5,"r":"7.10 at 8:1.50","s":null,"t":-0.10}', {"p": "12.50", "q": "1e5", "r": "7.10 at 8:1.50", "s": None, "t": "-0.10"}),
        (b'{"p":1.50,"deep":{"x":2.5}}', {"p": "1.50", "deep": '{"x":2.5}'}),
        (b'{"p":2.50,"long":"' + rb"ab 1.5 \" " * 800 + b'"}', {"p": "2.50", "long": 'ab 1.5 " ' * 800}),
        (None, None),
    ]
    df = spark.createDataFrame([(k, value) for k, (value, _) in enumerate(cases)], "k int, value binary")
    found = {r["k"]: r["fields"] for r in df.select("k", payload_map(F.col("value")).alias("fields")).collect()}
    assert found == {k: want for k, (_, want) in enumerate(cases)}


def test_hosts_of_odd_urls(spark):
    cases = {
        "http://user@/x": None,
        "http://user@ex.com/x": "ex.com",
        "http://a@b@c.com/": "b@c.com",
        "http://ex.com:80\n": None,
        "http://ex.com:80": "ex.com",
        "http://ex.com:8a/": None,
        "http://www.ex.com?q@z": "ex.com",
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r["url"]: r["d"] for r in df.select("url", log_domain(F.col("url")).alias("d")).collect()} == cases


def test_report_keeps_every_domain(spark, workdir):
    width = len(REPORT_SCHEMA)
    domains = ["", " ex.com ", "a\nb.com", 'q"uote.com', "tab\t.com", "back\\slash", None, "plain.com"]
    rows = [(d, *["0.5"] * (width - 1)) for d in domains]
    path = os.path.join(workdir, "report")
    sinks.write_report_tsv(spark.createDataFrame(rows, REPORT_SCHEMA), path)
    assert [r[0] for r in read_report_tsv(spark, path, REPORT_SCHEMA).collect()] == domains


def test_failed_overwrite_keeps_the_snapshot(spark, workdir):
    root = os.path.join(workdir, "matrix")
    sinks.write_snapshot(spark.createDataFrame([("u", 1)], "uid string, buy_a long"), root, "20260501")
    broken = spark.range(4).select(F.raise_error(F.lit("made to fail")).cast("string").alias("uid"))
    with pytest.raises(Exception, match="made to fail"):
        sinks.write_snapshot(broken, root, "20260501")
    date, base = matrix_plans.read_latest_snapshot(spark, root)
    assert date == "20260501" and [tuple(r) for r in base.collect()] == [("u", 1)]
    sinks.write_snapshot(base.withColumn("buy_a", F.col("buy_a") + 1), root, "20260501")
    date, base = matrix_plans.read_latest_snapshot(spark, root)
    assert date == "20260501" and [tuple(r) for r in base.collect()] == [("u", 2)]


def test_update_adds_every_cell(spark, sf001):
    base = {r["uid"]: r["counts"] for r in matrix_plans.nonzero_counts(tables.load(spark, sf001, tables.USER_ITEMS_BASE)).collect()}
    for r in matrix_plans.user_items_long(spark, sf001).collect():
        cells = base.setdefault(r["uid"], {})
        cells[r["key"]] = cells.get(r["key"], 0) + r["n"]
    assert {r["uid"]: r["counts"] for r in matrix_plans.update_user_items(spark, sf001).collect()} == base
    wide = matrix_plans.user_items_snapshot(spark, sf001)
    assert {r["uid"]: r["counts"] for r in matrix_plans.nonzero_counts(wide).collect()} == base
    assert [r["name"] for r in matrix_plans.user_items_columns(spark, sf001).orderBy("position").collect()] == wide.columns


def test_replay_writes_what_one_plan_computes(spark, sf001, workdir):
    log = tables.load(spark, sf001, tables.EVENT_MESSAGES)
    start = log.agg(F.min("timestamp")).first()[0]
    log.where(F.col("timestamp") < F.lit(start) + F.expr("INTERVAL 2 DAYS")).write.parquet(tables.table_path(workdir, tables.EVENT_MESSAGES))
    written = {(r["snapshot_date"], r["uid"]): r["counts"] for r in matrix_plans.replay_user_items_daily(spark, workdir).collect()}
    assert len({day for day, _ in written}) > 1
    direct = matrix.daily_snapshots(matrix_plans._archived(spark, workdir))
    assert written == {(r["snapshot_date"], r["uid"]): r["counts"] for r in direct.collect()}


def test_jdbc_write_stops_at_a_read_error(spark):
    class Refusing:
        """Stands in for a session whose database refuses the login."""

        read = property(lambda self: self)
        format = options = lambda self, *a, **k: self

        def load(self):
            raise ConnectionError("login refused")

    with pytest.raises(ConnectionError, match="login refused"):
        sinks.write_jdbc(Refusing(), spark.range(1), "jdbc:none", "mart")
