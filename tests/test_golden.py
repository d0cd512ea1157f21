"""Small hand-worked cases of every job."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from clickstack.functions.urls import feature_domain, log_domain, lookup_domain
from clickstack.operators import features, histograms, matrix, weblogs
from clickstack.plans import events as event_plans
from clickstack.plans import matrix as matrix_plans
from clickstack.plans import relevance as relevance_plans
from clickstack.plans import sales as sales_plans
from clickstack.streaming import sales as stream
from helpers import event, messages, utc_ms


def test_rating_histograms(spark):
    ratings = spark.createDataFrame(
        [("u", "10", 5, 0), ("u", "10", 5, 0), ("u", "10", 3, 0), ("u", "20", 1, 0), ("u", "20", 3, 0)],
        "user_id string, film_id string, rating int, ts long",
    )
    assert histograms.ordered_counts(histograms.rating_histogram(ratings)) == [1, 0, 2, 0, 2]
    assert histograms.ordered_counts(histograms.film_rating_histogram(ratings, "10")) == [0, 0, 1, 0, 2]
    assert histograms.ordered_counts(histograms.film_rating_histogram(ratings, "99")) == [0] * 5
    per_film = {
        (r["film_id"], r["rating"]): r["n"]
        for r in histograms.rating_histogram_per_film(ratings).collect()
    }
    assert per_film[("10", 5)] == 2 and per_film[("10", 1)] == 0 and per_film[("20", 1)] == 1
    assert len(per_film) == 10


def test_rating_histogram_keeps_odd_values_and_skips_nulls(spark):
    ratings = spark.createDataFrame(
        [("u", "7", 0, 0), ("u", "7", 6, 0), ("u", "7", None, 0), ("u", "8", None, 0)],
        "user_id string, film_id string, rating int, ts long",
    )
    rows = histograms.rating_histogram(ratings).collect()
    assert [(r["rating"], r["n"]) for r in rows] == [(0, 1), (1, 0), (2, 0), (3, 0), (4, 0), (5, 0), (6, 1)]
    per_film = histograms.rating_histogram_per_film(ratings)
    assert per_film.where("film_id = '8'").count() == 5  # only NULL ratings: five zeros


def test_domain_relevance_report(spark, workdir):
    segments = spark.createDataFrame([(["u1", "u2", "u1"],), (None,)], "autousers array<string>")
    log = spark.createDataFrame(
        [
            ("u1", "1", "http://www.cars.example/a"),
            ("u1", "2", "https%3A%2F%2Fcars.example%2Fb"),
            ("u2", "3", "http://news.example/a+b"),
            ("u3", "4", "http://news.example/"),
            ("u3", "5", "http://cars.example/"),
            ("u3", "6", "http://food.example/"),
            ("u1", "7", "ftp://cars.example/"),
            ("u1", "8", "http://cars.example/100%"),
            (None, "9", "http://cars.example/"),
        ],
        "uid string, ts string, url string",
    )
    out = os.path.join(workdir, "report")
    report = relevance_plans.run_domain_relevance(spark, segments, log, out)
    assert [tuple(r) for r in report.collect()] == [
        ("cars.example", "0.444444444444444"),
        ("news.example", "0.166666666666667"),
        ("food.example", "0.000000000000000"),
    ]
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        assert f.read().splitlines()[0] == "cars.example\t0.444444444444444"


URL_CASES = [
    ("https://www.Ex.com/a", "Ex.com", "Ex.com", "ex.com"),
    ("http://WWW.ex.com/", "WWW.ex.com", "WWW.ex.com", "ex.com"),
    ("http://www.www.ex.com/", "www.ex.com", "www.ex.com", "ex.com"),
    ("http://awwwards.com/", "awwwards.com", "awwwards.com", "ards.com"),
    ("http://www1.ex.com/", "www1.ex.com", "www1.ex.com", ".ex.com"),
    ("http://u:p@ex.com:8080/x", "ex.com", "ex.com", "ex.com"),
    ("http://ex.com/a b", "ex.com", "ex.com", None),
    ("http://a_b.ex.com/", "a_b.ex.com", "a_b.ex.com", None),
    ("http://ex.com:ab/", None, "http://ex.com:ab/", None),
    ("ex.com/a", None, "ex.com/a", None),
]


def test_domain_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in URL_CASES], "url string")
    got = df.select(
        "url",
        log_domain(F.col("url")).alias("log"),
        lookup_domain(F.col("url")).alias("lookup"),
        feature_domain(F.col("url")).alias("feature"),
    ).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[0]) == sorted(URL_CASES, key=lambda c: c[0])


def test_event_archive_days(spark, workdir):
    log = messages(
        spark,
        [
            event("buy", "u1", 1577923199999),
            event("view", "u2", 1577923200000),
            event("click", "u3", 1577923200000),
            '{"event_type": "buy", "uid": "u4"',  # made-up truncated payload
        ],
    )
    root = os.path.join(workdir, "archive")
    event_plans.write_archive(log, root)
    assert os.listdir(os.path.join(root, "buy")).count("p_date=20200101") == 1
    assert "p_date=20200102" in os.listdir(os.path.join(root, "view"))
    back = event_plans.read_archive(spark, root)
    assert sorted((r["event_type"], r["uid"], r["date"], r["p_date"]) for r in back.collect()) == [
        ("buy", "u1", "20200101", "20200101"),
        ("view", "u2", "20200102", "20200102"),
    ]


def _sales_stream_batches(spark, workdir):
    day = "2020-01-01 "
    batches = [
        [event("buy", "u1", utc_ms(day + "10:05:00"), price=100), event("view", "u1", utc_ms(day + "10:30:00"), price=70)],
        [event("view", None, utc_ms(day + "12:30:00"), price=70)],
        [event("buy", "u2", utc_ms(day + "12:40:00"), price=50)],
        [event("buy", "u3", utc_ms(day + "10:45:00"), price=999), event("buy", "u3", utc_ms(day + "11:10:00"), price=30)],
    ]
    source = os.path.join(workdir, "source")
    sink = os.path.join(workdir, "sink")
    checkpoint = os.path.join(workdir, "checkpoint")
    schema = messages(spark, batches[0]).schema
    offset = 0
    for i, payloads in enumerate(batches):
        messages(spark, payloads, start_offset=offset).coalesce(1).write.parquet(os.path.join(source, f"batch{i}"))
        offset += len(payloads)
        # Each run is a restart from the checkpoint that picks up only the new file.
        stream_df = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
        sales_plans.run_sales_stream(spark, stream_df, sink, checkpoint)
    return sink


def test_sales_stream_windows_and_late_rows(spark, workdir):
    sink = _sales_stream_batches(spark, workdir)
    emitted = spark.read.text(sink).collect()
    by_batch = {}
    for r in emitted:
        by_batch.setdefault(r["batch_id"], []).append(json.loads(r["value"]))
    data_batches = [by_batch[b] for b in sorted(by_batch) if by_batch[b]]
    assert data_batches[0] == [
        {"start_ts": 1577872800, "end_ts": 1577876400, "revenue": 100.0, "visitors": 2, "purchases": 1, "aov": 100.0}
    ]
    assert data_batches[1] == [
        {"start_ts": 1577880000, "end_ts": 1577883600, "revenue": 0.0, "visitors": 0, "purchases": 0}
    ]
    assert data_batches[2] == [
        {"start_ts": 1577880000, "end_ts": 1577883600, "revenue": 50.0, "visitors": 1, "purchases": 1, "aov": 50.0}
    ]
    assert data_batches[3] == [
        {"start_ts": 1577876400, "end_ts": 1577880000, "revenue": 30.0, "visitors": 1, "purchases": 1, "aov": 30.0}
    ]
    final = {r["start_ts"]: r["revenue"] for r in stream.latest_windows(spark, sink).collect()}
    assert final == {1577872800: 100.0, 1577880000: 50.0, 1577876400: 30.0}


def _archive(spark, root, payloads, start_offset=0):
    event_plans.write_archive(messages(spark, payloads, start_offset=start_offset), root)


def test_matrix_build_and_update(spark, workdir):
    t0 = utc_ms("2020-04-29 10:00:00")
    t1 = utc_ms("2020-04-30 10:00:00")
    first = os.path.join(workdir, "a1")
    _archive(
        spark,
        first,
        [
            event("buy", "u1", t0, item_id="TV-1"),
            event("view", "u1", t0, item_id="TV-1"),
            event("view", "u1", t0, item_id="TV-1"),
            event("view", "u2", t0, item_id="Book 2"),
            event("view", None, t0, item_id="Book 2"),
        ],
    )
    root = os.path.join(workdir, "matrix")
    assert matrix_plans.build_snapshot(spark, first, root) == "20200429"
    base = spark.read.parquet(os.path.join(root, "20200429"))
    assert base.columns == ["uid", "buy_tv_1", "view_book_2", "view_tv_1"]
    assert sorted(tuple(r) for r in base.collect()) == [("u1", 1, 0, 2), ("u2", 0, 1, 0)]

    second = os.path.join(workdir, "a2")
    _archive(spark, second, [event("buy", "u3", t1, item_id="Book 2"), event("view", "u1", t1, item_id="TV-1")])
    assert matrix_plans.update_snapshot(spark, second, root) == "20200430"
    updated = spark.read.parquet(os.path.join(root, "20200430"))
    assert updated.columns == ["uid", "buy_tv_1", "view_book_2", "view_tv_1", "buy_book_2"]
    assert sorted(tuple(r) for r in updated.collect()) == [
        ("u1", 1, 0, 3, 0),
        ("u2", 0, 1, 0, 0),
        ("u3", 0, 0, 0, 1),
    ]


def test_update_over_the_base_folder_keeps_it(spark, workdir):
    t0 = utc_ms("2020-04-29 10:00:00")
    first = os.path.join(workdir, "a1")
    _archive(spark, first, [event("view", "u1", t0, item_id="TV-1")])
    root = os.path.join(workdir, "matrix")
    matrix_plans.build_snapshot(spark, first, root)
    again = os.path.join(workdir, "a2")
    _archive(spark, again, [event("view", "u1", t0, item_id="TV-1"), event("view", "u2", t0, item_id="TV-1")])
    assert matrix_plans.update_snapshot(spark, again, root) == "20200429"
    rows = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "20200429")).collect())
    assert rows == [("u1", 2), ("u2", 1)]


def test_user_features(spark):
    logs = spark.createDataFrame(
        [
            (
                "u1",
                [
                    (1578301199000, "http://b.example/"),
                    (1578301200000, "http://www.b.example/"),
                    (1578333600000, "http://a.example/"),
                    (1578851999000, "http://c.example/"),
                ],
            ),
            ("u2", [(1578351600000, "not a url")]),
        ],
        "uid string, visits array<struct<timestamp:bigint,url:string>>",
    )
    web = features.web_user_features(weblogs.flatten_visits(logs), k=2)
    rows = {r["uid"]: r for r in web.collect()}
    u1, u2 = rows["u1"], rows["u2"]
    assert u1["domain_features"] == [1, 2] and u2["domain_features"] == [0, 0]
    assert [h for h in range(24) if u1[f"web_hour_{h}"] == 1] == [8, 9, 17, 18]
    assert u1["web_day_mon"] == 3 and u1["web_day_sun"] == 1
    assert u1["web_fraction_work_hours"] == 0.5 and u1["web_fraction_evening_hours"] == 0.25
    assert u2["web_hour_23"] == 1 and u2["web_day_mon"] == 1
    assert u2["web_fraction_work_hours"] == 0.0 and u2["web_fraction_evening_hours"] == 1.0

    items = spark.createDataFrame(
        [("u1", 1, 0, 3, 0), ("u2", 0, 1, 0, 0), ("u3", 0, 0, 0, 1)],
        "uid string, buy_tv_1 long, view_book_2 long, view_tv_1 long, buy_book_2 long",
    )
    table = features.user_features_table(items, web)
    assert sorted(r["uid"] for r in table.collect()) == ["u1", "u2"]
    assert table.columns[:5] == items.columns and table.columns[-1] == "domain_features"


def test_latest_date_prefers_views(spark):
    archived = spark.createDataFrame(
        [("buy", "20200105"), ("view", "20200103"), ("view", None)], "event_type string, p_date string"
    )
    assert matrix.snapshot_name(archived) == "20200103"
    only_buys = archived.where("event_type = 'buy'")
    assert matrix.snapshot_name(only_buys) == "20200105"
    with pytest.raises(ValueError):
        matrix.snapshot_name(archived.where("false"))


def test_snapshot_name_from_archive_folders(spark, workdir):
    only_buys = os.path.join(workdir, "buys")
    _archive(spark, only_buys, [event("buy", "u1", utc_ms("2020-05-02 10:00:00"))])
    assert event_plans.archive_snapshot_name(spark, only_buys) == "20200502"
    nothing = os.path.join(workdir, "nothing")
    _archive(spark, nothing, [event("click", "u1", utc_ms("2020-05-02 10:00:00"))])
    with pytest.raises(ValueError):
        event_plans.archive_snapshot_name(spark, nothing)
    with pytest.raises(ValueError):
        matrix_plans.build_snapshot(spark, nothing, os.path.join(workdir, "matrix"))


def test_latest_event_date_query_fails_without_events(spark):
    empty = messages(spark, ['{"event_type": "search", "timestamp": 1}'])  # made-up search-only slice
    from clickstack.operators import events as event_ops

    with pytest.raises(Exception, match="nothing to snapshot"):
        matrix.latest_date_or_fail(event_ops.archive_rows(empty)).collect()


def test_matrix_keys_with_dots_spaces_and_backticks(spark):
    from clickstack.operators import counts

    # Made-up item keys with characters Spark would otherwise read as syntax.
    long = spark.createDataFrame(
        [("u1", "buy_a.b", 1), ("u1", "view_x`y", 2), ("u2", "buy_c d", 3), ("u3", None, 0)],
        "uid string, key string, n long",
    )
    wide = matrix.wide_matrix(long, counts.distinct_keys(long))
    assert wide.columns == ["uid", "buy_a.b", "buy_c d", "view_x`y"]
    assert sorted(tuple(r) for r in wide.collect()) == [("u1", 1, 0, 2), ("u2", 0, 3, 0), ("u3", 0, 0, 0)]
    merged = matrix.merge_long(wide, long.where("key is not null"))
    as_maps = {r["uid"]: dict(r["counts"]) for r in counts.nonzero_maps(merged).collect()}
    assert as_maps == {"u1": {"buy_a.b": 2, "view_x`y": 4}, "u2": {"buy_c d": 6}, "u3": {}}
