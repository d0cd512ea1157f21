"""Sessions, credited purchases, carts and audience estimates. All rows are made up for the tests."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import duckdb
import pytest

from clickstack.operators import audience, journeys
from clickstack.plans import audience as audience_reports
from clickstack.plans import journeys as reports
from clickstack.plans import sales

DAY = 86_400_000
VISITS = "uid string, timestamp long, url string"


def message_rows(spark, payloads):
    rows = [(bytearray(json.dumps(p).encode()), 0, k, None) for k, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp")


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sessions_split_only_after_more_than_the_pause(spark):
    pause = journeys.SESSION_PAUSE_MS
    at = DAY - 1000  # the first session runs over midnight
    rows = [("u", at + pause, "http://b.com/"), ("u", at, "http://a.com/"), ("u", at, None), ("u", at + 2 * pause + 1, "http://a.com/"),
            ("u", at + 5 * DAY, "http://a.com/"), ("v", None, "http://a.com/"), (None, 5, "http://a.com/")]
    got = found(journeys.web_sessions(spark.createDataFrame(rows, VISITS)))
    assert got == sorted([("u", at, at + pause, 3, 2), ("u", at + 2 * pause + 1, at + 2 * pause + 1, 1, 1), ("u", at + 5 * DAY, at + 5 * DAY, 1, 1)], key=repr)


def test_sessions_agree_with_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW weblogs AS SELECT * FROM '{os.path.join(sf001, 'weblogs.parquet')}'")
    expected = sorted(con.execute(reports.SESSION_BOUNDS_SQL).fetchall())
    assert sorted(tuple(r)[:4] for r in reports.web_sessions(spark, sf001).collect()) == expected


def test_purchases_go_to_the_last_visited_domain(spark):
    rng = random.Random(3)
    visits = [(rng.choice("uvw"), rng.randrange(40) * DAY // 4, f"http://{rng.choice('abc')}.com/") for _ in range(60)]
    buys = [{"event_type": "buy", "uid": rng.choice(["u", "v", "x", None]), "item_price": str(k), "timestamp": str(rng.randrange(40) * DAY // 4)} for k in range(50)]
    expected = defaultdict(lambda: [0, 0.0])
    for b in buys:
        before = [(-t, url) for uid, t, url in visits if uid == b["uid"] and t <= int(b["timestamp"])]
        entry = expected[min(before)[1][7:-1] if before else None]
        entry[0] += 1
        entry[1] += float(b["item_price"])
    got = journeys.revenue_by_last_visit(message_rows(spark, [*buys, {"event_type": "view", "timestamp": "5"}]), spark.createDataFrame(visits, VISITS))
    assert found(got) == sorted([(d, *e) for d, e in expected.items()], key=repr)


def test_credited_purchases_add_up_to_hourly_sales(spark, sf001):
    credited, hourly = ([(r["purchases"], r["revenue"]) for r in f(spark, sf001).collect()] for f in (reports.revenue_by_last_visit, sales.hourly_sales_batch))
    assert sum(n for n, _ in credited) == sum(n for n, _ in hourly)
    assert sum(x for _, x in credited) == pytest.approx(sum(x for _, x in hourly))


def test_carts_stay_open_until_a_purchase_at_the_same_time_or_later(spark):
    def event(kind, item, ts, uid="u"):
        return {"event_type": kind, "uid": uid, "item_id": item, "timestamp": ts}

    log = [event("cart", "a", "5"), event("buy", "a", "5"), event("cart", "b", "7"), event("buy", "b", "6"), event("cart", "b", "9"), event("cart", "b", "3"),
           event("cart", "c", "soon"), event("cart", None, "5"), event("cart", "d", "5", None), event("cart", "a", "4", "v"), event("cart", "a", "4", "v")]
    assert found(journeys.abandoned_carts(message_rows(spark, log))) == [("u", "b", 9, 2), ("v", "a", 4, 2)]


def test_lookalikes_score_the_mean_relevance_of_their_visits(spark):
    visits = spark.createDataFrame([("m", "a"), ("m", "a"), ("x", "a"), ("x", "b"), ("x", None), ("y", "b"), ("z", None)], "uid string, domain string")
    members = spark.createDataFrame([("m", 1)], "uid string, flag int")
    assert found(audience.segment_lookalikes(visits, members)) == [("x", 2, pytest.approx(1 / 3)), ("y", 1, 0.0)]
    assert found(audience.segment_lookalikes(visits, members.where("flag = 0"))) == [("m", 2, None), ("x", 2, None), ("y", 1, None)]


def test_gender_estimates_keep_the_known_share(spark, sf001):
    scores = {r["uid"]: r["p_female"] for r in audience_reports.gender_scores(spark, sf001).collect()}
    known = {r["uid"]: r["gender"] for r in spark.read.parquet(os.path.join(sf001, "socdem.parquet")).where("gender IN ('F', 'M')").collect() if r["uid"] in scores}
    assert known
    assert sum(scores[u] for u in known) / len(known) == pytest.approx(sum(g == "F" for g in known.values()) / len(known), abs=1e-6)


def test_gender_without_a_choice(spark):
    shares = spark.createDataFrame([("a", [0.5, 0.5]), ("b", [1.0, 0.0])], "uid string, shares array<double>")
    clients = spark.createDataFrame([("a", "M"), ("b", None), ("c", "F")], "uid string, gender string")
    assert found(audience.gender_scores(clients, shares)) == [("a", 0.0), ("b", 0.0)]
    assert found(audience.gender_scores(clients.where("uid = 'b'"), shares)) == [("b", None)]
