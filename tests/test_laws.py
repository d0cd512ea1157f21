"""Laws every result must satisfy, checked on the stored tables and on
brute-force recomputations."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickstack import tables
from clickstack.operators import counts as cnt
from clickstack.operators import events as event_ops
from clickstack.operators import matrix
from clickstack.plans import events as event_plans
from clickstack.plans import features, ratings, relevance, sales
from clickstack.plans import matrix as matrix_plans
from helpers import event, messages, utc_ms, host_by_splitting


def test_histogram_sums_to_rated_rows(spark, sf01):
    hist = ratings.rating_histogram(spark, sf01).collect()
    rated = tables.load(spark, sf01, tables.RATINGS).where("rating is not null").count()
    assert sum(r["n"] for r in hist) == rated
    assert {1, 2, 3, 4, 5} <= {r["rating"] for r in hist}


def test_per_film_rows_equal_one_film_histogram(spark, sf01):
    one = {(r["rating"], r["n"]) for r in ratings.film_rating_histogram(spark, sf01, "50").collect()}
    many = ratings.rating_histogram_per_film(spark, sf01).where(F.col("film_id") == "50")
    assert {(r["rating"], r["n"]) for r in many.collect()} == one


def test_relevance_bounds(spark, sf01):
    stats = relevance.relevance_scores(spark, sf01).agg(F.min("rel"), F.max("rel"), F.count("rel")).first()
    assert stats[2] > 0 and 0 <= stats[0] and stats[1] <= 1


def test_rejects_and_clean_rows_cover_the_log(spark, sf01):
    total = tables.load(spark, sf01, tables.CLICK_LOG).count()
    rejected = relevance.click_log_rejects(spark, sf01)
    kept = relevance.log_domains(spark, sf01).count()
    assert rejected.count() + kept == total
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= {
        "no_uid", "no_url", "undecodable", "scheme", "no_host"
    }


def test_segment_total_is_sum_of_segment_counts(spark, sf01):
    t = relevance.segment_visit_total(spark, sf01).first()["t"]
    s = relevance.domain_segment_counts(spark, sf01).agg(F.sum("s")).first()[0]
    assert t == s


def test_hour_and_day_counts_have_equal_sums(spark, sf01):
    df = features.hour_weekday_counts(spark, sf01)
    hours = sum(F.col(f"web_hour_{h}") for h in range(24))
    days = sum(F.col(c) for c in df.columns if c.startswith("web_day_"))
    assert df.where(hours != days).count() == 0


def test_daypart_shares_are_fractions(spark, sf01):
    df = features.daypart_fractions(spark, sf01)
    bad = df.where(
        (F.col("web_fraction_work_hours") < 0)
        | (F.col("web_fraction_work_hours") + F.col("web_fraction_evening_hours") > 1 + 1e-12)
    )
    assert bad.count() == 0


def test_vectors_match_vocabulary_and_domain_counts(spark, sf01):
    vocab = features.top_domain_vocabulary(spark, sf01).orderBy("position").collect()
    counts = {r["domain"]: r["visits"] for r in features.domain_visit_counts(spark, sf01).collect()}
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:1000]
    assert [r["domain"] for r in vocab] == sorted((d for d, _ in ranked), key=str.encode)
    vectors = features.domain_vectors(spark, sf01).collect()
    assert all(len(r["domain_features"]) == len(vocab) for r in vectors)
    column_total = [sum(r["domain_features"][i] for r in vectors) for i in range(len(vocab))]
    # NULL-uid visits count in the vocabulary but not in any user's vector.
    assert all(column_total[i] <= vocab[i]["visits"] for i in range(len(vocab)))


def test_heavy_hitters_meet_their_bounds(spark, sf01):
    exact = {r["domain"]: r["visits"] for r in features.domain_visit_counts(spark, sf01).collect()}
    n = sum(exact.values())
    approx = {r["domain"]: r["visits"] for r in features.approx_domain_visit_counts(spark, sf01).collect()}
    for domain, c in exact.items():
        if c >= 0.001 * n:
            assert domain in approx
    for domain, est in approx.items():
        assert exact[domain] >= 0.0005 * n
        assert abs(est - exact[domain]) <= 0.0001 * n


def test_heavy_hitters_bound_their_counters(spark):
    from clickstack.operators.heavy_hitters import frequent_values

    # Many distinct values and two frequent ones, spread over four tasks.
    values = [("hot",)] * 3000 + [("warm",)] * 1500 + [(f"v{i}",) for i in range(6000)]
    df = spark.createDataFrame(values, "value string").repartition(4)
    got = {r["value"]: r["estimate"] for r in frequent_values(df, "value", 0.1, 0.05, 0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.01 * len(values)


def test_unique_visitor_estimates_within_five_percent(spark, sf01):
    approx = {r["start_ts"]: r["users"] for r in sales.hourly_unique_visitors_approx(spark, sf01).collect()}
    timed = event_ops.timed_events(event_plans.messages(spark, sf01))
    exact = {
        r["start_ts"]: r["u"]
        for r in timed.groupBy(F.unix_seconds(F.window("event_time", "1 hour").start).alias("start_ts"))
        .agg(F.count_distinct("uid").alias("u"))
        .collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _late_by_brute_force(rows):
    """Sequential replay: one message per batch, in arrival order."""
    late = set()
    newest = None
    for r in sorted(rows, key=lambda r: (r["broker_time"], r["partition"], r["offset"])):
        t = r["event_time"]
        end = t.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        if newest is not None and end <= newest - dt.timedelta(hours=1):
            late.add((r["partition"], r["offset"]))
        newest = t if newest is None else max(newest, t)
    return late


def test_late_events_match_a_sequential_replay(spark, sf01):
    timed = event_ops.timed_events(event_plans.messages(spark, sf01))
    rows = timed.select("broker_time", "partition", "offset", "event_time").collect()
    want = _late_by_brute_force(rows)
    got = {(r["partition"], r["offset"]) for r in event_ops.late_events(timed, ranges=7).collect()}
    assert got == want and want


def test_arrival_order_equals_batch_without_late_messages(spark):
    base = utc_ms("2020-01-01 10:00:00")
    in_order = messages(spark, [event("buy", f"u{i}", base + i * 600_000, price=i) for i in range(12)])
    timed = event_ops.timed_events(in_order)
    batch = sorted(tuple(r) for r in event_ops.hourly_sales(timed).collect())
    arrival = sorted(tuple(r) for r in event_ops.hourly_sales_in_arrival_order(timed, ranges=3).collect())
    assert batch == arrival


def test_stream_equals_batch_when_nothing_is_late(spark, sf01):
    stream_rows = sales.hourly_sales_stream(spark, sf01).collect()
    batch_rows = sales.hourly_sales_batch(spark, sf01).collect()
    assert sorted(tuple(r) for r in stream_rows) == sorted(tuple(r) for r in batch_rows)


def test_long_form_pivots_to_the_built_matrix(spark, sf01):
    long = matrix_plans.user_items_long(spark, sf01)
    built = {r["uid"]: dict(r["counts"]) for r in matrix_plans.build_user_items(spark, sf01).collect()}
    pivoted = {}
    for r in long.collect():
        pivoted.setdefault(r["uid"], {})[r["key"]] = r["n"]
    assert pivoted == built


def test_update_is_base_plus_new_cell_by_cell(spark, sf01):
    base = tables.load(spark, sf01, tables.USER_ITEMS_BASE)
    base_rows = {r["uid"]: {k: v for k, v in r.asDict().items() if k != "uid" and v} for r in base.collect()}
    new = {r["uid"]: dict(r["counts"]) for r in matrix_plans.build_user_items(spark, sf01).collect()}
    updated = {r["uid"]: dict(r["counts"]) for r in matrix_plans.update_user_items(spark, sf01).collect()}
    assert set(updated) == set(base_rows) | set(new)
    for uid, cells in updated.items():
        want = Counter(base_rows.get(uid, {}))
        want.update(new.get(uid, {}))
        assert cells == {k: v for k, v in want.items() if v}


def test_merging_two_halves_equals_the_whole(spark, sf01):
    archived = event_ops.archive_rows(event_plans.messages(spark, sf01)).where("p_date is not null")
    first = archived.where("p_date < '20260515'")
    second = archived.where("p_date >= '20260515'")
    whole = matrix.user_item_counts(archived)
    base = matrix.wide_matrix(matrix.user_item_counts(first), cnt.distinct_keys(matrix.user_item_counts(first)))
    merged = matrix.merge_long(base, matrix.user_item_counts(second))
    def as_map(long):
        return {r["uid"]: dict(r["counts"]) for r in cnt.nonzero_maps(long).collect() if r["counts"]}

    assert as_map(merged) == as_map(whole)


def test_replay_job_writes_the_daily_snapshots(spark, workdir):
    days = ["2020-04-28", "2020-04-29", "2020-04-30"]
    payloads = [
        event("view", "u1", utc_ms(f"{days[0]} 10:00:00"), item_id="TV-1"),
        event("buy", "u2", utc_ms(f"{days[0]} 11:00:00"), item_id="Book 2"),
        event("view", None, utc_ms(f"{days[1]} 10:00:00"), item_id="TV-1"),
        event("view", "u3", utc_ms(f"{days[2]} 09:00:00"), item_id="Kids-Toys 1"),
        event("buy", "u1", utc_ms(f"{days[2]} 10:00:00"), item_id="TV-1"),
    ]
    root = os.path.join(workdir, "archive")
    event_plans.write_archive(messages(spark, payloads), root)
    written = matrix_plans.replay_daily(spark, root, os.path.join(workdir, "matrix"))
    assert written == ["20200428", "20200429", "20200430"]
    from_files = set()
    for d in written:
        snap = matrix_plans.nonzero_counts(spark.read.parquet(os.path.join(workdir, "matrix", d)))
        from_files |= {(d, r["uid"], tuple(sorted(r["counts"].items()))) for r in snap.collect()}
    direct = matrix.daily_snapshots(event_plans.read_archive(spark, root))
    assert from_files == {(r["snapshot_date"], r["uid"], tuple(sorted(r["counts"].items()))) for r in direct.collect()}


def test_rearchive_replaces_only_new_days(spark, sf01):
    first = event_ops.archive_rows(event_plans.messages(spark, sf01))
    later = event_ops.archive_rows(event_plans.messages(spark, sf01).where("offset >= 100"))
    touched = {(r["event_type"], r["p_date"]) for r in later.select("event_type", "p_date").distinct().collect()}
    want = Counter(
        (r["event_type"], r["p_date"], r["uid"], r["timestamp"])
        for r in first.collect()
        if (r["event_type"], r["p_date"]) not in touched
    )
    want.update((r["event_type"], r["p_date"], r["uid"], r["timestamp"]) for r in later.collect())
    got = Counter(
        (r["event_type"], r["p_date"], r["uid"], r["timestamp"])
        for r in event_plans.rearchive_event_days(spark, sf01).collect()
    )
    assert got == want


def test_latest_event_date_fails_without_events(spark, workdir):
    empty = messages(spark, ['{"event_type": "search"}'])  # made-up payload of no archived type
    days = event_ops.archive_rows(empty)
    with pytest.raises(ValueError):
        matrix.snapshot_name(days)


def test_user_domain_lists_hold_every_visit(spark, sf01):
    from clickstack.operators.features import with_domain
    from clickstack.operators.weblogs import flatten_visits

    visits = with_domain(flatten_visits(tables.load(spark, sf01, tables.WEBLOGS)))
    want = {}
    for r in visits.where("uid is not null").collect():
        want.setdefault(r["uid"], Counter())
        if r["domain"] is not None:
            want[r["uid"]][r["domain"]] += 1
    got = {r["uid"]: Counter(r["domains"]) for r in features.user_domain_lists(spark, sf01).collect()}
    assert got == want


def _payload_text(value):
    import json

    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value)


def test_event_parsing_matches_a_json_library(spark, sf01):
    import json
    import re

    fields = ("event_type", "category", "item_id", "item_price", "uid", "timestamp")
    want = {}
    for r in tables.load(spark, sf01, tables.EVENT_MESSAGES).collect():
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        parsed = tuple(_payload_text(obj.get(k)) for k in fields)
        ts = parsed[-1]
        when = None
        if ts is not None and re.fullmatch(r"-?[0-9]+", ts):
            when = dt.datetime.fromtimestamp(int(ts) // 1000, tz=dt.timezone.utc).replace(tzinfo=None)
        want[(r["partition"], r["offset"])] = (*parsed, when)
    got = {
        (r["partition"], r["offset"]): tuple(r[k] for k in fields) + (r["event_time"],)
        for r in events_plans_parse(spark, sf01)
    }
    assert got == want


def events_plans_parse(spark, tables_dir):
    return event_plans.parse_event_json(spark, tables_dir).collect()


def _lookup_domain(url):
    host = host_by_splitting(url, ("http", "https", "ftp"), any_case=True)
    if host is None:
        return url
    return host[4:] if host.startswith("www.") else host


def test_stream_restart_equals_one_run_over_the_same_batches(spark, sf01, workdir):
    from clickstack.streaming import sales as stream

    log = event_plans.messages(spark, sf01)
    cut = log.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    halves = [log.where(F.col("timestamp") < cut), log.where(F.col("timestamp") >= cut)]
    source = os.path.join(workdir, "source")
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(os.path.join(source, f"part{i}"))

    def stream_of(path, **options):
        reader = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true")
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.parquet(path)

    # One run, two micro-batches of one file each.
    whole = os.path.join(workdir, "whole")
    sales.run_sales_stream(spark, stream_of(source, maxFilesPerTrigger="1"), f"{whole}/out", f"{whole}/ckpt")

    # Two runs with a stop in between, the second resuming from the checkpoint.
    split = os.path.join(workdir, "split")
    staged = os.path.join(workdir, "staged")
    for i in range(2):
        spark.read.parquet(os.path.join(source, f"part{i}")).coalesce(1).write.parquet(
            os.path.join(staged, f"part{i}")
        )
        sales.run_sales_stream(spark, stream_of(staged), f"{split}/out", f"{split}/ckpt")

    one_run = sorted(tuple(r) for r in stream.latest_windows(spark, f"{whole}/out").collect())
    restarted = sorted(tuple(r) for r in stream.latest_windows(spark, f"{split}/out").collect())
    assert one_run == restarted and one_run
