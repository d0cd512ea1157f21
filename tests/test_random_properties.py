"""Randomised inputs for the arrival-order replay and the histograms,
checked against sequential and counting versions in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from clickstack.operators import events, histograms

BASE = dt.datetime(2026, 5, 1)

arrivals = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=48 * 60),  # broker minute
        st.integers(min_value=-6 * 60, max_value=60),  # event time offset from broker time, minutes
        st.integers(min_value=0, max_value=2),  # partition
    ),
    min_size=1,
    max_size=80,
)


def sequential_late(rows):
    late, newest = set(), None
    for broker, partition, offset, event_time in sorted(rows):
        end = event_time.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        if newest is not None and end <= newest - dt.timedelta(hours=1):
            late.add((partition, offset))
        newest = event_time if newest is None else max(newest, event_time)
    return late


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(arrivals, st.integers(min_value=1, max_value=6))
def test_late_flags_match_a_sequential_replay(spark, batch, ranges):
    rows = []
    for offset, (minute, lag, partition) in enumerate(batch):
        broker = BASE + dt.timedelta(minutes=minute)
        rows.append((broker, partition, offset, broker + dt.timedelta(minutes=lag)))
    df = spark.createDataFrame(
        rows, "broker_time timestamp, partition int, offset long, event_time timestamp"
    )
    got = {(r["partition"], r["offset"]) for r in events.late_events(df, ranges).collect()}
    assert got == sequential_late(rows)


ratings_rows = st.lists(
    st.tuples(
        st.sampled_from(["1", "01", "1 ", "2", "x"]),
        st.one_of(st.none(), st.integers(min_value=-1, max_value=7)),
    ),
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ratings_rows)
def test_histograms_match_counting(spark, batch):
    df = spark.createDataFrame(
        [("u", film, rating, 0) for film, rating in batch],
        "user_id string, film_id string, rating int, ts long",
    )
    counts = Counter(r for _, r in batch if r is not None)
    want = {r: counts.get(r, 0) for r in set(counts) | {1, 2, 3, 4, 5}}
    got = [(r["rating"], r["n"]) for r in histograms.rating_histogram(df).collect()]
    assert got == sorted(want.items())
    per_film = {(r["film_id"], r["rating"]): r["n"] for r in histograms.rating_histogram_per_film(df).collect()}
    want_per_film = {}
    for film in {f for f, _ in batch}:
        film_counts = Counter(r for f, r in batch if f == film and r is not None)
        for r in set(film_counts) | {1, 2, 3, 4, 5}:
            want_per_film[(film, r)] = film_counts.get(r, 0)
    assert per_film == want_per_film


archived_rows = st.lists(
    st.tuples(
        st.sampled_from(["buy", "view"]),
        st.sampled_from(["u1", "u2", "u3", None]),
        st.sampled_from(["TV-1", "tv 1", "Book 2", "Décor-Home-1", None]),
        st.sampled_from(["20200101", "20200102", "20200103"]),
    ),
    max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(archived_rows)
def test_matrix_merge_of_two_parts_equals_the_whole(spark, batch):
    from clickstack.operators import counts, matrix

    df = spark.createDataFrame(batch, "event_type string, uid string, item_id string, p_date string")
    first = df.where("p_date = '20200101'")
    rest = df.where("p_date <> '20200101'")
    first_long = matrix.user_item_counts(first)
    base = matrix.wide_matrix(first_long, counts.distinct_keys(first_long))
    merged = matrix.merge_long(base, matrix.user_item_counts(rest))

    def nonzero(long):
        return {r["uid"]: dict(r["counts"]) for r in counts.nonzero_maps(long).collect() if r["counts"]}

    want = Counter()
    for event_type, uid, item, _ in batch:
        if uid is not None and item is not None:
            want[(uid, event_type + "_" + item.lower().replace(" ", "_").replace("-", "_"))] += 1
    expected = {}
    for (uid, key), n in want.items():
        expected.setdefault(uid, {})[key] = n
    assert nonzero(merged) == expected
    assert nonzero(matrix.user_item_counts(df)) == expected
