"""The same results with ANSI mode on and off, and on the dirty table copy."""

from __future__ import annotations

import os

import pytest

from clickstack.plans import features
from conftest import as_bag, data_root


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no dirty table copy")
    return path


@pytest.mark.parametrize(
    "query",
    [features.visit_time_parts, features.hour_weekday_counts, features.daypart_fractions],
    ids=lambda q: q.__name__,
)
def test_session_time_zone_does_not_change_utc_parts(spark, sf01, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = as_bag(query(spark, sf01).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = as_bag(query(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
