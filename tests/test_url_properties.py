"""Randomised URL rules against plain-Python versions of the same rules."""

from __future__ import annotations

import re
from urllib.parse import unquote_to_bytes

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from clickstack.functions.urls import log_domain, lookup_domain, percent_decode
from helpers import host_by_splitting

SCHEMES = ["http://", "https://", "HTTP://", "ftp://", "Https://", "", "http%3A%2F%2F", "mailto:"]
HOST_CHARS = "abcxyz019.-_"
PATH_PIECES = ["/", "a", "%41", "%2F", "%zz", "%", "+", " ", "?q=1", "#f", "%D0%BF", "%e2%82%ac", "@", ":"]

hosts = st.builds(
    lambda www, body: ("www." if www else "") + body,
    st.booleans(),
    st.text(alphabet=HOST_CHARS, min_size=0, max_size=12),
)
urls = st.builds(
    lambda scheme, user, host, port, path: scheme + user + host + port + path,
    st.sampled_from(SCHEMES),
    st.sampled_from(["", "user:pw@", "u@", "a@b@"]),
    hosts,
    st.sampled_from(["", ":8080", ":", ":ab"]),
    st.lists(st.sampled_from(PATH_PIECES), max_size=6).map("".join),
)

MALFORMED = re.compile(r"%(?![0-9A-Fa-f]{2})")


def py_decode(url):
    if MALFORMED.search(url):
        return ""
    return unquote_to_bytes(url.replace("+", " ")).decode("utf-8", "replace")


def py_strip(host):
    return host[4:] if host is not None and host.startswith("www.") else host


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(urls, min_size=1, max_size=60))
def test_url_rules_match_plain_python(spark, batch):
    df = spark.createDataFrame([(u,) for u in batch], "url string")
    decoded = percent_decode(F.col("url"))
    rows = df.select(
        "url",
        decoded.alias("decoded"),
        log_domain(decoded).alias("log"),
        lookup_domain(F.col("url")).alias("lookup"),
    ).collect()
    for r in rows:
        url = r["url"]
        dec = py_decode(url)
        assert r["decoded"] == dec, url
        assert r["log"] == py_strip(host_by_splitting(dec, ("http", "https"))), url
        lookup = py_strip(host_by_splitting(url, ("http", "https", "ftp"), any_case=True))
        assert r["lookup"] == (lookup if lookup is not None else url), url
