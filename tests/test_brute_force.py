"""Queries recomputed in plain Python over the collected input rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

from clickstack import tables
from clickstack.plans import events, matrix, relevance
from clickstack.plans import features as feature_plans
from helpers import host_by_splitting

MALFORMED = re.compile(r"%(?![0-9A-Fa-f]{2})")


def decode(url):
    if url is None:
        return None
    if MALFORMED.search(url):
        return ""
    return unquote_to_bytes(url.replace("+", " ")).decode("utf-8", "replace")


def slug(text):
    return text.lower().replace(" ", "_").replace("-", "_")


def payload(value):
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def day_of(ms_text):
    if ms_text is None or not re.fullmatch(r"-?[0-9]+", ms_text):
        return None
    return dt.datetime.fromtimestamp(int(ms_text) // 1000, tz=dt.timezone.utc).strftime("%Y%m%d")


def test_decode_log_urls(spark, sf01):
    rows = tables.load(spark, sf01, tables.CLICK_LOG).collect()
    want = Counter((r["uid"], r["ts"], r["url"], decode(r["url"])) for r in rows)
    assert Counter(tuple(r) for r in relevance.decode_log_urls(spark, sf01).collect()) == want


def test_flag_segment_visits(spark, sf01):
    members = {
        u for r in tables.load(spark, sf01, tables.SEGMENTS).collect() for u in (r["autousers"] or []) if u is not None
    }
    want = Counter()
    for r in tables.load(spark, sf01, tables.CLICK_LOG).collect():
        if r["uid"] is None or r["url"] is None:
            continue
        host = host_by_splitting(decode(r["url"]), ("http", "https"))
        if host:
            domain = host[4:] if host.startswith("www.") else host
            want[(r["uid"], domain, 1 if r["uid"] in members else 0)] += 1
    assert Counter(tuple(r) for r in relevance.flag_segment_visits(spark, sf01).collect()) == want


def _collisions(pairs):
    by_key = defaultdict(Counter)
    for key, raw in pairs:
        by_key[key][raw] += 1
    return {(k, raw, n) for k, raws in by_key.items() if len(raws) >= 2 for raw, n in raws.items()}


def _archived(spark, tables_dir):
    out = []
    for r in tables.load(spark, tables_dir, tables.EVENT_MESSAGES).collect():
        obj = payload(r["value"])
        if obj is not None and obj.get("event_type") in ("buy", "view"):
            out.append({k: text(obj.get(k)) for k in ("event_type", "item_id", "uid", "timestamp")})
    return out


def test_item_key_collisions(spark, sf01):
    rows = _archived(spark, sf01)
    want = _collisions((slug(r["item_id"]), r["item_id"]) for r in rows if r["item_id"] is not None)
    assert {tuple(r) for r in matrix.item_key_collisions(spark, sf01).collect()} == want


def test_archive_day_counts(spark, sf01):
    want = Counter((r["event_type"], day_of(r["timestamp"])) for r in _archived(spark, sf01))
    got = {(r["event_type"], r["p_date"]): r["rows"] for r in events.archive_day_counts(spark, sf01).collect()}
    assert got == dict(want)


def test_event_dates_and_quarantine(spark, sf01):
    want_days, want_reasons = {}, {}
    for r in tables.load(spark, sf01, tables.EVENT_MESSAGES).collect():
        key = (r["partition"], r["offset"])
        obj = payload(r["value"])
        fields = {k: text(obj.get(k)) for k in ("event_type", "timestamp", "item_price")} if obj else {}
        day = day_of(fields.get("timestamp"))
        want_days[key] = (fields.get("event_type"), day)
        if obj is None:
            want_reasons[key] = "not_json"
        elif fields["event_type"] is None:
            want_reasons[key] = "no_event_type"
        elif day is None:
            want_reasons[key] = "bad_timestamp"
        elif fields["event_type"] == "buy":
            price = fields["item_price"]
            if price is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", price):
                want_reasons[key] = "bad_price"
    got = {(r["partition"], r["offset"]): (r["event_type"], r["date"]) for r in events.event_dates(spark, sf01).collect()}
    assert got == want_days
    reasons = {(r["partition"], r["offset"]): r["reason"] for r in events.invalid_event_messages(spark, sf01).collect()}
    assert reasons == want_reasons


def test_visit_time_parts(spark, sf01):
    want = Counter()
    for r in tables.load(spark, sf01, tables.WEBLOGS).collect():
        for v in r["visits"] or []:
            ms = v["timestamp"] if v is not None else None
            if ms is None:
                want[(r["uid"], None, None, None, None)] += 1
                continue
            t = dt.datetime.fromtimestamp(ms // 1000, tz=dt.timezone.utc)
            want[(r["uid"], ms, t.strftime("%Y-%m-%d %H:%M:%S"), t.strftime("%a"), t.strftime("%H"))] += 1
    assert Counter(tuple(r) for r in feature_plans.visit_time_parts(spark, sf01).collect()) == want


def test_union_aligned(spark, sf01):
    base = tables.load(spark, sf01, tables.USER_ITEMS_BASE)
    base_cols = [c for c in base.columns if c != "uid"]
    new = defaultdict(Counter)
    for r in _archived(spark, sf01):
        if r["uid"] is not None and r["item_id"] is not None:
            new[r["uid"]][r["event_type"] + "_" + slug(r["item_id"])] += 1
    columns = base_cols + sorted({k for cells in new.values() for k in cells} - set(base_cols))
    want = {("base", r["uid"]): {c: r[c] if c in base_cols else 0 for c in columns} for r in base.collect()}
    want.update({("new", uid): {c: cells.get(c, 0) for c in columns} for uid, cells in new.items()})
    got = {(r["source"], r["uid"]): dict(r["counts"]) for r in matrix.union_aligned(spark, sf01).collect()}
    assert got == want


def test_sales_window_messages_round_trip(spark, sf01):
    from clickstack.plans import sales

    report = {r["start_ts"]: r.asDict() for r in sales.hourly_sales_batch(spark, sf01).collect()}
    messages = sales.sales_window_messages(spark, sf01).collect()
    assert len(messages) == len(report)
    for m in messages:
        decoded = json.loads(m["value"])
        want = {k: v for k, v in report[m["start_ts"]].items() if v is not None}
        assert decoded == want
