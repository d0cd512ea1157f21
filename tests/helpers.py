"""Builders for small made-up inputs used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def utc_ms(text: str) -> int:
    """Epoch milliseconds of 'YYYY-MM-DD HH:MM:SS' in UTC."""
    moment = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def messages(spark: SparkSession, payloads: list, partition: int = 0, start_offset: int = 0) -> DataFrame:
    """Event-log rows: payload dicts become JSON, strings are taken as raw
    text; the broker time is the payload time when there is one."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            text = json.dumps(p)
            ms = p.get("timestamp")
        else:
            text = p
            ms = None
        broker_ms = int(ms) if isinstance(ms, (int, str)) and str(ms).isdigit() else 0
        broker = dt.datetime.fromtimestamp(broker_ms / 1000, tz=dt.timezone.utc)
        rows.append((None, text.encode("utf-8"), "shop-events", partition, start_offset + i, broker, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def event(event_type, uid, ms, item_id="Books-1", price=10, category="Books"):
    return {
        "event_type": event_type,
        "category": category,
        "item_id": item_id,
        "item_price": price,
        "uid": uid,
        "timestamp": ms,
    }


def host_by_splitting(url: str | None, schemes: tuple[str, ...], any_case: bool = False) -> str | None:
    """Host of an absolute URL, found by cutting the text step by step; None if there is none."""
    scheme, mark, rest = (url or "").partition("://")
    if not mark or (scheme.lower() if any_case else scheme) not in schemes:
        return None
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    authority = rest[:end]
    if "@" in authority:
        authority = authority[authority.index("@") + 1 :]
    host, _, port = authority.partition(":")
    return host if host and all(c in "0123456789" for c in port) else None
