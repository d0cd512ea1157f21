"""Live streams about single shop users: purchases with the views before them,
and reminders of carts left behind.

Both bear messages that come up to an hour late. What can no longer change is
sent on at once and forgotten, so the state follows the users of a day and not
the length of the stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickstack.functions.clock import FIRST_MS, LAST_MS
from clickstack.functions.events import integer_or_null
from clickstack.operators.events import parse_messages

WATERMARK = "1 hour"
DAY_MS = 86_400_000
# Groups that share state; a change of it needs a new checkpoint.
USER_GROUPS = 2048


def item_events(messages: DataFrame, event_type: str | None = None) -> DataFrame:
    """Messages with a user, an item and a time: their position, ``ts`` (epoch ms) and ``at``, the event time."""
    events = parse_messages(messages).withColumn("ts", integer_or_null(F.col("timestamp")))
    used = events.where(F.col("uid").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").between(FIRST_MS, LAST_MS))
    if event_type:
        used = used.where(F.col("event_type") == event_type)
    return used.select("partition", "offset", "event_type", "uid", "item_id", "ts", F.timestamp_millis("ts").alias("at")).withWatermark("at", WATERMARK)


def views_before_purchases(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each purchase with every view of the same item by the same user in the day before it.

    Takes two streams of messages. The bounds on both times tell Spark when a
    view or a purchase can find no partner any more; it is forgotten then. A
    purchase looks for views on its own day and on the one before, so it isn't
    compared with everything that a busy user has ever viewed.
    """
    day = F.floor(F.col("ts") / DAY_MS)
    seen = item_events(views, "view").withColumn("day", day).toDF("view_partition", "view_offset", "view_type", "viewer", "viewed_item", "view_ts", "view_at", "viewed_on")
    bought = item_events(purchases, "buy").withColumn("day", F.explode(F.array(day - 1, day))).toDF("buy_partition", "buy_offset", "buy_type", "uid", "item_id", "buy_ts", "buy_at", "day")
    pairs = bought.join(
        seen,
        F.expr("viewer = uid AND viewed_item = item_id AND viewed_on = day AND view_at <= buy_at AND view_at >= buy_at - INTERVAL 1 DAY"),
    )
    return pairs.select("buy_partition", "buy_offset", "view_partition", "view_offset", "uid", "item_id", "view_ts", "buy_ts")


def settle_carts(history: list[tuple[int, list[str]]], settled: int, wait_ms: int = DAY_MS) -> tuple[list[tuple[int, list[str]]], list[tuple[int, list[str]]]]:
    """Reminders that are certain once no event before ``settled`` can come any more, and the history still needed.

    ``history`` has times of one user in order, each with the items put in the
    cart then; a purchase has none and comes last in its millisecond. Cart
    messages that nothing can come between any more are kept as one.
    """
    reminders, kept, start = [], [], 0
    while start < len(history):
        at, items = history[start]
        end = start + 1
        if not items:  # an earlier cart may still come before this purchase
            if kept or at >= settled:
                kept.append((at, items))
            start = end
            continue
        cart = set(items)
        while end < len(history) and history[end][1] and history[end][0] - history[end - 1][0] <= wait_ms:
            cart.update(history[end][1])
            end += 1
        last = history[end - 1][0]
        if last + wait_ms < settled:
            bought = end < len(history) and not history[end][1] and history[end][0] <= last + wait_ms
            if not bought:
                reminders.append((last, sorted(cart)))
        else:
            before = [k for k in range(start, end) if history[k][0] < settled]
            if before:
                kept.append((history[before[-1]][0], sorted(set().union(*(history[k][1] for k in before)))))
            kept += history[start + len(before) : end]
        start = end
    return reminders, kept


def _remind(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New events of a group of users, or the time at which a cart of theirs is certain."""
    users: dict[str, dict[tuple[int, bool], set[str]]] = {}
    for uid, history in json.loads(state.get[0]).items() if state.exists else []:
        users[uid] = {(at, not items): set(items) for at, items in history}
    for batch in batches:
        for uid, event_type, item, at in zip(batch["uid"], batch["event_type"], batch["item_id"], batch["ts"], strict=True):
            users.setdefault(uid, {}).setdefault((int(at), event_type == "buy"), set()).update([item] if event_type == "cart" else [])
    settled = state.getCurrentWatermarkMs()
    found, waiting, due = [], {}, []
    for uid, times in users.items():
        reminders, kept = settle_carts([(at, sorted(items)) for (at, _), items in sorted(times.items())], settled)
        found += [(uid, at, items) for at, items in reminders]
        if kept:
            waiting[uid] = kept
            due.append(min((at + DAY_MS for at, items in kept if items), default=kept[-1][0]))
    if waiting:
        state.update((json.dumps(waiting),))
        state.setTimeoutTimestamp(max(min(due), settled + 1))
    elif state.exists:
        state.remove()
    if found:
        yield pd.DataFrame(found, columns=["uid", "last_cart_ts", "items"])


def cart_reminders(messages: DataFrame) -> DataFrame:
    """``uid, last_cart_ts, items``: one reminder for every cart left for a day without a purchase.

    A cart is a run of cart messages at most a day apart without a purchase
    between them. Its reminder goes out as soon as no late message can change
    it any more; a timer sees to that. Users share state and timers in
    ``USER_GROUPS`` groups, as a call for each single user takes far longer
    than the work on their few events.
    """
    events = item_events(messages).where(F.col("event_type").isin("cart", "buy")).withColumn("group", F.pmod(F.xxhash64("uid"), F.lit(USER_GROUPS)))
    return events.groupBy("group").applyInPandasWithState(
        _remind, "uid string, last_cart_ts long, items array<string>", "histories string", "append", GroupStateTimeout.EventTimeTimeout
    )


def append_available(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Add what the stream gives for all messages there are now to the Parquet table at ``path``.

    A later call with the same ``checkpoint`` goes on where this one ended; the
    table's log lists each batch's files once, even if a batch has to be repeated.
    """
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start(path).awaitTermination()
