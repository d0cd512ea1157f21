"""The user-by-item count matrix: built from archived buy and view events,
merged into stored snapshots, pivoted only when written.

Keys are ``buy_<item slug>`` and ``view_<item slug>``; raw item ids that
share a slug share a key and their counts add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from clickstack.functions.text import slug
from clickstack.operators import counts as cnt
from clickstack.operators.quality import collisions

# Cells of full rows that a task holds at a time, 8 bytes each.
WIDE_CELLS = 1 << 20


def item_key(event_type: Column, item_id: Column) -> Column:
    """``<event type>_<item slug>``, the matrix column of an event."""
    return F.concat(event_type, F.lit("_"), slug(item_id))


def user_item_counts(archived: DataFrame) -> DataFrame:
    """``uid, key, n`` from archived events (``event_type``, ``uid``, ``item_id``).

    Rows with a NULL uid or item id are dropped; counts combine map-side, so
    a hot item or user adds nothing to the shuffle beyond one row per task.
    """
    rows = archived.where(F.col("uid").isNotNull() & F.col("item_id").isNotNull())
    return cnt.count_keys(rows, item_key(F.col("event_type"), F.col("item_id")))


NOTHING_TO_SNAPSHOT = "no archived buy or view events with a day: nothing to snapshot"


def latest_date(archived: DataFrame) -> DataFrame:
    """One row ``p_date``: the greatest day of view events, or of buy events
    when there are no views; NULL when nothing dated is archived."""
    days = archived.where(F.col("p_date").isNotNull()).agg(
        F.max(F.when(F.col("event_type") == "view", F.col("p_date"))).alias("view_day"),
        F.max(F.when(F.col("event_type") == "buy", F.col("p_date"))).alias("buy_day"),
    )
    return days.select(F.coalesce("view_day", "buy_day").alias("p_date"))


def latest_date_or_fail(archived: DataFrame) -> DataFrame:
    """``latest_date`` whose evaluation fails when nothing dated is archived."""
    day = F.col("p_date")
    return latest_date(archived).select(
        F.when(day.isNotNull(), day).otherwise(F.raise_error(F.lit(NOTHING_TO_SNAPSHOT))).alias("p_date")
    )


def snapshot_name(archived: DataFrame) -> str:
    """The date that names a new snapshot; an error when nothing is archived."""
    day = latest_date(archived).first()["p_date"]
    if day is None:
        raise ValueError(NOTHING_TO_SNAPSHOT)
    return day


def stored_cells(wide: DataFrame) -> DataFrame:
    """``uid, at, held``: the nonzero cells of each row of a wide matrix, by their
    places among its columns after ``uid``, and what they hold."""
    keys = [c for c in wide.columns if c != "uid"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, WIDE_CELLS // max(1, len(keys)))
        for batch in batches:
            for first in range(0, len(batch), step):
                uid, cells = batch.slice(first, step).columns
                full = cells.flatten().fill_null(0).to_numpy().reshape(len(uid), len(keys))
                row, at = np.nonzero(full)
                ends = pa.array(np.searchsorted(row, np.arange(len(uid) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (at.astype(np.int32), full[row, at])]
                yield pa.RecordBatch.from_arrays([uid, *lists], ["uid", "at", "held"])

    # One expression for all columns; building one for each takes longer than a small update.
    cells = F.expr(f"CAST(array({', '.join(f'CAST({cnt.quoted(k)} AS bigint)' for k in keys)}) AS array<bigint>)")
    rows = wide.select("uid", cells.alias("cells"))
    types = [StructField("at", ArrayType(IntegerType())), StructField("held", ArrayType(LongType()))]
    return rows.mapInArrow(pack, StructType([wide.schema["uid"], *types]))


def wide_matrix(long: DataFrame, keys: list[str], stored: DataFrame | None = None) -> DataFrame:
    """``uid`` then one BIGINT column per key (0 where a user has none).

    Users are grouped with their nonzero cells only; full rows exist for a few
    users at a time. So memory follows the cells, not the width of the catalog.
    Rows with a NULL key keep a user present. The cells of ``stored``, a matrix
    whose columns are the first of ``keys``, are added.
    """
    cell = F.when(F.col("key").isNotNull() & (F.col("n") != 0), F.struct("key", F.col("n").cast("long").alias("n")))
    users = long.where(F.col("uid").isNotNull()).select("uid", cell.alias("cell"))
    if stored is not None:
        users = users.unionByName(stored_cells(stored.where(F.col("uid").isNotNull())), allowMissingColumns=True)
    if not keys:
        return users.select("uid").distinct()
    places = [] if stored is None else ["at", "held"]
    cells = users.groupBy("uid").agg(F.collect_list("cell").alias("cells"), *[F.flatten(F.collect_list(c)).alias(c) for c in places])
    cells = cells.select("uid", "cells.key", "cells.n", *places)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, step = pa.array(keys), max(1, WIDE_CELLS // len(keys))
        for batch in batches:
            for first in range(0, len(batch), step):
                uid, key, n, *held = batch.slice(first, step).columns
                wide = np.zeros((len(keys), len(uid)), np.int64)
                found = [(key, pc.fill_null(pc.index_in(key.flatten(), known), -1), n)]
                if held:
                    found.append((held[0], held[0].flatten(), held[1]))
                for lists, at, count in found:
                    row, at = np.repeat(np.arange(len(uid)), np.diff(lists.offsets.to_numpy())), at.to_numpy()
                    np.add.at(wide, (at[at >= 0], row[at >= 0]), count.flatten().to_numpy()[at >= 0])
                yield pa.RecordBatch.from_arrays([uid, *map(pa.array, wide)], ["uid", *keys])

    return cells.mapInArrow(spread, StructType([long.schema["uid"], *[StructField(k, LongType()) for k in keys]]))


def merged_columns(base_columns: list[str], new_keys: list[str]) -> list[str]:
    """Base columns in stored order, then new keys not among them, ascending."""
    known = set(base_columns)
    return list(base_columns) + sorted(k for k in new_keys if k not in known)


def merge_long(base: DataFrame, new_long: DataFrame) -> DataFrame:
    """``uid, key, n``: base snapshot plus new counts, cell by cell.

    The base is unpivoted to its nonzero cells (plus a marker per user), so
    the merge is one aggregation over sparse rows, whatever the width. Cells are
    dealt out by user before they are added up: a small file of a wide table
    holds very many, too many for the memory of the task that reads it.
    """
    base_keys = [c for c in base.columns if c != "uid"]
    return cnt.sum_counts(cnt.wide_to_long(base, base_keys).unionByName(new_long).repartition("uid"))


def union_aligned(base: DataFrame, new: DataFrame) -> DataFrame:
    """``source, uid, counts``: every row of both tables, unmerged, each
    mapped over the merged column set with 0 for absent columns."""
    columns = merged_columns(
        [c for c in base.columns if c != "uid"], [c for c in new.columns if c != "uid"]
    )

    def side(df: DataFrame, source: str) -> DataFrame:
        present = set(df.columns)
        values = [
            (F.col(cnt.quoted(c)).cast("long") if c in present else F.lit(0).cast("long")) for c in columns
        ]
        counts = (
            F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*values))
            if columns
            else F.create_map().cast("map<string,bigint>")
        )
        return df.select(F.lit(source).alias("source"), "uid", counts.alias("counts"))

    return side(base, "base").unionByName(side(new, "new"))


def key_collisions(archived: DataFrame) -> DataFrame:
    """``slug, item_id, rows``: raw item ids sharing a slug with another id."""
    return collisions(archived, "item_id", slug, "slug")


def daily_snapshots(archived: DataFrame) -> DataFrame:
    """``snapshot_date, uid, counts`` of replaying the archive day by day.

    The snapshot of day d holds everything archived on days up to d, so it
    is computed directly: counts per (day, uid, key) are combined first, each
    then contributes to its own day and every later archived day, and one
    more aggregation sums them per snapshot. The list of days is the only
    thing brought to the driver (one entry per calendar day).
    """
    dated = archived.where(F.col("p_date").isNotNull())
    days = sorted(r["p_date"] for r in dated.select("p_date").distinct().collect())
    if not days:
        return dated.sparkSession.createDataFrame(
            [], "snapshot_date string, uid string, counts map<string,bigint>"
        )
    rows = dated.where(F.col("uid").isNotNull() & F.col("item_id").isNotNull())
    daily = rows.groupBy(
        "p_date", "uid", item_key(F.col("event_type"), F.col("item_id")).alias("key")
    ).agg(F.count(F.lit(1)).alias("n"))
    all_days = F.array(*[F.lit(d) for d in days])
    spread = daily.select(
        F.explode(F.filter(all_days, lambda d: d >= F.col("p_date"))).alias("snapshot_date"),
        "uid",
        "key",
        "n",
    )
    cumulative = spread.groupBy("snapshot_date", "uid", "key").agg(F.sum("n").cast("long").alias("n"))
    return cumulative.groupBy("snapshot_date", "uid").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "n"))).alias("counts")
    )
