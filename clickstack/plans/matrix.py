"""The user-by-item matrix: built from the archive, updated snapshot by snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickstack import tables
from clickstack.operators import counts as cnt
from clickstack.operators import events, matrix
from clickstack.plans.events import archive_snapshot_name, messages, read_archive, write_archive
from clickstack.session import kept, scratch_path
from clickstack.sources.files import read_latest_snapshot
from clickstack.sources.sinks import snapshot_path, write_snapshot


# Day of a stored snapshot that every archived event comes after.
BEFORE_ALL_EVENTS = "00010101"


def _archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.archive_rows(messages(spark, tables_dir))


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.USER_ITEMS_BASE)


def nonzero_counts(wide: DataFrame) -> DataFrame:
    """``uid, counts``: a wide matrix as maps of its nonzero cells."""
    keys = [c for c in wide.columns if c != "uid"]
    if not keys:
        return wide.select("uid", F.create_map().cast("map<string,bigint>").alias("counts"))
    names = F.array(*[F.lit(k) for k in keys])
    counts = F.map_from_arrays(F.transform("at", lambda place: names[place]), F.col("held"))
    return matrix.stored_cells(wide).select("uid", counts.alias("counts"))


def build_snapshot(spark: SparkSession, archive_root: str, matrix_root: str) -> str:
    """Build the matrix from an archive and write it to ``<matrix_root>/<date>``;
    returns the date (the latest view day, else the latest buy day, read
    from the archive's folder names)."""
    date = archive_snapshot_name(spark, archive_root)
    return write_first_snapshot(read_archive(spark, archive_root), matrix_root, date)


def update_snapshot(spark: SparkSession, archive_root: str, matrix_root: str) -> str:
    """Add an archive's events to the latest snapshot under ``matrix_root``
    and write the sum as the snapshot of the archive's latest day."""
    date = archive_snapshot_name(spark, archive_root)
    return write_updated_snapshot(spark, read_archive(spark, archive_root), matrix_root, date)


def write_first_snapshot(archived: DataFrame, matrix_root: str, date: str | None = None) -> str:
    """Write the matrix of archived events as a new snapshot. The per-user
    counts are kept while the key list and the wide table are made from them."""
    date = date or matrix.snapshot_name(archived)
    with kept(matrix.user_item_counts(archived)) as long:
        write_snapshot(matrix.wide_matrix(long, cnt.distinct_keys(long)), matrix_root, date)
    return date


def write_updated_snapshot(
    spark: SparkSession, archived: DataFrame, matrix_root: str, date: str | None = None
) -> str:
    """Add archived events to the latest snapshot and write the sum.

    The new snapshot may have the base snapshot's own day: it takes the base's
    place only once it is complete.
    """
    _, base = read_latest_snapshot(spark, matrix_root)
    date = date or matrix.snapshot_name(archived)
    with kept(matrix.user_item_counts(archived)) as new_long:
        write_snapshot(merged_matrix(base, new_long), matrix_root, date)
    return date


def merged_matrix(base: DataFrame, new_long: DataFrame) -> DataFrame:
    """Base plus new counts as a wide table: base columns in order, then new
    keys ascending, 0 where a user has nothing."""
    columns = matrix.merged_columns(
        [c for c in base.columns if c != "uid"], cnt.distinct_keys(new_long)
    )
    return matrix.wide_matrix(new_long, columns, base)


def user_items_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-by-item counts in long form, one row per user and key."""
    return matrix.user_item_counts(_archived(spark, tables_dir))


def latest_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row with the snapshot date; evaluating it fails when nothing is archived."""
    return matrix.latest_date_or_fail(_archived(spark, tables_dir))


def item_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw item ids that normalise to a shared matrix key."""
    return matrix.key_collisions(_archived(spark, tables_dir))


def union_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and new matrix rows stacked over the merged column set."""
    long = user_items_long(spark, tables_dir)
    new = matrix.wide_matrix(long, cnt.distinct_keys(long))
    return matrix.union_aligned(_base(spark, tables_dir), new)


def user_items_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column list of the snapshot the update job writes."""
    return cnt.column_list(merged_matrix(_base(spark, tables_dir), user_items_long(spark, tables_dir)))


def build_user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic, build the first snapshot from the archive and read it back."""
    work = scratch_path(spark, "build-user-items")
    write_archive(messages(spark, tables_dir), f"{work}/archive")
    date = build_snapshot(spark, f"{work}/archive", f"{work}/matrix")
    return nonzero_counts(spark.read.parquet(snapshot_path(f"{work}/matrix", date)))


def update_user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic, add it to the stored base snapshot and read the new
    snapshot back."""
    return nonzero_counts(updated_snapshot(spark, tables_dir, scratch_path(spark, "update-user-items")))


def updated_snapshot(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Store the base table as the first snapshot under ``work``, archive the
    topic there and run the update job on both; returns the new snapshot."""
    write_snapshot(_base(spark, tables_dir), f"{work}/matrix", BEFORE_ALL_EVENTS)
    write_archive(messages(spark, tables_dir), f"{work}/archive")
    date = update_snapshot(spark, f"{work}/archive", f"{work}/matrix")
    return spark.read.parquet(snapshot_path(f"{work}/matrix", date))


def replay_daily(spark: SparkSession, archive_root: str, matrix_root: str) -> list[str]:
    """Build one snapshot per archived day: the first from the earliest day,
    then one update per later day, each reading the latest snapshot written.
    Each step reads only its day's archive folders (partition pruning)."""
    archived = read_archive(spark, archive_root)
    days = sorted(
        r["p_date"]
        for r in archived.where(F.col("p_date").isNotNull()).select("p_date").distinct().collect()
    )
    for i, day in enumerate(days):
        todays = archived.where(F.col("p_date") == day)
        if i == 0:
            write_first_snapshot(todays, matrix_root, day)
        else:
            write_updated_snapshot(spark, todays, matrix_root, day)
    return days


def replay_user_items_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic, write one dated snapshot per archived day, each an
    update of the latest one before it, and read all of them back as
    ``snapshot_date, uid, counts``."""
    work = scratch_path(spark, "replay-user-items")
    write_archive(messages(spark, tables_dir), f"{work}/archive")
    found = matrix.daily_snapshots(_archived(spark, tables_dir).limit(0))
    for day in replay_daily(spark, f"{work}/archive", f"{work}/matrix"):
        snapshot = nonzero_counts(spark.read.parquet(snapshot_path(f"{work}/matrix", day)))
        found = found.unionByName(snapshot.select(F.lit(day).alias("snapshot_date"), "uid", "counts"))
    return found


def user_items_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide snapshot the update job stores: ``uid``, the stored columns
    in place, then new item columns ascending, 0 where a user has nothing."""
    return merged_matrix(_base(spark, tables_dir), user_items_long(spark, tables_dir))


# DuckDB statement of the long-form matrix, over a view named event_messages.
USER_ITEMS_LONG_SQL = """
WITH payloads AS (
  SELECT decode(value) AS v FROM event_messages
),
objects AS (
  SELECT v FROM payloads WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
fields AS (
  SELECT try(json_extract_string(v, '$.event_type')) AS event_type,
         try(json_extract_string(v, '$.uid')) AS uid,
         try(json_extract_string(v, '$.item_id')) AS item_id
  FROM objects
)
SELECT uid, event_type || '_' || replace(replace(lower(item_id), ' ', '_'), '-', '_') AS key,
       count(*)::BIGINT AS n
FROM fields
WHERE event_type IN ('buy', 'view') AND uid IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
"""
