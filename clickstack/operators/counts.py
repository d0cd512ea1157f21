"""Long-form count tables ``(uid, key, n)`` and their map and wide forms.

The jobs keep per-user counts long while they are built and merged; a
pivot is only a projection of a per-user map at the very end, so no step
depends on how many distinct keys there are except the final column list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def quoted(name: str) -> str:
    """A column name quoted for Spark, so dots, spaces and backticks in
    names made from data are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def count_keys(rows: DataFrame, key: Column) -> DataFrame:
    """``uid, key, n``: rows per (uid, key), NULL keys skipped, NULL uids kept."""
    return (
        rows.select("uid", key.alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("uid", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sum_counts(long: DataFrame) -> DataFrame:
    """Add up ``n`` per (uid, key)."""
    return long.groupBy("uid", "key").agg(F.sum("n").cast("long").alias("n"))


def nonzero_maps(long: DataFrame) -> DataFrame:
    """``uid, counts``: per non-NULL uid, a map of its keys with a nonzero count.

    A row with a NULL key only marks the user as present (empty map). Each
    user's map holds at most one entry per key, however many events it had.
    """
    entry = F.when(F.col("key").isNotNull() & (F.col("n") != 0), F.struct("key", "n"))
    return (
        long.where(F.col("uid").isNotNull())
        .groupBy("uid")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
    )


def distinct_keys(long: DataFrame) -> list[str]:
    """The sorted key set of a long table: the column list of its wide table."""
    return sorted(r["key"] for r in long.where(F.col("key").isNotNull()).select("key").distinct().collect())


def dense_map(counts: Column, keys: list[str]) -> Column:
    """A map with every key of ``keys``, taking ``counts[key]`` or 0."""
    if not keys:
        return F.create_map().cast("map<string,bigint>")
    names = F.array(*[F.lit(k) for k in keys])
    values = F.array(*[F.coalesce(counts.getItem(k), F.lit(0)).cast("long") for k in keys])
    return F.map_from_arrays(names, values)


def wide_to_long(wide: DataFrame, key_columns: list[str]) -> DataFrame:
    """``uid, key, n`` of a wide count table: nonzero cells, plus one row with
    a NULL key per user so users with only zeros are kept."""
    present = wide.select("uid", F.lit(None).cast("string").alias("key"), F.lit(0).cast("long").alias("n"))
    if not key_columns:
        return present
    cells = wide.unpivot("uid", [F.col(quoted(c)) for c in key_columns], "key", "n").select(
        "uid", "key", F.col("n").cast("long").alias("n")
    )
    return cells.where(F.col("n") != 0).unionByName(present)


def column_list(df: DataFrame) -> DataFrame:
    """``position, name, type`` of a DataFrame's columns, position from 0."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")
