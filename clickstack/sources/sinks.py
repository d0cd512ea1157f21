"""Writers for reports, marts, archives, matrix snapshots and feature tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# How a report file writes NULL, so that it differs from an empty text.
NULL_TEXT = r"\N"


def write_report_tsv(report: DataFrame, path: str) -> None:
    """One headerless tab-separated part file, in the report's row order.

    Call it on a bounded report (after a limit): all rows pass through one
    writer task.
    """
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_TEXT)
        .csv(path)
    )


def column_mismatch(target_columns: list[str], columns: list[str]) -> str | None:
    """Why a truncating write of ``columns`` into a table of
    ``target_columns`` would fail, or None when they agree."""
    if list(target_columns) == list(columns):
        return None
    missing = [c for c in columns if c not in target_columns]
    extra = [c for c in target_columns if c not in columns]
    return (
        f"columns differ from the target table: new {missing or 'none'}, "
        f"absent {extra or 'none'}, order {'differs' if not (missing or extra) else 'n/a'}"
    )


def write_jdbc(
    spark: SparkSession, df: DataFrame, url: str, table: str, create: bool = False, **options: str
) -> None:
    """Replace a table's rows over JDBC and keep its definition (truncate).

    A truncated table keeps its old columns, so the written columns are
    compared first and a mismatch fails before any row is touched; so does
    any error of reading the table. With ``create`` the table is made by the
    write and nothing is compared.
    """
    if not create:
        existing = spark.read.format("jdbc").options(url=url, dbtable=table, **options).load().columns
        problem = column_mismatch(existing, df.columns)
        if problem:
            raise ValueError(f"{table}: {problem}")
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, truncate="true", **options)
        .mode("overwrite")
        .save()
    )


def write_partitioned_json(df: DataFrame, path: str, replace_only_written_days: bool = False) -> None:
    """JSON under ``p_date=<day>`` folders.

    By default every earlier day under ``path`` is replaced; with
    ``replace_only_written_days`` only the days present in ``df`` are.
    """
    mode = "dynamic" if replace_only_written_days else "static"
    (
        # A day goes to one task, or to a few when it is large, not to every task that has some of it.
        df.hint("rebalance", "p_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("p_date")
        .json(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Parquet over earlier output."""
    df.write.mode("overwrite").parquet(path)


def snapshot_path(root: str, date: str) -> str:
    """The folder of the snapshot of ``date`` under ``root``."""
    return f"{root.rstrip('/')}/{date}"


def write_snapshot(df: DataFrame, root: str, date: str) -> str:
    """Write a matrix snapshot as Parquet under ``<root>/<date>``; returns the path.

    The rows go to a folder beside the target, which then takes its name. So
    ``df`` may read the snapshot that it replaces, and a write that fails
    leaves that one as it was. A replaced snapshot stays as
    ``<date>_replaced_<id>``, which no reader takes for a snapshot.
    """
    path, run = snapshot_path(root, date), uuid.uuid4().hex
    staging = snapshot_path(root, f"_{date}_{run}")
    write_parquet(df, staging)
    jvm = df.sparkSession._jvm
    target, made = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(staging)
    files = target.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf())
    moves = [(made, target)]
    if files.exists(target):
        moves.insert(0, (target, jvm.org.apache.hadoop.fs.Path(snapshot_path(root, f"{date}_replaced_{run}"))))
    for source, name in moves:
        if not files.rename(source, name):
            raise OSError(f"could not rename {source} to {name}")
    return path
