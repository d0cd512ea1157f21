"""File readers with declared schemas (no inference pass over the data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickstack.functions.events import EVENT_FIELDS
from clickstack.sources.sinks import NULL_TEXT

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("film_id", StringType()),
        StructField("rating", IntegerType()),
        StructField("ts", LongType()),
    ]
)
SEGMENT_SCHEMA = StructType([StructField("autousers", ArrayType(StringType()))])
CLICK_LOG_SCHEMA = StructType(
    [
        StructField("uid", StringType()),
        StructField("ts", StringType()),
        StructField("url", StringType()),
    ]
)
VISIT_SCHEMA = StructType(
    [StructField("timestamp", LongType()), StructField("url", StringType())]
)
WEBLOGS_SCHEMA = StructType(
    [
        StructField("uid", StringType()),
        StructField("visits", ArrayType(VISIT_SCHEMA)),
    ]
)
# An archived event: the six payload fields as text plus its day, and the
# day again as the partition folder name.
ARCHIVE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in EVENT_FIELDS]
    + [StructField("date", StringType()), StructField("p_date", StringType())]
)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headerless tab-separated text with a declared schema."""
    return spark.read.schema(schema).option("sep", "\t").option("header", False).csv(path)


def read_report_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A report file as written: white space, line breaks and empty texts are kept."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_TEXT)
        .csv(path)
    )


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Film ratings: user id, film id, rating, epoch seconds."""
    return read_tsv(spark, path, RATINGS_SCHEMA)


def read_segment_json(spark: SparkSession, path: str) -> DataFrame:
    """Segment lists: JSON lines with an ``autousers`` array of user ids."""
    return spark.read.schema(SEGMENT_SCHEMA).json(path)


def read_click_log_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Raw click log: uid, ts, url, all text."""
    return read_tsv(spark, path, CLICK_LOG_SCHEMA)


def read_weblogs_json(spark: SparkSession, path: str) -> DataFrame:
    """Per-user web history: JSON lines of uid and a list of (timestamp, url)."""
    return spark.read.schema(WEBLOGS_SCHEMA).json(path)


def read_event_archive(spark: SparkSession, path: str) -> DataFrame:
    """One archive tree (``buy/`` or ``view/``) of JSON in ``p_date=yyyyMMdd`` folders.

    ``p_date`` is declared as text so folder names keep their form; rows
    written with no day sit in the default partition and read back as NULL.
    A filter on ``p_date`` prunes folders before any file is opened.
    """
    return spark.read.schema(ARCHIVE_SCHEMA).json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, for example a matrix snapshot."""
    return spark.read.parquet(path)


def snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Names of the snapshot folders under a matrix root: ``yyyyMMdd`` dates that exist.

    The listing runs as a Spark file scan of the Parquet parts (their bytes
    are never read), so it works the same on any Hadoop file system.
    """
    parts = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(f"{root.rstrip('/')}/*")
        .select("path")
    )
    folder = F.regexp_extract("path", r"/([0-9]{8})/[^/]+$", 1)
    names = parts.select(folder.alias("snapshot")).distinct()
    return names.where(F.try_to_timestamp("snapshot", F.lit("yyyyMMdd")).isNotNull())


def latest_snapshot_date(spark: SparkSession, root: str) -> str:
    """The greatest ``yyyyMMdd`` folder name under ``root``."""
    row = snapshot_dates(spark, root).agg(F.max("snapshot").alias("latest")).first()
    if row is None or row["latest"] is None:
        raise FileNotFoundError(f"no yyyyMMdd snapshot folder under {root}")
    return row["latest"]


def read_latest_snapshot(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """The latest dated snapshot under ``root`` and its date."""
    date = latest_snapshot_date(spark, root)
    return date, spark.read.parquet(f"{root.rstrip('/')}/{date}")
