"""Access to a folder of raw input tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the jobs, one Parquet table each.
RATINGS = "ratings"
SEGMENTS = "autousers"
CLICK_LOG = "click_log"
WEBLOGS = "weblogs"
CLIENTS = "socdem"
SHOP_VISITS = "shop_visits"
DOMAIN_CATEGORIES = "domain_cats"
EVENT_MESSAGES = "event_messages"
USER_ITEMS_BASE = "user_items_base"


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
