"""Scans of the raw input tables.

Each reader selects only the columns a job needs, so the Parquet scan's
``ReadSchema`` stays narrow and filters reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import use_utc

APP_LOG_COLUMNS = ("seq", "received_at", "body")
CDC_COLUMNS = (
    "entry_id",
    "log_file",
    "log_offset",
    "execute_time",
    "entry_type",
    "schema_name",
    "table_name",
    "event_type",
    "rows",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    use_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log posts as the collector received them: ``seq, received_at, body``."""
    return read_table(spark, folder, "app_logs", APP_LOG_COLUMNS)


def cdc_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The shop database's change feed, one row per binlog entry."""
    return read_table(spark, folder, "cdc_entries", CDC_COLUMNS)


def user_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_snapshot")


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def provinces(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provinces")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
