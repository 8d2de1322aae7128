"""Relational database access through Spark's JDBC source and sink.

* :func:`read_user_dimension` reads the user table's ``id, gender,
  user_level, birthday`` in one scan split into id ranges, one connection
  per split, instead of one query per looked-up user.
* :func:`write_batched` writes a DataFrame in batched statements, one commit
  per task.
* :func:`query_scalar` and :func:`query_column` run a query whose result is a
  job parameter (a number, or a blacklist column); the result stays a
  DataFrame so it can be joined or used as a scalar subquery.

The connection URL, driver class and credentials are passed in; nothing is
read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USER_DIMENSION_COLUMNS = ("id", "gender", "user_level", "birthday")


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_user_dimension(
    spark: SparkSession,
    url: str,
    table: str = "user_info",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """The user table's id, gender, level and birthday, read in ``num_partitions`` id ranges.

    The id bounds come from one small ``min/max`` query; every row falls in
    exactly one range (the first and last ranges are open-ended), so no row
    is dropped or repeated.
    """
    bounds = (
        _reader(spark, url, properties)
        .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return _reader(spark, url, properties).option("dbtable", table).load().select(*USER_DIMENSION_COLUMNS)
    return (
        _reader(spark, url, properties)
        .option("dbtable", table)
        .option("partitionColumn", "id")
        .option("lowerBound", int(bounds["lo"]))
        .option("upperBound", int(bounds["hi"]) + 1)
        .option("numPartitions", int(num_partitions))
        .load()
        .select(*USER_DIMENSION_COLUMNS)
    )


def write_batched(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    mode: str = "append",
    upper_case_columns: bool = True,
    properties: dict | None = None,
) -> None:
    """Write ``df`` through JDBC in statements of ``batch_size`` rows; each task commits once.

    Column names are upper-cased by default, as the report database expects.
    """
    out = df.toDF(*[c.upper() for c in df.columns]) if upper_case_columns else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", int(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def query_scalar(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """One row ``value``: the first column of the query's last row as a long, 0 when there is none."""
    rows = _reader(spark, url, properties).option("query", sql).load()
    first = rows.columns[0]
    last = rows.agg(F.last(F.col(first).cast("long")).alias("value"))
    return last.select(F.coalesce(F.col("value"), F.lit(0).cast("long")).alias("value"))


def query_column(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The query's first column as ``value`` rows (for example a blacklist), distinct."""
    rows = _reader(spark, url, properties).option("query", sql).load()
    return rows.select(F.col(rows.columns[0]).cast("string").alias("value")).distinct()
