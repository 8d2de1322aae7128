"""A daily document index on Parquet: documents keyed by id, one partition per day.

A bulk write can check each item.  It upserts the accepted ones by document id
(the last write of an id wins), gives documents without id a stable
generated key so each write appends them (their ``doc_id`` stays NULL), and records rejected items with
their reason in a side table.  It returns a report of the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources import store

ID_COL = "doc_id"
KEY_COL = "_key"
PARTITION_COL = "dt"
WRITTEN = "written"


def write_documents(
    spark: SparkSession,
    docs: DataFrame,
    path: str,
    batch_id: int,
    reason: Column | None = None,
) -> DataFrame:
    """Bulk-write ``docs`` (with ``doc_id`` and ``dt``) as batch ``batch_id``.

    ``reason`` says why a document is rejected and is null for all others; by
    default every document is written.  Returns ``batch_id, outcome, items``: the count written and the count
    per reject reason.  Rejected items go to ``<path>_rejects`` with their
    reason, one partition per batch.
    """
    checked = docs.withColumn("_reason", F.lit(None).cast("string") if reason is None else reason)
    checked = checked.persist()
    accepted = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = checked.where(F.col("_reason").isNotNull())
    keyed = store.with_document_keys(accepted, ID_COL, KEY_COL, batch_id).withColumn("_batch", F.lit(batch_id))
    store.upsert(spark, keyed, path, [KEY_COL], PARTITION_COL, ["_batch"])
    (
        rejected.select(ID_COL, F.col("_reason").alias("reason"), F.lit(batch_id).alias("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{path.rstrip('/')}_rejects")
    )
    outcome = F.coalesce(F.col("_reason"), F.lit(WRITTEN))
    report = checked.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("items"))
    rows = report.select(F.lit(batch_id).cast("long").alias("batch_id"), "outcome", "items")
    counted = spark.createDataFrame(rows.collect(), rows.schema)
    checked.unpersist()
    return counted


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The index as stored: one row per document."""
    return store.read_stored(spark, path).drop("_batch", KEY_COL)
