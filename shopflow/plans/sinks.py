"""Jobs that write stored tables and read them back.

Each job writes under a fresh folder of the shared working root (see
:func:`shopflow.session.work_root`) and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import activity, cdc, logs, sales
from shopflow.plans.activity import REPORT_DATE
from shopflow.session import new_run_dir
from shopflow.sources import store, tables
from shopflow.sources.archive import read_archive, write_archive
from shopflow.sources.documents import read_documents, write_documents

DAU_KEY = ("mid", "log_date")


def log_archive_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every valid log as a stamped JSON line per receive day, twice, and read it back.

    The second write of the same input replaces the same day folders, so the
    archive holds each line once.  The lines are stamped once and stored for
    both writes.
    """
    run = new_run_dir(spark, "log-archive")
    out = f"{run}/archive"
    lines = store.staged(logs.archive_lines(tables.app_logs(spark, folder)), f"{run}/lines")
    write_archive(lines, out)
    write_archive(lines, out)
    return read_archive(spark, out)


def _write_rejects(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)


def startup_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed startup logs; startups without a device are written to a reject table first.

    The rejects (``seq, received_at, body, reason`` by receive day) go under a
    fresh folder of the working root; the returned rows are the usable ones.
    """
    raw = tables.app_logs(spark, folder)
    _write_rejects(logs.log_rejects(raw, kind=logs.STARTUP).where(F.col("reason") == F.lit(logs.REASON_NO_DEVICE)),
                   f"{new_run_dir(spark, 'startup-rejects')}/rejects")
    return logs.parse_startup_logs(raw)


def event_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event logs; event logs without a device are written to a reject table first."""
    raw = tables.app_logs(spark, folder)
    _write_rejects(logs.log_rejects(raw, kind=logs.EVENT).where(F.col("reason") == F.lit(logs.REASON_NO_DEVICE)),
                   f"{new_run_dir(spark, 'event-rejects')}/rejects")
    return logs.parse_event_logs(raw)


def store_device_days(spark: SparkSession, folder: str, path: str) -> None:
    """Write the daily active device table, partitioned by ``log_date``, keyed by device and day."""
    startups = logs.startup_logs(tables.app_logs(spark, folder))
    table = activity.first_launch_per_day(startups, ("uid", "appid", "area", "os", "ch", "vs"))
    store.upsert(spark, table, path, DAU_KEY, "log_date", ["ts", "seq"], reduce=_first_launch)


def _first_launch(rows: DataFrame) -> DataFrame:
    """A device-day keeps its earliest launch, ties by the smaller seq."""
    return store.earliest_per_key(rows, DAU_KEY, ["ts", "seq"])


def daily_partition_scan(spark: SparkSession, folder: str, date: str = REPORT_DATE) -> DataFrame:
    """Store the daily active device table, then read only ``date``'s partition."""
    path = f"{new_run_dir(spark, 'dau-table')}/device_days"
    store_device_days(spark, folder, path)
    day = store.read_partition(spark, path, "log_date", date)
    return day.select("mid", "log_date", "uid", "appid", "area", "os", "ch", "vs", "log_hour", "ts")


def order_batch_upsert(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """Store orders up to entry ``cut``, apply the rest as one batch twice, read the table back.

    ``cut`` defaults to the middle of the entry id range.  Only the
    ``create_date`` partitions that the batch touches are rewritten.
    """
    entries = tables.cdc_entries(spark, folder)
    if cut is None:
        bounds = entries.agg(F.floor((F.min("entry_id") + F.max("entry_id")) / 2).alias("c"))
        cut_col = bounds.scalar()
    else:
        cut_col = F.lit(int(cut))
    path = f"{new_run_dir(spark, 'orders')}/orders"
    before = cdc.order_table_rows(cdc.order_images(entries.where(F.col("entry_id") <= cut_col)))
    after = cdc.order_table_rows(cdc.order_images(entries.where(F.col("entry_id") > cut_col)))
    store.upsert(spark, before, path, ["id"], "create_date", ["_entry_id", "_pos"])
    for _ in range(2):
        store.upsert(spark, after, path, ["id"], "create_date", ["_entry_id", "_pos"])
    stored = store.read_stored(spark, path)
    return stored.select(
        "id",
        "user_id",
        "province_id",
        "consignee",
        "consignee_tel",
        "order_status",
        "payment_way",
        "delivery_address",
        "create_time",
        "total_amount",
        "create_date",
        "create_hour",
        "ingest_ts",
    )


def _sale_documents(spark: SparkSession, folder: str) -> DataFrame:
    entries = tables.cdc_entries(spark, folder)
    pairs = sales.order_line_full_outer(cdc.parse_orders(entries), cdc.parse_order_lines(entries))
    projected = sales.sale_detail_project(pairs)
    return projected.select(
        F.col("order_detail_id").alias("doc_id"), "order_id", "order_status", "sku_name", "sku_price", "dt"
    )


def sale_document_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write all sale documents twice into the daily sale index and read the index back.

    Documents sharing an id replace each other; documents without id are
    appended each time.
    """
    path = f"{new_run_dir(spark, 'sale-index')}/sales"
    docs = _sale_documents(spark, folder)
    write_documents(spark, docs, path, batch_id=0)
    write_documents(spark, docs, path, batch_id=1)
    return read_documents(spark, path).select("doc_id", "order_id", "order_status", "sku_name", "sku_price", "dt")


def bulk_write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per bulk write of sale documents: items written and rejected, by reason.

    The sale documents are written as two bulk writes.  A document without a
    day is rejected, since the index has a partition for each day.
    """
    path = f"{new_run_dir(spark, 'sale-index')}/sales"
    docs = _sale_documents(spark, folder)
    undated = F.when(F.col("dt").isNull(), "no_day")
    reports = [write_documents(spark, docs, path, batch_id=b, reason=undated) for b in (0, 1)]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
