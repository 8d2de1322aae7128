"""Hourly counts that close once late rows stop, as streaming jobs.

Each batch keeps its on-time rows (see :mod:`shopflow.streaming.state`),
stores them once in partitions of its own (a replay replaces them, and
copies of a row are reduced when an hour closes), and records the batch's largest event time.  An hour is final
once the largest event time seen, minus the delay, has passed the hour's
end: any row for it arriving later would be late.  Final hours are written
once to the output table; :func:`close_all` closes the rest when a finite
input is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timefields import utc_date_of_ms
from shopflow.operators import alerts, logs
from shopflow.sources import store
from shopflow.sources.tables import APP_LOG_COLUMNS
from shopflow.streaming import runner
from shopflow.streaming.orders import order_times
from shopflow.streaming.sources import table_stream
from shopflow.streaming.state import keep_on_time

HOUR_MS = 3_600_000


def _hour_start(t_ms: F.Column) -> F.Column:
    return F.timestamp_millis(F.floor(t_ms / F.lit(HOUR_MS)) * F.lit(HOUR_MS))


class HourlySpec:
    """What an hourly job keeps and how it aggregates a closed hour."""

    def __init__(self, order_cols, key_cols, aggregate):
        self.order_cols = list(order_cols)
        self.key_cols = list(key_cols)
        self.aggregate = aggregate


def _max_seen(spark: SparkSession, out: str):
    path = f"{out}/max_seen"
    if not store.table_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("t_max").alias("m")).scalar()


def hourly_batch(spark: SparkSession, rows: DataFrame, batch_id: int, out: str, spec: HourlySpec, delay_ms: int) -> None:
    """Keep one batch's on-time rows, record its largest time and write the hours it closes."""
    rows = rows.persist()
    carried = _max_seen(spark, out)
    kept = keep_on_time(rows, spec.order_cols, "t_ms", delay_ms, carried)
    kept = kept.withColumn("hour_start", _hour_start(F.col("t_ms"))).withColumn("day", utc_date_of_ms(F.col("t_ms")))
    store.append_batch(kept, f"{out}/kept", "day", batch_id)
    maxima = rows.agg(F.max("t_ms").alias("t_max")).where(F.col("t_max").isNotNull())
    (
        maxima.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{out}/max_seen")
    )
    rows.unpersist()
    limit = _max_seen(spark, out)
    if limit is not None:
        close_hours(spark, out, spec, limit - F.lit(delay_ms))


def close_hours(spark: SparkSession, out: str, spec: HourlySpec, limit_ms=None) -> None:
    """Write the aggregates of hours ending at or before ``limit_ms`` that are not written yet."""
    kept = store.read_stored(spark, f"{out}/kept")
    done_path, done = f"{out}/hours", None
    if store.table_exists(spark, done_path):
        done = store.read_stored(spark, done_path).select("hour_start")
        # Hours close in time order and kept rows always lie in open hours, so
        # only days from the last written hour on can hold unwritten rows.
        last = done.agg(F.max("hour_start").alias("h")).scalar()
        recent = F.col("day") >= utc_date_of_ms(F.unix_millis(last))
        kept = kept.where(last.isNull() | recent)
    # A later version of a row can lie in another hour, so versions are reduced before hours are chosen.
    kept = store.latest_per_key(kept, spec.key_cols, spec.order_cols)
    if done is not None:
        kept = kept.join(done, "hour_start", "left_anti")
    if limit_ms is not None:
        kept = kept.where(F.unix_millis(F.col("hour_start")) + F.lit(HOUR_MS) <= limit_ms)
    closed = spec.aggregate(kept).withColumn("day", utc_date_of_ms(F.unix_millis(F.col("hour_start"))))
    store.upsert(spark, closed, done_path, ["hour_start"], "day", ["hour_start"], keys_move=False)


def close_all(spark: SparkSession, out: str, spec: HourlySpec) -> None:
    """Close every open hour: the input is finished, so no row can still arrive."""
    close_hours(spark, out, spec, None)


def read_hours(spark: SparkSession, out: str) -> DataFrame:
    return store.read_stored(spark, f"{out}/hours").drop("day")


# Coupon claims per hour ----------------------------------------------------------------


def _claims_aggregate(kept: DataFrame) -> DataFrame:
    coupons = kept.where(F.coalesce(F.col("evid") == F.lit(alerts.COUPON), F.lit(False)))
    return coupons.groupBy("hour_start").agg(
        F.count("*").cast("long").alias("claims"),
        F.count_distinct("uid").cast("long").alias("accounts"),
        F.count_distinct("mid").cast("long").alias("devices"),
    )


CLAIMS = HourlySpec(["seq"], ["seq"], _claims_aggregate)
CLAIMS_DELAY_MS = 10 * 60 * 1000


def claim_rows(raw: DataFrame) -> DataFrame:
    """Event logs of devices as ``seq, t_ms, mid, uid, evid``."""
    events = logs.event_logs(raw, ("mid", "uid", "evid"))
    return events.select("seq", F.col("ts").alias("t_ms"), "mid", "uid", "evid")


def start_claims_hourly(spark: SparkSession, logs_path: str, out: str, checkpoint: str, delay_ms=CLAIMS_DELAY_MS, **opts):
    stream = table_stream(spark, logs_path, opts.pop("max_files", None))
    return runner.start(
        stream,
        lambda df, bid: hourly_batch(spark, claim_rows(df.select(*APP_LOG_COLUMNS)), bid, out, CLAIMS, delay_ms),
        checkpoint,
        opts.pop("name", "claims_hourly"),
        **opts,
    )


def claims_hourly_batch(raw: DataFrame, delay_ms: int = CLAIMS_DELAY_MS) -> DataFrame:
    """The same hours over a whole table at once."""
    kept = keep_on_time(claim_rows(raw), ["seq"], "t_ms", delay_ms)
    return _claims_aggregate(kept.withColumn("hour_start", _hour_start(F.col("t_ms"))))


# Order value per hour ------------------------------------------------------------------


def _gmv_aggregate(kept: DataFrame) -> DataFrame:
    return kept.groupBy("hour_start").agg(
        F.count("*").cast("long").alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("order_amount"),
    )


GMV = HourlySpec(["entry_id", "pos"], ["id"], _gmv_aggregate)
GMV_DELAY_MS = 2 * 3_600_000


def start_gmv_hourly(spark: SparkSession, entries_path: str, out: str, checkpoint: str, delay_ms=GMV_DELAY_MS, **opts):
    stream = table_stream(spark, entries_path, opts.pop("max_files", None))
    return runner.start(
        stream,
        lambda df, bid: hourly_batch(spark, order_times(df), bid, out, GMV, delay_ms),
        checkpoint,
        opts.pop("name", "gmv_hourly"),
        **opts,
    )


def gmv_hourly_batch(entries: DataFrame, delay_ms: int = GMV_DELAY_MS) -> DataFrame:
    """The same hours over a whole change feed at once."""
    rows = order_times(entries)
    kept = keep_on_time(rows, ["entry_id", "pos"], "t_ms", delay_ms)
    latest = store.latest_per_key(kept, ["id"], ["entry_id", "pos"])
    return _gmv_aggregate(latest.withColumn("hour_start", _hour_start(F.col("t_ms"))))
