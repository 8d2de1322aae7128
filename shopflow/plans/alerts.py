"""Coupon-abuse jobs over the raw app log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import alerts, logs
from shopflow.sources import tables

# The batch reports use a 30 s slide; the alert stream defaults to the 3 s batch interval.
REPORT_SLIDE_MS = 30 * 1000
ALERT_FIELDS = ("mid", "uid", "evid", "itemid")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return logs.event_logs(tables.app_logs(spark, folder), ALERT_FIELDS)


def device_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day: coupon accounts and items, event names, click flag and count."""
    return alerts.device_day_activity(_events(spark, folder))


def coupon_window_candidates(
    spark: SparkSession,
    folder: str,
    window_ms: int = alerts.WINDOW_MS,
    slide_ms: int = REPORT_SLIDE_MS,
    min_accounts: int = alerts.MIN_ACCOUNTS,
) -> DataFrame:
    """Sliding windows where enough accounts claimed coupons on one device without a click."""
    buckets = alerts.stored_buckets(_events(spark, folder), slide_ms)
    return alerts.coupon_windows(buckets, window_ms, slide_ms, min_accounts)


def alert_minute_throttle(
    spark: SparkSession,
    folder: str,
    window_ms: int = alerts.WINDOW_MS,
    slide_ms: int = REPORT_SLIDE_MS,
    min_accounts: int = alerts.MIN_ACCOUNTS,
) -> DataFrame:
    """At most one coupon alert per device and minute, the last one winning."""
    return alerts.throttle_per_minute(coupon_window_candidates(spark, folder, window_ms, slide_ms, min_accounts))


def coupon_account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Devices grouped into rings linked by shared coupon-claiming accounts."""
    return alerts.account_rings(_events(spark, folder))


def coupon_ring_alerts(spark: SparkSession, folder: str, min_devices: int = 3, min_accounts: int = 3) -> DataFrame:
    """Each day's coupon alerts of rings with many devices and accounts."""
    return alerts.ring_alerts(alert_minute_throttle(spark, folder), coupon_account_rings(spark, folder), min_devices, min_accounts)
