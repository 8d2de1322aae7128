"""Visits, the way from launch to order, and the channels behind the orders.

Each function takes the session and the folder that holds the tables, plus
the job's parameters, and returns a DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import cdc, journeys, logs
from shopflow.plans.alerts import ALERT_FIELDS, alert_minute_throttle
from shopflow.sources import tables


def device_sessions(spark: SparkSession, folder: str, gap_ms: int = journeys.SESSION_GAP_MS) -> DataFrame:
    """Each device's visits with their length, depth and accounts."""
    return journeys.device_sessions(journeys.device_records(tables.app_logs(spark, folder)), gap_ms)


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts per day that launch, view an item, fill the cart and order, in this order."""
    records = journeys.device_records(tables.app_logs(spark, folder))
    orders = cdc.parse_orders(tables.cdc_entries(spark, folder), ("id", "user_id", "create_time"))
    return journeys.purchase_funnel(journeys.funnel_steps(records, orders))


def channel_sales(spark: SparkSession, folder: str, lookback_ms: int = journeys.LOOKBACK_MS) -> DataFrame:
    """Orders per day and the app channel their buyers last came through."""
    orders = cdc.parse_orders(tables.cdc_entries(spark, folder), ("id", "user_id", "create_time", "total_amount"))
    launches = logs.startup_logs(tables.app_logs(spark, folder), ("mid", "uid", "ch"))
    return journeys.channel_sales(orders, launches, lookback_ms)


def coupon_payback_daily(spark: SparkSession, folder: str, lookback_ms: int = journeys.LOOKBACK_MS) -> DataFrame:
    """What each day's coupon claims bring in orders, accounts caught in coupon alerts apart."""
    events = logs.event_logs(tables.app_logs(spark, folder), ALERT_FIELDS)
    orders = cdc.parse_orders(tables.cdc_entries(spark, folder), ("id", "user_id", "create_time", "total_amount"))
    return journeys.coupon_payback(events, alert_minute_throttle(spark, folder), orders, lookback_ms)
