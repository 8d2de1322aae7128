"""Reports on how users, orders and payments changed over time, from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import baskets, buyers, cdc, history, payments
from shopflow.sources import tables

SNAPSHOT_TIME = "2024-05-01 00:00:00"
AS_OF_DATE = "2024-05-15"


def user_history(spark: SparkSession, folder: str, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Every state of every user and when it held."""
    return history.user_history(tables.cdc_entries(spark, folder), tables.user_snapshot(spark, folder), snapshot_time)


def order_fulfilment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's orders were paid, shipped or cancelled, and how long that took."""
    entries = tables.cdc_entries(spark, folder)
    return history.order_fulfilment(cdc.parse_orders(entries, ("id", "create_time")), entries)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every order against its payments, with the first thing that is wrong."""
    entries = tables.cdc_entries(spark, folder)
    return payments.reconcile(cdc.order_current_state(entries), cdc.latest_by_id(cdc.payment_images(entries)))


def sku_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often bought in the same order as each product."""
    return baskets.bought_together(cdc.parse_order_lines(tables.cdc_entries(spark, folder), ("id", "order_id", "sku_id")))


def order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders, and what amount, stand in each status at the end of every day."""
    return history.order_backlog(tables.cdc_entries(spark, folder))


def change_feed_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of any shop table that do not follow from the row's last known state."""
    return history.feed_breaks(tables.cdc_entries(spark, folder))


def buyer_value_segments(spark: SparkSession, folder: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Every buyer with scores for how recently, how often and for how much they bought."""
    entries = tables.cdc_entries(spark, folder)
    return buyers.value_segments(cdc.order_current_state(entries), cdc.parse_orders(entries, ("id", "create_time")), as_of)
