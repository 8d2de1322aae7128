"""Order, order-line, user and sale jobs over the raw change feed.

Each function takes the session and the folder that holds the tables, plus
the job's parameters, and returns a DataFrame plan.  A ``date`` of None stands
for the current UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timefields import today
from shopflow.operators import cdc, revenue, sales
from shopflow.sources import tables

REPORT_DATE = "2024-05-08"
AS_OF_DATE = "2024-05-15"
# What the reports on order value read of an order, and the sku ranking of a line.
VALUE_FIELDS = ("id", "create_time", "total_amount")
QUANTITY_FIELDS = ("id", "order_id", "sku_id", "sku_num")


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return tables.cdc_entries(spark, folder)


def orders(spark: SparkSession, folder: str, fields=cdc.ORDER_FIELDS) -> DataFrame:
    return cdc.parse_orders(_entries(spark, folder), fields)


def lines(spark: SparkSession, folder: str, fields=cdc.LINE_FIELDS) -> DataFrame:
    return cdc.parse_order_lines(_entries(spark, folder), fields)


def order_parse_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders with masked phones, one per order id."""
    return orders(spark, folder)


def order_detail_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines, one per line id."""
    return lines(spark, folder)


def user_change_parse(spark: SparkSession, folder: str) -> DataFrame:
    """User inserts and updates, one row per change."""
    return cdc.parse_user_changes(_entries(spark, folder))


def gmv_total(spark: SparkSession, folder: str, date: str | None = REPORT_DATE) -> DataFrame:
    """Order amount created on ``date``."""
    date = date or today()
    return revenue.gmv_total(orders(spark, folder, VALUE_FIELDS), date)


def gmv_hourly(spark: SparkSession, folder: str, date: str | None = REPORT_DATE) -> DataFrame:
    """Order amount of ``date`` by creation hour."""
    date = date or today()
    return revenue.gmv_hourly(orders(spark, folder, VALUE_FIELDS), date)


def gmv_hour_comparison(spark: SparkSession, folder: str, date: str | None = REPORT_DATE) -> DataFrame:
    """24 hourly order amounts for ``date`` and the day before."""
    date = date or today()
    return revenue.gmv_hour_comparison(orders(spark, folder, VALUE_FIELDS), date)


def sales_by_province(spark: SparkSession, folder: str, date: str | None = REPORT_DATE) -> DataFrame:
    """Order count and amount per province on ``date``."""
    date = date or today()
    return revenue.sales_by_province(orders(spark, folder, (*VALUE_FIELDS, "province_id")), tables.provinces(spark, folder), date)


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, p90 and p99 order amount per creation day."""
    return revenue.amount_quantiles(orders(spark, folder, VALUE_FIELDS))


def approx_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten most ordered skus by quantity."""
    return revenue.top_skus(lines(spark, folder, QUANTITY_FIELDS), orders(spark, folder, ("id", "create_time")))


def order_line_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders paired with their lines, lone orders and lone lines kept."""
    return sales.order_line_pairs_view(sales.order_line_full_outer(orders(spark, folder), lines(spark, folder)))


def order_line_interval_join(spark: SparkSession, folder: str, ttl_seconds: int = sales.JOIN_TTL_SECONDS) -> DataFrame:
    """Orders and lines arriving within ``ttl_seconds`` of each other."""
    return sales.order_line_interval_join(orders(spark, folder), lines(spark, folder), ttl_seconds)


def orders_with_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have at least one line."""
    return sales.orders_with_lines(orders(spark, folder, VALUE_FIELDS), lines(spark, folder, ("id", "order_id")))


def user_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every user changed in the feed."""
    return sales.latest_user_state(cdc.parse_user_changes(_entries(spark, folder)))


def user_dimension_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's attributes from the streamed state, else the database copy."""
    state = user_latest_state(spark, folder)
    return sales.resolve_users(state, tables.user_snapshot(spark, folder))


def sale_detail_project(spark: SparkSession, folder: str) -> DataFrame:
    """Full-outer pairs of orders and lines shaped as sale rows."""
    pairs = sales.order_line_full_outer(orders(spark, folder), lines(spark, folder))
    return sales.sale_detail_project(pairs)


def sale_user_enrich(spark: SparkSession, folder: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Matched sale rows with the buyer's gender, level and age at ``as_of``."""
    pairs = sales.order_line_full_outer(orders(spark, folder), lines(spark, folder))
    matched = pairs.where(F.col("order_id").isNotNull() & F.col("line_id").isNotNull())
    projected = sales.sale_detail_project(matched)
    users = user_dimension_resolve(spark, folder)
    return sales.enrich_users(projected, users, as_of)


def sale_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The sale-detail wide table over the whole feed, as the streaming job builds it."""
    entries = _entries(spark, folder)
    return sales.sale_detail_rows(
        cdc.parse_orders(entries),
        cdc.parse_order_lines(entries),
        cdc.parse_user_changes(entries),
        tables.user_snapshot(spark, folder),
    )


def daily_buyer_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows per day, gender and age band."""
    return sales.buyer_demographics(sale_detail_rows(spark, folder))
