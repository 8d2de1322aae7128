"""Orders against their payments: what was not paid in time, and what does not add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
AMOUNT_SUM = "decimal(28,2)"
UNPAID_COLUMNS = ("order_id", "user_id", "total_amount", "expire_time", "paid_time")


def shop_time(text: Column) -> Column:
    """A time that the shop wrote as text, in UTC; null if it cannot be read."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def unpaid_orders(orders: DataFrame, payments: DataFrame, now: Column) -> DataFrame:
    """Orders that expired before ``now`` without a payment by then: :data:`UNPAID_COLUMNS`.

    ``orders`` and ``payments`` hold one row per id.  ``paid_time`` is the first payment, which came late, if any.
    """
    paid = payments.groupBy("order_id").agg(F.min(shop_time(F.col("payment_time"))).alias("paid_time"))
    due = orders.select(
        F.col("id").alias("order_id"), "user_id", F.col("total_amount").try_cast(MONEY).alias("total_amount"), shop_time(F.col("expire_time")).alias("expire_time")
    )
    found = due.where(F.col("expire_time") < now).join(paid, "order_id", "left")
    return found.where(F.col("paid_time").isNull() | (F.col("paid_time") > F.col("expire_time"))).select(*UNPAID_COLUMNS)


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order or paid order id with its payments and the first thing that is wrong with them.

    ``orders`` are the current ones, so a payment for a deleted order has ``no_order``.
    """
    amount = F.sum(F.col("total_amount").try_cast(MONEY)).cast(AMOUNT_SUM)
    paid = payments.where("order_id is not null").groupBy("order_id").agg(F.count("*").alias("payments"), amount.alias("paid_amount"))
    due = orders.select(F.col("id").alias("order_id"), "order_status", F.col("total_amount").alias("order_amount"), F.lit(True).alias("known"))
    both = due.join(paid, "order_id", "full_outer").withColumn("payments", F.coalesce("payments", F.lit(0)))
    settled = F.coalesce(F.col("order_status").isin("PAID", "SHIPPED"), F.lit(False))
    outcome = (
        F.when(F.col("known").isNull(), "no_order")
        .when(settled & (F.col("payments") == 0), "not_paid")
        .when(~settled & (F.col("payments") > 0), "not_due")
        .when((F.col("payments") > 0) & ~F.col("paid_amount").eqNullSafe(F.col("order_amount")), "amount_differs")
        .otherwise("ok")
    )
    return both.select("order_id", "order_status", "order_amount", "payments", "paid_amount", outcome.alias("outcome"))
