"""Order value: totals and hourly series by creation date, province map and sketches.

Amounts are ``decimal(18,2)``; sums are exact ``decimal(28,2)``, whatever
the order of addition.  Days and hours come from ``create_time`` as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.activity import dense_hours

AMOUNT_SUM = "decimal(28,2)"


def _on(orders: DataFrame, date: str) -> DataFrame:
    return orders.where(F.col("create_date") == F.lit(date).cast("date"))


def gmv_total(orders: DataFrame, date: str) -> DataFrame:
    """Sum of ``total_amount`` of orders created on ``date``; NULL when none has an amount."""
    total = _on(orders, date).agg(F.sum("total_amount").cast(AMOUNT_SUM).alias("order_amount"))
    return total.select(F.lit(date).cast("date").alias("dt"), "order_amount")


def gmv_hourly(orders: DataFrame, date: str) -> DataFrame:
    """Order amount per creation hour of ``date``; hours without orders are absent."""
    return _on(orders, date).groupBy("create_hour").agg(
        F.sum("total_amount").cast(AMOUNT_SUM).alias("order_amount")
    )


def gmv_hour_comparison(orders: DataFrame, date: str) -> DataFrame:
    """All 24 hours of order amount for ``date`` (today) and the day before (yesterday)."""
    today = F.lit(date).cast("date")
    yesterday = F.date_sub(today, 1)
    two_days = orders.where(F.col("create_date").between(yesterday, today))
    zero = F.lit(0).cast(AMOUNT_SUM)
    sums = two_days.groupBy("create_hour").agg(
        F.sum(F.when(F.col("create_date") == today, F.col("total_amount"))).cast(AMOUNT_SUM).alias("today"),
        F.sum(F.when(F.col("create_date") == yesterday, F.col("total_amount"))).cast(AMOUNT_SUM).alias("yesterday"),
    )
    return dense_hours(sums, "create_hour", ["today", "yesterday"], zero)


def sales_by_province(orders: DataFrame, provinces: DataFrame, date: str) -> DataFrame:
    """Order count and amount per province for ``date``, plus one row for unknown provinces.

    The unknown row (NULL id and name) gathers orders whose province text is
    NULL, ``99`` or names no province; it is present even when empty.

    The province list is a fixed dimension of a few dozen rows and is
    broadcast; orders are pre-aggregated per ``province_id`` text before the
    join, so the join sees one row per distinct text.
    """
    per_text = _on(orders, date).groupBy("province_id").agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("order_amount"),
    )
    dim = provinces.select(F.col("id").alias("pid"), F.col("id").cast("string").alias("pid_text"), "name")
    matched = per_text.join(F.broadcast(dim), per_text["province_id"] == dim["pid_text"], "left")
    by_province = matched.groupBy("pid").agg(
        F.sum("order_count").alias("order_count"), F.sum("order_amount").alias("order_amount")
    )
    spark = orders.sparkSession
    unknown = spark.createDataFrame([(None, None)], "pid bigint, name string")
    areas = dim.select("pid", "name").unionByName(unknown)
    full = areas.join(by_province, areas["pid"].eqNullSafe(by_province["pid"]), "left").select(
        areas["pid"], "name", "order_count", "order_amount"
    )
    zero = F.lit(0).cast(AMOUNT_SUM)
    return full.select(
        F.col("pid").alias("province_id"),
        "name",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.col("order_amount").cast(AMOUNT_SUM), zero).alias("order_amount"),
    )


def amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per creation day.

    ``percentile_approx`` keeps a mergeable sketch per group, so the shuffle
    carries sketches, not amounts; its rank error is about ``1 / accuracy``.
    """
    with_amount = orders.where(F.col("total_amount").isNotNull())
    est = with_amount.groupBy("create_date").agg(
        F.count("*").alias("n"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return est.select(
        "create_date",
        F.col("n").cast("long").alias("n"),
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def top_skus(lines: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` most ordered skus by quantity.

    Quantities are summed per ``(order_id, sku_id)`` before the join, then per
    day and sku after it; the ranking keeps ``k`` rows per day with a window
    whose partial top-k runs before the shuffle.  The sums are exact, which
    is within any allowed estimate error.
    """
    qty = lines.where(F.col("sku_num").isNotNull()).groupBy("order_id", "sku_id").agg(
        F.sum("sku_num").alias("q")
    )
    days = orders.select(F.col("id").alias("order_id"), F.col("create_date").alias("dt"))
    per_day = qty.join(days, "order_id").groupBy("dt", "sku_id").agg(F.sum("q").cast("long").alias("quantity"))
    w = Window.partitionBy("dt").orderBy(F.desc("quantity"), F.asc("sku_id"))
    ranked = per_day.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("dt", "rank", "sku_id", "quantity")
