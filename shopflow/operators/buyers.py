"""Buyers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import work_root

BOUGHT = ("PAID", "SHIPPED")
GROUPS = 5
#: Width of the value ranges that are summed first; one holds at most 10,000 different amounts.
RANGE = 100


def score_bounds(values: DataFrame, groups: int = GROUPS) -> dict[str, dict[int, object]]:
    """Per metric the smallest value that earns each score, from rows of ``metric, value``.

    A value's score is one more than the share of strictly smaller values, in ``groups`` parts.  Equal values are
    counted together and summed within ranges, so no task holds all values in order.
    """
    counts = values.groupBy("metric", "value").agg(F.count("*").alias("n"))
    counts = counts.withColumn("range", F.floor(F.col("value") / RANGE))
    ranges = counts.groupBy("metric", "range").agg(F.sum("n").alias("n"))
    lower = Window.partitionBy("metric").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("metric", "range", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"), F.sum("n").over(Window.partitionBy("metric")).alias("total"))
    within = Window.partitionBy("metric", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("within", F.sum("n").over(within)).join(ranges, ["metric", "range"])
    scored = placed.select("metric", "value", (1 + F.expr(f"{groups} * (below + coalesce(within, 0)) div total")).alias("score"))
    bounds: dict[str, dict[int, object]] = {}
    for row in scored.groupBy("metric", "score").agg(F.min("value").alias("least")).collect():  # at most ``groups`` for each metric
        bounds.setdefault(row["metric"], {})[row["score"]] = row["least"]
    return bounds


def _score(value: Column, bounds: dict[int, object]) -> Column:
    earned = F.lit(1)
    for score, least in sorted(bounds.items()):
        earned = F.when(value >= F.lit(least), F.lit(score)).otherwise(earned)
    return earned.cast("int")


def value_segments(current: DataFrame, created: DataFrame, as_of: str) -> DataFrame:
    """Buyers with ``orders, amount, days_since`` and a score from 1 to 5 for each; more recent is better.

    ``current`` holds the orders as they stand, ``created`` their creation days.  Orders that are not paid, or
    were created after ``as_of`` or on an unknown day, do not count.
    """
    day = F.lit(as_of).cast("date")
    bought = current.where(F.col("order_status").isin(*BOUGHT) & F.col("user_id").isNotNull())
    bought = bought.select("id", "user_id", "total_amount").join(created.where(F.col("create_date") <= day).select("id", "create_date"), "id")
    work_root(current.sparkSession)
    buyers = bought.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.datediff(day, F.max("create_date")).alias("days_since"),
    ).checkpoint()
    metrics = {"recency": -F.col("days_since"), "frequency": F.col("orders"), "amount": F.col("amount")}
    metrics = {name: value.cast("decimal(28,2)") for name, value in metrics.items()}
    values = buyers.select(F.inline(F.array(*(F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()))))
    bounds = score_bounds(values)
    return buyers.select("*", *(_score(value, bounds.get(name, {})).alias(f"{name}_score") for name, value in metrics.items()))
