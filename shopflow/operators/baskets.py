"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPANIONS = 10
#: Products of one order that one task pairs with all others of the order.
PART_PRODUCTS = 500


def bought_together(lines: DataFrame, companions: int = COMPANIONS, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Each product's most frequent companions: ``sku_id, rank, companion_id, orders_together, lift``.

    ``lift`` compares the orders that hold both with what chance would give.  Each pair is counted once,
    for the smaller id, and then listed for both.  An order with very many products is split, so that
    no task makes all of its pairs.
    """
    held = lines.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count("*") / part_products).cast("int").alias("parts"))
    held = held.join(sizes, "order_id")
    ones = held.select("order_id", "sku_id", F.pmod(F.xxhash64("sku_id"), "parts").cast("int").alias("part"))
    others = held.select("order_id", F.col("sku_id").alias("companion_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = ones.join(others, ["order_id", "part"]).where("sku_id < companion_id")
    together = pairs.groupBy("sku_id", "companion_id").agg(F.count("*").alias("orders_together"))
    turned = together.select(F.col("companion_id").alias("sku_id"), F.col("sku_id").alias("companion_id"), "orders_together")
    best = Window.partitionBy("sku_id").orderBy(F.desc("orders_together"), "companion_id")
    ranked = together.unionByName(turned).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    orders = held.groupBy("sku_id").agg(F.count("*").alias("orders"))
    total = held.select(F.count_distinct("order_id")).scalar()
    found = ranked.join(orders, "sku_id").join(orders.select(F.col("sku_id").alias("companion_id"), F.col("orders").alias("companion_orders")), "companion_id")
    lift = F.col("orders_together") * total / (F.col("orders") * F.col("companion_orders"))
    return found.select("sku_id", "rank", "companion_id", "orders_together", lift.alias("lift"))
