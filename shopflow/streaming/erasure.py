"""Erase the personal data of deleted accounts from the stored tables.

Orders stay with their amounts, days and provinces, so no sales figure changes; only
what names or locates the buyer goes.  A run rewrites only partitions that still hold
such data, so a second run changes nothing.  Run it again after replaying old
parts of the change feed, which bring the data back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cdc
from shopflow.sources import store

PERSONAL = ("consignee", "consignee_tel", "delivery_address")


def deleted_accounts(entries: DataFrame) -> DataFrame:
    """Ids of accounts whose last change in the feed is a delete."""
    changes = cdc.change_rows(entries, [cdc.USER_TABLE], ["INSERT", "UPDATE", "DELETE"])
    deleted = F.col("op") == "DELETE"
    changes = changes.select(cdc.image_value(F.when(deleted, F.col("before")).otherwise(F.col("after")), "id").alias("id"), "entry_id", "pos", "op")
    return cdc.latest_by_id(changes.where("id is not null")).where(deleted).select("id")


def erase_accounts(spark: SparkSession, accounts: DataFrame, out: str) -> None:
    """Remove the ``id`` s in ``accounts`` from the user state under ``out``, and their personal data from the orders there."""
    state = lambda rows, how: rows.join(accounts, "id", how)
    store.rewrite(spark, f"{out}/user_state", "bucket", lambda rows: state(rows, "left_semi"), lambda rows: state(rows, "left_anti"))

    buyers = accounts.select(F.col("id").alias("user_id"), F.lit(True).alias("_gone"))
    named = F.coalesce(*(F.col(name) for name in PERSONAL)).isNotNull()

    def blank(orders: DataFrame) -> DataFrame:
        kept = {name: F.when(F.col("_gone").isNull(), F.col(name)) for name in PERSONAL}
        return orders.join(buyers, "user_id", "left").withColumns(kept).select(*orders.columns)

    store.rewrite(spark, f"{out}/orders", "create_date", lambda rows: rows.where(named).join(buyers, "user_id", "left_semi"), blank)
