"""Orders that were not paid before they expired, kept from the change-feed stream.

Orders and payments are stored once per batch, in buckets by order id; the due hours of the orders are
stored apart, in a partition for each hour.  As the feed's time moves on, a batch looks at
the orders that fell due since the batch before, at its own orders and at those
its payments name.  Only these are judged anew, so the result is the same however the feed is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cdc, payments
from shopflow.sources import store
from shopflow.streaming import runner
from shopflow.streaming.orders import BUCKETS, bucket_of, fixed_buckets, scoped_write
from shopflow.streaming.sources import table_stream

ORDER_FIELDS = ("id", "user_id", "total_amount", "expire_time")


def _hour(time: F.Column) -> F.Column:
    return F.floor(F.unix_seconds(time) / 3600)


def unpaid_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, buckets: int) -> None:
    """Store one batch's orders and payments and judge the orders whose answer may have changed.

    A payment is taken to keep its order: a later insert of the same payment may change all its fields but ``order_id``.
    """
    scoped_write(batch.agg(F.unix_micros(F.max("execute_time")).alias("latest")).withColumn("batch_id", F.lit(batch_id)), f"{out}/clock", ["batch_id"])
    clock = spark.read.parquet(f"{out}/clock").where(F.col("batch_id") <= batch_id)
    before, now = clock.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.max("latest")).first()
    moment = lambda micros: F.timestamp_micros(F.lit(micros))

    images = cdc.order_images(batch, ORDER_FIELDS)
    expires = payments.shop_time(F.col("expire_time"))
    reason = F.when(F.col("id").isNull(), "no_id").when(expires.isNull(), "no_expire_time")
    rejects = images.select("entry_id", "pos", reason.alias("reason")).where("reason is not null").distinct()
    scoped_write(rejects.withColumn("batch_id", F.lit(batch_id)), f"{out}/rejects", ["batch_id"])
    orders = images.where("id is not null").select("id", *images.columns[:3], *ORDER_FIELDS[1:])
    store.append_batch(orders.withColumn("bucket", bucket_of("id", buckets)), f"{out}/orders", "bucket", batch_id)
    due = orders.select(F.col("id").alias("order_id"), _hour(expires).alias("hour")).where("hour is not null").distinct()
    store.append_batch(due, f"{out}/due", "hour", batch_id)
    paid = cdc.payment_images(batch).where("order_id is not null")
    paid = paid.select("order_id", *(name for name in paid.columns if name != "order_id"))
    store.append_batch(paid.withColumn("bucket", bucket_of("order_id", buckets)), f"{out}/payments", "bucket", batch_id)
    if now is None:
        return

    mine = F.col("batch_id") == batch_id
    found = store.read_stored(spark, f"{out}/orders").where(mine).select(F.col("id").alias("order_id"))
    found = found.unionByName(store.read_stored(spark, f"{out}/payments").where(mine).select("order_id"))
    fallen = F.col("hour") <= _hour(moment(now))
    if before is not None:
        fallen &= F.col("hour") >= _hour(moment(before))
    found = found.unionByName(store.read_stored(spark, f"{out}/due").where(fallen).select("order_id")).distinct()
    found.select("order_id", bucket_of("order_id", buckets)).write.mode("overwrite").parquet(f"{out}/_judged")
    judged = spark.read.parquet(f"{out}/_judged")
    wanted = [row[0] for row in judged.select("bucket").distinct().collect()]  # at most as many as there are buckets

    def latest(name: str, order_id: str) -> DataFrame:
        rows = store.read_stored(spark, f"{out}/{name}").where(F.col("bucket").isin(wanted))
        rows = rows.join(judged.select(F.col("order_id").alias(order_id)), order_id, "left_semi")
        return store.latest_per_key(rows, ["id"], ["entry_id", "pos"])

    rows = payments.unpaid_orders(latest("orders", "id"), latest("payments", "order_id"), moment(now))
    rows = rows.withColumns({"bucket": bucket_of("order_id", buckets), "_batch": F.lit(batch_id)})
    store.upsert(spark, rows, f"{out}/unpaid", ["order_id"], "bucket", ["_batch"], deletes=judged, keys_move=False)


def start_unpaid(spark: SparkSession, entries: str | DataFrame, out: str, checkpoint: str, buckets: int = BUCKETS, **opts):
    """Stream the change feed into the table of unpaid orders under ``out``."""
    stream = table_stream(spark, entries, opts.pop("max_files", None))
    buckets = fixed_buckets(spark, out, buckets)
    return runner.start(stream, lambda df, bid: unpaid_batch(spark, df, bid, out, buckets), checkpoint, opts.pop("name", "unpaid_orders"), **opts)


def read_unpaid(spark: SparkSession, out: str) -> DataFrame:
    return store.read_stored(spark, f"{out}/unpaid").select(*payments.UNPAID_COLUMNS)
