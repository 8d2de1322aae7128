"""Helpers for exact, batch-independent lateness and closing of time buckets.

A row is *late* when its event time is more than a delay behind the largest
event time among all rows before it in feed order.  Spark's own watermark
moves once per micro-batch, so its drops depend on batch boundaries; the
rule here does not.  The running maximum is computed in fixed blocks of the
feed position: one small row per block carries the block's maximum, a
prefix maximum over those rows gives each block its starting value, and a
window inside each block finishes the job.  No step puts the whole feed in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def max_before(rows: DataFrame, order_cols, value_col: str, carried=None, block=BLOCK_ROWS) -> DataFrame:
    """Add ``_max_before``: the largest ``value_col`` over rows of earlier feed positions.

    The first of ``order_cols`` is the feed position, a long; rows that share one,
    like those of a bulk insert, do not come before each other.
    ``carried`` is a column or literal holding the maximum of earlier
    batches (NULL when none).
    """
    first = order_cols[0]
    blocked = rows.withColumn("_block", F.floor(F.col(first) / F.lit(block)).cast("long"))
    per_block = blocked.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    upto = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select("_block", F.max("_bmax").over(upto).alias("_start"))
    inside = Window.partitionBy("_block").orderBy(first).rangeBetween(Window.unboundedPreceding, -1)
    with_inside = blocked.withColumn("_inside", F.max(value_col).over(inside))
    joined = with_inside.join(starts, "_block", "left")
    parts = [F.col("_start"), F.col("_inside")]
    if carried is not None:
        parts.append(carried)
    best = F.greatest(*parts)
    return joined.withColumn("_max_before", best).drop("_block", "_start", "_inside")


def keep_on_time(rows: DataFrame, order_cols, time_col: str, delay_ms: int, carried=None) -> DataFrame:
    """Drop rows whose ``time_col`` (epoch ms) is more than ``delay_ms`` behind ``_max_before``."""
    marked = max_before(rows, order_cols, time_col, carried)
    on_time = F.col("_max_before").isNull() | (F.col(time_col) >= F.col("_max_before") - F.lit(delay_ms))
    return marked.where(on_time).drop("_max_before")
