"""Streaming jobs over several micro-batches equal the batch results, across restarts and replays."""

import os
import time

import pytest
from builders import entries_df, image, insert
from pyspark.sql import functions as F

from shopflow.operators import  logs
from shopflow.sources import tables
from shopflow.streaming import  hourly, unpaid

CHUNKS = 4


def _split(spark, df, key, folder, name, chunks=CHUNKS, upto=None):
    """Write ``df`` as ``chunks`` files in ``key`` order, oldest first, into ``folder/name.parquet``."""
    path = f"{folder}/{name}.parquet"
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    step = (bounds.hi - bounds.lo) // chunks + 1
    for i in range(chunks if upto is None else upto):
        lo = bounds.lo + i * step
        part = df.where((F.col(key) >= lo) & (F.col(key) < lo + step))
        part.coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)
    return path


@pytest.fixture(scope="module")
def logs_path(spark, small_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("logs"))
    return _split(spark, tables.app_logs(spark, small_folder), "seq", folder, "app_logs")


@pytest.fixture(scope="module")
def entries_path(spark, small_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("entries"))
    return _split(spark, tables.cdc_entries(spark, small_folder), "entry_id", folder, "cdc_entries")


def test_late_payments_fill_or_remove_an_unpaid_order(spark, scratch):
    # Made-up orders: 1 is paid in time, but the payment is delivered late; 2 is paid late; 3 never.
    order = lambda i: image(id=i, user_id="7", total_amount="5.00", expire_time="2024-05-01 10:15:00")
    pay = lambda i, when: image(id=f"p{i}", order_id=i, total_amount="5.00", payment_time=when)
    batches = [
        [insert(1, "2024-05-01 10:00:00", "order_info", order("1"), order("2"), order("3"))],
        [insert(2, "2024-05-01 10:15:00", "order_info", image(id="4", expire_time="soon"))],
        [insert(3, "2024-05-01 10:15:01", "user_info", image(id="7"))],
        [insert(4, "2024-05-01 12:00:00", "payment_info", pay("1", "2024-05-01 10:15:00"), pay("2", "2024-05-01 10:16:00"), pay("3", "never"))],
    ]
    found = []
    for batch_id, batch in enumerate(batches):
        unpaid.unpaid_batch(spark, entries_df(spark, batch), batch_id, scratch, 4)
        found.append({row["order_id"]: row["paid_time"] and str(row["paid_time"]) for row in unpaid.read_unpaid(spark, scratch).collect()})
    assert found == [{}, {}, {"1": None, "2": None, "3": None}, {"2": "2024-05-01 10:16:00", "3": None}]
    assert [row["reason"] for row in spark.read.parquet(f"{scratch}/rejects").collect()] == ["no_expire_time"]


def test_long_delay_keeps_every_event(spark, small_folder):
    raw = tables.app_logs(spark, small_folder)
    kept = hourly.claims_hourly_batch(raw, delay_ms=10**12)
    coupons = logs.event_logs(raw, ("mid", "uid", "evid")).where("evid = 'coupon'")
    assert kept.agg(F.sum("claims")).first()[0] == coupons.count()


@pytest.fixture()
def cached(spark, monkeypatch):
    """The frames that a job puts into Spark's cache, whose blocks one task reads whole."""
    frames, kind = [], type(spark.range(0))
    monkeypatch.setattr(kind, "persist", lambda self, *level: frames.append(self) or self)
    return frames
