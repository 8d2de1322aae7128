"""Daily active devices: first launches, day totals, hours and new devices.

A device is active on a UTC day when it has a startup log that day.  Its
first launch is the startup with the smallest ``(ts, seq)``.  The reductions
here are keyed by device (or device and day) and aggregate map-side before
the shuffle, so a device that sends a large share of all logs costs one
partial row per task and key, not one shuffled row per log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timefields import utc_date_of_ms, utc_hour_of_ms

def first_launch_per_day(startups: DataFrame, fields=("uid", "os", "vs")) -> DataFrame:
    """The earliest startup per ``(mid, log_date)``, ties by the smaller ``seq``.

    Output ``mid, log_date, log_hour, <fields>, ts, seq``.
    """
    payload = F.struct("ts", "seq", "log_hour", *fields)
    best = startups.groupBy("mid", "log_date").agg(F.min(payload).alias("_first"))
    return best.select(
        "mid",
        "log_date",
        F.col("_first.log_hour").alias("log_hour"),
        *[F.col(f"_first.{f}").alias(f) for f in fields],
        F.col("_first.ts").alias("ts"),
        F.col("_first.seq").alias("seq"),
    )


def device_day_table(startups: DataFrame) -> DataFrame:
    """The daily active device table: one row per device and day, its first launch's fields."""
    fields = ("uid", "appid", "area", "os", "ch", "vs")
    first = first_launch_per_day(startups, fields)
    return first.select("mid", "log_date", *fields, "log_hour", "ts")


def first_launch_hours(startups: DataFrame) -> DataFrame:
    """Per ``(mid, log_date)`` the UTC hour of the first launch.

    Only the smallest ``ts`` matters for the hour, so a fixed-width ``min``
    keeps this a hash aggregation with partial aggregation.
    """
    first = startups.groupBy("mid", "log_date").agg(F.min("ts").alias("ts"))
    return first.select("mid", "log_date", utc_hour_of_ms(F.col("ts")).alias("log_hour"))


def day_bounds(date: str, days_before: int = 0):
    """``[start, end)`` receive-time bounds, as text, covering ``days_before`` days before ``date`` and the date."""
    day = _dt.date.fromisoformat(date)
    start = day - _dt.timedelta(days=days_before)
    end = day + _dt.timedelta(days=1)
    return f"{start.isoformat()} 00:00:00", f"{end.isoformat()} 00:00:00"


def dau_total(startups: DataFrame, date: str) -> DataFrame:
    """Distinct devices with a startup on ``date``: one row ``dt, dau`` (0 for an empty day)."""
    day = startups.where(F.col("log_date") == F.lit(date).cast("date"))
    counted = day.agg(F.count_distinct("mid").alias("dau"))
    return counted.select(F.lit(date).cast("date").alias("dt"), F.col("dau").cast("long").alias("dau"))


def dau_hourly(startups: DataFrame, date: str) -> DataFrame:
    """Devices per UTC hour of their first launch on ``date``; hours without any are absent."""
    day = startups.where(F.col("log_date") == F.lit(date).cast("date"))
    hours = first_launch_hours(day)
    return hours.groupBy("log_hour").agg(F.count("*").alias("n"))


def dau_hour_comparison(startups: DataFrame, date: str) -> DataFrame:
    """All 24 hours with first-launch device counts for ``date`` (today) and the day before."""
    today = F.lit(date).cast("date")
    yesterday = F.date_sub(today, 1)
    two_days = startups.where(F.col("log_date").between(yesterday, today))
    hours = first_launch_hours(two_days)
    counts = hours.groupBy("log_hour").agg(
        F.count_if(F.col("log_date") == yesterday).alias("yesterday"),
        F.count_if(F.col("log_date") == today).alias("today"),
    )
    return dense_hours(counts, "log_hour", ["yesterday", "today"], F.lit(0).cast("long"))


def dense_hours(df: DataFrame, hour_col: str, value_cols, zero) -> DataFrame:
    """Fill the 24 hours '00'..'23'; a missing hour gets ``zero`` in every value column.

    The hour list has a fixed size of 24 rows, whatever the data.
    """
    hour = F.lpad(F.col("id").cast("string"), 2, "0")
    hours = df.sparkSession.range(24).select(hour.alias("hour"))
    joined = hours.join(F.broadcast(df.withColumnRenamed(hour_col, "hour")), "hour", "left")
    return joined.select("hour", *[F.coalesce(F.col(c), zero).alias(c) for c in value_cols])


def device_first_seen(startups: DataFrame) -> DataFrame:
    """The device dimension: first launch, launch days and launch count per device."""
    per_day = startups.groupBy("mid", "log_date").agg(
        F.min(F.struct("ts", "seq")).alias("_first"),
        F.count("*").alias("_launches"),
    )
    dim = per_day.groupBy("mid").agg(
        F.min("_first").alias("_first"),
        F.count("*").alias("launch_days"),
        F.sum("_launches").alias("launches"),
    )
    return dim.select(
        "mid",
        F.col("_first.ts").alias("first_ts"),
        F.col("_first.seq").alias("first_seq"),
        utc_date_of_ms(F.col("_first.ts")).alias("first_date"),
        F.col("launch_days").cast("long").alias("launch_days"),
        F.col("launches").cast("long").alias("launches"),
    )


def new_devices(startups: DataFrame, date: str) -> DataFrame:
    """Devices whose earliest launch day is ``date``: one row ``dt, new_mid``."""
    day = F.lit(date).cast("date")
    first = startups.where(F.col("log_date") <= day).groupBy("mid").agg(F.min("log_date").alias("first_date"))
    counted = first.agg(F.count_if(F.col("first_date") == day).alias("new_mid"))
    return counted.select(day.alias("dt"), F.col("new_mid").cast("long").alias("new_mid"))


def unseen_devices(startups: DataFrame, cut=None) -> DataFrame:
    """Startups after ``cut`` (by seq) whose device-day never occurs at or before ``cut``.

    ``cut`` defaults to the middle of the seq range, computed as a scalar
    subquery rather than on the driver.
    """
    if cut is None:
        bounds = startups.agg(F.floor((F.min("seq") + F.max("seq")) / 2).alias("c"))
        cut_col = bounds.scalar()
    else:
        cut_col = F.lit(int(cut))
    earlier = startups.where(F.col("seq") <= cut_col).select("mid", "log_date").distinct()
    batch = startups.where(F.col("seq") > cut_col).select("seq", "mid", "log_date", "ts")
    return batch.join(earlier, ["mid", "log_date"], "left_anti").select("seq", "mid", "log_date", "ts")


def seen_devices(startups: DataFrame) -> DataFrame:
    """The per-day set of seen devices: distinct ``(log_date, mid)``."""
    return startups.select("log_date", "mid").distinct()


def seen_devices_union(seen: DataFrame, startups: DataFrame) -> DataFrame:
    """Add a batch's device-days to a stored set; repeating a batch changes nothing."""
    return seen.select("log_date", "mid").unionByName(seen_devices(startups)).distinct()


def approx_dau_by_hour(startups: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct devices and accounts per UTC day and hour over all launches.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per task and hour whatever the number of devices.
    """
    est = startups.groupBy("log_date", "log_hour").agg(
        F.approx_count_distinct("mid", rsd).alias("devices"),
        F.approx_count_distinct("uid", rsd).alias("accounts"),
    )
    return est.select(
        "log_date",
        "log_hour",
        F.col("devices").cast("long").alias("devices"),
        F.col("accounts").cast("long").alias("accounts"),
    )


def device_retention(startups: DataFrame, offsets=(1, 3, 7)) -> DataFrame:
    """Devices first seen on each day and how many were active again ``offsets`` days later.

    Joins each device's first day to its distinct active days on the device
    id; a device contributes at most one row per active day, so even the
    busiest device adds only a few rows.  Output ``first_date, new_devices``
    and ``day_<k>`` counts with ``rate_<k>`` shares, null for days after the
    last launch of all, which are not known yet.
    """
    days = startups.select("mid", "log_date").distinct()
    last_day = startups.agg(F.max("log_date")).scalar()
    first = days.groupBy("mid").agg(F.min("log_date").alias("first_date"))
    joined = days.join(first, "mid").withColumn("_age", F.datediff("log_date", "first_date"))
    counts = joined.groupBy("first_date").agg(
        F.count_if(F.col("_age") == 0).alias("new_devices"),
        *[F.count_if(F.col("_age") == k).alias(f"day_{k}") for k in offsets],
    ).withColumn("_last", last_day)
    rates = [
        F.round(F.col(f"day_{k}") / F.col("new_devices"), 4).alias(f"rate_{k}") for k in offsets
    ]
    known = counts.select(
        "first_date",
        F.col("new_devices").cast("long").alias("new_devices"),
        *[F.when(F.date_add("first_date", k) <= F.col("_last"), F.col(f"day_{k}")).alias(f"day_{k}") for k in offsets],
    )
    return known.select("*", *rates)
