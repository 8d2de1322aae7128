"""Sketch-based estimates stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from shopflow.operators import activity, cdc, logs, revenue
from shopflow.sources import tables


def test_quantiles_are_within_one_percent_rank(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        orders = cdc.parse_orders(tables.cdc_entries(spark, folder))
        est = {r.create_date: r for r in revenue.amount_quantiles(orders).collect()}
        amounts = {}
        for r in orders.where(F.col("total_amount").isNotNull()).select("create_date", "total_amount").collect():
            amounts.setdefault(r.create_date, []).append(r.total_amount)
        assert est.keys() == amounts.keys()
        for day, values in amounts.items():
            values.sort()
            n = len(values)
            assert est[day].n == n
            for q, got in ((0.5, est[day].p50), (0.9, est[day].p90), (0.99, est[day].p99)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_estimates_are_close(spark, small_folder):
    folder = small_folder.replace("sf0.001", "sf0.01")
    startups = logs.startup_logs(tables.app_logs(spark, folder))
    est = {(r.log_date, r.log_hour): (r.devices, r.accounts) for r in activity.approx_dau_by_hour(startups).collect()}
    exact = {
        (r.log_date, r.log_hour): (r.d, r.a)
        for r in startups.groupBy("log_date", "log_hour")
        .agg(F.count_distinct("mid").alias("d"), F.count_distinct("uid").alias("a"))
        .collect()
    }
    assert est.keys() == exact.keys()
    close = 0
    for key, (d, a) in exact.items():
        ed, ea = est[key]
        assert abs(ed - d) <= 0.15 * d and abs(ea - a) <= 0.15 * max(a, 1)
        close += abs(ed - d) <= 0.05 * d and abs(ea - a) <= 0.05 * max(a, 1)
    assert close >= 0.95 * len(exact)
