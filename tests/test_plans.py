"""Physical plans: no Python evaluation, filters and partition pruning reach the scans."""

import contextlib
import io

import pytest
from registry import JOBS

from shopflow.plans import alerts, orders, search
from shopflow.session import new_run_dir
from shopflow.sources import store

BATCH_JOBS = [
    name for name, job in JOBS.items() if job.__module__.split(".")[-1] in ("activity", "orders", "alerts", "search", "reports")
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_in_plans(spark, small_folder, name):
    text = plan_text(JOBS[name](spark, small_folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_change_feed_filters_reach_the_scan(spark, small_folder):
    text = plan_text(orders.gmv_total(spark, small_folder))
    assert "EqualTo(entry_type,ROWDATA)" in text and "EqualTo(schema_name,shopdb)" in text


def test_day_partition_is_pruned(spark, small_folder):
    path = f"{new_run_dir(spark, 'plan-check')}/table"
    df = spark.range(10).selectExpr("cast(id as string) as k", "date_add(date'2024-05-01', cast(id % 3 as int)) as d")
    store.write_partitions(df, path, "d")
    text = plan_text(store.read_partition(spark, path, "d", "2024-05-02"))
    assert "PartitionFilters: [isnotnull(d" in text and "2024-05-02" in text


def test_page_is_a_bounded_top_k(spark, small_folder):
    text = plan_text(search.sale_page(spark, small_folder))
    assert "TakeOrderedAndProject" in text


def test_coupon_windows_parse_the_logs_once(spark, small_folder):
    """The windows read stored buckets; nothing of the raw table is left in their plan."""
    plan = alerts.coupon_window_candidates(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in plan and "Scan ExistingRDD" in plan
