"""Dashboard payloads built from the report queries."""

import json

import pytest

from shopflow.plans import reports, search


def test_unknown_metric_is_rejected(spark, small_folder):
    with pytest.raises(ValueError):
        reports.hour_comparison_maps(spark, small_folder, "gmv")


def test_search_report_shape(spark, small_folder):
    report = json.loads(reports.sale_search_report(spark, small_folder).first().report)
    shares = search.sale_search(spark, small_folder).first()
    assert report["total"] == shares.total
    assert [s["title"] for s in report["stat"]] == ["用户年龄占比", "用户性别占比"]
    ages = [o["value"] for o in report["stat"][0]["options"]]
    assert ages == [shares.under_20, shares.age_20_29, shares.age_30_plus]
    assert len(report["detail"]) == min(10, shares.total)
