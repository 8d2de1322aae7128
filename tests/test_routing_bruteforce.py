"""Routed log messages and flattened change rows equal a plain-Python reading of the same tables."""

import json

import pyarrow.parquet as pq
import pytest

from shopflow.operators import cdc, logs
from shopflow.sources import tables


def _expected_logs(path):
    table = pq.read_table(path).to_pylist()
    out = {}
    for row in table:
        try:
            obj = json.loads(row["body"].strip())
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        ts = int(row["received_at"].timestamp() * 1000)
        obj["ts"] = ts
        topic = "startup" if obj.get("type") == "startup" else "event"
        out[row["seq"]] = (topic, obj)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stamp_and_route_matches_python(spark, small_folder, odd_folder, which):
    folder = small_folder if which == "small" else odd_folder
    want = _expected_logs(tables.table_path(folder, "app_logs"))
    got = {r.seq: (r.topic, json.loads(r.value)) for r in logs.stamp_and_route(tables.app_logs(spark, folder)).collect()}
    assert got.keys() == want.keys()
    bad = [s for s in want if got[s] != want[s]]
    assert not bad, [(s, got[s], want[s]) for s in bad[:3]]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_route_and_flatten_matches_python(spark, small_folder, odd_folder, which):
    folder = small_folder if which == "small" else odd_folder
    rows = pq.read_table(tables.table_path(folder, "cdc_entries")).to_pylist()
    subscribed = {("order_info", "INSERT"), ("order_detail", "INSERT"), ("user_info", "INSERT"), ("user_info", "UPDATE")}
    want = {}
    for e in rows:
        if e["entry_type"] != "ROWDATA" or e["schema_name"] != "shopdb":
            continue
        if (e["table_name"], e["event_type"]) not in subscribed:
            continue
        for pos, change in enumerate(e["rows"] or []):
            value = {c["name"]: (None if c["is_null"] else c["value"]) for c in change["after"]}
            want[(e["entry_id"], pos)] = (e["table_name"], value)
    got = {
        (r.entry_id, r.pos): (r.topic, json.loads(r.value))
        for r in cdc.route_and_flatten(tables.cdc_entries(spark, folder)).collect()
    }
    assert got == want


def test_archive_holds_each_stamped_log_once(spark, small_folder):
    from collections import Counter

    from shopflow.plans import sinks

    got = Counter((r.dt, json.dumps(json.loads(r.line), sort_keys=True)) for r in sinks.log_archive_daily(spark, small_folder).collect())
    want = _expected_logs(tables.table_path(small_folder, "app_logs"))
    import datetime as dt

    expected = Counter(
        (dt.datetime.fromtimestamp(obj["ts"] / 1000, dt.timezone.utc).date(), json.dumps(obj, sort_keys=True))
        for _topic, obj in want.values()
    )
    assert got == expected
