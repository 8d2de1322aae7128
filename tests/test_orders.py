"""Change-feed routing, typed orders, joins and user resolution on hand-made entries."""

import datetime as dt
import json
from decimal import Decimal

from builders import entries_df, entry, insert, line_image, order_image, user_image

from shopflow.operators import cdc, revenue, sales
from shopflow.sources import tables


def test_route_keeps_only_subscribed_changes(spark):
    ents = [
        entry(1, "2024-05-01 00:00:00", kind="TRANSACTIONBEGIN"),
        entry(2, "2024-05-01 00:00:01", "order_info", "UPDATE", [(order_image("1", "2024-05-01 00:00:00"), order_image("1", "2024-05-01 00:00:00", status="PAID"))]),
        entry(3, "2024-05-01 00:00:02", "user_info", "UPDATE", [(user_image("5"), user_image("5", level="2"))]),
        entry(4, "2024-05-01 00:00:03", "user_info", "DELETE", [(user_image("6"), [])]),
        insert(5, "2024-05-01 00:00:04", "order_info", order_image("2", "2024-05-01 00:00:00"), schema="shopdb_test"),
        entry(6, "2024-05-01 00:00:05", kind="TRANSACTIONEND"),
    ]
    out = cdc.route_and_flatten(entries_df(spark, ents)).collect()
    assert [(r.entry_id, r.pos, r.topic) for r in out] == [(3, 0, "user_info")]
    assert json.loads(out[0].value)["user_level"] == "2"


def test_orders_mask_phones_and_parse_amounts(spark):
    ents = [
        insert(1, "2024-05-01 00:00:01", "order_info", order_image("1", "2024-05-01 09:30:00", tel="12345678901", amount="12.50")),
        insert(2, "2024-05-01 00:00:02", "order_info", order_image("2", "2024-05-01 10:00:00", tel="12", amount="x")),
        insert(3, "2024-05-01 00:00:03", "order_info", order_image("3", "2024-05-01 11:00:00", tel=None, amount=None)),
        insert(3, "2024-05-01 00:00:03", "order_info", order_image("3", "2024-05-01 11:00:00", tel=None, amount=None)),
    ]
    got = {r.id: r for r in cdc.parse_orders(entries_df(spark, ents)).collect()}
    assert got["1"].consignee_tel == "1234*******" and got["1"].total_amount == Decimal("12.50")
    assert got["2"].consignee_tel == "12*******" and got["2"].total_amount is None
    assert got["3"].consignee_tel is None
    assert (str(got["1"].create_date), got["1"].create_hour) == ("2024-05-01", "09")


def test_latest_insert_wins_per_id(spark):
    ents = [
        insert(1, "2024-05-01 00:00:01", "order_info", order_image("1", "2024-05-01 09:00:00", amount="1.00")),
        insert(2, "2024-05-01 00:00:02", "order_info", order_image("1", "2024-05-02 09:00:00", amount="2.00")),
    ]
    rows = cdc.parse_orders(entries_df(spark, ents)).collect()
    assert len(rows) == 1 and rows[0].total_amount == Decimal("2.00")


def test_current_state_applies_deletes(spark):
    ents = [
        insert(1, "2024-05-01 00:00:01", "order_info", order_image("1", "2024-05-01 09:00:00"), order_image("2", "2024-05-01 09:00:00")),
        entry(2, "2024-05-01 00:00:02", "order_info", "UPDATE", [(order_image("1", "2024-05-01 09:00:00"), order_image("1", "2024-05-01 09:00:00", status="PAID"))]),
        entry(3, "2024-05-01 00:00:03", "order_info", "DELETE", [(order_image("2", "2024-05-01 09:00:00"), [])]),
    ]
    got = {r.id: (r.order_status, r.changes) for r in cdc.order_current_state(entries_df(spark, ents)).collect()}
    assert got == {"1": ("PAID", 2)}


def test_empty_day_totals(spark):
    ents = [insert(1, "2024-05-01 00:00:01", "order_info", order_image("1", "2024-05-07 09:00:00", amount="10.00")),
            insert(2, "2024-05-01 00:00:02", "order_info", order_image("2", "2024-05-08 10:00:00", amount="20.00"))]
    orders = cdc.parse_orders(entries_df(spark, ents))
    assert revenue.gmv_total(orders, "2024-05-09").first().order_amount is None
    cmp = {r.hour: (r.today, r.yesterday) for r in revenue.gmv_hour_comparison(orders, "2024-05-08").collect()}
    assert len(cmp) == 24
    assert cmp["09"] == (Decimal("0.00"), Decimal("10.00")) and cmp["10"] == (Decimal("20.00"), Decimal("0.00"))


def test_interval_join_edges(spark):
    base = dt.datetime(2024, 5, 1, 12, 0, 0)

    def at(seconds):
        return (base + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")

    ents = [insert(10, at(0), "order_info", order_image("1", "2024-05-01 12:00:00"))]
    for i, off in enumerate([-100, 0, 100, 101]):
        ents.append(insert(20 + i, at(off), "order_detail", line_image(f"L{off}", "1")))
    e = entries_df(spark, ents)
    pairs = sales.order_line_interval_join(cdc.parse_orders(e), cdc.parse_order_lines(e)).collect()
    assert sorted(r.line_id for r in pairs) == ["L-100", "L0", "L100"]


def test_full_outer_and_projection(spark):
    ents = [
        insert(1, "2024-05-01 00:00:01", "order_info", order_image("1", "2024-05-01 09:00:00"), order_image("2", "2024-05-01 09:00:00")),
        insert(2, "2024-05-01 00:00:02", "order_detail", line_image("a", "1"), line_image("b", "9", price=None)),
    ]
    e = entries_df(spark, ents)
    pairs = sales.order_line_full_outer(cdc.parse_orders(e), cdc.parse_order_lines(e))
    shaped = {(r.order_id, r.order_detail_id): r for r in sales.sale_detail_project(pairs).collect()}
    assert set(shaped) == {("1", "a"), ("2", None), ("9", "b")}
    assert shaped[("2", None)].sku_price == Decimal("0.00")
    assert shaped[("9", "b")].sku_price is None and shaped[("9", "b")].dt is None
    assert [r.id for r in sales.orders_with_lines(cdc.parse_orders(e), cdc.parse_order_lines(e)).collect()] == ["1"]


def test_user_resolution_never_mixes_rows(spark):
    ents = [entry(1, "2024-05-01 00:00:01", "user_info", "UPDATE", [(user_image("1"), user_image("1", level=None, birthday="2004-02-30"))])]
    state = sales.latest_user_state(cdc.parse_user_changes(entries_df(spark, ents)))
    snap = spark.createDataFrame(
        [(1, "M", "3", dt.date(1990, 1, 1)), (2, "F", "1", None)], "id bigint, gender string, user_level string, birthday date"
    )
    got = {r.id: (r.user_level, r.birthday, r.source) for r in sales.resolve_users(state, snap).collect()}
    assert got == {"1": (None, None, "stream"), "2": ("1", None, "snapshot")}


def test_enrich_keeps_unknown_buyers_and_uses_365_day_years(spark):
    sale = spark.createDataFrame(
        [("a", "1", "S", "t", "7", "9", "n", Decimal("1.00"), dt.date(2024, 1, 9)),
         ("b", "1", "S", "t", "404", "9", "n", Decimal("1.00"), dt.date(2024, 1, 9))],
        "order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
        "sku_id string, sku_name string, sku_price decimal(18,2), dt date",
    )
    users = spark.createDataFrame([("7", "F", "2", dt.date(2004, 1, 15))], "id string, gender string, user_level string, birthday date")
    before = {r.order_detail_id: r for r in sales.enrich_users(sale, users, "2024-01-09").collect()}
    after = {r.order_detail_id: r for r in sales.enrich_users(sale, users, "2024-01-10").collect()}
    assert (before["a"].user_age, after["a"].user_age) == (19, 20)
    assert before["b"].user_gender is None and before["b"].user_age is None


def test_user_state_as_of_join_time(spark):
    changes = entries_df(spark, [
        insert(1, "2024-05-01 10:00:00", "user_info", user_image("7", level="1")),
        entry(2, "2024-05-01 12:00:00", "user_info", "UPDATE", [(user_image("7", level="1"), user_image("7", level="2"))]),
    ])
    pairs = spark.createDataFrame(
        [("x", "7", dt.datetime(2024, 5, 1, 9)), ("y", "7", dt.datetime(2024, 5, 1, 11)), ("z", "7", dt.datetime(2024, 5, 1, 12))],
        "order_detail_id string, user_id string, join_ts timestamp",
    )
    snap = spark.createDataFrame([(7, "F", "5", None)], "id bigint, gender string, user_level string, birthday date")
    got = {r.order_detail_id: r.user_level for r in sales.user_state_as_of(pairs, cdc.parse_user_changes(changes), snap).collect()}
    assert got == {"x": "5", "y": "1", "z": "2"}


def test_province_map_has_unknown_row(spark, small_folder):
    ents = [insert(1, "2024-05-01 00:00:01", "order_info", order_image("1", "2024-05-08 09:00:00", province_id="99"),
                   order_image("2", "2024-05-08 09:00:00", province_id="1"))]
    got = revenue.sales_by_province(cdc.parse_orders(entries_df(spark, ents)), tables.provinces(spark, small_folder), "2024-05-08")
    rows = {r.province_id: r.order_count for r in got.collect()}
    assert len(rows) == 35 and rows[None] == 1 and rows[1] == 1 and sum(rows.values()) == 2
