"""Backlog, feed breaks, buyer scores and coupon reports on small rows made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

from builders import entries_df, entry, event, image, insert, logs_df, order_image

from shopflow.operators import buyers, cdc, history, journeys, logs


def order(order_id, status, amount="10.00"):
    return image(id=order_id, order_status=status, total_amount=amount)


def test_backlog_counts_orders_on_quiet_days_and_late_commits(spark):
    feed = [
        insert(1, "2024-05-01 10:00:00", "order_info", order("a", "CREATED"), order("b", "CREATED", "2.50")),
        entry(2, "2024-05-03 09:00:00", "order_info", "UPDATE", [(order("a", "CREATED"), order("a", "PAID"))]),
        # Later in the feed than the payment but committed the day before: known first, then overruled by nothing.
        entry(3, "2024-05-02 09:00:00", "order_info", "UPDATE", [(order("b", "CREATED"), order("b", None, None))]),
        entry(4, "2024-05-05 00:00:00", "order_info", "DELETE", [(order("b", None), [])]),
        # Comes before entry 2 in the feed, so it changes nothing although it was committed last.
        entry(0, "2024-05-06 12:00:00", "order_info", "UPDATE", [(order("a", "X"), order("a", "Y"))]),
    ]
    rows = history.order_backlog(entries_df(spark, feed + feed[:3])).collect()
    found = {(row["dt"].day, row["order_status"]): (row["orders"], row["order_amount"]) for row in rows}
    ten, nothing = Decimal("10.00"), Decimal("0.00")
    assert found == {
        (1, "CREATED"): (2, Decimal("12.50")),
        (2, "CREATED"): (1, ten),
        (2, None): (1, nothing),
        (3, "PAID"): (1, ten),
        (3, None): (1, nothing),
        (4, "PAID"): (1, ten),
        (4, None): (1, nothing),
        (5, "PAID"): (1, ten),
        (6, "PAID"): (1, ten),
    }
    assert len(rows) == len(found)
    assert history.order_backlog(entries_df(spark, [])).count() == 0


def test_breaks_name_the_reason_and_the_columns(spark):
    item = lambda **values: image(id="1", **values)
    change = lambda number, op, before, after, table="sku": entry(number, "2024-05-01 10:00:00", table, op, [(before, after)])
    feed = [
        change(1, "INSERT", [], item(a="x", b=None)),
        change(2, "UPDATE", item(a="x", b=None), item(a="y", b=None)),  # follows
        change(3, "UPDATE", item(a="x", b="", c="n"), item(a="z")),  # null is not empty text, and c was missing
        change(4, "INSERT", [], item(a="z")),
        change(5, "DELETE", item(a="z"), []),
        change(6, "UPDATE", item(a="z"), item(a="z")),
        change(7, "DELETE", item(a="z"), []),
        change(8, "INSERT", [], item(a="new")),  # follows
        change(9, "UPDATE", item(a="other"), item(a="new"), table="spu"),  # first of its table
        change(10, "UPDATE", image(a="no id"), item(a="new")),
    ]
    found = history.feed_breaks(entries_df(spark, feed + feed[::2])).orderBy("entry_id").collect()
    assert [(row["entry_id"], row["previous_entry_id"], row["reason"], row["differing"]) for row in found] == [
        (3, 2, "differs", ["a", "b", "c"]),
        (4, 3, "exists", []),
        (6, 5, "deleted", []),
    ]


def test_scores_count_the_buyers_who_are_worse(spark):
    draw = random.Random(4)
    bought = [(str(i), str(draw.randrange(23)), draw.choice(["PAID", "SHIPPED"]), draw.randrange(1, 40) * Decimal("12.34"), dt.date(2024, 5, draw.randrange(1, 16))) for i in range(80)]
    left_out = [("x", "1", "paid", Decimal(1), dt.date(2024, 5, 1)), ("y", None, "PAID", Decimal(1), dt.date(2024, 5, 1)), ("z", "99", "PAID", Decimal(1), dt.date(2024, 5, 16))]
    table = spark.createDataFrame(bought + left_out, "id string, user_id string, order_status string, total_amount decimal(18,2), create_date date")
    expected = {}
    for user in {row[1] for row in bought}:
        own = [row for row in bought if row[1] == user]
        expected[user] = (-(dt.date(2024, 5, 15) - max(row[4] for row in own)).days, len(own), sum(row[3] for row in own))
    score = lambda user, part: 1 + 5 * sum(other[part] < expected[user][part] for other in expected.values()) // len(expected)
    found = buyers.value_segments(table.drop("create_date"), table.select("id", "create_date"), "2024-05-15").collect()
    got = {row["user_id"]: (-row["days_since"], row["orders"], row["amount"]) for row in found}
    assert got == expected and len(found) == len(expected)
    assert all((row["recency_score"], row["frequency_score"], row["amount_score"]) == tuple(score(row["user_id"], part) for part in range(3)) for row in found)
    assert buyers.value_segments(table.drop("create_date"), table.select("id", "create_date"), "2020-01-01").count() == 0


def claims_of(spark, rows):
    return logs.event_logs(logs_df(spark, rows), ("mid", "uid", "evid", "itemid"))


def test_orders_follow_the_last_claim_within_a_day(spark):
    rows = [
        (1, "2024-05-01 10:00:00.000", event("m", "coupon", "1")),
        (2, "2024-05-02 09:00:00.000", event("m", "coupon", "1")),
        (3, "2024-05-02 09:00:00.000", event("n", "coupon", "2")),
        (4, "2024-05-02 09:30:00.000", event("n", "clickItem", "2")),
    ]
    placed = [("a", "1", "2024-05-02 08:59:59"), ("b", "1", "2024-05-03 09:00:00"), ("c", "1", "2024-05-03 09:00:01"), ("d", "2", "2024-05-02 10:00:00"), ("e", "3", "2024-05-02 10:00:00")]
    feed = [insert(i, "2024-05-03 10:00:00", "order_info", order_image(name, time, user_id=user)) for i, (name, user, time) in enumerate(placed)]
    caught = spark.createDataFrame([(dt.date(2024, 5, 2), ["2", "7"]), (dt.date(2024, 5, 1), ["2"])], "log_date date, uids array<string>")
    found = journeys.coupon_payback(claims_of(spark, rows + rows[:2]), caught, cdc.parse_orders(entries_df(spark, feed))).collect()
    assert {tuple(row) for row in found} == {
        (dt.date(2024, 5, 1), False, 1, 1, 1, 1, Decimal("10.00")),
        (dt.date(2024, 5, 2), False, 1, 1, 1, 1, Decimal("10.00")),
        (dt.date(2024, 5, 2), True, 1, 1, 1, 1, Decimal("10.00")),
    }
