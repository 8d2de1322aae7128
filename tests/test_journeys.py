"""Visits, funnels, channels, histories and baskets on small rows made up for these tests."""

import collections
import datetime as dt
import random

from builders import at, entries_df, entry, event, image, insert, line_image, logs_df, order_image, startup, user_image
from pyspark.sql import functions as F

from shopflow.operators import baskets, cdc, history, journeys, logs

DAY = at("2024-05-01 00:00:00")


def clock(seconds: float) -> str:
    return (DAY + dt.timedelta(seconds=seconds)).isoformat(sep=" ", timespec="milliseconds")


def test_sessions_match_a_loop_over_sorted_logs(spark):
    draw = random.Random(2)
    rows, records, now = [], collections.defaultdict(list), 80_000.0
    for seq in range(400):
        # A gap of exactly 30 minutes keeps a visit together, a millisecond more ends it.
        now += draw.choice([0, 1, 60, 1799.999, 1800, 1800.001, 4000])
        mid, uid, kind = draw.choice(["a", "a", "b"]), draw.choice(["1", "2", None]), draw.choice(["start", "clickItem", "addCart", "coupon", "x"])
        rows.append((seq, clock(now), startup(mid, uid) if kind == "start" else event(mid, kind, uid)))
        records[mid].append((round(now * 1000), uid, kind))
    expected = set()
    for mid, found in records.items():
        visits = [[found[0]]]
        for record in found[1:]:
            if record[0] - visits[-1][-1][0] > 1_800_000:
                visits.append([])
            visits[-1].append(record)
        for visit in visits:
            kinds = collections.Counter(kind for *_, kind in visit)
            edges = [journeys_ms(ts) for ts in (visit[0][0], visit[-1][0])]
            accounts = len({uid for _, uid, _ in visit} - {None})
            day = (DAY + dt.timedelta(milliseconds=visit[0][0])).date()
            expected.add((mid, *edges, day, kinds["start"], len(visit) - kinds["start"], accounts, kinds["clickItem"], kinds["addCart"], kinds["coupon"]))
    shuffled = rows + rows[::7]
    draw.shuffle(shuffled)
    found = journeys.device_sessions(journeys.device_records(logs_df(spark, shuffled))).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def journeys_ms(offset: int) -> int:
    return int((DAY - dt.datetime(1970, 1, 1)).total_seconds() * 1000) + offset


def test_funnel_follows_the_order_of_steps(spark):
    draw = random.Random(3)
    steps = [(uid, journeys_ms(draw.randrange(0, 200_000, 20_000) + 86_400_000 * draw.randrange(2)), draw.choice(journeys.STEPS)) for uid in "abcdefghijklmnopqrst" for _ in range(12)]
    reached = collections.defaultdict(int)
    for uid, ts, step in sorted(steps):  # at the same time, earlier steps come first
        if reached[uid, ts // 86_400_000] == step - 1:
            reached[uid, ts // 86_400_000] = step
    days = sorted({day for (_, day), last in reached.items() if last})
    expected = [tuple(sum(last >= step for (_, of), last in reached.items() if of == day) for step in journeys.STEPS) for day in days]
    found = journeys.purchase_funnel(spark.createDataFrame(steps, "uid string, ts long, step int").repartition(5)).orderBy("log_date").collect()
    assert [tuple(row[1:]) for row in found] == expected


def test_orders_go_to_the_last_launch(spark):
    launch = lambda mid, uid, channel: startup(mid, uid).replace('"ch":"c"', f'"ch":"{channel}"')
    launches = [
        (1, clock(0), launch("m", "1", "old")),
        (2, clock(7200), launch("m", "1", "first")),
        (3, clock(7200), launch("n", "1", "second")),
        (4, clock(7201), launch("m", "1", "later")),
        (5, clock(90_000), launch("m", "2", "edge")),
    ]
    times = {"a": ("1", 7200), "b": ("1", 7100), "c": ("1", 7201 + 86_400), "d": ("1", 7202 + 86_400), "e": ("2", 89_999), "f": ("9", 100), "g": (None, 100)}
    orders = [insert(i, clock(0), "order_info", order_image(name, clock(when)[:19], "1.50", user_id=user)) for i, (name, (user, when)) in enumerate(times.items())]
    orders.append(insert(50, clock(0), "order_info", order_image("h", "no time", "9.00")))
    table = cdc.parse_orders(entries_df(spark, orders))
    found = journeys.channel_sales(table, logs.startup_logs(logs_df(spark, launches)))
    got = {(str(row["create_date"]), row["ch"]): (row["orders"], row["buyers"], float(row["order_amount"])) for row in found.collect()}
    assert got == {
        ("2024-05-01", "second"): (1, 1, 1.5),
        ("2024-05-01", "old"): (1, 1, 1.5),
        ("2024-05-01", None): (2, 1, 3.0),
        ("2024-05-02", "later"): (1, 1, 1.5),
        ("2024-05-02", None): (2, 2, 3.0),
    }


def test_user_states_never_overlap(spark):
    user = lambda **cols: user_image("7", **cols)
    feed = [
        insert(1, "2024-05-02 00:00:00", "user_info", user(level="2")),
        entry(2, "2024-05-04 00:00:00", "user_info", "UPDATE", [(user(level="2"), user(level="3", birthday="2001-02-30"))]),
        entry(3, "2024-05-03 00:00:00", "user_info", "UPDATE", [(user(level="3"), user(level="4"))]),  # committed earlier
        entry(4, "2024-05-05 00:00:00", "user_info", "DELETE", [(user(level="4"), [])]),
        insert(5, "2024-05-06 00:00:00", "user_info", user(level="5", gender=None)),
    ]
    snapshot = spark.createDataFrame([(7, "l", "n", "1", dt.date(2000, 1, 1), "M"), (8, "l", "n", "1", None, None)], "id long, login_name string, nick_name string, user_level string, birthday date, gender string")
    found = history.user_history(entries_df(spark, feed + feed[1:3]), snapshot, "2024-05-01 00:00:00").orderBy("id", "valid_from").collect()
    days = [(row["id"], row["user_level"], row["valid_from"].day, row["valid_to"] and row["valid_to"].day) for row in found]
    assert days == [("7", "1", 1, 2), ("7", "2", 2, 3), ("7", "4", 3, 5), ("7", "5", 6, None), ("8", "1", 1, None)]


def test_medians_are_the_lower_middle(spark):
    draw = random.Random(5)
    groups = {name: [draw.randrange(-5, 20) for _ in range(size)] for name, size in (("a", 1), ("b", 2), ("c", 7), ("d", 40))}
    rows = [(name, value) for name, values in groups.items() for value in [*values, None]] + [("e", None)]
    found = history.lower_medians(spark.createDataFrame(rows, "name string, value long"), "name").collect()
    assert {row["name"]: row["median"] for row in found} == {name: sorted(values)[(len(values) - 1) // 2] for name, values in groups.items()}


def test_fulfilment_counts_what_was_ever_reached(spark):
    status = lambda order, name: image(id=order, order_status=name)
    feed = [
        insert(1, "2024-05-01 10:00:00", "order_info", order_image("1", "2024-05-01 10:00:00"), order_image("2", "2024-05-01 11:00:00"), order_image("3", "2024-05-01 12:00:00")),
        entry(2, "2024-05-01 10:00:30", "order_info", "UPDATE", [([], status("1", "PAID"))]),
        entry(3, "2024-05-01 10:01:30", "order_info", "UPDATE", [([], status("1", "SHIPPED"))]),
        entry(4, "2024-05-01 11:00:10", "order_info", "UPDATE", [([], status("2", "PAID"))]),
        entry(5, "2024-05-01 11:00:20", "order_info", "UPDATE", [([], status("2", "CANCELLED"))]),
        entry(6, "2024-05-01 11:00:40", "order_info", "UPDATE", [([], status("2", "PAID"))]),
        entry(7, "2024-05-02 00:00:00", "order_info", "DELETE", [(status("2", "PAID"), [])]),
    ]
    entries = entries_df(spark, feed)
    row = history.order_fulfilment(cdc.parse_orders(entries), entries).first()
    assert tuple(row[1:]) == (3, 2, 1, 1, 10, 60)


def test_both_directions_of_a_pair_agree(spark):
    draw = random.Random(6)
    orders = {str(order): {f"s{draw.randrange(30)}" for _ in range(draw.choice([1, 2, 5, 25]))} for order in range(60)}
    lines = [line_image(f"{order}-{sku}-{copy}", order, sku_id=sku) for order, skus in orders.items() for sku in skus for copy in range(2)]
    table = cdc.parse_order_lines(entries_df(spark, [insert(1, clock(0), "order_detail", *lines)]))
    expected = {}
    for sku in set().union(*orders.values()):
        counts = collections.Counter(other for skus in orders.values() if sku in skus for other in skus - {sku})
        for rank, (other, count) in enumerate(sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:4], 1):
            holding = [sum(one in skus for skus in orders.values()) for one in (sku, other)]
            expected[sku, rank] = other, count, round(count * len(orders) / (holding[0] * holding[1]), 9)
    for part_products in (4, baskets.PART_PRODUCTS):
        found = baskets.bought_together(table, companions=4, part_products=part_products).collect()
        assert {(row[0], row[1]): (row[2], row[3], round(row[4], 9)) for row in found} == expected


def test_empty_tables_give_no_rows(spark):
    entries = entries_df(spark, [])
    raw, orders = logs_df(spark, []), cdc.parse_orders(entries)
    records = journeys.device_records(raw)
    for found in (
        journeys.device_sessions(records),
        journeys.purchase_funnel(journeys.funnel_steps(records, orders)),
        journeys.channel_sales(orders, logs.startup_logs(raw)),
        history.order_fulfilment(orders, entries),
        baskets.bought_together(cdc.parse_order_lines(entries)),
    ):
        assert found.where(F.lit(True)).count() == 0
