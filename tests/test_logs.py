"""Log validity, stamping, routing and decoding on hand-made messages."""

import json

from builders import at, body, event, logs_df, ms, startup

from shopflow.operators import logs

# Made-up messages, including deliberately broken bodies.
ROWS = [
    (1, "2024-05-01 10:00:00.123", body(mid="m1", uid=7, evid="coupon", itemid="12", ts=5)),
    (2, "2024-05-01 10:00:01.000", startup("m2")),
    (2, "2024-05-01 10:00:01.000", startup("m2")),
    (3, "2024-05-01 10:00:02.000", '{"type":"startup","mid":"m3"'),
    (4, "2024-05-01 10:00:03.000", "﻿" + startup("m4")),
    (5, "2024-05-01 10:00:04.000", "null"),
    (6, "2024-05-01 10:00:05.000", "[]"),
    (7, "2024-05-01 10:00:06.000", ""),
    (8, "2024-05-01 10:00:07.000", "<html>oops</html>"),
    (9, "2024-05-01 10:00:08.000", "  " + body(type="Startup", mid="m9") + "\n"),
    (10, "2024-05-02 00:00:00.000", body(type="startup", mid="")),
    (11, "2024-05-02 00:00:00.000", body(type="event", mid=None, evid="coupon")),
    (12, "2024-05-02 00:00:00.000", body(type="startup", mid="  ")),
]


def test_stamp_route_overwrites_ts_and_routes(spark):
    out = {r.seq: r for r in logs.stamp_and_route(logs_df(spark, ROWS)).collect()}
    assert sorted(out) == [1, 2, 9, 10, 11, 12]
    first = json.loads(out[1].value)
    assert first["ts"] == ms(at("2024-05-01 10:00:00.123"))
    assert first["uid"] == 7 and first["itemid"] == "12" and "type" not in first
    assert out[1].topic == "event"
    assert out[2].topic == "startup"
    assert out[9].topic == "event"
    assert str(out[10].dt) == "2024-05-02"


def test_every_seq_lands_in_one_output(spark):
    raw = logs_df(spark, ROWS)
    routed = {r.seq for r in logs.stamp_and_route(raw).collect()}
    rejected = {r.seq for r in logs.log_rejects(raw).where("reason = 'not_json'").collect()}
    assert routed.isdisjoint(rejected)
    assert routed | rejected == {r[0] for r in ROWS}


def test_reject_reasons(spark):
    got = {(str(r.dt), r.reason): r.n for r in logs.reject_counts(logs_df(spark, ROWS)).collect()}
    assert got == {("2024-05-01", "not_json"): 6, ("2024-05-02", "no_device"): 2}


def test_startup_parse_sets_aside_missing_devices(spark):
    rows = {r.seq: r for r in logs.parse_startup_logs(logs_df(spark, ROWS)).collect()}
    assert {s: r.mid for s, r in rows.items()} == {2: "m2", 12: "  "}
    assert (rows[2].log_hour, rows[12].log_hour) == ("10", "00")
    assert rows[2].ts == ms(at("2024-05-01 10:00:01.000"))


def test_event_parse_reads_numbers_as_text(spark):
    rows = {r.seq: r for r in logs.parse_event_logs(logs_df(spark, ROWS)).collect()}
    assert rows[1].uid == "7" and rows[1].itemid == "12" and rows[1].type is None
    assert rows[9].type == "Startup"
    assert 11 not in rows


def test_midnight_launches_fall_on_two_days(spark):
    raw = logs_df(
        spark,
        [(1, "2024-05-01 23:59:59.999", startup("m")), (2, "2024-05-02 00:00:00.000", startup("m"))],
    )
    days = sorted((str(r.log_date), r.log_hour) for r in logs.startup_logs(raw).collect())
    assert days == [("2024-05-01", "23"), ("2024-05-02", "00")]


def test_event_numbers_and_strings_agree(spark):
    raw = logs_df(spark, [(1, "2024-05-01 00:00:00.000", event("m", "coupon", itemid=7)),
                          (2, "2024-05-01 00:00:01.000", event("m", "coupon", itemid="7"))])
    assert {r.itemid for r in logs.event_logs(raw).collect()} == {"7"}


def test_single_decode_split_matches_separate_jobs(spark, odd_folder):
    from oracle import spark_rows

    from shopflow.sources import tables

    raw = tables.app_logs(spark, odd_folder)
    decoded = logs.decode_logs(raw, logs.STARTUP_FIELDS)
    assert spark_rows(logs.startups_of(decoded)) == spark_rows(logs.startup_logs(raw))
    want = logs.log_rejects(raw, kind=logs.STARTUP).where("reason = 'no_device'")
    assert spark_rows(logs.startup_rejects_of(decoded)) == spark_rows(want)


def test_one_parse_routes_and_rejects(spark, odd_folder):
    from oracle import spark_rows

    from shopflow.sources import tables

    raw = tables.app_logs(spark, odd_folder)
    parsed = logs.parse_bodies(raw)
    assert spark_rows(logs.route_parsed(parsed)) == spark_rows(logs.stamp_and_route(raw))
    want = logs.log_rejects(raw).where("reason = 'not_json'")
    assert spark_rows(logs.not_json_of(parsed)) == spark_rows(want)


def test_single_decode_split_for_events(spark, odd_folder):
    from oracle import spark_rows

    from shopflow.sources import tables

    raw = tables.app_logs(spark, odd_folder)
    decoded = logs.decode_logs(raw, logs.EVENT_FIELDS)
    assert spark_rows(logs.events_of(decoded)) == spark_rows(logs.event_logs(raw))
    assert spark_rows(logs.not_json_rows(decoded)) == spark_rows(logs.log_rejects(raw).where("reason = 'not_json'"))
    want = logs.log_rejects(raw, kind=logs.EVENT).where("reason = 'no_device'")
    assert spark_rows(logs.event_rejects_of(decoded)) == spark_rows(want)


def test_objects_that_repeat_a_key_are_valid(spark):
    from shopflow.session import use_utc

    use_utc(spark)
    raw = logs_df(spark, [(1, "2024-05-01 00:00:00.000", '{"mid":"a","type":"startup","uid":"1","uid":"2"}')])
    assert logs.startup_logs(raw).count() == 1
