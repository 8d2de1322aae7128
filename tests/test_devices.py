"""Active-device operators on hand-made startups."""

from builders import logs_df, startup

from shopflow.operators import activity, logs

DAY = "2024-05-08"


def _startups(spark, rows):
    return logs.startup_logs(logs_df(spark, rows))


def test_first_launch_keeps_smallest_ts_then_seq(spark):
    rows = [
        (3, "2024-05-08 09:10:00.000", startup("m", uid="b")),
        (1, "2024-05-08 15:00:00.000", startup("m", uid="a")),
        (2, "2024-05-08 09:10:00.000", startup("m", uid="c")),
        (4, "2024-05-08 01:00:00.000", startup("MID_7 ")),
    ]
    got = {r.mid: (r.seq, r.uid, r.log_hour) for r in activity.first_launch_per_day(_startups(spark, rows)).collect()}
    assert got == {"m": (2, "c", "09"), "MID_7 ": (4, "1", "01")}


def test_dau_counts_devices_not_accounts_and_empty_days(spark):
    rows = [
        (1, "2024-05-08 09:10:00.000", startup("m1", uid="1")),
        (2, "2024-05-08 10:00:00.000", startup("m1", uid="2")),
        (3, "2024-05-08 11:00:00.000", startup("m2", uid="1")),
    ]
    st = _startups(spark, rows)
    assert activity.dau_total(st, DAY).first().dau == 2
    assert activity.dau_total(st, "2024-05-09").first().dau == 0
    hours = {r.log_hour: r.n for r in activity.dau_hourly(st, DAY).collect()}
    assert hours == {"09": 1, "11": 1}


def test_hour_comparison_is_dense(spark):
    rows = [(1, "2024-05-07 09:00:00.000", startup("a")), (2, "2024-05-08 10:00:00.000", startup("b"))]
    got = {r.hour: (r.yesterday, r.today) for r in activity.dau_hour_comparison(_startups(spark, rows), DAY).collect()}
    assert len(got) == 24
    assert got["09"] == (1, 0) and got["10"] == (0, 1) and got["00"] == (0, 0)


def test_new_devices_and_first_seen(spark):
    rows = [
        (1, "2024-05-07 09:00:00.000", startup("old")),
        (2, "2024-05-08 09:00:00.000", startup("old")),
        (3, "2024-05-08 09:00:00.000", startup("new")),
        (4, "2024-05-08 10:00:00.000", startup("new")),
    ]
    st = _startups(spark, rows)
    assert activity.new_devices(st, DAY).first().new_mid == 1
    dim = {r.mid: (r.first_seq, str(r.first_date), r.launch_days, r.launches) for r in activity.device_first_seen(st).collect()}
    assert dim == {"old": (1, "2024-05-07", 2, 2), "new": (3, "2024-05-08", 1, 2)}


def test_unseen_devices_follow_seq_not_ts(spark):
    rows = [
        (1, "2024-05-08 12:00:00.000", startup("a")),
        (2, "2024-05-08 08:00:00.000", startup("a")),
        (3, "2024-05-08 08:00:00.000", startup("b")),
        (4, "2024-05-08 09:00:00.000", startup("b")),
    ]
    st = _startups(spark, rows)
    assert sorted(r.seq for r in activity.unseen_devices(st, cut=1).collect()) == [3, 4]
    assert activity.unseen_devices(st, cut=0).count() == 4
    assert activity.unseen_devices(st, cut=9).count() == 0


def test_seen_union_is_idempotent(spark):
    st = _startups(spark, [(1, "2024-05-08 12:00:00.000", startup("a"))])
    once = activity.seen_devices_union(activity.seen_devices(st), st)
    twice = activity.seen_devices_union(once, st)
    assert sorted(once.collect()) == sorted(twice.collect()) and once.count() == 1


def test_approx_distinct_is_close(spark):
    rows = [(i, f"2024-05-08 10:{i // 60 % 60:02d}:{i % 60:02d}.000", startup(f"m{i % 300}", uid=str(i % 70))) for i in range(3000)]
    got = activity.approx_dau_by_hour(_startups(spark, rows)).first()
    assert abs(got.devices - 300) <= 15 and abs(got.accounts - 70) <= 4
