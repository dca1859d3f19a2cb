"""Call records: heavy callers, per-call truncation, strict and lenient times."""

import pytest

from linemill.plans import calls
from tests.conftest import make_lines

CDR = [
    "0100|0900|2020-01-01 23:30:00|2020-01-02 00:30:00|1",
    "0101|0900|2020-01-01 08:00:00|2020-01-01 08:30:40|1",
    "0101|0900|2020-01-01 09:00:00|2020-01-01 09:29:40|1",
    "0102|0900|not a time|not a time|0",
    "0103|0900|2020-01-01 08:00:00|2020-01-01 09:01:00|1",
    "0103|0900|2020-01-01 10:01:30|2020-01-01 10:00:00|1",
]


@pytest.mark.parametrize("partitions", [1, 3])
def test_heavy_callers(spark, partitions):
    out = sorted(tuple(r) for r in calls.heavy_callers(make_lines(spark, CDR, partitions=partitions)).collect())
    assert out == [("0100", 60), ("0103", 60)]


def test_minutes_by_caller_and_day(spark):
    lines = make_lines(spark, CDR)
    by_caller = {r.from_phone: (r.calls, r.minutes) for r in calls.call_minutes_by_caller(lines).collect()}
    assert by_caller == {"0100": (1, 60), "0101": (2, 59), "0103": (2, 60)}
    daily = {(r.from_phone, str(r.call_date)): r.minutes for r in calls.daily_call_minutes(lines).collect()}
    assert daily[("0100", "2020-01-01")] == 60
    assert sorted(r.from_phone for r in calls.daily_heavy_callers(lines).collect()) == ["0100", "0103"]
    neg = [tuple(r) for r in calls.negative_duration_calls(lines).collect()]
    assert neg == [(6, "0103", -90, -1)]


def test_flag_rules_and_profile(spark):
    lines = make_lines(spark, CDR + ["0104|0900|x|y| 1", "0104|0900|x|y|1 ", "0105|0900", "0104||2020-01-01 00:00:00|2020-01-01 02:00:00|1|"])
    heavy = dict(calls.heavy_callers(lines).collect())
    assert heavy["0104"] == 120
    flags = {r.flag: (r.lines, r.counted) for r in calls.call_flag_counts(lines).collect()}
    assert flags == {"1": (6, True), "0": (1, False), " 1": (1, False), "1 ": (1, False), None: (1, False)}
    callee = {r.to_phone: (r.calls, r.callers, r.minutes) for r in calls.minutes_received_by_callee(lines).collect()}
    assert callee[""] == (1, 1, 120)
    typed = {r.line_id: r for r in calls.parse_call_records(lines).collect()}
    assert typed[4].call_start_ts is None and typed[4].minutes is None and typed[4].flagged is False
    assert typed[9].flag is None and typed[9].flagged is False
    quarantine = [r.line_id for r in calls.call_record_quarantine(lines).collect()]
    assert quarantine == [9]


@pytest.mark.parametrize("bad", ["2020-02-30 10:00:00", "2020-2-03 10:00:00", "2020-02-03 10:00:00x", ""])
def test_unreadable_time_on_flagged_line_fails(spark, bad):
    lines = make_lines(spark, CDR + [f"0199|0900|{bad}|2020-01-01 10:00:00|1"])
    with pytest.raises(Exception, match="unreadable time"):
        calls.heavy_callers(lines).collect()


def test_duplicate_lines(spark):
    lines = make_lines(spark, CDR + [CDR[0], CDR[0], CDR[1] + " "])
    out = [tuple(r) for r in calls.duplicate_call_lines(lines).collect()]
    assert out == [(CDR[0], 3, 1)]


def test_lenient_times_roll_over(spark):
    lines = make_lines(spark, [
        "0200|0900|2021-02-30 10:00:00|2021-03-02 11:00:00|1",
        "0201|0900|2020-1-1 8:00:00|2020-01-01 09:30:00 trailing|1",
    ])
    out = dict(calls.heavy_callers_lenient(lines).collect())
    assert out == {"0200": 60, "0201": 90}
    with pytest.raises(Exception):
        calls.heavy_callers(lines).collect()


def test_approx_callers(spark):
    lines = make_lines(spark, CDR + ["0104|0900|x|y|1"])
    assert dict(calls.approx_callers_per_callee(lines).collect()) == {"0900": 4.0}


def test_lenient_times_follow_session_zone(spark):
    lines = make_lines(spark, ["0300|0900|2021-03-14 01:30:00|2021-03-14 03:30:00|1"])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        lenient = dict(calls.heavy_callers_lenient(lines).collect())
        strict = dict(calls.heavy_callers(lines).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # The clocks jump forward at 02:00: one hour passes, two hours of wall clock.
    assert lenient == {"0300": 60} and strict == {"0300": 120}


@pytest.mark.parametrize("time", ["garbage", "+12020-01-01 00:00:00", "2030-01-01 1:00:00", "2030-02-30 10:00:00"])
def test_unreadable_times_fail_every_job_whatever_is_read(spark, time):
    # made-up calls: only flagged ones have their times checked
    good = make_lines(spark, ["a|b|2030-01-01 00:00:00|2030-01-01 02:00:00|1", f"a|b|{time}|x|0"])
    bad = make_lines(spark, ["a|b|2030-01-01 00:00:00|2030-01-01 02:00:00|1", f"a|b|2030-01-01 00:00:00|{time}|1"])
    jobs = [calls.heavy_callers, calls.call_minutes_by_caller, calls.daily_call_minutes, calls.minutes_received_by_callee,
            calls.call_minutes_by_pair, calls.negative_duration_calls, calls.peak_concurrent_calls]
    for job in jobs:
        job(good).count()
        with pytest.raises(Exception, match="unreadable time"):
            job(bad).count()
        with pytest.raises(Exception, match="unreadable time"):
            job(bad).collect()


def test_lenient_times_may_have_blanks_before_numbers(spark):
    rows = ["a|b|2020-01-01  9:00:00|2020- 1-\t1 10: 5:59|1"]
    assert [tuple(r) for r in calls.heavy_callers_lenient(make_lines(spark, rows)).collect()] == [("a", 65)]


def test_busy_periods_merge_calls_and_count_repeated_records_once(spark):
    # made-up calls
    rows = [
        "a|x|2030-01-01 23:50:00|2030-01-02 00:10:00|1",
        "a|x|2030-01-01 23:50:00|2030-01-02 00:10:00|1",  # sent again
        "a|x|2030-01-01 23:50:00|2030-01-02 00:10:00|1|more",  # the first five fields are equal
        "a|y|2030-01-01 23:50:00|2030-01-02 00:10:00|1",  # another call at the same time
        "a|x|2030-01-02 00:10:00|2030-01-02 00:20:00|1",
        "a|x|2030-01-02 00:20:01|2030-01-02 00:20:02|1",
        "a|x|2030-01-02 00:15:00|2030-01-02 00:15:00|1",  # no time passes
        "a|x|2030-01-02 00:20:00|2030-01-02 00:10:00|1",
        "a|x|2030-01-02 00:00:00|2030-01-03 00:00:00|0",
        "|x|2030-01-01 00:00:00|2030-01-04 00:00:00|1",
        "|x|2030-01-03 10:00:00|2030-01-03 11:00:00|1",
    ]
    got = calls.caller_busy_periods(make_lines(spark, rows, partitions=3)).collect()
    assert sorted((r.from_phone, str(r.busy_from), str(r.busy_to), r.calls) for r in got) == [
        ("", "2030-01-01 00:00:00", "2030-01-04 00:00:00", 2),
        ("a", "2030-01-01 23:50:00", "2030-01-02 00:20:00", 3),
        ("a", "2030-01-02 00:20:01", "2030-01-02 00:20:02", 1),
    ]
    with pytest.raises(Exception, match="unreadable time"):
        calls.caller_busy_periods(make_lines(spark, [*rows, "a|x|2030-01-01 00:00:00|2030-02-30 00:00:00|1"])).collect()
