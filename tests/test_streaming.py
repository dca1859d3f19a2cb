"""Streaming jobs: restart without loss or double counting, harmless replays."""

import os
import time

import pytest

from linemill import streaming as S
from linemill.plans import calls, listens, prose, weather
from linemill.streaming.sources import run_until_caught_up
from tests.conftest import make_lines


def _write_files(spark, folder, lines, per_file, start=0):
    """Write the line table ``lines`` (a list of strings) as several Parquet files."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(0, len(lines), per_file):
        df = make_lines(spark, lines[i:i + per_file]).selectExpr(
            f"line_id + {start + i} AS line_id", "file_name", "line_no", "value")
        path = os.path.join(folder, f"batch-{start + i:06d}")
        df.coalesce(1).write.parquet(path + ".tmp")
        part = [f for f in os.listdir(path + ".tmp") if f.startswith("part-")][0]
        os.rename(os.path.join(path + ".tmp", part), path + ".parquet")
        paths.append(path + ".parquet")
    # Files arrive in line order: later lines get later modification times.
    base = time.time() - 3600
    for j, path in enumerate(paths):
        os.utime(path, (base + start + j, base + start + j))
    return paths


PROSE = ["Go go, go.", "don't a_b 3.14", "x, (y)", "café\ta😀", " ", "", "Go on.", "a\U0001d400b go"]


def test_word_count_resumes_after_stop(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _write_files(spark, src, PROSE[:4], per_file=2)
    run_until_caught_up(S.start_word_count(spark, src, out, ckpt, max_files_per_trigger=1))
    _write_files(spark, src, PROSE[4:], per_file=2, start=4)
    run_until_caught_up(S.start_word_count(spark, src, out, ckpt, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in S.read_word_count(spark, out).collect())
    want = sorted(tuple(r) for r in prose.word_count(make_lines(spark, PROSE)).collect())
    assert got == want


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _write_files(spark, src, PROSE, per_file=3)
    run_until_caught_up(S.start_word_count(spark, src, out, ckpt, max_files_per_trigger=1))
    # Forget that the last batch was committed, as after a crash between the
    # sink write and the commit; the restart must replay it harmlessly.
    commits = sorted(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    run_until_caught_up(S.start_word_count(spark, src, out, ckpt, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in S.read_word_count(spark, out).collect())
    want = sorted(tuple(r) for r in prose.word_count(make_lines(spark, PROSE)).collect())
    assert got == want


LOG = ["7|50|0|1|0", "007|50|1|0|0", "8|50|0|0|0|", "9|50|0|1|", "9|60|0|1|0|1", "9|6|0|0|0", "7|50|0|1|0", "8|6|1|1|1"]


def test_unique_listeners_count_users_across_batches(spark, scratch):
    src = f"{scratch}/src"
    _write_files(spark, src, LOG, per_file=2)
    run_until_caught_up(S.start_unique_listeners(spark, src, f"{scratch}/o1", f"{scratch}/c1", max_files_per_trigger=1))
    run_until_caught_up(S.start_listen_invalid_count(spark, src, f"{scratch}/o2", f"{scratch}/c2", max_files_per_trigger=1))
    lines = make_lines(spark, LOG)
    assert sorted(map(tuple, S.read_unique_listeners(spark, f"{scratch}/o1").collect())) == sorted(
        map(tuple, listens.unique_listeners(lines).collect()))
    assert S.read_listen_invalid_count(spark, f"{scratch}/o2").first().invalid_records == 2
    counts = [r.invalid_records for r in spark.read.parquet(f"{scratch}/o2").orderBy("batch_id").collect()]
    assert counts == sorted(counts)


CDR = [
    "0100|0900|2020-01-01 23:30:00|2020-01-02 00:30:00|1",
    "0101|0900|2020-01-01 08:00:00|2020-01-01 09:30:40|1",
    "0102|0900|not a time|not a time|0",
    "0101|0900|2020-01-07 10:01:30|2020-01-07 10:00:00|1",
    "0103|0900|2020-01-03 08:00:00|2020-01-03 09:01:00|1",
    "0101|0900|2020-01-20 10:00:00|2020-01-20 10:00:00|1",
    "0103|0900|2020-01-14 09:00:00|2020-01-14 09:10:00|1",
    "0101|0900|2020-01-21 10:00:00|2020-01-21 09:00:00|1",
    "0101|0900|2020-01-01 10:00:00|2020-01-01 10:00:00|1",
]


def test_heavy_callers_enter_and_leave(spark, scratch):
    src = f"{scratch}/src"
    _write_files(spark, src, CDR, per_file=1)
    run_until_caught_up(S.start_heavy_callers(spark, src, f"{scratch}/o", f"{scratch}/c", max_files_per_trigger=1))
    got = sorted(map(tuple, S.read_heavy_callers(spark, f"{scratch}/o").collect()))
    assert got == sorted(map(tuple, calls.heavy_callers(make_lines(spark, CDR)).collect()))
    log = spark.read.parquet(f"{scratch}/o").where("from_phone = '0101'").orderBy("batch_id").collect()
    # 0101 enters the set, then leaves it after a call that ends before it starts.
    assert [r.minutes for r in log] == [90, 89, 89, 29, 29]
    assert [r.heavy for r in log] == [True, True, True, False, False]


def test_daily_minutes_count_lines_just_under_the_lateness(spark, scratch):
    cdr = [
        "0100|0900|2020-01-01 23:00:00|2020-01-01 23:30:00|1",
        "0100|0900|2020-01-08 00:30:00|2020-01-08 00:40:00|1",
        # 6 days 1.5 hours behind the latest start: must count
        "0100|0900|2020-01-01 23:00:00|2020-01-01 23:05:00|1",
        "0100|0900|2020-01-10 00:00:00|2020-01-10 00:10:00|1",
        "0100|0900|2020-01-30 00:00:00|2020-01-30 00:10:00|1",
        "0100|0900|2020-01-30 01:00:00|2020-01-30 01:10:00|1",
        # far behind the latest start, after 1 January was final: dropped
        "0100|0900|2020-01-01 22:00:00|2020-01-01 22:50:00|1",
    ]
    src = f"{scratch}/src"
    _write_files(spark, src, cdr, per_file=1)
    run_until_caught_up(S.start_daily_call_minutes(spark, src, f"{scratch}/o", f"{scratch}/c", max_files_per_trigger=1))
    got = {str(r.call_date): (r.calls, r.minutes) for r in S.read_daily_call_minutes(spark, f"{scratch}/o").collect()}
    assert got == {"2020-01-01": (2, 35), "2020-01-08": (1, 10), "2020-01-10": (1, 10), "2020-01-30": (2, 20)}


def test_daily_minutes_with_lateness(spark, scratch):
    src = f"{scratch}/src"
    _write_files(spark, src, CDR, per_file=1)
    run_until_caught_up(S.start_daily_call_minutes(spark, src, f"{scratch}/o", f"{scratch}/c", max_files_per_trigger=1))
    got = sorted(map(tuple, S.read_daily_call_minutes(spark, f"{scratch}/o").collect()))
    # The last line is 19 days behind the latest start seen and is dropped; every
    # other line is at most 7 days late (the 14th arrives 6 days late) and counts.
    want = sorted(map(tuple, calls.daily_call_minutes(make_lines(spark, CDR[:-1])).collect()))
    assert got == want


WEATHER = [
    "00001 20200101                            3.0    -0.5",
    "00002 20200101                           41.0    11.0",
    "00001 20200101                            3.0    -1.5",
    "short line",
    "00001 20200701                           41.5    22.0",
]


def test_weather_streams(spark, scratch):
    src = f"{scratch}/src"
    _write_files(spark, src, WEATHER, per_file=2)
    run_until_caught_up(S.start_hot_cold_days(spark, src, f"{scratch}/o1", f"{scratch}/c1", max_files_per_trigger=1))
    run_until_caught_up(S.start_latest_weather_readings(spark, src, f"{scratch}/t", f"{scratch}/c2", max_files_per_trigger=1))
    lines = make_lines(spark, WEATHER)
    assert sorted(map(str, S.read_hot_cold_days(spark, f"{scratch}/o1").collect())) == sorted(
        map(str, weather.hot_cold_days(lines).collect()))
    assert sorted(map(str, S.read_current_readings(spark, f"{scratch}/t").collect())) == sorted(
        map(str, weather.latest_weather_readings(lines).collect()))


def test_deidentify_stream_writes_each_line_once(spark, scratch):
    # Made-up patient records for the test.
    recs = ["1,Zoë,d,p,e,s,F,Asthma,60", "2,,d,p,e,s,M,Flu,70", "1,Zoë,d,p,e,s,F,Asthma,60"]
    src = f"{scratch}/src"
    _write_files(spark, src, recs, per_file=1)
    key = b"0123456789abcdef"
    run_until_caught_up(S.start_deidentify_records(spark, src, f"{scratch}/o", f"{scratch}/c", key, max_files_per_trigger=1))
    run_until_caught_up(S.start_deidentify_records(spark, src, f"{scratch}/o", f"{scratch}/c", key, max_files_per_trigger=1))
    rows = S.read_deidentified(spark, f"{scratch}/o").collect()
    assert len(rows) == 3 and sum(r.name == "I0Tk4bsWCQuMyT8edIT3pg==" for r in rows) == 2


def test_stream_fails_on_bad_id(spark, scratch):
    src = f"{scratch}/src"
    _write_files(spark, src, ["x|50|0|0|0"], per_file=1)
    with pytest.raises(Exception):
        run_until_caught_up(S.start_unique_listeners(spark, src, f"{scratch}/o", f"{scratch}/c"))


def test_final_days_are_appended_once(spark, scratch):
    cdr = [
        "0100|0900|2020-01-01 23:00:00|2020-01-01 23:30:00|1",
        "0100|0900|2020-01-05 10:00:00|2020-01-05 10:20:00|1",
        "0100|0900|2020-01-01 08:00:00|2020-01-01 08:05:00|1",
        "0100|0900|2020-01-09 00:00:01|2020-01-09 00:10:00|1",
        "0100|0900|2020-01-20 00:00:00|2020-01-20 00:10:00|1",
    ]
    src = f"{scratch}/src"
    _write_files(spark, src, cdr, per_file=1)
    for _ in range(2):  # a restart writes nothing twice
        run_until_caught_up(S.start_final_daily_call_minutes(spark, src, f"{scratch}/o", f"{scratch}/c", max_files_per_trigger=1))
    got = sorted((str(r.call_date), r.calls, r.minutes) for r in S.read_final_daily_call_minutes(spark, f"{scratch}/o").collect())
    # 1, 5 and 9 January are final (the stream passed their ends by 7 days); 20 is still open
    assert got == [("2020-01-01", 2, 35), ("2020-01-05", 1, 20), ("2020-01-09", 1, 9)]
