"""Readers and sinks: text in, sorted text out, round trips."""

import os

import pytest
from pyspark.sql import functions as F

from linemill.plans import listens, patients, prose, weather
from linemill.sources.delimited import read_delimited
from linemill.sources.lines import read_lines
from linemill.sources.sinks import write_delimited, write_key_value
from tests.conftest import make_lines


def _write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines))


def _read_output(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_word_count_file_to_file(spark, scratch):
    _write_text(f"{scratch}/in", "a.txt", ["Also a, b.", "a b"])
    prose.run_word_count(spark, f"{scratch}/in", f"{scratch}/out")
    assert _read_output(f"{scratch}/out") == [",\t1", ".\t1", "Also\t1", "a\t2", "b\t2"]
    with pytest.raises(Exception):
        prose.run_word_count(spark, f"{scratch}/in", f"{scratch}/out")


def test_histogram_sorted_by_number(spark, scratch):
    _write_text(f"{scratch}/in", "a.txt", ["a bb " + "c" * 10])
    prose.run_word_length_histogram(spark, f"{scratch}/in", f"{scratch}/out")
    assert _read_output(f"{scratch}/out") == ["1\t1", "2\t1", "10\t1"]


def test_hot_cold_file_job_keeps_latest_in_reading_order(spark, scratch):
    _write_text(f"{scratch}/in", "a.txt", [
        "00001 20200101                            3.0    -0.5",
        "00001 20200101                            3.0    -1.5",
    ])
    weather.run_hot_cold_days(spark, f"{scratch}/in", f"{scratch}/out")
    assert _read_output(f"{scratch}/out") == ["20200101   Cold Day\t   -1.5"]


def test_unique_listeners_file_job_returns_invalid_count(spark, scratch):
    _write_text(f"{scratch}/in", "a.txt", ["7|50|0|1|0", "9|50|0|1|"])
    invalid = listens.run_unique_listeners(spark, f"{scratch}/in", f"{scratch}/out")
    assert _read_output(f"{scratch}/out") == ["50\t1"]
    assert invalid.first().invalid_records == 1


def test_delimited_round_trip_keeps_nulls_in_place(spark, scratch):
    lines = make_lines(spark, ["1,,x", "2,a", "3,b,c,d"])
    recs = read_delimited(lines, ",", ["a", "b", "c"], drop_trailing_empty=False)
    write_delimited(recs.select("a", "b", "c"), f"{scratch}/out")
    back = sorted(_read_output(f"{scratch}/out"))
    assert back == ["1,,x", "2,a,", "3,b,c"]


def test_deidentify_file_job(spark, scratch):
    # Made-up patient record for the test.
    _write_text(f"{scratch}/in", "p.txt", ["1,Zoë,d,p,e,s,F,Asthma,60"])
    patients.run_deidentify_records(spark, f"{scratch}/in", f"{scratch}/out", b"0123456789abcdef")
    (line,) = _read_output(f"{scratch}/out")
    fields = line.split(",")
    assert fields[0] == "1" and fields[1] == "I0Tk4bsWCQuMyT8edIT3pg==" and fields[7] == "jnZ8y3U9uy+l0xSyf/x8BA=="


def test_key_value_sink_and_read_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("é", 3)], "k string, v long")
    write_key_value(df, f"{scratch}/kv", "k", "v")
    assert _read_output(f"{scratch}/kv") == ["a\t1", "b\t2", "é\t3"]
    back = read_lines(spark, f"{scratch}/kv").select(F.split("value", "\t").alias("p"))
    assert sorted((r.p[0], int(r.p[1])) for r in back.collect()) == [("a", 1), ("b", 2), ("é", 3)]


def test_command_line_jobs(spark, scratch):
    from linemill.__main__ import main

    _write_text(f"{scratch}/in", "cdr.txt", ["0100|0900|2020-01-01 23:30:00|2020-01-02 00:30:00|1"])
    assert main(["heavy_callers", f"{scratch}/in", f"{scratch}/out"]) == 0
    assert _read_output(f"{scratch}/out") == ["0100\t60"]
    # Made-up key file for the test.
    with open(f"{scratch}/key", "w") as f:
        f.write("0123456789abcdef\n")
    _write_text(f"{scratch}/p", "p.txt", ["1,Zoë,d,p,e,s,F,Asthma,60"])
    assert main(["deidentify_records", f"{scratch}/p", f"{scratch}/po", "--key-file", f"{scratch}/key"]) == 0
    assert _read_output(f"{scratch}/po")[0].split(",")[1] == "I0Tk4bsWCQuMyT8edIT3pg=="


def test_typed_tables_and_rejects(spark, scratch):
    from linemill.plans import calls

    lines = make_lines(spark, ["0100|0900|2020-01-01 23:30:00|2020-01-02 00:30:00|1", "0101|0900", "7|50|0|1|0", "9|50|0|1|"])
    lines.write.parquet(f"{scratch}/lines")
    calls.run_parse_call_records(spark, f"{scratch}/lines", f"{scratch}/typed", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/typed").count() == 4
    assert sorted(r.line_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [2, 4]
    listen = make_lines(spark, ["7|50|0|1|0", "9|50|0|1|", "8|6|0|0|0"])
    listen.write.parquet(f"{scratch}/listen")
    invalid = listens.run_parse_listen_log(spark, f"{scratch}/listen", f"{scratch}/valid", f"{scratch}/invalid")
    assert invalid.first().invalid_records == 1
    assert spark.read.parquet(f"{scratch}/valid").count() == 2
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/invalid").collect()] == [2]


def test_readings_upsert_table(spark, scratch):
    first = make_lines(spark, [
        "00001 20200101                            3.0    -0.5",
        "00002 20200101                           41.0    11.0",
    ])
    later = make_lines(spark, ["00001 20200101                            3.0    -1.5"]).selectExpr(
        "line_id + 10 AS line_id", "file_name", "line_no", "value")
    table = f"{scratch}/readings"
    weather.upsert_readings_table(spark, table, first)
    weather.upsert_readings_table(spark, table, later)
    weather.upsert_readings_table(spark, table, first)  # re-running older lines changes nothing
    out = {(r.station, r.date): (r.line_id, r.t_min) for r in weather.read_readings_table(spark, table).collect()}
    assert out == {("00001", "20200101"): (11, -1.5), ("00002", "20200101"): (2, 11.0)}


def test_land_text_files_numbers_lines_across_splits(spark, scratch):
    import random

    from linemill.sources import land_text_files

    rng = random.Random(4)
    files = {}
    for name in ["b.txt", "a.txt", "c.txt"]:
        files[name] = [("x" * rng.randint(0, 40)) + f" line {i}" for i in range(rng.randint(50, 400))]
        _write_text(f"{scratch}/in", name, files[name])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # force several splits per file
    try:
        landed = land_text_files(spark, f"{scratch}/in")
        again = land_text_files(spark, f"{scratch}/in", persist=True).collect()
        rows = landed.collect()
        assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want, n = [], 0
    for name in sorted(files):
        for i, text in enumerate(files[name], start=1):
            n += 1
            want.append((n, name, i, text))
    got = sorted((r.line_id, os.path.basename(r.file_name), r.line_no, r.value) for r in rows)
    assert got == want
    assert sorted((r.line_id, r.line_no, r.value) for r in again) == [(a, c, d) for a, _, c, d in want]


def test_command_line_needs_a_key_file_for_pseudonyms(spark, scratch):
    from linemill.__main__ import main

    with pytest.raises(SystemExit):
        main(["deidentify_records", f"{scratch}/in", f"{scratch}/out"])
