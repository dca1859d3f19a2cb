"""Table operators on small built rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from linemill.operators import (
    cast_columns,
    count_by,
    count_distinct_by,
    count_invalid,
    drop_empty,
    encrypt_columns,
    filter_flag,
    format_report,
    having_at_least,
    last_by,
    max_by_key,
    mean_by,
    skip_malformed,
    sort_by_key,
    sum_by,
    tag_thresholds,
    validate_field_count,
    with_duration_minutes,
)
from linemill.sources import read_fixed_width, read_pairs
from tests.conftest import make_lines


@pytest.fixture()
def rows(spark):
    data = [("a", "1", 5, 1), ("a", " 1", -3, 2), ("b", "1 ", 7, 3), ("b", "1", None, 4), ("", "0", 2, 5)]
    return spark.createDataFrame(data, "k string, flag string, v int, pos long").repartition(3)


def test_filters(spark, rows):
    assert drop_empty(rows, "k").count() == 4
    assert sorted(r.pos for r in filter_flag(rows, "flag", "1").collect()) == [1, 4]
    assert [r.k for r in having_at_least(count_by(rows, "k"), "count", 2).orderBy("k").collect()] == ["a", "b"]
    good, bad = skip_malformed(rows, ["v"], F.col("k") != "")
    assert good.count() == 3 and bad.count() == 2


def test_validate_field_count(spark):
    df = spark.createDataFrame([(5,), (4,), (6,), (5,)], "field_count int")
    valid, rejected = validate_field_count(df, "field_count", 5)
    assert valid.count() == 2 and rejected.count() == 2


def test_tag_thresholds_emit_zero_one_or_two_rows(spark):
    df = spark.createDataFrame([(1, 50.0, 5.0), (2, 20.0, 15.0), (3, 45.0, 20.0), (4, None, 1.0)], "id int, hi double, lo double")
    rules = [("hot", F.col("hi") > 40, F.col("hi")), ("cold", F.col("lo") < 10, F.col("lo"))]
    out = sorted(tuple(r) for r in tag_thresholds(df, rules, keep=["id"]).collect())
    assert out == [(1, "cold", 5.0), (1, "hot", 50.0), (3, "hot", 45.0), (4, "cold", 1.0)]


def test_aggregates(spark, rows):
    assert dict(sum_by(rows, "k", "v").collect()) == {"a": 2, "b": 7, "": 2}
    assert dict(max_by_key(rows, "k", "v", floor=3).collect()) == {"a": 5, "b": 7, "": 3}
    assert dict(max_by_key(rows, "k", "v").collect())["a"] == 5
    assert dict(mean_by(rows, "k", "v").collect()) == {"a": 1.0, "b": 7.0, "": 2.0}
    assert dict(count_distinct_by(rows, "k", "flag").collect()) == {"a": 2, "b": 2, "": 1}
    assert dict(last_by(rows, "k", "flag", "pos").collect()) == {"a": " 1", "b": "1", "": "0"}
    assert count_invalid(rows, F.col("flag") == "1").first().invalid_records == 3


def test_sort_by_key_orders_text_by_code_point(spark):
    df = spark.createDataFrame([("a",), ("Also",), (".",), (",",), ("é",)], "w string")
    assert [r.w for r in sort_by_key(df, "w").collect()] == [",", ".", "Also", "a", "é"]


def test_cast_columns(spark):
    df = spark.createDataFrame([("+07", "4.5E1"), ("x", "NaN"), (" 7", "1.5f")], "i string, d string")
    out = cast_columns(df, {"i": "int", "d": "double"}, on_error="null").collect()
    assert (out[0].i, out[0].d) == (7, 45.0)
    assert out[1].i is None and out[1].d != out[1].d
    assert out[2].i is None and out[2].d is None
    with pytest.raises(Exception, match="column i"):
        cast_columns(df, {"i": "int"}).collect()


def test_with_duration_minutes(spark):
    df = spark.createDataFrame([("2020-01-01 00:00:00", "2020-01-01 00:01:59"), ("2020-01-01 00:01:30", "2020-01-01 00:00:00")], "s string, e string")
    assert [r.minutes for r in with_duration_minutes(df, "s", "e").collect()] == [1, -1]
    bad = spark.createDataFrame([("2020-02-30 00:00:00", "2020-01-01 00:00:00")], "s string, e string")
    assert with_duration_minutes(bad, "s", "e", on_error="null").first().minutes is None
    with pytest.raises(Exception, match="unreadable"):
        with_duration_minutes(bad, "s", "e").collect()


def test_encrypt_and_format(spark):
    df = spark.createDataFrame([("Zoë", None)], "a string, b string")
    row = encrypt_columns(df, ["a", "b"], "0123456789abcdef").first()  # test-only key
    assert row.a == "I0Tk4bsWCQuMyT8edIT3pg==" and row.b is None
    rep = format_report(spark.createDataFrame([("20200101", "Hot Day", 41.5)], "d string, l string, t double"), ["d", "l"], "t")
    assert tuple(rep.first()) == ("20200101   Hot Day", "   41.5")


def test_fixed_width_and_pairs(spark):
    lines = make_lines(spark, ["abcdefghij", "abc"])
    out = read_fixed_width(lines, {"x": (2, 5, False), "y": (5, 9, True)}).orderBy("line_id").collect()
    assert (out[0].x, out[0].y, out[0].line_length) == ("cde", "fghi", 10)
    assert (out[1].x, out[1].y, out[1].line_length) == ("c", "", 3)
    pairs = read_pairs(make_lines(spark, ["k1 v1\tk2  v2", "", "k3 v3"]), "k", "v").orderBy("line_id", "pair_no")
    assert [tuple(r) for r in pairs.collect()] == [(1, 1, "k1", "v1"), (1, 2, "k2", "v2"), (3, 1, "k3", "v3")]


def test_strict_time_functions(spark):
    import datetime

    from linemill.functions import parse_timestamp_strict, seconds_between

    df = spark.createDataFrame([("2030-03-10 02:30:00", "2030-03-10 01:00:00"), ("2030-2-03 10:00:00", "x")], "a string, b string")
    rows = df.select(parse_timestamp_strict(F.col("a")).alias("ta"), parse_timestamp_strict(F.col("b")).alias("tb")).collect()
    assert rows[0].ta == datetime.datetime(2030, 3, 10, 2, 30) and rows[1].ta is None and rows[1].tb is None
    secs = df.select(seconds_between(parse_timestamp_strict(F.col("a")), parse_timestamp_strict(F.col("b"))).alias("s")).first().s
    assert secs == -5400


def test_bucketed_sketches_equal_single_level(spark):
    from linemill.operators import approx_distinct_by

    df = spark.range(0, 20000).selectExpr("id % 7 AS k", "id % 3001 AS v").repartition(5)
    one = dict(approx_distinct_by(df, "k", "v", "n", buckets=1).collect())
    many = dict(approx_distinct_by(df, "k", "v", "n", buckets=16).collect())
    exact = {r.k: r.n for r in df.groupBy("k").agg(F.count_distinct("v").alias("n")).collect()}
    assert set(one) == set(many) == set(exact)
    assert all(abs(one[k] - exact[k]) <= 0.05 * exact[k] and abs(many[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    total = approx_distinct_by(df, [], "v", "n", buckets=8).first().n
    assert abs(total - 3001) <= 0.05 * 3001
