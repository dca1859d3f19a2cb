"""Fixed-width weather readings: hot and cold days, rejects, current readings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.functions.numbers import float_text
from linemill.plans import weather
from tests.conftest import make_lines

FIXTURE = [
    "00001 20200101                            3.0    -0.5",
    "00001 20200101                            3.0    -1.5",
    "00001 20200701                           41.5    22.0",
    "00001 20200702                           40.0    10.0",
    "00001 20200703                           42.0     9.9",
    "00001 20200704                           45.0     abc",
    "00001 20200705                           45.0     5.",
    "00001 20200706                        -9999.0 -9999.0",
    "00001 20200707                            NaN    20.0",
]

EXPECTED = {
    ("20200101", "Cold Day", -1.5),
    ("20200701", "Hot Day", 41.5),
    ("20200703", "Cold Day", 9.9),
    ("20200703", "Hot Day", 42.0),
    ("20200706", "Hot Day", 9999.0),
}


@pytest.mark.parametrize("partitions", [1, 3])
def test_hot_cold_days(spark, partitions):
    out = weather.hot_cold_days(make_lines(spark, FIXTURE, partitions=partitions)).collect()
    got = {(r.date, r.label, round(r.temperature, 4)) for r in out}
    assert got == {(d, l, round(np.float32(t).item(), 4)) for d, l, t in EXPECTED}


def test_rejects_and_readings_partition_the_input(spark):
    lines = make_lines(spark, FIXTURE + ["", "STN   DATE     HEADER LINE WITH NO NUMBERS AT ALL IN THE RIGHT PLACES"])
    rejects = {r.line_id: r.reason for r in weather.weather_rejects(lines).collect()}
    readings = weather.parse_weather_readings(lines).count()
    assert rejects == {6: "bad_number", 7: "short", 10: "short", 11: "bad_number"}
    assert readings + len(rejects) == lines.count()


def test_report_lines(spark):
    out = {r.line for r in weather.hot_cold_report_lines(make_lines(spark, FIXTURE)).collect()}
    assert "20200703   Cold Day\t   9.9" in out
    assert "20200706   Hot Day\t   9999.0" in out
    assert len(out) == len(EXPECTED)


def test_latest_readings_upsert_is_idempotent(spark):
    lines = make_lines(spark, FIXTURE)
    readings = weather.parse_weather_readings(lines)
    latest = weather.latest_readings(readings)
    again = weather.upsert_readings(latest, readings)
    assert sorted(map(str, latest.collect())) == sorted(map(str, again.collect()))
    row = latest.where("date = '20200101'").first()
    assert row.line_id == 2 and row.t_min == pytest.approx(-1.5)


def test_daily_extremes_ignore_nan(spark):
    lines = make_lines(spark, FIXTURE)
    row = weather.weather_daily_extremes(lines).where("date = '20200707'").first()
    assert row.stations == 1 and row.highest_max is None and row.lowest_min == pytest.approx(20.0)


def test_missing_markers_counted_with_sign(spark):
    out = weather.weather_missing_value_counts(make_lines(spark, FIXTURE)).first()
    assert (out.station, out.lines, out.missing_max, out.missing_min) == ("00001", 8, 1, 1)


def test_float_text_is_shortest_round_trip(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.uniform(-1e4, 1e6, 3000), rng.integers(-50, 60, 200) / 10.0]).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in values], "v float")
    got = [r.t for r in df.select(float_text(F.col("v")).alias("t")).collect()]
    for v, t in zip(values, got):
        want = np.format_float_positional(v, unique=True, trim="0")
        want = want if "." in want and not want.endswith(".") else want.rstrip(".") + ".0"
        assert t == want, (v, t, want)


def test_corrections_list_re_reported_days(spark):
    lines = make_lines(spark, FIXTURE + [FIXTURE[2]])
    out = {(r.station, r.date): (r.readings, r.versions, r.first_line_id, r.last_line_id)
           for r in weather.weather_corrections(lines).collect()}
    assert out == {("00001", "20200101"): (2, 2, 1, 2), ("00001", "20200701"): (2, 1, 3, 10)}
