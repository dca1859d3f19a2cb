"""Compaction of a sliced table between readers and a stream, also when it is interrupted."""

import pytest
from pyspark.sql import functions as F

from linemill import streaming as S
from linemill.plans import weather
from linemill.sources.compaction import FOLDER, compact_slices, read_slices
from tests.conftest import make_lines


def reading(station, date, t_max, t_min=0.0):
    return f"{station} {date}".ljust(38) + f"{t_max:7} {t_min:7}" + " " * 20


def rows(df):
    return sorted(map(str, df.collect()))


def test_stream_and_readers_go_on(spark, scratch):
    # made-up readings: every batch corrects the first day and adds another
    source, table, progress = (f"{scratch}/{n}" for n in ("source", "table", "progress"))
    values = [reading("00001", "20200101", float(n)) for n in range(4)] + [reading("00001", f"2020020{n}", 50.0) for n in range(1, 5)]
    lines = make_lines(spark, [values[i // 2 + 4 * (i % 2)] for i in range(8)])
    for n in range(4):
        lines.where(F.col("line_id").isin(2 * n + 1, 2 * n + 2)).write.mode("append").parquet(source)
        S.run_until_caught_up(S.start_latest_weather_readings(spark, source, table, progress))
        before = S.read_current_readings(spark, table)
        seen = rows(before)
        assert weather.compact_readings_table(spark, table) and not weather.compact_readings_table(spark, table)
        assert rows(before) == seen == rows(S.read_current_readings(spark, table))
        assert seen == rows(weather.latest_weather_readings(lines.where(F.col("line_id") <= 2 * n + 2)))
        assert read_slices(spark, table).count() == len(seen)  # replaced readings are gone from the current version


def test_unfinished_work_changes_nothing(spark, scratch):
    readings = weather.latest_weather_readings(make_lines(spark, [reading("00001", "20200101", 1.0)]))
    for n in range(2):
        readings.write.parquet(f"{scratch}/batch_id={n}")
    writing = readings.withColumn("line_id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        compact_slices(spark, scratch, lambda _: writing)
    assert read_slices(spark, scratch).count() == 2
    # a folder without the final mark, as an interrupted writer leaves it, isn't read and doesn't count as a slice
    quiet = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    readings.write.options(**quiet).parquet(f"{scratch}/{FOLDER}/9-x")
    readings.write.options(**quiet).parquet(f"{scratch}/batch_id=2")
    readings.write.parquet(f"{scratch}/batch_id=3")
    assert compact_slices(spark, scratch, weather.latest_readings)
    names = [p.rsplit("/", 2)[1] for p in read_slices(spark, scratch).inputFiles()]
    assert sorted(n.split("-")[0] for n in set(names)) == ["1", "batch_id=3"]


def test_station_drift_finds_a_planted_shift(spark):
    values = []
    for station, shift in (("moved", 6.0), ("still", 0.0)):
        days = spark.range(700).select(F.date_format(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")), "yyyyMMdd")).collect()
        values += [reading(station, d[0], round(20 + 10 * (i % 365) / 365 + i * 37 % 11 / 5 + (shift if i >= 400 else 0), 1)) for i, d in enumerate(days)]
    got = {r.station: r for r in weather.station_drift(make_lines(spark, values, partitions=3)).collect()}
    assert str(got["moved"].break_date) == "2021-02-04" and got["moved"].shift > 2
    assert got["moved"].strength > 10 * got["still"].strength
    assert weather.station_drift(make_lines(spark, [reading("flat", f"202001{d:02}", 5.0) for d in range(1, 32)] * 3)).count() == 0
