"""Heat waves, keywords, line capacity and the research extract, over built rows."""

import math
from datetime import date, datetime

import pytest

from linemill.plans import calls, patients, prose, weather
from tests.conftest import make_lines


def reading(station, day, t_max):
    return f"{station:5} {day}".ljust(38) + f"{t_max:>7} {'20.0':>7}"


def test_heat_waves(spark):
    hot = [reading("S1", d, "41.5") for d in ("20191230", "20191231", "20200101", "20200103", "20200104", "20209999")]
    lines = hot + [reading("S1", "20200105", "-9999.0"), reading("S2", "20200101", "45.0"), reading("S1", "20191231", "43.0")]
    out = [tuple(r) for r in weather.heat_waves(make_lines(spark, lines)).collect()]
    assert out == [("S1   ", date(2019, 12, 30), date(2020, 1, 1), 3, 43.0)]


def test_hot_cold_days_of_another_layout(spark):
    wide = lambda day, high, low: f"{'K1':14}{day}".ljust(104) + f"{high:>4}*   {low:>4}"
    lines = make_lines(spark, [wide("20200101", "105", "49.5"), wide("20200102", "****", "1"), wide("20200103", "104", "50"), wide("20200104", "110", "1")[:115]])
    out = weather.hot_cold_days(lines, layout=weather.WIDE_LAYOUT, hot=104.0, cold=50.0).collect()
    assert sorted(map(tuple, out)) == [("20200101", "Cold Day", 49.5), ("20200101", "Hot Day", 105.0)]


def test_file_keywords(spark):
    lines = make_lines(spark, ["both a a, b"], "f1").unionByName(make_lines(spark, ["both c ..."], "f2"))
    out = [tuple(r) for r in prose.file_keywords(lines).orderBy("file_name", "rank").collect()]
    ln2 = pytest.approx(math.log(2))
    assert out == [("f1", 1, "a", 2, 1, pytest.approx(2 * math.log(2))), ("f1", 2, "b", 1, 1, ln2), ("f2", 1, "c", 1, 1, ln2)]


def test_peak_concurrent_calls(spark):
    call = "{}|9|2020-01-0{}|2020-01-0{}|1".format
    lines = [
        call(1, "1 10:00:00", "1 11:00:00"),
        call(1, "1 10:00:00", "1 11:00:00"),  # delivered again
        call(2, "1 11:00:00", "1 12:00:00"),  # starts as the first one ends
        call(3, "1 11:30:00", "2 00:30:00"),
        call(4, "2 09:00:00", "2 08:00:00"),
    ]
    out = sorted(tuple(r) for r in calls.peak_concurrent_calls(make_lines(spark, lines)).collect())
    assert out == [(date(2020, 1, 1), 2, datetime(2020, 1, 1, 11, 30)), (date(2020, 1, 2), 1, datetime(2020, 1, 2))]


def test_patient_research_extract(spark):
    lines = make_lines(spark, ["7,Invented Name,1/2/1990,,x@y,1,F,flu,60"])  # made up for this test
    key = "k" * 16
    row = patients.patient_research_extract(lines, key).first()
    assert (row.gender, row.disease, row.weight) == ("F", "flu", "60")
    assert row.patient_id != "7" and row.name == patients.deidentify_records(lines, key).first().name
    assert patients.patient_research_extract(lines, key, ("name",)).first().patient_id == "7"
    with pytest.raises(ValueError):
        patients.patient_research_extract(lines, key, ("nickname",))
