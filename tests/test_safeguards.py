"""Failure checks that no choice of columns skips, and keys that stay out of plans and logs."""

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_decimal
from linemill.plans import listens, patients, temperatures
from tests.conftest import make_lines


@pytest.mark.parametrize(
    "parse, line, column",
    [
        (temperatures.parse_year_temperatures, "1950 warm", "year"),
        (listens.parse_listen_log, "one|2|0|0|1", "track_id"),
    ],
)
def test_a_bad_line_fails_whatever_is_read(spark, parse, line, column):
    for read in (lambda df: df.count(), lambda df: df.select(column).collect()):
        with pytest.raises(Exception, match="salary|valid int|integer ids"):
            read(parse(make_lines(spark, [line])))


def test_a_carriage_return_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("10",), ("10\r",), ("10\n",)], "t string")
    assert [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()] == [10.0, None, None]


LOGGED = """
import sys
from pyspark.sql import SparkSession
from linemill.plans import patients, payroll

spark = (
    SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
    .config("spark.eventLog.dir", "file://" + sys.argv[1]).getOrCreate()
)
key = b"0123456789abcdef"  # made up for the test
people = spark.createDataFrame([(1, "f", 1, "1,Ann,,,,,f,flu,60")], "line_id long, file_name string, line_no int, value string")
pay = spark.createDataFrame([(1, "f", 1, "1\\tAnn\\t10")], "line_id long, file_name string, line_no int, value string")
for df in (patients.deidentify_records(people, key), patients.disease_counts_pseudonymised(people, key), payroll.salary_names_pseudonymised(pay, key)):
    df.explain(True)
    assert df.collect()
spark.stop()
"""


def test_keys_are_neither_explained_nor_logged(tmp_path):
    run = subprocess.run([sys.executable, "-c", LOGGED, str(tmp_path)], capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    logs = [p.read_text(errors="replace") for p in tmp_path.rglob("*") if p.is_file() and not p.name.endswith(".crc")]
    assert any("SparkListenerSQLExecutionStart" in x for x in logs)
    for text in (run.stdout, *logs):
        assert "0123456789abcdef" not in text
        assert b"0123456789abcdef".hex() not in text.lower()
