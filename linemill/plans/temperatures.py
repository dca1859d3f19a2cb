"""Year and temperature pairs: yearly maxima and summaries.

Lines hold whitespace-separated tokens taken two at a time as (year,
temperature). The year stays text (``01950`` and ``1950`` differ); the
temperature must be a 32-bit decimal integer with optional sign and leading
zeros. An odd token count or a non-integer temperature fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.aggregates import max_by_key
from linemill.operators.transforms import cast_columns
from linemill.plans.tables import line_table
from linemill.sources.lines import read_lines
from linemill.sources.pairs import read_pairs
from linemill.sources.sinks import write_key_value

TABLE = "year_temp_lines"

# The yearly maximum starts from zero, so a year of only negative readings reports 0.
MAX_TEMPERATURE_FLOOR = 0


def parse_year_temperatures(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """(line_id, pair_no, year, temperature) with the temperature as INT."""
    pairs = read_pairs(lines, "year", "temperature", keep=keep)
    return cast_columns(pairs, {"temperature": "int"}, on_error="fail")


def max_temperature(lines: DataFrame, floor: int | None = MAX_TEMPERATURE_FLOOR) -> DataFrame:
    """(year, max_temperature): highest reading per year, raised to ``floor`` (None: no floor)."""
    pairs = parse_year_temperatures(lines, keep=())
    return max_by_key(pairs, "year", "temperature", floor=floor, name="max_temperature")


def max_temperature_unfloored(lines: DataFrame) -> DataFrame:
    """(year, max_temperature): the true highest reading per year."""
    return max_temperature(lines, floor=None)


def yearly_temperature_summary(lines: DataFrame) -> DataFrame:
    """(year, readings, min_temperature, max_temperature, mean_temperature)."""
    pairs = parse_year_temperatures(lines, keep=())
    t = F.col("temperature")
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.avg(t.cast("double")).alias("mean_temperature"),
    )


def run_max_temperature(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read pair files, write ``year<TAB>max_temperature`` sorted by year text; fail if the output exists."""
    write_key_value(max_temperature(read_lines(spark, input_path)), output_path, "year", "max_temperature")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, TABLE)


def parse_year_temperatures_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_year_temperatures(_lines(spark, tables_dir))


def max_temperature_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temperature(_lines(spark, tables_dir))


def max_temperature_unfloored_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temperature_unfloored(_lines(spark, tables_dir))


def yearly_temperature_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_temperature_summary(_lines(spark, tables_dir))


# Reference SQL (DuckDB) ----------------------------------------------------

PARSE_YEAR_TEMPERATURES_SQL = r"""
SELECT line_id, i::INTEGER AS pair_no, toks[2 * i - 1] AS year, CAST(toks[2 * i] AS INTEGER) AS temperature
FROM (SELECT line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM year_temp_lines),
     LATERAL (SELECT unnest(range(1, len(toks) // 2 + 1)) AS i)
"""

MAX_TEMPERATURE_SQL = f"""
SELECT year, greatest(max(temperature), 0)::INTEGER AS max_temperature FROM ({PARSE_YEAR_TEMPERATURES_SQL}) GROUP BY year
"""

MAX_TEMPERATURE_UNFLOORED_SQL = f"""
SELECT year, max(temperature)::INTEGER AS max_temperature FROM ({PARSE_YEAR_TEMPERATURES_SQL}) GROUP BY year
"""

YEARLY_TEMPERATURE_SUMMARY_SQL = f"""
SELECT year, count(*)::BIGINT AS readings, min(temperature)::INTEGER AS min_temperature,
       max(temperature)::INTEGER AS max_temperature, avg(temperature::DOUBLE) AS mean_temperature
FROM ({PARSE_YEAR_TEMPERATURES_SQL}) GROUP BY year
"""
