"""Fixed-width daily station readings: hot and cold days, current readings, rejects.

Layout (0-based, end exclusive): station [0,5), date [6,14), daily maximum
[39,45) and minimum [47,53), both trimmed and read as 32-bit floats. A line
shorter than 53 characters, or one whose two temperature fields do not read as
decimal numbers, is skipped; header lines drop out that way. The date is never
validated. A seven-character ``-9999.0`` missing marker loses its sign in the
six-character slice and reads as 9999.0, which is how this layout reads it;
``weather_missing_value_counts`` reports how often that happens.

"The last reading wins" means the greatest ``line_id``: later files such as
correction files replace earlier values, independent of how input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.numbers import float_text, parse_decimal
from linemill.operators.aggregates import last_by
from linemill.operators.chunks import with_previous_max
from linemill.operators.filters import skip_malformed, tag_thresholds
from linemill.operators.transforms import format_report, with_columns_once
from linemill.plans.tables import line_table
from linemill.sources.compaction import compact_slices, read_slices
from linemill.sources.fixed_width import read_fixed_width
from linemill.sources.lines import read_line_table, read_lines
from linemill.sources.tables import append_slice, write_table
from linemill.sources.sinks import write_lines

TABLE = "weather_lines"

# Character ranges of the fields the jobs read: (start, end, trim).
LAYOUT = {
    "station": (0, 5, False),
    "date": (6, 14, False),
    "t_max_text": (39, 45, True),
    "t_min_text": (47, 53, True),
}
MIN_LINE_LENGTH = 53
# The second layout, in degrees Fahrenheit.
WIDE_TABLE = "weather_wide_lines"
WIDE_LAYOUT = {"date": (14, 22, False), "t_max_text": (104, 108, True), "t_min_text": (112, 116, True)}
WIDE_STATION_LAYOUT = {"station": (0, 6, False)} | WIDE_LAYOUT
WIDE_HOT_ABOVE = 104.0
WIDE_COLD_BELOW = 50.0
HOT_ABOVE = 40.0
COLD_BELOW = 10.0
HOT_LABEL = "Hot Day"
COLD_LABEL = "Cold Day"
MISSING_MARKER = "-9999.0"


def _sliced(lines: DataFrame, order: str, layout: dict = LAYOUT) -> DataFrame:
    keep = tuple(dict.fromkeys([order, "line_id", "file_name", "value"]))
    out = read_fixed_width(lines, layout, keep=keep)
    return with_columns_once(
        out,
        {
            "t_max": parse_decimal(F.col("t_max_text"), "float"),
            "t_min": parse_decimal(F.col("t_min_text"), "float"),
        },
    )


def _split_readable(sliced: DataFrame, layout: dict = LAYOUT) -> tuple[DataFrame, DataFrame]:
    """Readings, and the lines that are too short or lack a number."""
    return skip_malformed(sliced, ["t_max", "t_min"], F.col("line_length") >= max(end for _, end, _ in layout.values()))


def _readable(sliced: DataFrame, layout: dict = LAYOUT) -> DataFrame:
    return _split_readable(sliced, layout)[0]


def parse_weather_readings(lines: DataFrame) -> DataFrame:
    """(line_id, station, date, t_max, t_min) for every readable line."""
    return _readable(_sliced(lines, "line_id")).select("line_id", "station", "date", "t_max", "t_min")


def weather_rejects(lines: DataFrame) -> DataFrame:
    """(line_id, file_name, reason, value) for every skipped line: 'short' or 'bad_number'."""
    _, skipped = _split_readable(_sliced(lines, "line_id"))
    reason = F.when(F.col("line_length") < MIN_LINE_LENGTH, F.lit("short")).otherwise(F.lit("bad_number"))
    return skipped.select("line_id", "file_name", reason.alias("reason"), "value")


def labelled_readings(
    lines: DataFrame, order: str, keep: tuple[str, ...], layout: dict = LAYOUT, hot: float = HOT_ABOVE, cold: float = COLD_BELOW
) -> DataFrame:
    """(keep..., label, temperature): one row per threshold a readable line crosses."""
    readings = _readable(_sliced(lines, order, layout), layout)
    t_max, t_min = F.col("t_max"), F.col("t_min")
    rules = [
        (HOT_LABEL, ~F.isnan(t_max) & (t_max > hot), t_max),
        (COLD_LABEL, ~F.isnan(t_min) & (t_min < cold), t_min),
    ]
    return tag_thresholds(readings, rules, label="label", value="temperature", keep=keep)


def hot_cold_days(
    lines: DataFrame, order: str = "line_id", layout: dict = LAYOUT, hot: float = HOT_ABOVE, cold: float = COLD_BELOW
) -> DataFrame:
    """(date, label, temperature): per date and label, the value of the latest qualifying line.

    Both thresholds are strict and independent, so a date can be hot and cold;
    NaN is neither. Stations are merged: the key is the date alone. ``layout`` gives the
    fields as (start, end, trim); lines that end before the last field does are skipped.
    """
    labelled = labelled_readings(lines, order, ("date", order), layout, hot, cold)
    return last_by(labelled, ["date", "label"], "temperature", order).select("date", "label", "temperature")


def hot_cold_days_by_station(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """(station, date, label, temperature), keeping stations apart."""
    labelled = labelled_readings(lines, order, ("station", "date", order))
    out = last_by(labelled, ["station", "date", "label"], "temperature", order)
    return out.select("station", "date", "label", "temperature")


def hot_cold_day_counts_by_month(lines: DataFrame) -> DataFrame:
    """(month, label, days): distinct labelled dates per yyyyMM prefix of the date.

    The hot and cold day result has one row per (date, label), so counting its
    rows per month counts distinct dates without another distinct shuffle.
    """
    days = hot_cold_days(lines).select(F.substring("date", 1, 6).alias("month"), "label")
    return days.groupBy("month", "label").agg(F.count(F.lit(1)).alias("days"))


def hot_cold_report_lines(lines: DataFrame) -> DataFrame:
    """(line): ``date   label<TAB>   temperature`` with Java's float text."""
    days = hot_cold_days(lines).withColumn("temperature", float_text(F.col("temperature")))
    report = format_report(days, ["date", "label"], "temperature", gap=3)
    return report.select(F.concat_ws("\t", "key", "value").alias("line"))


def latest_weather_readings(lines: DataFrame) -> DataFrame:
    """(station, date, line_id, t_max, t_min): the reading of the greatest line_id per station and day."""
    return latest_readings(parse_weather_readings(lines))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Collapse readings to the one with the greatest line_id per (station, date).

    Idempotent and order-free: applying it to its own output, or to any union of
    batches, gives the same table, which makes it the upsert rule of the
    streaming job as well.
    """
    out = readings.groupBy("station", "date").agg(
        F.max("line_id").alias("line_id"),
        F.max_by("t_max", "line_id").alias("t_max"),
        F.max_by("t_min", "line_id").alias("t_min"),
    )
    return out.select("station", "date", "line_id", "t_max", "t_min")


def upsert_readings(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """New version of a current-readings table after merging ``arriving`` readings.

    A reading replaces the stored one only if its line_id is greater; replaying the
    same readings changes nothing.
    """
    cols = ["station", "date", "line_id", "t_max", "t_min"]
    return latest_readings(current.select(*cols).unionByName(arriving.select(*cols)))


def weather_corrections(lines: DataFrame) -> DataFrame:
    """(station, date, readings, versions, first_line_id, last_line_id) for re-reported station-days.

    A station-day read on two or more lines (a later correction file, or a
    repeated line) is listed with the number of readings, the number of distinct
    (t_max, t_min) values among them (1 when the lines only repeat), and the
    first and last line ids; the last one is the reading that counts.
    """
    readings = parse_weather_readings(lines)
    values = F.struct(F.col("t_max").cast("string"), F.col("t_min").cast("string"))
    out = readings.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(values).alias("versions"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    return out.where(F.col("readings") >= 2)


def weather_daily_extremes(lines: DataFrame) -> DataFrame:
    """(date, stations, highest_max, lowest_min) over the current readings, NaN ignored."""
    latest = latest_weather_readings(lines)
    t_max, t_min = F.col("t_max"), F.col("t_min")
    return latest.groupBy("date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.max(F.when(~F.isnan(t_max), t_max)).alias("highest_max"),
        F.min(F.when(~F.isnan(t_min), t_min)).alias("lowest_min"),
    )


def weather_missing_value_counts(lines: DataFrame) -> DataFrame:
    """(station, lines, missing_max, missing_min): raw ``-9999.0`` markers per station.

    Reads the full seven-character fields [38,45) and [46,53), where the marker
    keeps its sign.
    """
    raw = read_fixed_width(
        lines, {"station": (0, 5, False), "raw_max": (38, 45, True), "raw_min": (46, 53, True)}, keep=()
    ).where(F.col("line_length") >= MIN_LINE_LENGTH)
    return raw.groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("raw_max") == MISSING_MARKER).alias("missing_max"),
        F.count_if(F.col("raw_min") == MISSING_MARKER).alias("missing_min"),
    )


# Table jobs ------------------------------------------------------------------


def run_parse_weather_readings(spark: SparkSession, lines_path: str, readings_path: str, rejects_path: str) -> None:
    """Write the typed readings of a line table and, apart, its rejected lines."""
    lines = read_line_table(spark, lines_path)
    write_table(parse_weather_readings(lines), readings_path)
    write_table(weather_rejects(lines), rejects_path)


def upsert_readings_table(spark: SparkSession, table_dir: str, lines: DataFrame) -> None:
    """Merge the readings of ``lines`` into the current-readings table at ``table_dir``.

    The table is a set of slices; each call adds one slice holding the latest
    reading per (station, date) of ``lines``. ``read_readings_table`` keeps the
    greatest line_id per key over all slices, so a later line replaces an earlier
    one, an earlier never replaces a later, and re-running on the same lines
    changes nothing. The streaming job writes the same layout.
    """
    append_slice(latest_weather_readings(lines), table_dir)


def read_readings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """(station, date, line_id, t_max, t_min): the current reading per station and day."""
    return latest_readings(read_slices(spark, table_dir))


def compact_readings_table(spark: SparkSession, table_dir: str) -> bool:
    """Store the current readings once, without replaced ones, while streams and readers go on; False if nothing is new."""
    return compact_slices(spark, table_dir, latest_readings)


def run_station_readings(spark: SparkSession, lines_path: str, wide_lines_path: str, output_path: str) -> None:
    """Write the temperatures of all stations, from line tables in both layouts, as one table; fail if it exists."""
    write_table(station_readings(read_line_table(spark, lines_path), read_line_table(spark, wide_lines_path)), output_path)


# File-to-file job ----------------------------------------------------------


def run_hot_cold_days(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read fixed-width text files and write the hot and cold day report, sorted by line.

    Without line ids, "latest" is the reading order of the files (path, offset, row).
    """
    days = hot_cold_days(read_lines(spark, input_path, with_position=True), order="line_pos")
    days = days.withColumn("temperature", float_text(F.col("temperature")))
    report = format_report(days, ["date", "label"], "temperature").select(F.concat_ws("\t", "key", "value").alias("line"))
    write_lines(report, output_path, "line", ["line"])


# Queries over a folder of line tables --------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, TABLE)


def calendar_day(date: Column) -> Column:
    """The date written as yyyyMMdd, or NULL if there is no such day."""
    return F.when(date.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(date, F.lit("yyyyMMdd"))).cast("date")


def measured_days(lines: DataFrame) -> DataFrame:
    """(station, day, t_max): current readings on real days, without NaN, infinite values and the missing marker."""
    t_max = F.col("t_max")
    measured = ~F.isnan(t_max) & (F.abs(t_max) != float("inf")) & (t_max != -float(MISSING_MARKER))
    days = latest_weather_readings(lines).where(measured)
    return days.select("station", calendar_day(F.col("date")).alias("day"), "t_max").where("day is not null")


def station_drift(lines: DataFrame, min_days: int = 30) -> DataFrame:
    """(station, break_date, shift, strength): the day from which a station's temperatures differ most from before.

    Temperatures are compared without their seasons, as differences from the station's mean of that calendar month. Each
    day with at least ``min_days`` days measured before, and as many from it on, is a possible break. ``shift`` is the
    mean difference from it on less that before, and ``strength`` weighs its square against the usual variation. The
    earliest of equally strong breaks counts. A station has one row a day, so its window is small.
    """
    month = Window.partitionBy("station", F.month("day"))
    days = measured_days(lines).withColumn("anomaly", F.col("t_max").cast("double") - F.avg(F.col("t_max").cast("double")).over(month))
    station = Window.partitionBy("station")
    before = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    n1, n2 = F.count("anomaly").over(before), F.count("anomaly").over(station) - F.count("anomaly").over(before)
    sum1 = F.sum("anomaly").over(before)
    sums = {"n1": n1, "n2": n2, "sum1": sum1, "sum2": F.sum("anomaly").over(station) - sum1, "v": F.avg(F.pow("anomaly", F.lit(2))).over(station)}
    cuts = days.withColumns(sums).where((F.col("n1") >= min_days) & (F.col("n2") >= min_days) & (F.col("v") > 0))
    cuts = cuts.withColumn("shift", F.col("sum2") / F.col("n2") - F.col("sum1") / F.col("n1"))
    cuts = cuts.withColumn("strength", F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2")) * F.pow("shift", F.lit(2)) / F.col("v"))
    order = F.struct(F.round("strength", 6), -F.unix_date("day"))
    best = cuts.groupBy("station").agg(F.max_by(F.struct("day", "shift", "strength"), order).alias("best"))
    return best.select("station", F.col("best.day").alias("break_date"), "best.shift", "best.strength")


def station_drift_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_drift(line_table(spark, tables_dir, TABLE))


def station_readings(lines: DataFrame, wide_lines: DataFrame) -> DataFrame:
    """(station, date, t_max, t_min): current readings of all stations in degrees Celsius, from both layouts.

    Missing, NaN and infinite values are NULL; their rows stay. Readings without a real date are left out.
    """
    wide = latest_readings(_readable(_sliced(wide_lines, "line_id", WIDE_STATION_LAYOUT), WIDE_STATION_LAYOUT))
    finite = lambda t: F.when(~F.isnan(t) & (F.abs(t) != float("inf")), t.cast("double"))
    celsius = lambda t: (finite(t) - 32) * 5 / 9
    present = lambda t: F.when(t != -float(MISSING_MARKER), finite(t))
    rows = lambda readings, value: readings.select(
        "station", calendar_day(F.col("date")).alias("date"), *(value(F.col(t)).alias(t) for t in ("t_max", "t_min"))
    )
    return rows(latest_weather_readings(lines), present).unionByName(rows(wide, celsius)).where("date is not null")


def station_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_readings(line_table(spark, tables_dir, TABLE), line_table(spark, tables_dir, WIDE_TABLE))


def record_hot_days(lines: DataFrame) -> DataFrame:
    """(date, temperature, station, previous): days hotter than all earlier ones, over all stations.

    ``previous`` is the record until then, NULL for the first day measured. On a tie the first station counts.
    """
    days = measured_days(lines).groupBy("day").agg(F.min(F.struct((-F.col("t_max")).alias("below"), "station")).alias("top"))
    days = days.select("day", (-F.col("top.below")).alias("temperature"), "top.station")
    days = with_previous_max(days, "day", "temperature", F.year("day"))
    records = days.where(F.col("previous").isNull() | (F.col("temperature") > F.col("previous")))
    return records.select(F.col("day").alias("date"), "temperature", "station", "previous")


def record_hot_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_hot_days(line_table(spark, tables_dir, TABLE))


def heat_waves(lines: DataFrame, hot: float = HOT_ABOVE, min_days: int = 3) -> DataFrame:
    """(station, first_day, last_day, days, peak): runs of at least ``min_days`` calendar days above ``hot``.

    Only the current reading of a station and day counts. The missing marker and NaN are not
    hot, and a day without a reading ends a run. A station has one row a day, so its window is small.
    """
    days = measured_days(lines).where(F.col("t_max") > hot)
    place = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", place)).groupBy("station", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("t_max").alias("peak"),
    )
    return runs.where(F.col("days") >= min_days).drop("run")


def hot_cold_days_wide_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot and cold days of station files in the second layout."""
    lines = line_table(spark, tables_dir, WIDE_TABLE)
    return hot_cold_days(lines, layout=WIDE_LAYOUT, hot=WIDE_HOT_ABOVE, cold=WIDE_COLD_BELOW)


def heat_waves_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heat_waves(line_table(spark, tables_dir, TABLE))


def hot_cold_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_cold_days(_lines(spark, tables_dir))


def hot_cold_days_by_station_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_cold_days_by_station(_lines(spark, tables_dir))


def hot_cold_day_counts_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_cold_day_counts_by_month(_lines(spark, tables_dir))


def hot_cold_report_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_cold_report_lines(_lines(spark, tables_dir))


def parse_weather_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_weather_readings(_lines(spark, tables_dir))


def weather_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_rejects(_lines(spark, tables_dir))


def latest_weather_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_weather_readings(_lines(spark, tables_dir))


def weather_corrections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_corrections(_lines(spark, tables_dir))


def weather_daily_extremes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_daily_extremes(_lines(spark, tables_dir))


def weather_missing_value_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_missing_value_counts(_lines(spark, tables_dir))


# Reference SQL (DuckDB) ----------------------------------------------------

_NUMBER = r"'^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)$'"

SLICED_SQL = f"""
SELECT line_id, file_name, value, length(value) AS line_length,
       substr(value, 1, 5) AS station, substr(value, 7, 8) AS date,
       CASE WHEN regexp_matches(trim(substr(value, 40, 6)), {_NUMBER}) THEN TRY_CAST(trim(substr(value, 40, 6)) AS FLOAT) END AS t_max,
       CASE WHEN regexp_matches(trim(substr(value, 48, 6)), {_NUMBER}) THEN TRY_CAST(trim(substr(value, 48, 6)) AS FLOAT) END AS t_min
FROM weather_lines
"""

PARSE_WEATHER_READINGS_SQL = f"""
SELECT line_id, station, date, t_max, t_min FROM ({SLICED_SQL})
WHERE line_length >= 53 AND t_max IS NOT NULL AND t_min IS NOT NULL
"""

WEATHER_REJECTS_SQL = f"""
SELECT line_id, file_name,
       CASE WHEN line_length < 53 THEN 'short' ELSE 'bad_number' END AS reason, value
FROM ({SLICED_SQL})
WHERE line_length < 53 OR t_max IS NULL OR t_min IS NULL
"""

_LABELLED_SQL = f"""
SELECT line_id, station, date, 'Hot Day' AS label, t_max AS temperature FROM ({PARSE_WEATHER_READINGS_SQL})
WHERE NOT isnan(t_max) AND t_max > 40.0
UNION ALL
SELECT line_id, station, date, 'Cold Day' AS label, t_min AS temperature FROM ({PARSE_WEATHER_READINGS_SQL})
WHERE NOT isnan(t_min) AND t_min < 10.0
"""

HOT_COLD_DAYS_SQL = f"""
SELECT date, label, arg_max(temperature, line_id) AS temperature FROM ({_LABELLED_SQL}) GROUP BY date, label
"""

HOT_COLD_DAYS_BY_STATION_SQL = f"""
SELECT station, date, label, arg_max(temperature, line_id) AS temperature
FROM ({_LABELLED_SQL}) GROUP BY station, date, label
"""

HOT_COLD_DAY_COUNTS_BY_MONTH_SQL = f"""
SELECT substr(date, 1, 6) AS month, label, count(DISTINCT date)::BIGINT AS days
FROM ({HOT_COLD_DAYS_SQL}) GROUP BY month, label
"""

# DuckDB writes a float in the same shortest form as Java for magnitudes from
# 0.001 up to 10^7, the range of temperatures. The text is made before the
# aggregate, which would otherwise drop the sign of a negative zero.
HOT_COLD_REPORT_LINES_SQL = f"""
SELECT date || '   ' || label || chr(9) || '   ' || arg_max(temperature_text, line_id) AS line
FROM (SELECT *, CASE WHEN temperature = 0 AND signbit(temperature) THEN '-0.0'
                     ELSE CAST(temperature AS VARCHAR) END AS temperature_text
      FROM ({_LABELLED_SQL}))
GROUP BY date, label
"""

LATEST_WEATHER_READINGS_SQL = f"""
SELECT station, date, max(line_id) AS line_id, arg_max(t_max, line_id) AS t_max, arg_max(t_min, line_id) AS t_min
FROM ({PARSE_WEATHER_READINGS_SQL}) GROUP BY station, date
"""

WEATHER_CORRECTIONS_SQL = f"""
SELECT station, date, count(*)::BIGINT AS readings,
       count(DISTINCT CAST(t_max AS VARCHAR) || '|' || CAST(t_min AS VARCHAR))::BIGINT AS versions,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM ({PARSE_WEATHER_READINGS_SQL}) GROUP BY station, date HAVING count(*) >= 2
"""

WEATHER_DAILY_EXTREMES_SQL = f"""
SELECT date, count(*)::BIGINT AS stations,
       max(CASE WHEN NOT isnan(t_max) THEN t_max END) AS highest_max,
       min(CASE WHEN NOT isnan(t_min) THEN t_min END) AS lowest_min
FROM ({LATEST_WEATHER_READINGS_SQL}) GROUP BY date
"""

WEATHER_MISSING_VALUE_COUNTS_SQL = """
SELECT substr(value, 1, 5) AS station, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE trim(substr(value, 39, 7)) = '-9999.0')::BIGINT AS missing_max,
       count(*) FILTER (WHERE trim(substr(value, 47, 7)) = '-9999.0')::BIGINT AS missing_min
FROM weather_lines WHERE length(value) >= 53 GROUP BY station
"""

MEASURED_DAYS_SQL = f"""
SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, t_max FROM ({LATEST_WEATHER_READINGS_SQL})
WHERE regexp_full_match(date, '[0-9]{{8}}') AND try_strptime(date, '%Y%m%d') IS NOT NULL AND isfinite(t_max) AND t_max <> 9999
"""

RECORD_HOT_DAYS_SQL = f"""
WITH days AS (SELECT day, max(t_max) AS high, min(station) FILTER (WHERE t_max = top) AS station FROM (
    SELECT *, max(t_max) OVER (PARTITION BY day) AS top FROM ({MEASURED_DAYS_SQL})) GROUP BY day),
known AS (SELECT *, max(high) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous FROM days)
SELECT day AS date, high AS temperature, station, previous FROM known WHERE previous IS NULL OR high > previous
"""

STATION_DRIFT_SQL = f"""
WITH days AS (SELECT *, t_max::DOUBLE - avg(t_max::DOUBLE) OVER (PARTITION BY station, month(day)) AS anomaly FROM ({MEASURED_DAYS_SQL})),
sums AS (
    SELECT station, day, count(*) OVER before AS n1, count(*) OVER whole - count(*) OVER before AS n2, sum(anomaly) OVER before AS sum1,
           sum(anomaly) OVER whole - sum(anomaly) OVER before AS sum2, avg(anomaly * anomaly) OVER whole AS v
    FROM days WINDOW whole AS (PARTITION BY station), before AS (PARTITION BY station ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), cuts AS (SELECT *, sum2 / n2 - sum1 / n1 AS shift, n1 * n2 / (n1 + n2)::DOUBLE * (sum2 / n2 - sum1 / n1) ** 2 / v AS strength
    FROM sums WHERE n1 >= 30 AND n2 >= 30 AND v > 0)
SELECT station, day AS break_date, shift, strength FROM cuts
QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(strength, 6) DESC, day) = 1
"""
