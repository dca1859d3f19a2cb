"""Pipe-separated listening log: listeners per track, plays, invalid records.

A record is ``user_id|track_id|f3|f4|f5``. Trailing empty fields are dropped
first (``9|50|0|1|`` has four fields). user_id and track_id are 32-bit integers
with leading zeros ignored (``007`` is 7); a line with fewer than two fields or a
non-integer id fails the job. A record is valid when it has exactly five fields;
invalid records are skipped and counted.

Every line passes the id check, valid or not: the check is part of the
validity flag that every query filters or counts on, so no optimisation can
drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.checks import require, require_rows
from linemill.functions.numbers import parse_int
from linemill.operators.aggregates import approx_distinct_by, count_by, count_distinct_by, count_invalid
from linemill.operators.filters import validate_field_count
from linemill.operators.transforms import with_columns_once
from linemill.plans.tables import line_table
from linemill.sources.delimited import read_delimited
from linemill.sources.lines import read_line_table, read_lines
from linemill.sources.tables import write_table
from linemill.sources.sinks import write_key_value

TABLE = "listen_lines"
FIELD_COUNT = 5


def parse_listen_log(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """(line_id, user_id, track_id, field_count, valid), one row per line."""
    rec = read_delimited(lines, "|", ("user_text", "track_text"), keep=keep + ("value",), with_field_count=True)
    rec = with_columns_once(rec, {"user_id": parse_int(F.col("user_text")), "track_id": parse_int(F.col("track_text"))})
    ids_ok = (F.col("field_count") >= 2) & F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
    message = "listen record without two integer ids"
    rec = require_rows(rec, ids_ok, message, F.col("value"))
    # also in the count, as a later filter on it may be applied before the check above
    count = require(ids_ok, F.col("field_count").cast("int"), message, F.col("value"))
    rec = rec.select(*keep, "user_id", "track_id", count.alias("field_count"))
    return rec.withColumn("valid", F.col("field_count") == FIELD_COUNT)


def valid_listens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(user_id, track_id) of valid records."""
    valid, _ = validate_field_count(parse_listen_log(lines, keep=keep), "field_count", FIELD_COUNT)
    return valid.select(*keep, "user_id", "track_id")


def invalid_listen_lines(lines: DataFrame) -> DataFrame:
    """(line_id, file_name, field_count, value) of records skipped for not having five fields."""
    parsed = parse_listen_log(lines, keep=("line_id", "file_name", "value"))
    _, rejected = validate_field_count(parsed, "field_count", FIELD_COUNT)
    return rejected.select("line_id", "file_name", "field_count", "value")


def unique_listeners(lines: DataFrame) -> DataFrame:
    """(track_id, listeners): exact distinct users per track over valid records."""
    return count_distinct_by(valid_listens(lines), "track_id", "user_id", "listeners")


def listen_invalid_count(lines: DataFrame) -> DataFrame:
    """One row (invalid_records): records without exactly five fields over the whole input."""
    return count_invalid(parse_listen_log(lines, keep=()), F.col("valid"))


def invalid_listens_by_file(lines: DataFrame) -> DataFrame:
    """(file_name, lines, invalid_records) per file."""
    parsed = parse_listen_log(lines, keep=("file_name",))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("invalid_records"),
    )


def track_play_counts(lines: DataFrame) -> DataFrame:
    """(track_id, plays, listeners) over valid records."""
    return valid_listens(lines).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
    )


def tracks_per_user(lines: DataFrame) -> DataFrame:
    """(user_id, plays, tracks) over valid records."""
    return valid_listens(lines).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
    )


def user_track_plays(lines: DataFrame) -> DataFrame:
    """(user_id, track_id, plays) over valid records."""
    return count_by(valid_listens(lines), ["user_id", "track_id"], "plays")


def approx_unique_listeners(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(track_id, listeners_estimate): HyperLogLog sketch distinct users per track."""
    return approx_distinct_by(valid_listens(lines), "track_id", "user_id", "listeners_estimate", lg_config_k=lg_config_k)


def approx_tracks_per_user(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(user_id, tracks_estimate): HyperLogLog sketch distinct tracks per user."""
    return approx_distinct_by(valid_listens(lines), "user_id", "track_id", "tracks_estimate", lg_config_k=lg_config_k)


def run_parse_listen_log(spark: SparkSession, lines_path: str, valid_path: str, invalid_path: str) -> DataFrame:
    """Write valid records of a line table as a typed table and invalid lines apart.

    Returns the one-row invalid-record count.
    """
    lines = read_line_table(spark, lines_path)
    parsed = parse_listen_log(lines)
    write_table(parsed.where("valid").select("line_id", "user_id", "track_id"), valid_path)
    write_table(invalid_listen_lines(lines), invalid_path)
    return listen_invalid_count(lines)


def run_unique_listeners(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read log files, write ``track_id<TAB>listeners`` sorted by track_id; fail if the output exists.

    Returns the one-row invalid-record count of the same input, as data.
    """
    lines = read_lines(spark, input_path)
    write_key_value(unique_listeners(lines), output_path, "track_id", "listeners")
    return listen_invalid_count(lines)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, TABLE)


def parse_listen_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_listen_log(_lines(spark, tables_dir))


def invalid_listen_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_listen_lines(_lines(spark, tables_dir))


def unique_listeners_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_listeners(_lines(spark, tables_dir))


def listen_invalid_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listen_invalid_count(_lines(spark, tables_dir))


def invalid_listens_by_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_listens_by_file(_lines(spark, tables_dir))


def track_play_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_play_counts(_lines(spark, tables_dir))


def tracks_per_user_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks_per_user(_lines(spark, tables_dir))


def user_track_plays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_track_plays(_lines(spark, tables_dir))


def approx_unique_listeners_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_listeners(_lines(spark, tables_dir))


def approx_tracks_per_user_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_tracks_per_user(_lines(spark, tables_dir))


# Reference SQL (DuckDB) ----------------------------------------------------

PARSE_LISTEN_LOG_SQL = r"""
SELECT line_id, CAST(p[1] AS INTEGER) AS user_id, CAST(p[2] AS INTEGER) AS track_id,
       len(p)::INTEGER AS field_count, len(p) = 5 AS valid
FROM (SELECT line_id, string_split(regexp_replace(value, '\|+$', ''), '|') AS p FROM listen_lines)
"""

_VALID_SQL = f"SELECT user_id, track_id FROM ({PARSE_LISTEN_LOG_SQL}) WHERE valid"

UNIQUE_LISTENERS_SQL = f"""
SELECT track_id, count(DISTINCT user_id)::BIGINT AS listeners FROM ({_VALID_SQL}) GROUP BY track_id
"""

LISTEN_INVALID_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_records FROM ({PARSE_LISTEN_LOG_SQL})
"""

INVALID_LISTENS_BY_FILE_SQL = r"""
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE len(string_split(regexp_replace(value, '\|+$', ''), '|')) <> 5)::BIGINT AS invalid_records
FROM listen_lines GROUP BY file_name
"""

INVALID_LISTEN_LINES_SQL = r"""
SELECT line_id, file_name, len(p)::INTEGER AS field_count, value
FROM (SELECT line_id, file_name, value, string_split(regexp_replace(value, '\|+$', ''), '|') AS p FROM listen_lines)
WHERE len(p) <> 5
"""

TRACK_PLAY_COUNTS_SQL = f"""
SELECT track_id, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners FROM ({_VALID_SQL}) GROUP BY track_id
"""

TRACKS_PER_USER_SQL = f"""
SELECT user_id, count(*)::BIGINT AS plays, count(DISTINCT track_id)::BIGINT AS tracks FROM ({_VALID_SQL}) GROUP BY user_id
"""

USER_TRACK_PLAYS_SQL = f"""
SELECT user_id, track_id, count(*)::BIGINT AS plays FROM ({_VALID_SQL}) GROUP BY user_id, track_id
"""
