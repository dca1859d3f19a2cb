"""Pipe-separated call detail records: heavy callers and call-minute reports.

A record is ``from_phone|to_phone|call_start|call_end|flag`` with trailing empty
fields dropped. Only records whose flag equals ``1`` (ignoring case, not trimmed,
so `` 1`` does not count) are used, and only their times are read: strictly as
``yyyy-MM-dd HH:mm:ss`` wall-clock times, where an unreadable time fails the
job. Minutes are whole minutes per call, truncated toward zero before summing
(-90 seconds is -1); overlapping and repeated calls are not merged. Phone numbers
are exact text.

The flag filter runs before any time is parsed, so the unflagged records, which
may carry broken times, never fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.checks import require
from linemill.functions.times import (
    epoch_to_date,
    epoch_to_timestamp_ntz,
    lenient_parts,
    timestamp_from_lenient_parts,
    whole_minutes,
)
from linemill.operators.aggregates import approx_distinct_by, sum_by
from linemill.operators.chunks import merged_intervals
from linemill.operators.filters import drop_empty, filter_flag, having_at_least
from linemill.operators.influence import influence
from linemill.operators.transforms import with_columns_once, with_duration_minutes
from linemill.plans.tables import line_table
from linemill.sources.delimited import read_delimited
from linemill.sources.lines import read_line_table, read_lines
from linemill.sources.tables import write_table
from linemill.sources.sinks import write_key_value

TABLE = "call_lines"
FIELDS = ("from_phone", "to_phone", "call_start", "call_end", "flag")
FLAG_COUNTED = "1"
HEAVY_MINUTES = 60


def _records(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return read_delimited(lines, "|", FIELDS, keep=keep, with_field_count=True)


def _is_flagged(flag) -> F.Column:
    return F.coalesce(F.lower(flag) == F.lit(FLAG_COUNTED.lower()), F.lit(False))


def flagged_calls(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flagged records with their times read; fails on an unreadable time.

    Adds ``start_s`` and ``end_s`` (seconds since 1970 of the wall-clock times),
    ``seconds`` (end minus start) and whole ``minutes``. Each time is parsed once.
    """
    rec = filter_flag(_records(lines, keep), "flag", FLAG_COUNTED)
    message = "unreadable time on a flagged call record"
    rec = with_duration_minutes(rec, "call_start", "call_end", seconds=("start_s", "end_s"), message=message)
    return rec.withColumn("seconds", F.col("end_s") - F.col("start_s"))


def parse_call_records(lines: DataFrame) -> DataFrame:
    """Typed table of every record: parsed times (NULL when unreadable), flagged and minutes."""
    rec = _records(lines, ("line_id",))
    rec = with_duration_minutes(rec, "call_start", "call_end", on_error="null", seconds=("start_s", "end_s"))
    return rec.select(
        "line_id",
        "from_phone",
        "to_phone",
        epoch_to_timestamp_ntz(F.col("start_s")).alias("call_start_ts"),
        epoch_to_timestamp_ntz(F.col("end_s")).alias("call_end_ts"),
        "flag",
        _is_flagged(F.col("flag")).alias("flagged"),
        "minutes",
    )


def call_record_quarantine(lines: DataFrame) -> DataFrame:
    """(line_id, file_name, field_count, value) of records with fewer than five fields."""
    rec = _records(lines, ("line_id", "file_name", "value"))
    return rec.where(F.col("field_count") < len(FIELDS)).select("line_id", "file_name", "field_count", "value")


def call_minutes_by_caller(lines: DataFrame) -> DataFrame:
    """(from_phone, calls, minutes) for every caller with a flagged record."""
    return flagged_calls(lines).groupBy("from_phone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("minutes").alias("minutes"),
    )


def heavy_callers(lines: DataFrame, min_minutes: int = HEAVY_MINUTES) -> DataFrame:
    """(from_phone, minutes) of callers whose flagged minutes reach ``min_minutes``."""
    return having_at_least(sum_by(flagged_calls(lines), "from_phone", "minutes"), "minutes", min_minutes)


def daily_call_minutes(lines: DataFrame) -> DataFrame:
    """(from_phone, call_date, calls, minutes); a call belongs wholly to its start day."""
    calls = flagged_calls(lines).withColumn("call_date", epoch_to_date(F.col("start_s")))
    return calls.groupBy("from_phone", "call_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("minutes").alias("minutes"),
    )


def daily_heavy_callers(lines: DataFrame, min_minutes: int = HEAVY_MINUTES) -> DataFrame:
    """(from_phone, call_date, minutes) of caller-days reaching ``min_minutes``."""
    daily = daily_call_minutes(lines).select("from_phone", "call_date", "minutes")
    return having_at_least(daily, "minutes", min_minutes)


def minutes_received_by_callee(lines: DataFrame) -> DataFrame:
    """(to_phone, calls, callers, minutes) per called number; '' is its own group."""
    return flagged_calls(lines).groupBy("to_phone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("from_phone").alias("callers"),
        F.sum("minutes").alias("minutes"),
    )


def call_minutes_by_pair(lines: DataFrame) -> DataFrame:
    """(from_phone, to_phone, calls, minutes) per caller and called number over flagged calls.

    Partial sums per task absorb a hot caller before the shuffle on the pair.
    """
    return flagged_calls(lines).groupBy("from_phone", "to_phone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("minutes").alias("minutes"),
    )


def approx_callers_per_callee(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(to_phone, callers_estimate): HyperLogLog sketch distinct callers per called number.

    Times are not needed, so none are parsed.
    """
    rec = filter_flag(_records(lines, ()), "flag", FLAG_COUNTED)
    return approx_distinct_by(rec, "to_phone", "from_phone", "callers_estimate", lg_config_k=lg_config_k)


def negative_duration_calls(lines: DataFrame) -> DataFrame:
    """(line_id, from_phone, seconds, minutes) of flagged calls that end before they start."""
    calls = flagged_calls(lines, keep=("line_id",))
    return calls.where(F.col("seconds") < 0).select("line_id", "from_phone", "seconds", "minutes")


def call_flag_counts(lines: DataFrame) -> DataFrame:
    """(flag, lines, counted): lines per exact flag text and whether the heavy-caller job uses them."""
    out = _records(lines, ()).groupBy("flag").agg(F.count(F.lit(1)).alias("lines"))
    return out.withColumn("counted", _is_flagged(F.col("flag")))


def duplicate_call_lines(lines: DataFrame) -> DataFrame:
    """(value, copies, first_line_id) of record texts delivered two or more times."""
    out = lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
    return out.where(F.col("copies") >= 2)


def heavy_callers_lenient(lines: DataFrame, min_minutes: int = HEAVY_MINUTES) -> DataFrame:
    """(from_phone, minutes) with lenient time reading in the session time zone.

    Times are read leniently (``2030-02-30`` rolls over to 2 March, unpadded fields
    and trailing text are accepted) as wall-clock times in the session time zone,
    so a call across a daylight-saving change gains or loses an hour, as on a
    machine whose local clock observes it. A flagged time that does not even
    start with six numbers still fails the job.
    """
    rec = filter_flag(_records(lines, ()), "flag", FLAG_COUNTED)
    rec = with_columns_once(rec, {"start_p": lenient_parts(F.col("call_start")), "end_p": lenient_parts(F.col("call_end"))})
    rec = with_columns_once(
        rec,
        {
            "start_t": timestamp_from_lenient_parts(F.col("start_p")),
            "end_t": timestamp_from_lenient_parts(F.col("end_p")),
        },
    )
    start, end = F.col("start_t"), F.col("end_t")
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    seconds = require(start.isNotNull() & end.isNotNull(), seconds, "unreadable time on a flagged call record",
                      F.concat_ws("|", "call_start", "call_end"))
    totals = rec.groupBy("from_phone").agg(F.sum(whole_minutes(seconds)).alias("minutes"))
    return having_at_least(totals, "minutes", min_minutes)


def run_parse_call_records(spark: SparkSession, lines_path: str, typed_path: str, quarantine_path: str) -> None:
    """Write the typed call table of a line table and, apart, lines with fewer than five fields."""
    lines = read_line_table(spark, lines_path)
    write_table(parse_call_records(lines), typed_path)
    write_table(call_record_quarantine(lines), quarantine_path)


def run_heavy_callers(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read call files, write ``from_phone<TAB>minutes`` sorted by phone; fail if the output exists."""
    write_key_value(heavy_callers(read_lines(spark, input_path)), output_path, "from_phone", "minutes")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, TABLE)


def peak_concurrent_calls(lines: DataFrame) -> DataFrame:
    """(call_date, peak_calls, peak_at): the most flagged calls in progress at once on each day, and since when.

    Repeated records count once. A call lasts up to, but not including, its end, and counts on every
    day it touches. Begins and ends are summed by second first, so a day's window has at most 86,401 rows.
    """
    day_s = 86_400
    calls = flagged_calls(lines).dropDuplicates(list(FIELDS)).where("end_s > start_s")
    days = F.sequence(F.floor(F.col("start_s") / day_s), F.floor((F.col("end_s") - 1) / day_s))
    calls = calls.select("start_s", "end_s", F.explode(days).alias("day"))
    begin = F.greatest("start_s", F.col("day") * day_s)
    end = F.least("end_s", (F.col("day") + 1) * day_s)
    change = lambda second, by: F.struct(second.alias("second"), F.lit(by).alias("change"))
    changes = calls.select("day", F.inline(F.array(change(begin, 1), change(end, -1))))
    changes = changes.groupBy("day", "second").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    top = changes.withColumn("calls", running).groupBy("day").agg(F.max(F.struct("calls", (-F.col("second")).alias("before"))).alias("top"))
    return top.select(
        epoch_to_date(F.col("day") * day_s).alias("call_date"),
        F.col("top.calls").alias("peak_calls"),
        epoch_to_timestamp_ntz(-F.col("top.before")).alias("peak_at"),
    )


def influential_callers(lines: DataFrame) -> DataFrame:
    """(phone, contacts, score): how well connected each number is, where well-connected contacts count for more.

    Any flagged call links two numbers, whoever called and however often. Times are not needed, so none are parsed.
    """
    rec = filter_flag(_records(lines, ()), "flag", FLAG_COUNTED)
    linked = drop_empty(drop_empty(rec, "from_phone"), "to_phone")
    return influence(linked, "from_phone", "to_phone").withColumnRenamed("node", "phone")


def influential_callers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return influential_callers(line_table(spark, tables_dir, TABLE))


def caller_busy_periods(lines: DataFrame) -> DataFrame:
    """(from_phone, busy_from, busy_to, calls): when each caller's line was in use without a break.

    Repeated records count once, and calls that end at or before their start are left out. Calls that overlap
    or follow each other within the second belong to one period, also across midnight.
    """
    # times are read strictly and all flags are the same, so these four tell records apart like their texts; calls
    # that start together meet in one shuffle, which also serves to merge them
    used = flagged_calls(lines).where("end_s > start_s").select("from_phone", "to_phone", "start_s", "end_s")
    used = used.repartition("from_phone", "start_s").distinct()
    busy = merged_intervals(used, ["from_phone"], "start_s", "end_s", chunk=86_400)
    return busy.select(
        "from_phone",
        epoch_to_timestamp_ntz(F.col("start")).alias("busy_from"),
        epoch_to_timestamp_ntz(F.col("end")).alias("busy_to"),
        F.col("intervals").alias("calls"),
    )


def caller_busy_periods_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return caller_busy_periods(line_table(spark, tables_dir, TABLE))


def peak_concurrent_calls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_concurrent_calls(line_table(spark, tables_dir, TABLE))


def parse_call_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_call_records(_lines(spark, tables_dir))


def call_record_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_record_quarantine(_lines(spark, tables_dir))


def heavy_callers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_callers(_lines(spark, tables_dir))


def call_minutes_by_caller_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_minutes_by_caller(_lines(spark, tables_dir))


def daily_call_minutes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_call_minutes(_lines(spark, tables_dir))


def daily_heavy_callers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_heavy_callers(_lines(spark, tables_dir))


def minutes_received_by_callee_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minutes_received_by_callee(_lines(spark, tables_dir))


def call_minutes_by_pair_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_minutes_by_pair(_lines(spark, tables_dir))


def approx_callers_per_callee_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_callers_per_callee(_lines(spark, tables_dir))


def negative_duration_calls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_duration_calls(_lines(spark, tables_dir))


def call_flag_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_flag_counts(_lines(spark, tables_dir))


def duplicate_call_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_call_lines(_lines(spark, tables_dir))


def heavy_callers_lenient_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_callers_lenient(_lines(spark, tables_dir))


# Reference SQL (DuckDB) ----------------------------------------------------

_TIME = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"

CALL_RECORDS_SQL = rf"""
SELECT line_id, p[1] AS from_phone, p[2] AS to_phone, p[5] AS flag,
       CASE WHEN regexp_full_match(p[3], {_TIME}) THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S') END AS call_start_ts,
       CASE WHEN regexp_full_match(p[4], {_TIME}) THEN try_strptime(p[4], '%Y-%m-%d %H:%M:%S') END AS call_end_ts,
       coalesce(lower(p[5]) = '1', false) AS flagged
FROM (SELECT line_id, string_split(regexp_replace(value, '\|+$', ''), '|') AS p FROM call_lines)
"""

PARSE_CALL_RECORDS_SQL = f"""
SELECT line_id, from_phone, to_phone, call_start_ts, call_end_ts, flag, flagged,
       trunc(date_diff('second', call_start_ts, call_end_ts) / 60)::BIGINT AS minutes
FROM ({CALL_RECORDS_SQL})
"""

_FLAGGED_SQL = f"""
SELECT line_id, from_phone, to_phone, call_start_ts,
       date_diff('second', call_start_ts, call_end_ts) AS seconds,
       trunc(date_diff('second', call_start_ts, call_end_ts) / 60)::BIGINT AS minutes
FROM ({CALL_RECORDS_SQL}) WHERE flagged
"""

CALL_MINUTES_BY_CALLER_SQL = f"""
SELECT from_phone, count(*)::BIGINT AS calls, sum(minutes)::BIGINT AS minutes FROM ({_FLAGGED_SQL}) GROUP BY from_phone
"""

HEAVY_CALLERS_SQL = f"""
SELECT from_phone, sum(minutes)::BIGINT AS minutes FROM ({_FLAGGED_SQL}) GROUP BY from_phone HAVING sum(minutes) >= 60
"""

DAILY_CALL_MINUTES_SQL = f"""
SELECT from_phone, CAST(call_start_ts AS DATE) AS call_date, count(*)::BIGINT AS calls, sum(minutes)::BIGINT AS minutes
FROM ({_FLAGGED_SQL}) GROUP BY from_phone, call_date
"""

DAILY_HEAVY_CALLERS_SQL = f"""
SELECT from_phone, call_date, minutes FROM ({DAILY_CALL_MINUTES_SQL}) WHERE minutes >= 60
"""

MINUTES_RECEIVED_BY_CALLEE_SQL = f"""
SELECT to_phone, count(*)::BIGINT AS calls, count(DISTINCT from_phone)::BIGINT AS callers, sum(minutes)::BIGINT AS minutes
FROM ({_FLAGGED_SQL}) GROUP BY to_phone
"""

CALL_MINUTES_BY_PAIR_SQL = f"""
SELECT from_phone, to_phone, count(*)::BIGINT AS calls, sum(minutes)::BIGINT AS minutes
FROM ({_FLAGGED_SQL}) GROUP BY from_phone, to_phone
"""

NEGATIVE_DURATION_CALLS_SQL = f"""
SELECT line_id, from_phone, seconds::BIGINT AS seconds, minutes FROM ({_FLAGGED_SQL}) WHERE seconds < 0
"""

CALL_FLAG_COUNTS_SQL = f"""
SELECT flag, count(*)::BIGINT AS lines, coalesce(lower(flag) = '1', false) AS counted FROM ({CALL_RECORDS_SQL}) GROUP BY flag
"""

CALL_RECORD_QUARANTINE_SQL = r"""
SELECT line_id, file_name, len(p)::INTEGER AS field_count, value
FROM (SELECT line_id, file_name, value, string_split(regexp_replace(value, '\|+$', ''), '|') AS p FROM call_lines)
WHERE len(p) < 5
"""

DUPLICATE_CALL_LINES_SQL = """
SELECT value, count(*)::BIGINT AS copies, min(line_id) AS first_line_id FROM call_lines GROUP BY value HAVING count(*) >= 2
"""

CALLER_BUSY_PERIODS_SQL = f"""
WITH used AS (
    SELECT from_phone, epoch(call_start_ts)::BIGINT AS s, epoch(call_end_ts)::BIGINT AS e FROM ({CALL_RECORDS_SQL})
    JOIN (SELECT min(line_id) AS line_id FROM (
        SELECT line_id, string_split(regexp_replace(value, '\\|+$', ''), '|')[1:5] AS record FROM call_lines
    ) GROUP BY record) USING (line_id)
    WHERE flagged AND call_end_ts > call_start_ts
), marked AS (
    SELECT *, max(e) OVER (PARTITION BY from_phone ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM used
), numbered AS (
    SELECT *, sum((reach IS NULL OR s > reach)::INTEGER) OVER (PARTITION BY from_phone ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS period
    FROM marked
)
SELECT from_phone, make_timestamp(min(s) * 1000000) AS busy_from, make_timestamp(max(e) * 1000000) AS busy_to, count(*) AS calls
FROM numbered GROUP BY from_phone, period
"""
