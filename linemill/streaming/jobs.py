"""Streaming jobs: each ``start_*`` starts a query, each ``read_*`` reads its current result.

All jobs take a source folder of line-table Parquet files, an output folder and a
checkpoint folder. By default a job processes everything available and stops
(``availableNow``); pass ``processing_time`` (for example ``'1 minute'``) to keep
it running. Restarting with the same checkpoint folder resumes exactly where the
previous run stopped.

State lives in Spark's state store, partitioned by the grouping key: a key that
holds a third of all lines is still one small state row (a count, a sum, a
latest value), since every aggregate here is decomposable. The exact distinct
count keeps one state row per (track, user) pair, spread over all partitions.
Large states should use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemill.functions.times import epoch_to_date
from linemill.operators.aggregates import count_by
from linemill.operators.text import tokenize_boundaries
from linemill.plans import calls, listens, patients, weather
from linemill.streaming.changelog import changelog_writer, read_changelog
from linemill.streaming.sources import line_stream

LATENESS = "7 days"


def _start(df: DataFrame, mode: str, checkpoint_dir: str, writer, processing_time: str | None, name: str) -> StreamingQuery:
    w = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(writer)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


# Word counts ---------------------------------------------------------------


def start_word_count(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Running count per boundary token; each batch publishes the tokens it changed."""
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    counts = count_by(tokenize_boundaries(lines, keep=()), "word")
    return _start(counts, "update", checkpoint_dir, changelog_writer(output_dir), processing_time, "word_count")


def read_word_count(spark: SparkSession, output_dir: str) -> DataFrame:
    """(word, count) as of the last completed batch."""
    return read_changelog(spark, output_dir, ["word"], ["word", "count"])


# Listening log -------------------------------------------------------------


def start_unique_listeners(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Exact distinct listeners per track: (track, user) pairs are deduplicated in state
    first, so a user heard again in a later batch does not count twice."""
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    pairs = listens.valid_listens(lines).dropDuplicates(["track_id", "user_id"])
    counts = pairs.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
    return _start(counts, "update", checkpoint_dir, changelog_writer(output_dir), processing_time, "unique_listeners")


def read_unique_listeners(spark: SparkSession, output_dir: str) -> DataFrame:
    """(track_id, listeners) as of the last completed batch."""
    return read_changelog(spark, output_dir, ["track_id"], ["track_id", "listeners"])


def start_listen_invalid_count(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Running job-wide count of invalid records; the published figure never decreases."""
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    parsed = listens.parse_listen_log(lines, keep=())
    total = parsed.agg(F.count_if(~F.col("valid")).alias("invalid_records"))
    return _start(total, "update", checkpoint_dir, changelog_writer(output_dir), processing_time, "listen_invalid_count")


def start_listening_log_jobs(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the distinct-listener job and the invalid-record count on one source.

    Outputs go to ``<output_dir>/listeners`` and ``<output_dir>/invalid``, with
    checkpoints beside each other under ``checkpoint_dir``.
    """
    listeners = start_unique_listeners(
        spark, source_dir, f"{output_dir}/listeners", f"{checkpoint_dir}/listeners", max_files_per_trigger, processing_time
    )
    invalid = start_listen_invalid_count(
        spark, source_dir, f"{output_dir}/invalid", f"{checkpoint_dir}/invalid", max_files_per_trigger, processing_time
    )
    return listeners, invalid


def read_listen_invalid_count(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row (invalid_records) as of the last completed batch."""
    return read_changelog(spark, output_dir, [], ["invalid_records"])


# Call records --------------------------------------------------------------


def start_heavy_callers(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    min_minutes: int = calls.HEAVY_MINUTES, max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running flagged minutes per caller. Each batch publishes the callers it changed
    with ``heavy`` telling whether they are in the set now, so callers entering and
    leaving the set (after a negative call) are both visible."""
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    totals = calls.flagged_calls(lines).groupBy("from_phone").agg(F.sum("minutes").alias("minutes"))
    writer = changelog_writer(output_dir, lambda b: b.withColumn("heavy", F.col("minutes") >= min_minutes))
    return _start(totals, "update", checkpoint_dir, writer, processing_time, "heavy_callers")


def read_heavy_callers(spark: SparkSession, output_dir: str) -> DataFrame:
    """(from_phone, minutes) of callers in the heavy set as of the last completed batch."""
    latest = read_changelog(spark, output_dir, ["from_phone"], ["from_phone", "minutes", "heavy"])
    return latest.where("heavy").select("from_phone", "minutes")


def _daily_call_windows(spark: SparkSession, source_dir: str, lateness: str, max_files_per_trigger: int | None) -> DataFrame:
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    flagged = calls.flagged_calls(lines).withColumn("event_time", F.timestamp_seconds(F.col("start_s")))
    return (
        flagged.withWatermark("event_time", lateness)
        .groupBy("from_phone", F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("minutes").alias("minutes"))
    )


def _daily_rows(windows: DataFrame) -> DataFrame:
    return windows.select("from_phone", epoch_to_date(F.unix_seconds("window.start")).alias("call_date"), "calls", "minutes")


def start_daily_call_minutes(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    lateness: str = LATENESS, max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Flagged calls and minutes per caller and start day, in event time.

    The event time of a call is its start (wall-clock time read as UTC) and the
    watermark trails the greatest start seen by ``lateness``: every line at most
    that late counts. Days are one-day tumbling windows of the event time; a
    day's state is dropped once the watermark passes the end of the day, i.e.
    once the stream has passed it by ``lateness``, and its last published row is
    then final. Each batch publishes the caller-days it changed, so the current
    result always includes the days still open. The window is the only time key,
    so the state key stays small.
    """
    daily = _daily_call_windows(spark, source_dir, lateness, max_files_per_trigger)
    writer = changelog_writer(output_dir, _daily_rows)
    return _start(daily, "update", checkpoint_dir, writer, processing_time, "daily_call_minutes")


def start_final_daily_call_minutes(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    lateness: str = LATENESS, max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Append each caller-day's row exactly once, when the day becomes final.

    Same rule as ``start_daily_call_minutes``, in append mode to Parquet files
    (Spark's file sink commits each batch once). A day appears only after the
    stream has passed its end by ``lateness``, so the most recent days are not
    written until later lines arrive; read them with ``read_final_daily_call_minutes``.
    """
    rows = _daily_rows(_daily_call_windows(spark, source_dir, lateness, max_files_per_trigger))
    w = (
        rows.writeStream.queryName("final_daily_call_minutes").format("parquet").outputMode("append")
        .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def read_final_daily_call_minutes(spark: SparkSession, output_dir: str) -> DataFrame:
    """(from_phone, call_date, calls, minutes) of the caller-days written as final."""
    return spark.read.parquet(output_dir).select("from_phone", "call_date", "calls", "minutes")


def read_daily_call_minutes(spark: SparkSession, output_dir: str) -> DataFrame:
    """(from_phone, call_date, calls, minutes): the latest published row per caller-day."""
    cols = ["from_phone", "call_date", "calls", "minutes"]
    return read_changelog(spark, output_dir, ["from_phone", "call_date"], cols)


# Weather readings ----------------------------------------------------------


def start_hot_cold_days(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Hot and cold day labels; per (date, label) the state keeps the value of the
    greatest line_id, so a correction arriving later replaces the earlier value
    and an older line arriving late does not."""
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    labelled = weather.labelled_readings(lines, "line_id", ("date", "line_id"))
    latest = labelled.groupBy("date", "label").agg(
        F.max_by("temperature", "line_id").alias("temperature"),
        F.max("line_id").alias("line_id"),
    )
    return _start(latest, "update", checkpoint_dir, changelog_writer(output_dir), processing_time, "hot_cold_days")


def read_hot_cold_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """(date, label, temperature) as of the last completed batch."""
    return read_changelog(spark, output_dir, ["date", "label"], ["date", "label", "temperature"])


def start_latest_weather_readings(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert arriving readings into a table keyed by (station, date).

    Each batch is collapsed to its latest reading per key and written as one
    slice of the table; reading the table keeps the greatest line_id per key
    (``read_current_readings``). The rule is idempotent and order-free, so a
    replayed batch changes nothing and a smaller line_id never wins. No state is
    kept between batches.
    """
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    writer = changelog_writer(table_dir, lambda b: weather.latest_weather_readings(b))
    w = lines.writeStream.queryName("latest_weather_readings").option("checkpointLocation", checkpoint_dir)
    w = w.foreachBatch(writer)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def read_current_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """(station, date, line_id, t_max, t_min): the current reading per station and day."""
    return weather.read_readings_table(spark, table_dir)


# Patient records -----------------------------------------------------------


def start_deidentify_records(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, key: bytes | str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Pseudonymise arriving patient lines into Parquet files, exactly once.

    Spark's file sink commits each batch's files in a log beside the output, so a
    batch replayed after a failure never adds its rows twice.
    """
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    rows = patients.deidentify_records(lines, key)
    w = (
        rows.writeStream.queryName("deidentify_records").format("parquet").outputMode("append")
        .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def read_deidentified(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed pseudonymised rows."""
    return spark.read.parquet(output_dir).select(*patients.FIELDS)
