"""Incremental versions of the jobs, for line files that keep arriving.

Sources are folders of line-table Parquet files (``line_id, file_name, line_no,
value``), read with Structured Streaming. Every job keeps its progress and state
in a checkpoint folder, so a stopped job resumes where it left off without losing
or double-counting a line.

Aggregating jobs publish a *changelog*: each micro-batch appends the rows it
changed to ``<output>/batch_id=<n>``. A batch replayed after a failure appends
identical rows again, so a replay is harmless. The current result is the latest
row per key (``read_changelog``).
"""

from linemill.streaming.changelog import changelog_writer, read_changelog
from linemill.streaming.jobs import (
    read_current_readings,
    read_deidentified,
    start_daily_call_minutes,
    read_final_daily_call_minutes,
    start_deidentify_records,
    start_final_daily_call_minutes,
    start_heavy_callers,
    start_hot_cold_days,
    start_latest_weather_readings,
    start_listen_invalid_count,
    start_listening_log_jobs,
    start_unique_listeners,
    start_word_count,
    read_daily_call_minutes,
    read_heavy_callers,
    read_hot_cold_days,
    read_listen_invalid_count,
    read_unique_listeners,
    read_word_count,
)
from linemill.streaming.sources import line_stream, run_until_caught_up

__all__ = [
    "changelog_writer",
    "line_stream",
    "read_changelog",
    "read_current_readings",
    "read_daily_call_minutes",
    "read_deidentified",
    "read_final_daily_call_minutes",
    "read_heavy_callers",
    "read_hot_cold_days",
    "read_listen_invalid_count",
    "read_unique_listeners",
    "read_word_count",
    "run_until_caught_up",
    "start_daily_call_minutes",
    "start_deidentify_records",
    "start_final_daily_call_minutes",
    "start_heavy_callers",
    "start_hot_cold_days",
    "start_latest_weather_readings",
    "start_listen_invalid_count",
    "start_listening_log_jobs",
    "start_unique_listeners",
    "start_word_count",
]
