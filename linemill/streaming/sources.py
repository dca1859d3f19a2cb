"""Streaming line sources and a helper to process everything available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, value STRING"


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of line-table rows from Parquet files arriving in ``source_dir``.

    ``max_files_per_trigger`` bounds the size of a micro-batch; files are taken
    in arrival (modification time) order.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
