"""Numbering the lines of raw text files: text files in, a line table out.

Spark reads a text file in splits and keeps no line numbers. Each split's lines
are read in order, so a line's place inside its split follows from
``monotonically_increasing_id`` (consecutive within a task). One aggregate
counts the lines of every split; running sums over the splits (a few rows per
input block, not per line) give each split's first line number within its file
and its first line id overall; a join puts the offsets back on the lines. No
step gathers a file's lines in one task, so a file holding a third of all lines
is numbered by as many tasks as it has splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def land_text_files(spark: SparkSession, path: str, persist: bool = False) -> DataFrame:
    """Line table (line_id, file_name, line_no, value) of the text files at ``path``.

    ``line_no`` counts from 1 within each file; ``line_id`` counts from 1 over all
    files in file-name order, so it ascends in reading order by (file_name,
    line_no). By default the files are read twice (once to count the lines of
    each split, once to number them; a file scan assigns the same row ids both
    times). With ``persist`` they are read once and kept in memory and on disk
    for the life of the returned frame; write the result out and unpersist
    through ``spark.catalog.clearCache()`` when done.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    if persist:
        raw = raw.persist(StorageLevel.MEMORY_AND_DISK)

    splits = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("lines"),
    )
    in_file = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    overall = Window.orderBy("file_name", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "block_start",
        "first_row_id",
        F.coalesce(F.sum("lines").over(in_file), F.lit(0)).alias("file_offset"),
        F.coalesce(F.sum("lines").over(overall), F.lit(0)).alias("global_offset"),
    )
    numbered = raw.join(offsets, ["file_name", "block_start"])
    step = F.col("row_id") - F.col("first_row_id") + 1
    return numbered.select(
        (F.col("global_offset") + step).alias("line_id"),
        "file_name",
        (F.col("file_offset") + step).cast("int").alias("line_no"),
        "value",
    )
