"""Line sources.

A *line table* has one row per physical line of a headerless text file:

    line_id   BIGINT  unique, ascending in reading order (by file, then line)
    file_name STRING  the file that holds the line
    line_no   INT     1-based line number in that file
    value     STRING  the text without its line break

Jobs read either a line table stored as Parquet (``read_line_table``) or plain
text files (``read_lines``). Text files carry no line numbers, so ``read_lines``
gives each line a ``line_pos`` struct that orders lines as they were read; jobs
that keep "the last line seen" take the name of their ordering column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("line_id", "file_name", "line_no", "value")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A line table stored as Parquet at ``path`` (a file or a folder)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_lines(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """One row per line of the text files at ``path`` (file, folder or glob).

    Columns: ``file_name`` and ``value``. With ``with_position``, also
    ``line_pos``, a struct that sorts in reading order (file, byte offset of the
    split, row within the split), for jobs that keep the last line seen.
    """
    df = spark.read.text(path)
    cols = [F.col("_metadata.file_path").alias("file_name")]
    if with_position:
        cols.append(
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block_start"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("line_pos")
        )
    return df.select(*cols, F.col("value"))
