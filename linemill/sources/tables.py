"""Parquet table sinks: typed tables, their rejects, and keyed tables built from slices."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``; fail if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def next_slice_id(spark: SparkSession, table_dir: str) -> int:
    """One more than the greatest ``batch_id=<n>`` folder under ``table_dir`` (0 if none)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return 0
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return max(ids) + 1 if ids else 0


def append_slice(df: DataFrame, table_dir: str) -> int:
    """Add ``df`` to a sliced table as a new ``batch_id=<n>`` folder; returns n."""
    n = next_slice_id(df.sparkSession, table_dir)
    df.write.mode("errorifexists").parquet(os.path.join(table_dir, f"batch_id={n}"))
    return n
