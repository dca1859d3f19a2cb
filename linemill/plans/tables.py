"""Locating the line tables in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linemill.sources.lines import read_line_table


def line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The line table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return read_line_table(spark, os.path.join(tables_dir, f"{name}.parquet"))
