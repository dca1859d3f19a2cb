"""Total order for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def sort_by_key(df: DataFrame, keys: str | Sequence[str | Column]) -> DataFrame:
    """Order rows by ``keys``: text by code point, numbers by value.

    A range-partitioned sort, so it scales, but only worth paying for just before
    a sink that promises sorted output.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*keys)
