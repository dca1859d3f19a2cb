"""Grouped aggregates.

Every aggregate here is decomposable, so Spark combines partial results on the map
side before the shuffle: a key holding a third of all rows sends one partial row
per task, not its rows. Exact distinct counts shuffle on (key, value) first and
then on key, which spreads a hot key's values over all partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """64-bit sum of ``col`` per key."""
    return df.groupBy(*_keys(keys)).agg(F.sum(F.col(col).cast("long")).alias(name or col))


def max_by_key(df: DataFrame, keys: str | Sequence[str], col: str, floor=None, name: str | None = None) -> DataFrame:
    """Maximum of ``col`` per key, raised to ``floor`` when one is given."""
    top = F.max(col)
    if floor is not None:
        top = F.greatest(top, F.lit(floor).cast(df.schema[col].dataType))
    return df.groupBy(*_keys(keys)).agg(top.alias(name or col))


def mean_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """True mean of ``col`` per key in double precision.

    Spark merges (sum, count) partials, so the result does not depend on how the
    input is split, unlike a mean of partial means.
    """
    return df.groupBy(*_keys(keys)).agg(F.avg(F.col(col).cast("double")).alias(name or col))


def count_distinct_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL ``col`` values per key."""
    return df.groupBy(*_keys(keys)).agg(F.count_distinct(col).alias(name or col))


def approx_distinct_by(
    df: DataFrame,
    keys: str | Sequence[str],
    col: str,
    name: str | None = None,
    lg_config_k: int = 14,
    buckets: int = 16,
) -> DataFrame:
    """Estimated number of distinct non-NULL ``col`` values per key, as a double.

    Uses Spark's HyperLogLog sketches (Apache DataSketches). A key with few values
    keeps a list of value hashes, which counts small groups almost exactly; a
    large key switches to 2^lg_config_k registers (16 KiB at the default 14, a
    relative standard error of about 0.8%), however many values it holds.

    Values are first split into ``buckets`` by their hash and sketched per (key,
    bucket); the bucket sketches hold disjoint values, so their union is the key's
    sketch. A key present in every map task (or the single group of a global
    estimate) then merges its partial sketches on that many reducers instead of one.
    """
    keys = _keys(keys) if keys else []
    sketch = F.hll_sketch_agg(F.col(col), lg_config_k)
    bucket = F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).alias("_bucket")
    partial = df.groupBy(*keys, bucket).agg(sketch.alias("_sketch"))
    merged = partial.groupBy(*keys) if keys else partial.groupBy()
    estimate = F.hll_sketch_estimate(F.hll_union_agg(F.col("_sketch")))
    return merged.agg(estimate.cast("double").alias(name or col))


def last_by(df: DataFrame, keys: str | Sequence[str], col: str | Sequence[str], order: str, name: str | None = None) -> DataFrame:
    """Per key, the value(s) of the row with the greatest ``order``.

    ``first``/``last`` depend on row order, which a shuffle does not keep;
    ``max_by`` over a unique ordering column is deterministic.
    """
    cols = [col] if isinstance(col, str) else list(col)
    aggs = [F.max_by(c, order).alias(name if (name and len(cols) == 1) else c) for c in cols]
    return df.groupBy(*_keys(keys)).agg(*aggs)


def count_invalid(df: DataFrame, is_valid: Column, name: str = "invalid_records") -> DataFrame:
    """One row: the number of rows where ``is_valid`` is false over the whole input.

    Computed as data rather than with an accumulator or ``observe``, so a task
    retried after a lost executor cannot count twice.
    """
    return df.agg(F.count_if(~is_valid).alias(name))
