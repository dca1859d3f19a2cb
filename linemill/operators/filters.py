"""Row filters and predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is empty; white space is not empty."""
    return df.where(F.length(col) > 0)


def tag_thresholds(
    df: DataFrame,
    rules: Sequence[tuple[str, Column, Column]],
    label: str = "label",
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One output row per rule that holds: 0, 1 or several rows per input row.

    Each rule is ``(label, condition, value)``. All rules are checked in a single
    pass over the input; a NULL condition counts as false.
    """
    tagged = F.array(
        *[F.struct(F.lit(name).alias(label), F.when(cond, val).alias(value), cond.alias("_hit")) for name, cond, val in rules]
    )
    hits = F.filter(tagged, lambda r: F.coalesce(r["_hit"], F.lit(False)))
    exploded = df.select(*keep, F.inline(hits))
    return exploded.drop("_hit")


def filter_flag(df: DataFrame, col: str, equals: str = "1") -> DataFrame:
    """Keep rows whose ``col`` equals ``equals`` ignoring case, without trimming."""
    return df.where(F.lower(F.col(col)) == F.lit(equals.lower()))


def validate_field_count(df: DataFrame, count_col: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Split into rows with exactly ``n`` fields and the rest (``valid``, ``rejected``)."""
    ok = F.col(count_col) == n
    return df.where(ok), df.where(~ok)


def skip_malformed(df: DataFrame, required: Sequence[str], extra_ok: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``required`` columns are all present and the rest.

    Parsed columns are NULL when their text did not parse, so "present" means
    "parsed". ``extra_ok`` adds a further condition (a minimum line length, say).
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    if extra_ok is not None:
        ok = ok & F.coalesce(extra_ok, F.lit(False))
    return df.where(ok), df.where(~ok)


def having_at_least(df: DataFrame, col: str, minimum) -> DataFrame:
    """Keep rows whose aggregate ``col`` reaches ``minimum`` (inclusive)."""
    return df.where(F.col(col) >= minimum)
