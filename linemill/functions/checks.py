"""Failing a job from inside a plan.

Catalyst prunes columns that nothing reads, so a check must live in an expression
whose value the job uses (the exploded array, the filtered flag, the aggregated
number). ``require`` returns the value itself when the condition holds and raises
otherwise, which keeps the check attached to the data it guards. ``require_rows``
puts the check into a filter, which no choice of columns removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(ok: Column, value: Column, message: str, detail: Column | None = None) -> Column:
    """``value`` where ``ok`` is true; raise ``message`` (plus ``detail``) otherwise.

    A NULL ``ok`` counts as a failure, so a missing field cannot slip through.
    """
    text = F.lit(message) if detail is None else F.concat(F.lit(message + ": "), F.coalesce(detail.cast("string"), F.lit("NULL")))
    return F.when(ok, value).otherwise(F.raise_error(text))


def require_rows(df: DataFrame, ok: Column, message: str, detail: Column | None = None) -> DataFrame:
    """``df``, failing the job if any row breaks ``ok``, whichever columns are read afterwards."""
    return df.where(require(ok, F.lit(True), message, detail))
