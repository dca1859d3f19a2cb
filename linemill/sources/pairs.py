"""Whitespace-separated pairs, several per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.checks import require
from linemill.functions.text import whitespace_tokens
from linemill.operators.transforms import with_columns_once


def read_pairs(
    lines: DataFrame,
    first: str = "key",
    second: str = "value",
    *,
    keep: Sequence[str] = ("line_id",),
    text: str = "value",
) -> DataFrame:
    """One row per pair of whitespace tokens: tokens 1-2 are pair 1, 3-4 pair 2, ...

    Adds ``pair_no`` (from 1), ``first`` and ``second`` as text. Blank lines give no
    rows. A line with an odd number of tokens fails the job: the check sits inside
    the exploded array, so no optimisation can skip it.
    """
    carried = [c for c in keep if c in lines.columns]
    narrow = with_columns_once(lines.select(*dict.fromkeys(carried + [text])), {"_tokens": whitespace_tokens(F.col(text))})
    tokens = F.col("_tokens")
    n = F.size(tokens)
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(n / 2, F.lit(1)).cast("int")),
        lambda i: F.struct(
            i.alias("pair_no"),
            F.get(tokens, 2 * i - 2).alias(first),
            F.get(tokens, 2 * i - 1).alias(second),
        ),
    )
    pairs = F.when(n == 0, F.array().cast(pairs_type(first, second))).otherwise(pairs)
    checked = require(n % 2 == 0, pairs, "odd number of tokens on line", F.col(text))
    return narrow.select(*carried, F.inline(checked))


def pairs_type(first: str, second: str) -> str:
    return f"array<struct<pair_no:int,{first}:string,{second}:string>>"
