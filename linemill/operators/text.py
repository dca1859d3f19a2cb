"""Corpus tokenizers: one row per token occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import boundary_tokens, utf16_length, whitespace_tokens


def tokenize_boundaries(
    df: DataFrame,
    text: str = "value",
    keep: Sequence[str] = ("line_id",),
    word: str = "word",
    position: str | None = None,
    split_pattern: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Word-boundary tokens of ``text``; ``position`` (from 1) numbers them per row.

    ``split_pattern`` replaces the built-in tokens by the non-empty pieces of a
    Java-regex split (for example ``\\s*\\b\\s*``, whose ``\\b`` depends on the JDK).
    With ``multiline``, a text holding line breaks is cut into lines (at CRLF, CR
    or LF) first, so no punctuation token spans two lines; positions then count
    within each line, numbered by ``line_in_text`` from 1.
    """
    carried = [c for c in keep if c in df.columns]
    if multiline:
        lines = df.select(*carried, F.posexplode(F.split(F.col(text), r"\r\n|\r|\n")).alias("_line", "_text"))
        lines = lines.withColumn("line_in_text", F.col("_line") + 1).drop("_line")
        return tokenize_boundaries(
            lines, "_text", keep=[*carried, "line_in_text"], word=word, position=position, split_pattern=split_pattern
        )
    if split_pattern is None:
        tokens = boundary_tokens(F.col(text))
    else:
        tokens = F.filter(F.split(F.col(text), split_pattern), lambda t: F.length(t) > 0)
    if position is None:
        return df.select(*carried, F.explode(tokens).alias(word))
    out = df.select(*carried, F.posexplode(tokens).alias("_pos", word))
    return out.select(*carried, (F.col("_pos") + 1).alias(position), word)


def tokenize_whitespace(
    df: DataFrame,
    text: str = "value",
    keep: Sequence[str] = ("line_id",),
    word: str = "word",
    length: str | None = "length",
    position: str | None = None,
) -> DataFrame:
    """Whitespace tokens of ``text`` with their UTF-16 ``length``."""
    carried = [c for c in keep if c in df.columns]
    tokens = whitespace_tokens(F.col(text))
    if position is None:
        out = df.select(*carried, F.explode(tokens).alias(word))
        cols = [*carried, word]
    else:
        out = df.select(*carried, F.posexplode(tokens).alias("_pos", word))
        out = out.withColumn(position, F.col("_pos") + 1).drop("_pos")
        cols = [*carried, position, word]
    if length:
        out = out.withColumn(length, utf16_length(F.col(word)))
        cols.append(length)
    return out.select(*cols)
