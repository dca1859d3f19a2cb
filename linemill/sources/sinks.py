"""Text sinks: one line per record, written sorted, never over an existing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.ordering import sort_by_key


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def write_lines(df: DataFrame, path: str, line: str | Column = "line", sort_by: Sequence[str | Column] = ()) -> None:
    """Write one text line per row, sorted by ``sort_by``; fail if ``path`` exists."""
    if sort_by:
        df = sort_by_key(df, sort_by)
    df.select(_as_text(line).alias("value")).write.mode("errorifexists").text(path)


def write_key_value(df: DataFrame, path: str, key: str | Column, value: str | Column, sort: bool = True) -> None:
    """Write ``key<TAB>value`` lines sorted by the key's natural order.

    Text keys sort by code point (Spark's binary collation), numeric keys by value.
    Fails if ``path`` exists.
    """
    line = F.concat_ws("\t", _as_text(key), _as_text(value))
    write_lines(df, path, line, [key] if sort else [])


def write_delimited(df: DataFrame, path: str, separator: str = ",", columns: Sequence[str] | None = None) -> None:
    """Write whole records joined by ``separator``, without header or quoting.

    ``concat_ws`` would skip NULLs and shift later fields, so NULL is written as ''.
    No row order is promised. Fails if ``path`` exists.
    """
    names = list(columns or df.columns)
    line = F.concat_ws(separator, *[F.coalesce(_as_text(c), F.lit("")) for c in names])
    write_lines(df, path, line)
