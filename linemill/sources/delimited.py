"""Delimited records: fields by position, no quoting, no header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import split_fields
from linemill.operators.transforms import with_columns_once


def read_delimited(
    lines: DataFrame,
    separator: str,
    fields: Sequence[str | None],
    *,
    drop_trailing_empty: bool = True,
    keep: Sequence[str] = ("line_id",),
    text: str = "value",
    with_field_count: bool = False,
) -> DataFrame:
    """Split ``text`` on ``separator`` and name the fields by position.

    ``fields`` names positions 1, 2, ...; a ``None`` entry skips a position. A field
    beyond the end of the line is NULL, fields past the last name are ignored.
    ``drop_trailing_empty`` follows Java's ``String.split`` (``'a|b||'`` has two
    fields); turn it off to keep every position, empty ones included. The columns
    in ``keep`` are carried through; ``field_count`` is added on request.
    """
    carried = [c for c in keep if c in lines.columns]
    narrow = lines.select(*dict.fromkeys(carried + [text]))
    split = with_columns_once(narrow, {"_parts": split_fields(F.col(text), separator, drop_trailing_empty)})
    parts = F.col("_parts")
    cols = [F.col(c) for c in carried]
    cols += [F.get(parts, i).alias(name) for i, name in enumerate(fields) if name is not None]
    if with_field_count:
        cols.append(F.size(parts).alias("field_count"))
    return split.select(*cols)
