"""Fixed-width records: fields by character range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import java_trim


def read_fixed_width(
    lines: DataFrame,
    layout: Mapping[str, tuple[int, int, bool]],
    *,
    keep: Sequence[str] = ("line_id",),
    text: str = "value",
) -> DataFrame:
    """Slice ``text`` into named fields.

    ``layout`` maps a field name to ``(start, end, trim)``: a 0-based, end-exclusive
    character range and whether to trim blanks. Spark's ``substring`` silently
    shortens a slice that runs past the end of a line, so ``line_length`` is added
    for callers that must reject short lines.
    """
    value = F.col(text)
    cols = [F.col(c) for c in keep if c in lines.columns]
    for name, (start, end, trim) in layout.items():
        piece = F.substring(value, start + 1, end - start)
        cols.append((java_trim(piece) if trim else piece).alias(name))
    cols.append(F.length(value).alias("line_length"))
    return lines.select(*cols)
