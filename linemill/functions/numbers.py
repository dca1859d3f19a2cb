"""Strict number parsing and Java-compatible number text.

Spark's casts are more forgiving than the record formats allow (they trim
blanks, read ``'7.0'`` as a float only, accept ``'inf'`` and hex floats), so each
parser first checks the text against the format and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, digits, leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, then NaN, Infinity, or digits with an
# optional fraction and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\z"


def parse_int(text: Column, dtype: str = "int") -> Column:
    """Integer value of ``text``, or NULL when it is not a decimal integer or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_decimal(text: Column, dtype: str = "double") -> Column:
    """Floating value of ``text`` (``float`` or ``double``), or NULL when it is not a decimal number.

    The cast parses the text straight to the target width, so a 32-bit value is
    rounded once, as Java's ``Float.parseFloat`` does.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))


# Characters Java's String.trim removes: U+0000 to U+0020.
_JAVA_BLANKS = "".join(chr(c) for c in range(0x21))


def java_trim(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020, as Java's ``String.trim``."""
    return F.btrim(text, F.lit(_JAVA_BLANKS))


def float_text(value: Column) -> Column:
    """Text of a 32-bit float as Java writes it: ``41.5``, ``9999.0``, ``1.0E7``.

    Plain notation with at least one fractional digit from 0.001 up to 10^7,
    scientific notation outside that range.
    """
    return value.cast("float").cast("string")
