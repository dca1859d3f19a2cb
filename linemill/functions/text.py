"""Tokenizers and field splitters as JVM-side regular expressions.

Two tokenizers exist because the word-count and word-length jobs cut text
differently:

* boundary tokens: a maximal run of word characters (Unicode letters, decimal
  digits, underscore) is a token; the text between two words is a token too,
  minus the white space that touches a word; empty pieces are dropped; a line with
  no word character is one token when non-empty. Punctuation therefore counts.
* whitespace tokens: maximal runs of characters other than space, tab, LF, CR
  and form feed (a vertical tab belongs to the token).

The boundary pattern matches tokens directly instead of splitting at ``\\b``:
Java's look-behind misreads letters outside the Basic Multilingual Plane, and
``\\b`` itself changed meaning between JDK releases.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: any Unicode letter, any decimal digit, underscore.
_W = r"[\p{L}\p{Nd}_]"
# Not a word character.
_N = r"[^\p{L}\p{Nd}_]"
# White space as the word-count job sees it: space, tab, LF, VT, FF, CR.
_S = r"[ \t\n\u000B\f\r]"
# Neither a word character nor white space.
_P = r"[^\p{L}\p{Nd}_ \t\n\u000B\f\r]"

BOUNDARY_TOKEN_PATTERN = "|".join(
    [
        f"{_W}+",  # a word
        f"^{_N}*{_P}(?={_S}*{_W})",  # text before the first word, trailing blanks cut
        f"^{_N}+\\z",  # a line without any word character
        f"{_P}(?:{_N}*{_P})?(?={_S}*{_W})",  # text between two words, blanks cut on both sides
        f"{_P}{_N}*\\z",  # text after the last word, leading blanks cut
    ]
)

# Separators of the whitespace tokenizer: space, tab, LF, CR, FF (not VT).
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def boundary_tokens(text: Column) -> Column:
    """Array of boundary tokens of ``text`` in reading order (empty for '')."""
    return F.regexp_extract_all(text, F.lit(BOUNDARY_TOKEN_PATTERN), 0)


def whitespace_tokens(text: Column) -> Column:
    """Array of whitespace-separated tokens of ``text`` in reading order."""
    return F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts it.

    Spark's ``length`` counts code points, so a character outside the Basic
    Multilingual Plane would count 1 instead of 2.
    """
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def split_fields(value: Column, separator: str, drop_trailing_empty: bool = True) -> Column:
    """Split ``value`` on a literal one-character ``separator``.

    With ``drop_trailing_empty`` the result follows Java's ``String.split``:
    trailing empty fields are removed, so ``'9|50|0|1|'`` has four fields.
    Without it every field keeps its position, empty ones included.
    """
    if len(separator) != 1:
        raise ValueError("separator must be one character")
    if drop_trailing_empty:
        value = F.rtrim(value, F.lit(separator))
    return F.split(value, re.escape(separator))
