"""Column-wise rewrites of whole tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.checks import require, require_rows
from linemill.functions.crypto import aes_ecb_base64, key_column
from linemill.functions.numbers import parse_decimal, parse_int
from linemill.functions.times import CALL_TIME_FORMAT, parse_epoch_seconds, whole_minutes

_INTEGRAL = {"int", "bigint", "long", "smallint", "tinyint"}


def with_columns_once(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """Add ``cols``, each evaluated exactly once per row.

    Catalyst substitutes a column's expression into every filter that uses it
    when it pushes the filter below the projection, so a costly parse referenced
    by a filter and by the output runs several times per row. A one-row
    ``inline`` is a generator, which filters cannot be pushed through: the values
    are computed once and later steps read them as plain columns.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def cast_columns(df: DataFrame, types: Mapping[str, str], on_error: str = "fail") -> DataFrame:
    """Type text columns as integers or floating numbers.

    Text must be a decimal integer (integral types) or a decimal number (float,
    double). With ``on_error='fail'`` a bad value fails the job; with ``'null'``
    it becomes NULL, for ``skip_malformed`` to separate.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    cols = {}
    for name, dtype in types.items():
        text = F.col(name)
        cols[name] = parse_int(text, dtype) if dtype in _INTEGRAL else parse_decimal(text, dtype)
        if on_error == "fail":
            df = require_rows(df, cols[name].isNotNull(), f"column {name} is not a valid {dtype}", text)
    return df.withColumns(cols)


def with_duration_minutes(
    df: DataFrame, start: str, end: str, fmt: str = CALL_TIME_FORMAT, minutes: str = "minutes", on_error: str = "fail",
    seconds: tuple[str, str] | None = None, message: str = "unreadable call time",
) -> DataFrame:
    """Add the whole minutes from ``start`` to ``end``, truncated toward zero per row.

    Times are read strictly as ``fmt`` with no time zone, each once. With ``on_error='fail'``
    an unreadable time fails the job with ``message``, whichever columns are read afterwards; with ``'null'``
    the minutes are NULL. ``seconds`` names two columns that keep the times, in seconds since 1970.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    t0, t1 = seconds or ("_start_s", "_end_s")
    df = with_columns_once(df, {t0: parse_epoch_seconds(F.col(start), fmt), t1: parse_epoch_seconds(F.col(end), fmt)})
    if on_error == "fail":
        check = (F.col(t0).isNotNull() & F.col(t1).isNotNull(), message, F.concat_ws("|", start, end))
        df = require_rows(df, *check)
        # also in the times, as a later filter on them may drop missing ones before the check above
        df = df.withColumns({t: require(check[0], F.col(t), *check[1:]) for t in (t0, t1)})
    df = df.withColumn(minutes, whole_minutes(F.col(t1) - F.col(t0)))
    return df if seconds else df.drop(t0, t1)


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes | str) -> DataFrame:
    """Replace ``cols`` by deterministic AES-128-ECB ciphertext in Base64.

    The key must be 16 bytes. It appears neither in plans nor in logs; NULL stays NULL and the empty string is encrypted too.
    """
    secret = key_column(df.sparkSession, key)
    return df.withColumns({c: aes_ecb_base64(F.col(c), secret) for c in cols})


def format_report(df: DataFrame, key_cols: Sequence[str], value: str, gap: int = 3, key: str = "key", text: str = "value") -> DataFrame:
    """Lay out a result as report columns: key parts joined by ``gap`` spaces, value indented by ``gap``."""
    pad = " " * gap
    return df.select(
        F.concat_ws(pad, *[F.col(c).cast("string") for c in key_cols]).alias(key),
        F.concat(F.lit(pad), F.col(value).cast("string")).alias(text),
    )
