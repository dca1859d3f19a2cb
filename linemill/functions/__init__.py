"""Column expressions shared by the operators and jobs."""

from linemill.functions.checks import require
from linemill.functions.crypto import aes_ecb_base64, check_key, key_column
from linemill.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    float_text,
    java_trim,
    parse_decimal,
    parse_int,
)
from linemill.functions.text import (
    BOUNDARY_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    boundary_tokens,
    split_fields,
    utf16_length,
    whitespace_tokens,
)
from linemill.functions.times import (
    epoch_to_date,
    epoch_to_timestamp_ntz,
    parse_epoch_seconds,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    seconds_between,
    whole_minutes,
)

__all__ = [
    "BOUNDARY_TOKEN_PATTERN",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "WHITESPACE_TOKEN_PATTERN",
    "aes_ecb_base64",
    "boundary_tokens",
    "check_key",
    "epoch_to_date",
    "epoch_to_timestamp_ntz",
    "float_text",
    "key_column",
    "java_trim",
    "parse_decimal",
    "parse_epoch_seconds",
    "parse_int",
    "parse_timestamp_lenient",
    "parse_timestamp_strict",
    "require",
    "seconds_between",
    "split_fields",
    "utf16_length",
    "whitespace_tokens",
    "whole_minutes",
]
