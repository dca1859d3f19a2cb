"""DataFrame-to-DataFrame building blocks of the jobs."""

from linemill.operators.aggregates import (
    approx_distinct_by,
    count_by,
    count_distinct_by,
    count_invalid,
    last_by,
    max_by_key,
    mean_by,
    sum_by,
)
from linemill.operators.filters import (
    drop_empty,
    filter_flag,
    having_at_least,
    skip_malformed,
    tag_thresholds,
    validate_field_count,
)
from linemill.operators.graph import reachability
from linemill.operators.ordering import sort_by_key
from linemill.operators.text import tokenize_boundaries, tokenize_whitespace
from linemill.operators.transforms import (
    cast_columns,
    encrypt_columns,
    format_report,
    with_columns_once,
    with_duration_minutes,
)

__all__ = [
    "approx_distinct_by",
    "cast_columns",
    "count_by",
    "count_distinct_by",
    "count_invalid",
    "drop_empty",
    "encrypt_columns",
    "filter_flag",
    "format_report",
    "having_at_least",
    "last_by",
    "max_by_key",
    "mean_by",
    "reachability",
    "skip_malformed",
    "sort_by_key",
    "sum_by",
    "tag_thresholds",
    "tokenize_boundaries",
    "tokenize_whitespace",
    "validate_field_count",
    "with_columns_once",
    "with_duration_minutes",
]
