"""Readers that turn raw lines into typed tables, and text sinks."""

from linemill.sources.delimited import read_delimited
from linemill.sources.fixed_width import read_fixed_width
from linemill.sources.landing import land_text_files
from linemill.sources.lines import LINE_COLUMNS, read_line_table, read_lines
from linemill.sources.pairs import read_pairs
from linemill.sources.sinks import write_delimited, write_key_value, write_lines
from linemill.sources.tables import append_slice, write_table

__all__ = [
    "land_text_files",
    "append_slice",
    "write_table",
    "LINE_COLUMNS",
    "read_delimited",
    "read_fixed_width",
    "read_line_table",
    "read_lines",
    "read_pairs",
    "write_delimited",
    "write_key_value",
    "write_lines",
]
