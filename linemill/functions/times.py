"""Time parsing and call durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_epoch_seconds(text: Column, fmt: str = CALL_TIME_FORMAT) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the wall-clock time ``text``, or NULL.

    The text is read strictly as ``fmt`` and as a UTC time, whatever the session
    time zone: a ``Z`` is appended and parsed as the offset, so one parse gives a
    zone-free instant. Impossible dates (``2030-02-30``), unpadded fields,
    trailing text and signed years of five digits give NULL: ``fmt`` has one letter
    for each character, and the text must be as long.
    """
    time = F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X")))
    return F.when(F.length(text) == len(fmt), time)


def epoch_to_timestamp_ntz(seconds: Column) -> Column:
    """TIMESTAMP_NTZ wall-clock time of a count of seconds since 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_to_date(seconds: Column) -> Column:
    """Calendar date of a count of seconds since 1970-01-01 00:00:00."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def parse_timestamp_strict(text: Column, fmt: str = CALL_TIME_FORMAT) -> Column:
    """Wall-clock time of ``text`` as TIMESTAMP_NTZ, or NULL when it does not match ``fmt``.

    The result carries no time zone, so durations do not depend on the session's.
    """
    return epoch_to_timestamp_ntz(parse_epoch_seconds(text, fmt))


# Blanks may stand before each number.
_LENIENT = r"^[ \t]*\d+-[ \t]*\d+-[ \t]*\d+ [ \t]*\d+:[ \t]*\d+:[ \t]*\d+"


def lenient_parts(text: Column) -> Column:
    """Array of the six numbers at the start of a ``y-M-d H:m:s`` text, or NULL.

    One regular-expression match per text; the parts are then split on the
    separators.
    """
    head = F.regexp_extract(text, _LENIENT, 0)
    return F.when(head != "", F.split(F.btrim(head, F.lit(" \t")), r"[ \t]*[- :][ \t]*"))


def timestamp_from_lenient_parts(parts: Column) -> Column:
    """Instant of six ``lenient_parts`` read as a wall-clock time in the session time zone.

    Out-of-range fields roll over (``2030-02-30`` is 2 March, hour 25 is the next
    day), as a lenient calendar does.
    """
    year, month, day, hour, minute, second = [F.get(parts, i).try_cast("int") for i in range(6)]
    start_of_year = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    wall = F.timestamp_add("MONTH", month - 1, start_of_year)
    wall = F.timestamp_add("DAY", day - 1, wall)
    wall = F.timestamp_add("SECOND", hour * 3600 + minute * 60 + second, wall)
    return wall.cast("timestamp")


def parse_timestamp_lenient(text: Column) -> Column:
    """Instant of a ``y-M-d H:m:s`` text read leniently in the session time zone.

    Unpadded fields are accepted, text after the seconds is ignored and
    out-of-range fields roll over. NULL when the text does not start with six
    numbers in that shape.
    """
    return timestamp_from_lenient_parts(lenient_parts(text))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def whole_minutes(seconds: Column) -> Column:
    """Seconds divided by 60, truncated toward zero: -90 seconds is -1 minute."""
    return F.call_function("div", seconds, F.lit(60)).cast("long")
