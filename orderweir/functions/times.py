"""Timestamp arithmetic and formatting in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    regexp_replace,
    replace,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
)

from orderweir.functions.numbers import floor_div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# UTC offset and zone ID appended to every timestamp string in a document.
GMT_SUFFIX = "Z[GMT]"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are rejected as they are machine-dependent."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return lit(dt)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing a timestamp."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index."""
    return timestamp_micros(bucket * to_micros(width))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def millis_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in whole milliseconds, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def add_millis(timestamp: Column, millis: Column) -> Column:
    """Add milliseconds to a timestamp, returning null on overflow."""
    delta_micros = try_multiply(millis.cast("long"), lit(1000))
    return timestamp_micros(try_add(unix_micros(timestamp), delta_micros))


def iso_gmt_of_wall_time(wall_time: Column) -> Column:
    """Render a zoneless timestamp or a date, taken as UTC, like `2024-03-10T02:30:00.12Z[GMT]`.

    Seconds always show. The fraction is cut after the millisecond and has no trailing zeros.
    """
    # Casting preserves the wall-clock time; `date_format` would shift times that fall into a
    # daylight-saving gap in the session time zone.
    text = wall_time.cast("timestamp_ntz").cast("string")
    trimmed = regexp_replace(text, r"(\.\d{0,2}[1-9])\d*|\.\d+", "$1")
    return concat(replace(trimmed, lit(" "), lit("T")), lit(GMT_SUFFIX))


def _micros_to_iso_gmt(epoch_micros: Column) -> Column:
    elapsed = expr("INTERVAL '0.000001' SECOND") * epoch_micros
    return iso_gmt_of_wall_time(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed)


def iso_gmt(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string in GMT."""
    return _micros_to_iso_gmt(unix_micros(timestamp))


def iso_gmt_of_millis(epoch_millis: Column) -> Column:
    """Format epoch milliseconds as an ISO string in GMT; null if outside the timestamp range."""
    return _micros_to_iso_gmt(try_multiply(epoch_millis.cast("long"), lit(1000)))
