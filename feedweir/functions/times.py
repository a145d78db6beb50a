"""Date and timestamp expressions. Days and hours are UTC, regardless of the session time zone.

Ingestion parses leniently and keeps every row with a parseable date. Reports that sort readings
by time use the ``exact_`` functions, which accept only complete, well-formed timestamps.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from feedweir.functions.numbers import DECIMAL, matches, parse_as

HOUR = 3_600
DAY = 86_400

# Epoch seconds at the start of years 1 and 10000; other tools can't read dates outside this range.
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def date_from_text(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` as a date, returning null if invalid.

    Anything after a full date followed by a space or ``T`` is ignored, including a zone offset.
    The year may have a sign or leading zeros, but must be between 1 and 9999.
    """
    day = text.try_cast("date")
    return when(
        unix_date(day).between(_MIN_EPOCH_SECOND // DAY, _END_EPOCH_SECOND // DAY - 1),
        day,
    )


def _parse_nanos_fast(text: Column) -> Column:
    """Parse typical 19-digit values as bigint, which is several times faster than as double."""
    return when(
        (octet_length(text) == 19) & text.startswith("1"), text.try_cast("bigint")
    )


def timestamp_from_nanos(nanos: Column) -> Column:
    """Convert a decimal number of epoch nanoseconds to a timestamp, returning null if invalid.

    This uses double precision, so roughly the last 128 ns of a day round up to the next day.
    """
    text = nanos.cast("string")
    fallback_nanos = parse_as(text, rf"\s*{DECIMAL}\s*", "double")
    seconds = coalesce(_parse_nanos_fast(text).cast("double"), fallback_nanos) / 1e9
    return when(
        (seconds >= _MIN_EPOCH_SECOND) & (seconds < _END_EPOCH_SECOND),
        seconds.cast("timestamp"),
    )


def slot(instant: Column, interval_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket for a timestamp, counted from the epoch."""
    return floor(unix_seconds(instant) / interval_seconds)


def date_from_timestamp(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(instant, DAY).cast("int"))


def hour_start(instant: Column) -> Column:
    return timestamp_seconds(slot(instant, HOUR) * HOUR)


def second_of_day(instant: Column) -> Column:
    return pmod(unix_seconds(instant), lit(DAY))


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return parse_as(text, _ISO_DATE, "date")


def exact_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null if invalid."""
    utc_timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(matches(text, rf"{_ISO_DATE} \d\d:\d\d:\d\d"), utc_timestamp)


def exact_nanos(text: Column) -> Column:
    """Parse plausible epoch nanoseconds (19 digits, 2001 to 2033) as bigint, else return null."""
    nanos = _parse_nanos_fast(text)
    return when(nanos >= 10**18, nanos)


def nanos_to_seconds(nanos: Column) -> Column:
    """Convert integer epoch nanoseconds to a timestamp, truncated to whole seconds."""
    return timestamp_seconds(call_function("div", nanos, lit(10**9)))
