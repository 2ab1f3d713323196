"""UTC timestamp arithmetic, parsing and formatting.

All calculations use microseconds since the epoch, so results are independent of the session and
system time zones.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_FRACTION = r"(\.\d{1,9})?"
_ZONE = r"(Z|[+-]\d\d:\d\d)?"
_ISO_EXTENDED = rf"\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d{_FRACTION})?{_ZONE})?"
_ISO_COMPACT = rf"\d{{8}}T\d{{6}}{_FRACTION}{_ZONE}"
_ISO_PATTERN = rf"\A(?!0000)({_ISO_EXTENDED}|{_ISO_COMPACT})\z"
_ISO_WITH_SECONDS = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d{_FRACTION}"

# Applied in order to fill in missing separators, time of day, seconds and time zone.
_ISO_NORMALIZATION_RULES = (
    (r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3T$4:$5:"),
    (r"^.{10}$", "$0T00:00"),
    (r"^.{16}(?!:)", "$0:00"),
    (r"^.{19}[.\d]*$", "$0Z"),
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def micros_to_units(microseconds: Column | str, unit: timedelta) -> Column:
    """Convert microseconds to a whole number of ``unit``, truncating toward zero."""
    return call_function("div", microseconds, lit(to_micros(unit)))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``, truncating toward zero."""
    return micros_to_units(elapsed_micros(start, end), SECOND)


def floor_micros(microseconds: Column, width: timedelta) -> Column:
    """Round ``microseconds`` down to a multiple of ``width``."""
    return microseconds - pmod(microseconds, lit(to_micros(width)))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned window of the given width that contains ``timestamp``."""
    return timestamp_micros(floor_micros(unix_micros(timestamp), width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(
        micros_to_units(floor_micros(unix_micros(timestamp), DAY), DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return micros_to_units(
        pmod(unix_micros(timestamp), lit(to_micros(DAY))), HOUR
    ).cast("int")


def utc_week(timestamp: Column | str) -> Column:
    """Return the week start date (Monday) in UTC."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, or null if it is invalid. The time zone defaults to UTC.

    Accepts a date, a date and time separated by ``T`` or a space, and the compact
    ``YYYYMMDDTHHMMSS``. The format is validated first because Spark's cast would also accept a bare year
    or a bare time of day.
    """
    normalized = text
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return (
        when(text.rlike(rf"{_ISO_WITH_SECONDS}(Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(rf"{_ISO_WITH_SECONDS}\z"), concat(text, lit("Z")))
        .when(text.rlike(_ISO_PATTERN), normalized)
        .try_cast("timestamp")
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, with six fractional digits unless they are all zero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    epoch_micros = unix_micros(timestamp)
    fraction = pmod(epoch_micros, lit(to_micros(SECOND)))
    formatted = timestamp_add("MICROSECOND", epoch_micros - fraction, epoch).cast(
        "string"
    )
    return when(fraction == 0, formatted).otherwise(
        concat(formatted, lit("."), lpad(fraction.cast("string"), 6, "0"))
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp like :func:`format_timestamp`, with a ``T`` between date and time."""
    return replace(format_timestamp(timestamp), lit(" "), lit("T"))
