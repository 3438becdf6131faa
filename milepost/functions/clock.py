"""Column expressions for timetable times and service days.

Times are stored as strings: they are relative to the service day and may exceed 24:00, which no time type supports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import ColumnOrName, as_column, trim_to_null

NIGHT_START_HOUR = 20
NIGHT_END_HOUR = 6

_TIME_PATTERN = r"^ *[0-9]{1,3}:[0-5]?[0-9](:[0-5]?[0-9])? *\z"
_DATE_PATTERN = r"^ *(?!0000)[0-9]{8} *\z"
_SECONDS_PER_DAY = 86400


def _is_time(text: ColumnOrName) -> Column:
    return as_column(text).rlike(_TIME_PATTERN)


def _parse_hours(text: ColumnOrName) -> Column:
    return F.substring_index(text, ":", 1).try_cast("int")


def _extract_minutes_and_seconds(text: ColumnOrName) -> tuple[Column, Column]:
    fields = F.split(F.trim(text), ":")
    return F.get(fields, 1), F.coalesce(F.get(fields, 2), F.lit("0"))


def _is_normalized_time(text: ColumnOrName) -> Column:
    """Check for ``HH:MM:SS`` before 24:00 without a regex, as a fast path for nearly all stop times.

    Strings in this format need no normalization, whether or not their fields are digits.
    """
    text = as_column(text)
    has_colons = (F.locate(":", text) == 3) & (F.locate(":", text, 4) == 6)
    return (
        (F.octet_length(text) == 8)
        & (text >= "0")
        & (text < "24")
        & has_colons
        & ~text.endswith(" ")
    )


def clock_time(text: ColumnOrName) -> Column:
    """Format a time as ``HH:MM:SS`` with hours modulo 24. Blanks become null; other invalid input is only trimmed."""
    fields = (
        (_parse_hours(text) % 24).cast("string"),
        *_extract_minutes_and_seconds(text),
    )
    padded = F.concat_ws(":", *(F.lpad(field, 2, "0") for field in fields))
    return (
        F.when(_is_normalized_time(text), as_column(text))
        .when(_is_time(text), padded)
        .otherwise(trim_to_null(text))
    )


def day_offset(text: ColumnOrName) -> Column:
    """Return the number of whole days since the start of the service day, which ``clock_time`` discards."""
    return (
        F.when(_is_normalized_time(text), 0)
        .when(_is_time(text), (_parse_hours(text) / 24).cast("int"))
        .otherwise(0)
    )


def service_seconds(text: ColumnOrName, days: Column | int = 0) -> Column:
    """Convert a time, offset by ``days``, to seconds since the start of the service day; null for an invalid time."""
    minutes, seconds = (
        field.try_cast("int") for field in _extract_minutes_and_seconds(text)
    )
    return F.when(
        _is_time(text),
        _parse_hours(text) * 3600 + minutes * 60 + seconds + days * _SECONDS_PER_DAY,
    )


def is_night_time(text: ColumnOrName) -> Column:
    """Check whether a time is between 20:00 and 05:59. Returns false for invalid or null input."""
    return F.when(
        _is_time(text),
        ~(_parse_hours(text) % 24).between(NIGHT_END_HOUR, NIGHT_START_HOUR - 1),
    ).otherwise(False)


def service_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null if it is invalid."""
    return F.when(
        as_column(text).rlike(_DATE_PATTERN), F.try_to_date(F.trim(text), "yyyyMMdd")
    )


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
