"""Birth date parsing and date arithmetic independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    pmod,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    trim,
    trunc,
    unix_seconds,
    when,
    year,
)

from idweave.schema import DEFAULT_BIRTH_DATE

EARLIEST_BIRTH_DATE = date(1900, 1, 1)

# End of the reporting period, fixed so that reruns are reproducible.
AS_OF_DATE = date(2021, 8, 31)

# Regexes for the accepted date formats, mapped to their year-month-day replacements.
_DATE_FORMATS = {
    r"^(\d{4})([-/])(\d\d?)\2(\d\d?)\z": "$1-$3-$4",
    r"^(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",
    r"^(\d\d?)/(\d\d?)/(\d{4})\z": "$3-$1-$2",
}

_SECONDS_PER_DAY = 86400


def standard_birth_date(text: Column, as_of: date = AS_OF_DATE) -> Column:
    """Parse a birth date, ignoring any time component; return null if malformed, invalid or out of range."""
    date_str = substring_index(substring_index(trim(text), " ", 1), "T", 1)
    candidates = [
        when(date_str.rlike(regex), regexp_replace(date_str, regex, repl))
        for regex, repl in _DATE_FORMATS.items()
    ]
    parsed = coalesce(*candidates).try_cast("date")
    return when(
        parsed.between(date_literal(EARLIEST_BIRTH_DATE), date_literal(as_of)), parsed
    )


def are_dates_compatible(a: Column, b: Column) -> Column:
    """Check whether two birth dates could belong to the same person.

    Dates are compatible if either is unknown, at most one component differs, or day and month are swapped.
    """
    placeholder = date_literal(DEFAULT_BIRTH_DATE)
    is_unknown = a.isNull() | b.isNull() | (a == placeholder) | (b == placeholder)
    n_equal = sum((part(a) == part(b)).cast("int") for part in (year, month, F.day))
    is_swapped = (year(a) == year(b)) & (month(a) == F.day(b)) & (F.day(a) == month(b))
    return is_unknown | (n_equal >= 2) | is_swapped


def date_conflict_type(a: Column, b: Column) -> Column:
    """Classify the mismatch between two different but compatible birth dates."""
    return (
        when(a.isNull() | b.isNull(), "missing")
        .when(date_literal(DEFAULT_BIRTH_DATE).isin(a, b), "placeholder")
        .when(year(a) != year(b), "year")
        .when(F.day(a) == F.day(b), "month")
        .when(month(a) == month(b), "day")
        .otherwise("swapped")
    )


def date_literal(day: date) -> Column:
    """Build a date literal from an ISO string to avoid time zone conversion."""
    return lit(day.isoformat()).cast("date")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a constant timestamp that supports predicate pushdown."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * _SECONDS_PER_DAY))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return trunc(utc_date(timestamp), "week")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    seconds = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    time_str = format_string(
        " %02d:%02d:%02d", floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )
    return concat(utc_date(timestamp).cast("string"), time_str)
