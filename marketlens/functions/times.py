"""Wall-clock time arithmetic. Timestamps are timezone-naive, so every day has 24 hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, last_day, lit, when

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION_PATTERN = r"(\.[0-9]{1,9})?"


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. `lit` alone would interpret a `datetime` in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return fractional days from `start` to `end`, independent of the session time zone."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def whole_days(start: Column, end: Column) -> Column:
    """Return the floor of `elapsed_days`: -2 hours gives -1, and 23 hours gives 0."""
    return floor(elapsed_days(start, end))


def parse_timestamp(text: Column, fractions: bool = False) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS` or `YYYY-MM-DD`, returning null for any other input.

    A plain cast would also accept truncated input such as `2024-03` and fill in the missing fields.
    Set `fractions` to allow fractional seconds.
    """
    pattern = rf"\A{_DATE_PATTERN}( {_TIME_OF_DAY_PATTERN}{_FRACTION_PATTERN if fractions else ''})?\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def month_end(timestamp: Column) -> Column:
    """Return the last day of the calendar month containing `timestamp`."""
    return last_day(timestamp.cast("date"))
