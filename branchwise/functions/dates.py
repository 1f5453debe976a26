"""Parsing and comparison of wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with an optional HH:mm:ss. A plain cast would also accept "2024" or padded strings.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# English month abbreviations, hardcoded to keep labels locale-independent.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_lenient(text: Column) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is missing or invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_strict(text: Column) -> Column:
    """Like :func:`parse_lenient`, but fail the query on an invalid date and report its value."""
    parse_error = F.raise_error(F.format_string("unreadable date '%s'", text))
    return F.coalesce(parse_lenient(text), F.when(~is_missing_date(text), parse_error))


def is_missing_date(text: Column) -> Column:
    """Return whether ``text`` is null or empty."""
    return text.isNull() | (text == "")


def is_invalid_date(text: Column) -> Column:
    """Return whether ``text`` is non-empty but cannot be parsed as a date."""
    return ~is_missing_date(text) & parse_lenient(text).isNull()


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the whole hours from ``start`` to ``end``, or null if ``end`` precedes ``start``."""
    return F.when(end >= start, (end - start).cast("interval hour").cast("long"))


def report_day_on_or_after(day: Column) -> Column:
    """Return the first Wednesday on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), "Wednesday")


def report_day_on_or_before(day: Column) -> Column:
    """Return the Wednesday that starts the report week containing ``day``."""
    return F.next_day(F.date_sub(day, 7), "Wednesday")


def run_label(title: str, as_of: datetime) -> str:
    """Build a label from the report title and date, such as ``Stock_reports_4_Jun_2025``."""
    return f"{title}_{as_of.day}_{_MONTHS[as_of.month - 1]}_{as_of.year}"
