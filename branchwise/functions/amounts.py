"""Money and quantity expressions. Sums stay exact decimals and are rounded once, for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Result type of a sum of amounts. Re-aggregated sums are cast back because Spark widens them again.
TOTAL_TYPE = DecimalType(28, 4)


def exact_sum(amount: Column | str) -> Column:
    """Return the unrounded sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def round_whole(amount: Column | str) -> Column:
    """Round to an integer, using half-even rounding to avoid upward bias in totals."""
    return F.bround(amount).cast("long")


def rounded_sum(amount: Column | str) -> Column:
    """Return the exact sum rounded to an integer."""
    return round_whole(exact_sum(amount))


def format_amount(amount: Column | str) -> Column:
    """Round to an integer and format with thousands separators, such as ``-1,200``."""
    return F.format_number(round_whole(amount), 0)
