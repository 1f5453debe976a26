"""Expressions for Y/N flags and missing values, which the source system does not validate."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder shown in reports for a missing job name or tracking number.
BLANK_LABEL = "Not available (blank)"


def is_set(flag: str) -> Column:
    """Return whether the flag is exactly ``Y``. Never null, so its negation keeps null flags."""
    return F.col(flag).isNotNull() & (F.col(flag) == "Y")


def is_cleared(flag: str) -> Column:
    """Return whether the flag differs from ``Y``. A null flag is neither set nor cleared."""
    return F.col(flag) != "Y"


def to_yes_no(condition: Column) -> Column:
    """Return ``Y`` if the condition is true and ``N`` if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def label_nulls(column: str) -> Column:
    """Fill nulls with ``BLANK_LABEL`` so summaries keep those rows. Empty strings are unchanged."""
    return F.coalesce(column, F.lit(BLANK_LABEL))


def is_not_in(column: str, values: Collection) -> Column:
    """Return whether the value is not in ``values``. Unlike SQL ``NOT IN``, true for nulls."""
    return F.col(column).isNull() | ~F.col(column).isin(list(values))
