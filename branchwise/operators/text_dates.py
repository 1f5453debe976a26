"""Parsing and validation of date columns that may arrive either typed or as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from branchwise.functions.dates import (
    is_missing_date,
    is_invalid_date,
    parse_lenient,
    parse_strict,
)


class UnreadableDateError(ValueError):
    """Raised when a strictly parsed column contains an invalid date string."""


def parse_dates(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Parse a string ``column`` as a timestamp. Invalid values become null, or raise if ``strict``."""
    if not _is_string_column(df, column):
        return df
    parse = parse_strict if strict else parse_lenient
    return df.withColumn(column, parse(F.col(column)))


def date_status(df: DataFrame, column: str) -> Column:
    """Classify each date as ``missing``, ``bad`` or ``good``."""
    value = F.col(column)
    if not _is_string_column(df, column):
        return F.when(value.isNull(), "missing").otherwise("good")
    return (
        F.when(is_missing_date(value), "missing")
        .when(is_invalid_date(value), "bad")
        .otherwise("good")
    )


def validate_dates(df: DataFrame, column: str) -> None:
    """Eagerly check for invalid dates so that a job can fail before writing any output."""
    if _is_string_column(df, column):
        invalid_value = (
            df.filter(is_invalid_date(F.col(column))).agg(F.min(column)).first()[0]
        )
        if invalid_value is not None:
            raise UnreadableDateError(
                f"{column} holds the unreadable date '{invalid_value}'"
            )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)
