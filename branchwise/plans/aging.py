"""Open value by sales location and age bucket, shared by the quote and order reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.functions.aging import elapsed_age_days
from branchwise.functions.amounts import rounded_sum
from branchwise.operators.summaries import aggregate
from branchwise.settings import Settings

AGING_KEYS = ("sales_location", "day_range")


def line_age_days(settings: Settings) -> Column:
    """Return the number of whole days a quote or order line has been open."""
    return elapsed_age_days(F.col("order_date"), settings.as_of)


def bucket_lines_by_age(lines: DataFrame, settings: Settings) -> DataFrame:
    """Filter to the lines eligible for aging and add their ``day_range`` bucket.

    Lines without a location name or a date, and those less than a day old, are excluded.
    """
    age = line_age_days(settings)
    buckets = settings.age_buckets
    eligible_lines = lines.filter(
        F.col("sales_location").isNotNull() & buckets.covers(age)
    )
    return eligible_lines.withColumn("day_range", buckets.label(age))


def summarize_aging(lines: DataFrame, settings: Settings) -> DataFrame:
    """Sum open value per location and non-empty age bucket, rounded to whole units."""
    return aggregate(
        bucket_lines_by_age(lines, settings),
        AGING_KEYS,
        open_value=rounded_sum("open_value"),
    )


def aging_sort_order(settings: Settings) -> list[Column]:
    """Return the sort keys for an aging table: location, then bucket by ascending age."""
    return [F.col("sales_location"), settings.age_buckets.position(F.col("day_range"))]
