"""Intermediate results of the quote report, for tracing an aggregate back to its source lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise.functions.amounts import exact_sum
from branchwise.operators.ordering import sort_for_output
from branchwise.operators.summaries import aggregate_non_null_keys
from branchwise.plans.addresses import DEFAULT_BRANCH, filter_by_branch
from branchwise.plans.aging import aging_sort_order, line_age_days
from branchwise.plans.quotes.report import (
    quote_aging,
    quote_detail,
    read_quotes,
    with_order_period,
)
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts


def branch_quote_extract(
    spark: SparkSession, data_dir: str, branch_code: str = DEFAULT_BRANCH
) -> DataFrame:
    """Return one branch's quote lines with the columns declared in the schema."""
    extracts = Extracts(spark, data_dir)
    return filter_by_branch(
        read_quotes(extracts), extracts["address_book"], branch_code
    )


def strict_quote_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each quote line. Any unparseable date fails the query."""
    return read_quotes(Extracts(spark, data_dir)).select(
        "order_no", "line_no", "order_date"
    )


def quote_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month and year of each quote line."""
    lines = read_quotes(Extracts(spark, data_dir))
    return with_order_period(lines.select("order_no", "line_no", "order_date"))


def quote_line_ages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each branch quote line's open value, age in days and age bucket, if any."""
    age_days = line_age_days(settings)
    lines_with_age = quote_detail(spark, data_dir).withColumns(
        {"days_open": age_days, "day_range": settings.age_buckets.label(age_days)}
    )
    return lines_with_age.select(
        "branch_code", "order_no", "line_no", "open_value", "days_open", "day_range"
    )


def quotes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unrounded open quote value by branch and month, for reconciliation with the summary."""
    group_keys = ["branch_code", "order_year", "order_month"]
    return aggregate_non_null_keys(
        quote_detail(spark, data_dir), group_keys, open_value=exact_sum("open_value")
    )


def quote_aging_in_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return quote aging sorted for publication: by location, then by ascending age bucket."""
    return sort_for_output(
        quote_aging(spark, data_dir, settings), aging_sort_order(settings)
    )
