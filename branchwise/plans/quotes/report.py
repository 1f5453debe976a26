"""Weekly quote report: detail and summary per branch, and aging across branches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum
from branchwise.functions.flags import is_set
from branchwise.operators.summaries import aggregate_non_null_keys
from branchwise.operators.text_dates import parse_dates
from branchwise.operators.widths import compute_column_widths
from branchwise.plans.addresses import filter_report_branches
from branchwise.plans.aging import summarize_aging
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

SUMMARY_KEYS = (
    "branch_code",
    "customer_name",
    "created_by",
    "last_name",
    "order_no",
    "po_no",
    "job_name",
    "item_id",
    "order_month",
    "order_year",
)


def read_quotes(extracts: Extracts) -> DataFrame:
    """Read the schema's columns for all quote lines, parsing string dates in strict mode."""
    return parse_dates(extracts["quote_lines"], "order_date", strict=True)


def read_branch_quotes(extracts: Extracts) -> DataFrame:
    """Read the quote lines for the report branches, whether won, lost or undecided."""
    return filter_report_branches(read_quotes(extracts), extracts["address_book"])


def quote_outcome() -> Column:
    """Aggregate a quote's lines to 1 if any was won, else 0 if any was lost, else null."""
    return F.max(F.when(is_set("completed"), 1).when(is_set("cancel_flag"), 0))


def with_order_period(lines: DataFrame) -> DataFrame:
    """Add the month number and the year in which each line was quoted."""
    return lines.withColumns(
        {"order_month": F.month("order_date"), "order_year": F.year("order_date")}
    )


def summarize_quotes(detail: DataFrame) -> DataFrame:
    """Sum open value by :data:`SUMMARY_KEYS` without rounding."""
    return aggregate_non_null_keys(
        detail, SUMMARY_KEYS, open_value=exact_sum("open_value")
    )


def quote_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quote lines for the report branches, with branch code, month and year."""
    return with_order_period(read_branch_quotes(Extracts(spark, data_dir)))


def quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open quote value by branch, customer, staff, quote, job, item and month.

    Lines with a null grouping key are dropped, so the summary can total less than the detail.
    """
    return summarize_quotes(quote_detail(spark, data_dir))


def quote_aging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open quote value by sales location and age bucket."""
    return summarize_aging(read_branch_quotes(Extracts(spark, data_dir)), settings)


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the column widths required for each branch's quote sheet."""
    return compute_column_widths(
        read_branch_quotes(Extracts(spark, data_dir)), "branch_code"
    )
