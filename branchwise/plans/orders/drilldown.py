"""Intermediate stages of the order report, for tracing a metric back to its source lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import (
    exact_sum,
    format_amount,
    round_whole,
    rounded_sum,
)
from branchwise.functions.dates import run_label
from branchwise.operators.summaries import aggregate, aggregate_non_null_keys
from branchwise.operators.text_dates import parse_dates
from branchwise.plans.addresses import (
    DEFAULT_BRANCH,
    filter_report_branches,
    filter_by_branch,
)
from branchwise.plans.aging import AGING_KEYS, bucket_lines_by_age, line_age_days
from branchwise.plans.orders.report import (
    DIGEST_TITLE,
    read_raw_orders_and_addresses,
    open_order_detail,
    read_orders,
)
from branchwise.plans.orders.versions import LINE_KEYS
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts


def branch_order_extract(
    spark: SparkSession, data_dir: str, branch_code: str = DEFAULT_BRANCH
) -> DataFrame:
    """Return one branch's raw order lines with all source columns."""
    return filter_by_branch(
        *read_raw_orders_and_addresses(Extracts(spark, data_dir)), branch_code
    )


def branch_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order lines of all report branches, before any cleaning."""
    return filter_report_branches(
        *read_raw_orders_and_addresses(Extracts(spark, data_dir))
    )


def order_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed order date of each line."""
    lines = Extracts(spark, data_dir)["open_order_lines"]
    raw_dates = lines.select(
        *LINE_KEYS, F.col("order_date").alias("entered"), "order_date"
    )
    return parse_dates(raw_dates, "order_date")


def order_job_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's distinct job names as they appear in the summaries."""
    return open_order_detail(spark, data_dir).select("order_no", "job_name").distinct()


def order_line_ages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the age of each order line in whole days, across all locations."""
    lines = read_orders(Extracts(spark, data_dir))
    return lines.select(
        *LINE_KEYS, "order_date", line_age_days(settings).alias("days_open")
    )


def order_aging_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the detail lines for each location and age bucket in the order aging report."""
    lines = bucket_lines_by_age(open_order_detail(spark, data_dir), settings)
    return lines.select(*AGING_KEYS, *LINE_KEYS, "open_value")


def orders_by_salesrep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum open order value by branch and sales rep, rounded to whole units."""
    keys = ["branch_code", "salesrep"]
    return aggregate_non_null_keys(
        open_order_detail(spark, data_dir), keys, open_value=rounded_sum("open_value")
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's open value, both exact and rounded to whole units."""
    detail = open_order_detail(spark, data_dir)
    totals = aggregate(
        detail, ["branch_code", "order_no"], exact_value=exact_sum("open_value")
    )
    return totals.withColumn("open_value", round_whole("exact_value"))


def printed_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's open value formatted for messages and spreadsheets."""
    formatted_amount = format_amount("exact_value").alias("amount_text")
    return order_totals(spark, data_dir).select(
        "branch_code", "order_no", formatted_amount
    )


def digest_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the lines included in the weekly digest per branch, and add its dated run label."""
    lines = bucket_lines_by_age(open_order_detail(spark, data_dir), settings)
    counts = aggregate(lines, ["branch_code"], row_count=F.count("*"))
    return counts.withColumn(
        "run_label", F.lit(run_label(DIGEST_TITLE, settings.as_of))
    )
