"""Data quality checks for the order extract: date validation and reconciliation of totals."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum
from branchwise.operators.summaries import aggregate
from branchwise.operators.text_dates import date_status, validate_dates
from branchwise.plans.addresses import fill_missing_branches, filter_report_branches
from branchwise.plans.aging import line_age_days
from branchwise.plans.orders.report import TAKER_KEYS, open_order_detail
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts


def strict_date_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count valid, missing and invalid order dates per branch; a branch passes if none is invalid.

    If ``strict_order_dates`` is enabled, fail fast with an error that identifies the invalid date.
    """
    lines, addresses = Extracts(spark, data_dir).read(
        "open_order_lines", "address_book"
    )
    lines = filter_report_branches(lines, addresses)
    if settings.strict_order_dates:
        validate_dates(lines, "order_date")
    status = F.col("date_status")
    counts = {
        f"{label}_rows": F.count_if(status == label)
        for label in ("good", "missing", "bad")
    }
    branch_counts = aggregate(
        lines.withColumn("date_status", date_status(lines, "order_date")),
        ["branch_code"],
        **counts,
        first_bad_order=F.min(F.when(status == "bad", F.col("order_no"))),
    )
    all_branches = fill_missing_branches(addresses, branch_counts).fillna(
        0, list(counts)
    )
    return all_branches.withColumn("passes", F.col("bad_rows") == 0)


def backlog_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each branch's lines by aging exclusion reason and inclusion in the taker summary."""
    age = line_age_days(settings)
    aging_status = (
        F.when(F.col("sales_location").isNull(), "no_location")
        .when(age.isNull(), "no_date")
        .when(settings.age_buckets.covers(age), "counted")
        .when(age < 0, "future")
        .otherwise("same_day")
    )
    in_taker_summary = reduce(and_, (F.col(key).isNotNull() for key in TAKER_KEYS))
    return aggregate(
        open_order_detail(spark, data_dir),
        [
            "branch_code",
            aging_status.alias("aging_status"),
            in_taker_summary.alias("in_taker_summary"),
        ],
        row_count=F.count("*"),
        open_value=exact_sum("open_value"),
    )
