"""Weekly open-order report: detail and two summaries per branch, and aging across branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import format_amount, rounded_sum
from branchwise.functions.dates import run_label
from branchwise.functions.flags import label_nulls
from branchwise.operators.summaries import aggregate_non_null_keys
from branchwise.operators.text_dates import parse_dates
from branchwise.operators.windows import with_global_window_measures, row_number
from branchwise.plans.addresses import filter_report_branches
from branchwise.plans.aging import AGING_KEYS, aging_sort_order, summarize_aging
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

TAKER_KEYS = ("branch_code", "created_by", "customer_name", "po_no", "job_name")
CUSTOMER_KEYS = (
    "branch_code",
    "customer_name",
    "created_by",
    "order_no",
    "salesrep",
    "po_no",
    "job_name",
    "order_date",
)
# Recipients identify the weekly digest by this title; each run adds its date.
DIGEST_TITLE = "Weekly_OrdersnQuotes_report"


def read_orders(extracts: Extracts) -> DataFrame:
    """Read all order lines, setting unparseable order dates to null."""
    return parse_dates(extracts["open_order_lines"], "order_date")


def read_raw_orders_and_addresses(extracts: Extracts) -> tuple[DataFrame, DataFrame]:
    """Read the order lines and address book, keeping extra order columns for the detail report."""
    extracts.check("open_order_lines", "address_book")
    return extracts.as_delivered("open_order_lines"), extracts["address_book"]


def build_order_detail(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Filter lines to the report branches, parse dates leniently and label missing job names."""
    branch_lines = parse_dates(filter_report_branches(lines, addresses), "order_date")
    return branch_lines.withColumn("job_name", label_nulls("job_name"))


def summarize_by_taker(detail: DataFrame) -> DataFrame:
    """Sum open value by :data:`TAKER_KEYS`, rounded to whole units."""
    return aggregate_non_null_keys(
        detail, TAKER_KEYS, open_value=rounded_sum("open_value")
    )


def summarize_by_customer(detail: DataFrame) -> DataFrame:
    """Sum open value by :data:`CUSTOMER_KEYS`, rounded to whole units."""
    return aggregate_non_null_keys(
        detail, CUSTOMER_KEYS, open_value=rounded_sum("open_value")
    )


def open_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open order lines for the report branches, including any extra extract columns."""
    return build_order_detail(*read_raw_orders_and_addresses(Extracts(spark, data_dir)))


def orders_by_taker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open order value by branch, order taker, customer, purchase order and job."""
    return summarize_by_taker(open_order_detail(spark, data_dir))


def orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open order value by branch, customer and order."""
    return summarize_by_customer(open_order_detail(spark, data_dir))


def order_aging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the main report: open order value by sales location and age bucket."""
    return summarize_aging(open_order_detail(spark, data_dir), settings)


def aging_digest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the weekly order aging digest with row numbers, formatted amounts and a dated label."""
    aging = order_aging(spark, data_dir, settings)
    return with_global_window_measures(
        aging, aging_sort_order(settings), row_no=row_number()
    ).select(
        F.col("row_no").cast("int"),
        *AGING_KEYS,
        format_amount("open_value").alias("amount_text"),
        F.lit(run_label(DIGEST_TITLE, settings.as_of)).alias("run_label"),
    )
