"""On-demand exports of individual report tables between weekly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise.jobs.figures import compute_table_metrics
from branchwise.plans.addresses import DEFAULT_BRANCH
from branchwise.plans.orders.report import TAKER_KEYS, orders_by_taker
from branchwise.plans.quotes.report import SUMMARY_KEYS, quote_detail, quote_summary
from branchwise.plans.returns import customer
from branchwise.plans.stock.offers import stock_offer_list
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import Table, open_report, publish_report
from branchwise.storage import create_scratch_folder

SPREADSHEET_COLUMNS = (
    "branch_code",
    "order_no",
    "line_no",
    "order_date",
    "customer_name",
    "po_no",
    "job_name",
    "item_id",
    "part_number",
    "item_desc",
    "extended_desc",
    "open_value",
)


def spreadsheet_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the per-branch CSV export of quote lines and read it back."""
    lines = quote_detail(spark, data_dir).select(*SPREADSHEET_COLUMNS)
    with publish_report(spark, output_dir, "Quote_export", "csv") as export:
        export.write(Table("quote_lines", lines, per_branch=True))
    return export.read("quote_lines")


def quote_summary_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the per-branch CSV export of the quote summary and read it back."""
    summary = quote_summary(spark, data_dir)
    with publish_report(spark, output_dir, "Quote_summary_export", "csv") as export:
        export.write(Table("quote_summary", summary, SUMMARY_KEYS, per_branch=True))
    return export.read("quote_summary")


def offer_list_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the CSV export of the offer list for buyers and read it back."""
    offers = stock_offer_list(spark, data_dir, settings)
    with publish_report(spark, output_dir, "Offer_list_export", "csv") as export:
        export.write(Table("stock_offer_list", offers))
    return export.read("stock_offer_list")


def rma_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the two customer-return tables as a standalone report and return their row counts."""
    detail = customer.build_rma_detail(Extracts(spark, data_dir)["rma_lines"])
    with publish_report(
        spark, output_dir, "RMA_report", settings.file_format
    ) as report:
        report.write(Table("open_rmas", detail, customer.REPORT_ORDER))
        by_year = customer.crosstab_rmas(report.read("open_rmas"), settings)
        report.write(Table("rmas_by_year", by_year, ["sales_location_name"]))
    return compute_table_metrics(report)


def rma_report_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    table: str = "rmas_by_year",
) -> DataFrame:
    """Publish :func:`rma_report` and read one table by name, as a downstream consumer would."""
    report_dir = output_dir or create_scratch_folder(spark)
    rma_report(spark, data_dir, report_dir, settings)
    return open_report(spark, report_dir).read(table)


def branch_report_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "orders_by_taker",
    branch_code: str = DEFAULT_BRANCH,
) -> DataFrame:
    """Publish the order-taker summary for all branches and read back one branch's partition."""
    report_dir = output_dir or create_scratch_folder(spark)
    summary = orders_by_taker(spark, data_dir)
    with publish_report(spark, report_dir, "Orders_by_taker") as report:
        report.write(Table("orders_by_taker", summary, TAKER_KEYS, per_branch=True))
    return open_report(spark, report_dir).read_branch(table, branch_code)
