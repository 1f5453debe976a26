"""The weekly logistics report: open transfers, customer returns and supplier returns."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE, exact_sum
from branchwise.functions.dates import run_label
from branchwise.jobs.figures import compute_table_metrics
from branchwise.plans.returns import customer, supplier
from branchwise.plans.transfers import report as transfers
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import Report, ReportDraft, Table, publish_report

# User-facing report name; each run appends its date.
TITLE = "Wednesday_report"
INPUTS = (*transfers.DETAIL_TABLES, "rma_lines", *supplier.DETAIL_TABLES)

# The column (or column prefix, for crosstabs) summed to get each table's control total.
_CONTROL_COLUMNS = {
    "open_transfers": "days_since_created",
    "transfers_in_transit": "days_since_created",
    "transfers_partial": "received_count",
    "open_rmas": "open_line_value",
    "rmas_by_year": "open_line_value",
    "unshipped_returns": "l_unit_price",
    "returns_by_year": "l_unit_price",
}


def publish_logistics(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> Report:
    """Publish all seven tables. Readers see the previous report until this one is committed."""
    extracts = Extracts(spark, data_dir)
    extracts.check(*INPUTS)
    with create_report_draft(spark, output_dir, settings) as report:
        write_details(report, extracts, settings)
        write_summaries(report, settings)
    return report


def logistics_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the logistics report, and return each table's row count and control total."""
    return compute_control_totals(
        publish_logistics(spark, data_dir, output_dir, settings)
    )


def create_report_draft(
    spark: SparkSession, output_dir: str | None, settings: Settings
) -> AbstractContextManager[ReportDraft]:
    """Create a draft of this week's report while keeping the published report readable."""
    label = run_label(TITLE, settings.as_of)
    return publish_report(
        spark, output_dir, label, settings.file_format, keep_readable=True, job=TITLE
    )


def write_details(report: ReportDraft, extracts: Extracts, settings: Settings) -> None:
    """Write the three detail tables, each in its report sort order."""
    open_transfers = transfers.build_transfer_detail(
        *extracts.read(*transfers.DETAIL_TABLES), settings
    )
    open_rmas = customer.build_rma_detail(extracts["rma_lines"])
    returns = supplier.build_return_detail(
        *extracts.read(*supplier.DETAIL_TABLES), settings
    )
    report.write(
        Table("open_transfers", open_transfers, transfers.REPORT_ORDER),
        Table("open_rmas", open_rmas, customer.REPORT_ORDER),
        Table("unshipped_returns", returns, supplier.REPORT_ORDER),
    )


def write_summaries(report: ReportDraft, settings: Settings) -> None:
    """Write summaries computed from the persisted detail tables, so the two always reconcile."""
    open_transfers = report.read("open_transfers")
    in_transit = transfers.summarize_in_transit(open_transfers, settings)
    partial = transfers.summarize_partial(open_transfers, settings)
    rmas = customer.crosstab_rmas(report.read("open_rmas"), settings)
    returns = supplier.crosstab_returns(report.read("unshipped_returns"), settings)
    report.write(
        Table("transfers_in_transit", in_transit, ["transfer_no"]),
        Table("transfers_partial", partial, ["transfer_no"]),
        Table("rmas_by_year", rmas, ["sales_location_name"]),
        Table("returns_by_year", returns, ["location_name"]),
    )


def compute_control_totals(report: Report) -> DataFrame:
    """Return per-table row counts and control totals for reconciling a logistics report."""

    def build_control_total(name: str, df: DataFrame) -> dict[str, Column]:
        sums = [
            exact_sum(c) for c in df.columns if c.startswith(_CONTROL_COLUMNS[name])
        ]
        return {"control_total": sum(sums, F.lit(0)).cast(TOTAL_TYPE)}

    return compute_table_metrics(report, build_control_total)
