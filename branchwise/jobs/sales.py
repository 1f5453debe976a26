"""The weekly sales report: quotes and orders per branch, with aging tables for both."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.dates import run_label
from branchwise.jobs.figures import compute_branch_metrics
from branchwise.operators.stacking import union_tables
from branchwise.operators.text_dates import parse_dates, validate_dates
from branchwise.plans.addresses import get_branch_codes, filter_report_branches
from branchwise.plans.aging import aging_sort_order, summarize_aging
from branchwise.plans.orders import report as orders
from branchwise.plans.quotes import report as quotes
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import Report, Table, publish_report

log = logging.getLogger(__name__)

# User-facing report name; each run appends its date.
TITLE = "Wednesday_OrdersnQuotes_report"


@dataclass(frozen=True)
class BacklogSpec:
    """Configuration for one section of the sales report: quotes or orders.

    Attributes:
        section: Subdirectory for the per-branch tables.
        read_detail: Validates the inputs and builds the detail DataFrame.
        summaries: Maps each summary table name to its aggregation function and sort keys.
    """

    section: str
    detail_table: str
    aging_table: str
    read_detail: Callable[[Extracts, Settings], DataFrame]
    summaries: Mapping[str, tuple[Callable[[DataFrame], DataFrame], Sequence[str]]]

    def detail(
        self, extracts: Extracts, settings: Settings, branch_count: int
    ) -> Table:
        return Table(
            self.detail_table,
            self.read_detail(extracts, settings),
            section=self.section,
            per_branch=True,
            branch_count=branch_count,
        )

    def derived(self, report: Report, settings: Settings) -> Iterator[Table]:
        """Yield the aging and summary tables derived from the detail table in ``report``."""
        detail = report.read(self.detail_table)
        yield Table(
            self.aging_table,
            summarize_aging(detail, settings),
            aging_sort_order(settings),
        )
        for name, (summarize, sort_keys) in self.summaries.items():
            yield Table(
                name, summarize(detail), sort_keys, self.section, per_branch=True
            )


def _read_validated_quote_detail(extracts: Extracts, settings: Settings) -> DataFrame:
    lines = filter_report_branches(*extracts.read("quote_lines", "address_book"))
    validate_dates(lines, "order_date")
    return quotes.with_order_period(parse_dates(lines, "order_date", strict=True))


def _read_validated_order_detail(extracts: Extracts, settings: Settings) -> DataFrame:
    lines, addresses = orders.read_raw_orders_and_addresses(extracts)
    if settings.strict_order_dates:
        validate_dates(filter_report_branches(lines, addresses), "order_date")
    return orders.build_order_detail(lines, addresses)


QUOTES = BacklogSpec(
    section="quotes",
    detail_table="quote_detail",
    aging_table="quote_aging",
    read_detail=_read_validated_quote_detail,
    summaries={"quote_summary": (quotes.summarize_quotes, quotes.SUMMARY_KEYS)},
)
ORDERS = BacklogSpec(
    section="orders",
    detail_table="open_order_detail",
    aging_table="order_aging",
    read_detail=_read_validated_order_detail,
    summaries={
        "orders_by_taker": (orders.summarize_by_taker, orders.TAKER_KEYS),
        "orders_by_customer": (orders.summarize_by_customer, orders.CUSTOMER_KEYS),
    },
)


def publish_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
    backlogs: Sequence[BacklogSpec] = (QUOTES, ORDERS),
) -> Report:
    """Overwrite the previous sales report for all branches at once.

    Each extract is read once. Summaries and aging are then computed from the persisted detail
    tables, so they always reconcile.
    """
    extracts = Extracts(spark, data_dir)
    # Safe to collect: the branch list is configuration and does not grow with the extracts.
    branch_codes = {
        row.branch_code for row in get_branch_codes(extracts["address_book"]).collect()
    }
    details = [spec.detail(extracts, settings, len(branch_codes)) for spec in backlogs]
    label = run_label(TITLE, settings.as_of)
    job = " and ".join(sorted(spec.section for spec in backlogs))
    with publish_report(
        spark, output_dir, label, settings.file_format, job=job
    ) as report:
        report.write(*details)
        report.write(
            *(table for spec in backlogs for table in spec.derived(report, settings))
        )
    _log_empty_branches(backlogs, report, branch_codes)
    return report


def quote_backlog_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the quote tables and return their row counts and open value per branch."""
    report = publish_sales(spark, data_dir, output_dir, settings, [QUOTES])
    addresses = Extracts(spark, data_dir)["address_book"]
    return compute_branch_metrics(
        report, addresses, detail="quote_detail", summary="quote_summary"
    )


def order_backlog_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the order tables and return their row counts and open value per branch."""
    return compute_branch_metrics(
        publish_sales(spark, data_dir, output_dir, settings, [ORDERS]),
        Extracts(spark, data_dir)["address_book"],
        detail="open_order_detail",
        taker="orders_by_taker",
        customer="orders_by_customer",
    )


def sales_backlog_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish quotes and orders as one report and return the union of their aging tables."""
    report = publish_sales(spark, data_dir, output_dir, settings)
    aging = {spec.section: report.read(spec.aging_table) for spec in (QUOTES, ORDERS)}
    return union_tables(aging, "report").withColumn("run_label", F.lit(report.label))


def _log_empty_branches(
    backlogs: Sequence[BacklogSpec], report: Report, branch_codes: set[str]
) -> None:
    for spec in backlogs:
        for code in sorted(branch_codes.difference(report.branches(spec.detail_table))):
            log.warning("branch %s has no %s", code, spec.section)
