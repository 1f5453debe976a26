"""Intermediate transfer report stages, for debugging why a transfer is included or excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.flags import is_set, to_yes_no
from branchwise.operators.joins import left_join_skewed
from branchwise.operators.ordering import sort_for_output
from branchwise.operators.summaries import aggregate_non_null_keys
from branchwise.plans.transfers import report
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

_FLAGS = ("shipped_flag", "approved", "complete_flag", "delete_flag")


def transfer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's flags normalized to ``Y`` or ``N``."""
    flags = [to_yes_no(is_set(flag)).alias(flag) for flag in _FLAGS]
    return Extracts(spark, data_dir)["transfers"].select("transfer_no", *flags)


def transfer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer, shipping, receipt and creation timestamps truncated to dates."""
    transfers = report.truncate_dates(Extracts(spark, data_dir)["transfers"])
    return transfers.select("transfer_no", *report.DATE_COLUMNS)


def transfer_ages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each transfer's age in calendar days, regardless of status."""
    transfers = report.with_age(Extracts(spark, data_dir)["transfers"], settings)
    return transfers.select("transfer_no", "transfer_date", "days_since_created")


def transfer_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's source and destination. Summaries drop transfers with a null name."""
    with_names = report.with_route_names(
        *Extracts(spark, data_dir).read("transfers", "address_book")
    )
    return with_names.select(
        "transfer_no", "from_location_id", "from_name", "to_location_id", "to_name"
    )


def unfinished_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records for transfers that are neither deleted nor complete."""
    return report.filter_unfinished(Extracts(spark, data_dir)["transfers"])


def shipped_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished transfers that have shipped, including those too recent to be stuck."""
    return unfinished_transfers(spark, data_dir).filter(is_set("shipped_flag"))


def received_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished transfers with a received date, regardless of age or shipped flag."""
    return unfinished_transfers(spark, data_dir).filter(
        F.col("received_date").isNotNull()
    )


def shipping_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort unfinished transfers by shipping and receipt timestamps, unshipped first."""
    unfinished = unfinished_transfers(spark, data_dir).select(*report.REPORT_ORDER)
    return sort_for_output(unfinished, report.REPORT_ORDER)


def transfer_order_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join unfinished transfers to their linked order lines, with nulls where unmatched."""
    transfers, links = Extracts(spark, data_dir).read("transfers", "order_po_links")
    unfinished = report.filter_unfinished(transfers).select("transfer_no")
    links = links.selectExpr("po_no AS transfer_no", "order_number", "line_number")
    return left_join_skewed(unfinished, links, ["transfer_no"])


def shown_order_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported (highest) order number for each linked transfer or purchase order."""
    return report.get_max_linked_orders(Extracts(spark, data_dir)["order_po_links"])


def receipts_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unfinished transfers with a received date per route, excluding null location names."""
    transfers, addresses = Extracts(spark, data_dir).read("transfers", "address_book")
    with_names = report.with_route_names(report.filter_unfinished(transfers), addresses)
    return aggregate_non_null_keys(
        with_names, ["from_name", "to_name"], received_count=F.count("received_date")
    )
