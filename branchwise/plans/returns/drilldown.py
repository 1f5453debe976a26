"""Intermediate results of the return reports, for debugging joins that drop or duplicate lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators.summaries import aggregate_non_null_keys
from branchwise.plans.returns import customer, supplier
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

_LINE_COLUMNS = ("return_number", "line_number", "item_id")


def all_rma_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all RMA lines, open or closed, using the report's column names."""
    return customer.select_report_columns(Extracts(spark, data_dir)["rma_lines"])


def awaited_rma_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source RMA lines that still have an open quantity."""
    return customer.filter_open_rma_lines(Extracts(spark, data_dir)["rma_lines"])


def rma_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open RMAs by location and year, in long format rather than as a crosstab."""
    detail = customer.build_rma_detail(Extracts(spark, data_dir)["rma_lines"])
    group_keys = ["sales_location_name", "order_year"]
    return aggregate_non_null_keys(
        detail, group_keys, rma_count=F.count_distinct("rma_number")
    )


def rmas_by_every_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the RMA crosstab for all years in the data, to show what ``report_years`` excludes."""
    return customer.rmas_by_year(
        spark, data_dir, replace(DEFAULT_SETTINGS, report_years=None)
    )


def pending_return_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the source supplier return lines that are not shipped, vouched or cancelled."""
    return supplier.pending(Extracts(spark, data_dir)["return_lines"], settings)


def return_line_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the price columns of all supplier return lines, using the report's column names."""
    return Extracts(spark, data_dir)["return_lines"].selectExpr(
        supplier.HEADER_KEY,
        "line_number",
        "unit_price AS l_unit_price",
        "unit_quantity AS l_unit_quantity",
        "extended_price",
    )


def return_line_headers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inner join pending lines to their headers to get the location, supplier and header status."""
    lines = _read_lines_with_headers(Extracts(spark, data_dir), settings)
    return lines.select(
        *_LINE_COLUMNS, "location_id", "supplier_id", "header_status_flag"
    )


def return_line_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inner join pending lines to stock at the header's location to get the moving-average cost."""
    lines = _read_lines_with_costs(Extracts(spark, data_dir), settings)
    return lines.select(*_LINE_COLUMNS, "location_id", "moving_average_cost")


def return_fallback_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the fallback value and its inputs for each pending line with a matching stock row."""
    input_columns = (
        "extended_price",
        "qty_returned",
        "qty_vouched",
        "moving_average_cost",
    )
    fallback = supplier.fallback_value().alias("calc_ext_price")
    return _read_lines_with_costs(Extracts(spark, data_dir), settings).select(
        *_LINE_COLUMNS, *input_columns, fallback
    )


def return_ledger_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left join pending lines to the unvouched ledger: one row per match, or a null cost if none."""
    extracts = Extracts(spark, data_dir)
    lines = _read_lines_with_headers(extracts, settings)
    joined = supplier.with_unvouched_cost(lines, extracts["unvouched_lines"])
    return joined.select(*_LINE_COLUMNS, "unvouch_cost")


def _read_lines_with_headers(extracts: Extracts, settings: Settings) -> DataFrame:
    lines, headers = extracts.read("return_lines", "return_headers")
    return supplier.with_headers(supplier.pending(lines, settings), headers)


def _read_lines_with_costs(extracts: Extracts, settings: Settings) -> DataFrame:
    lines = _read_lines_with_headers(extracts, settings)
    return supplier.with_stock_cost(lines, extracts["item_locations"], "inner")
