"""Reports on customer returns (RMAs) that are authorised but not fully received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import rounded_sum
from branchwise.operators.ordering import sort_for_output
from branchwise.operators.summaries import crosstab
from branchwise.plans.aging import summarize_aging
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.schemas import SCHEMAS

REPORT_ORDER = ("rma_number", "line_no")
_REPORT_COLUMN_NAMES = {
    "order_no": "rma_number",
    "location_id": "sales_location_id",
    "location_name": "sales_location_name",
}


def filter_open_rma_lines(rma_lines: DataFrame) -> DataFrame:
    """Filter to RMA lines with a positive open quantity."""
    return rma_lines.filter(F.col("qty_open") > 0)


def select_report_columns(rma_lines: DataFrame) -> DataFrame:
    """Select the columns declared in the schema and rename them for the report."""
    return rma_lines.selectExpr(*SCHEMAS["rma_lines"].names).withColumnsRenamed(
        _REPORT_COLUMN_NAMES
    )


def build_rma_detail(rma_lines: DataFrame) -> DataFrame:
    """Build the unsorted report detail from the open RMA lines."""
    return select_report_columns(filter_open_rma_lines(rma_lines)).withColumn(
        "order_year", F.year("order_date")
    )


def crosstab_rmas(detail: DataFrame, settings: Settings) -> DataFrame:
    """Pivot distinct RMA counts and value (in whole units) by location name and report year."""
    return crosstab(
        detail,
        "sales_location_name",
        "order_year",
        settings.report_years,
        rma_count=F.count_distinct("rma_number"),
        open_line_value=rounded_sum("open_line_value"),
    )


def open_rmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open RMA lines for all locations, sorted by RMA and line number."""
    return sort_for_output(
        build_rma_detail(Extracts(spark, data_dir)["rma_lines"]), REPORT_ORDER
    )


def rmas_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and value of open RMAs by sales location and year."""
    return crosstab_rmas(
        build_rma_detail(Extracts(spark, data_dir)["rma_lines"]), settings
    )


def rma_aging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open RMA value by sales location, using the same age buckets as order aging."""
    column_mapping = {
        "location_name": "sales_location",
        "open_line_value": "open_value",
    }
    lines = filter_open_rma_lines(
        Extracts(spark, data_dir)["rma_lines"]
    ).withColumnsRenamed(column_mapping)
    return summarize_aging(lines, settings)
