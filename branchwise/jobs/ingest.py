"""Ingestion of the open-order extract, with a quarantine table for invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.dates import run_label
from branchwise.operators.joins import join_lookup
from branchwise.operators.text_dates import date_status, parse_dates
from branchwise.plans.orders.report import read_raw_orders_and_addresses
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import Report, Table, publish_report
from branchwise.storage import create_scratch_folder

TITLE = "Order_extract"


def with_validation_errors(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of validation errors that is empty for valid rows."""
    locations = addresses.selectExpr(
        "address_id AS location_id", "true AS _known_location"
    )
    status = date_status(lines, "order_date")
    error_conditions = {
        "unknown_location": F.col("_known_location").isNull(),
        "missing_date": status == "missing",
        "bad_date": status == "bad",
        "missing_value": F.col("open_value").isNull(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(cond, name) for name, cond in error_conditions.items())
    )
    return join_lookup(lines, locations, "location_id").select(
        lines["*"], reasons.alias("reasons")
    )


def load_order_extract(
    spark: SparkSession, data_dir: str, output_dir: str, settings: Settings
) -> Report:
    """Split the extract into ``accepted``, with parsed dates, and ``quarantine``, with raw values.

    Each load's directory is named after its as-of date, so a rerun for that date overwrites it.
    """
    lines, addresses = read_raw_orders_and_addresses(Extracts(spark, data_dir))
    validated = with_validation_errors(lines, addresses)
    is_valid = F.col("reasons") == ""
    label = run_label(TITLE, settings.as_of)
    with publish_report(spark, f"{output_dir}/{label}", label) as report:
        report.write(
            Table(
                "accepted",
                parse_dates(validated.filter(is_valid).drop("reasons"), "order_date"),
            ),
            Table("quarantine", validated.filter(~is_valid)),
        )
    return report


def order_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the extract and return the quarantined rows' keys, validated columns and errors."""
    report = load_order_extract(
        spark, data_dir, output_dir or create_scratch_folder(spark), settings
    )
    return report.read("quarantine").select(
        "order_no", "line_no", "location_id", "order_date", "open_value", "reasons"
    )
