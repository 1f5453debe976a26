"""Stock pricing job: publishes the cost basis, priced stock and offer list tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE, exact_sum
from branchwise.functions.dates import run_label
from branchwise.jobs.figures import compute_table_metrics
from branchwise.plans.stock.costs import BASIS_TABLES, REPORT_ORDER, read_cost_basis
from branchwise.plans.stock.offers import build_offer_list, price_stock
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import Report, Table, publish_report

# Report name shown to recipients; each run adds its date.
TITLE = "Stock_reports"


def publish_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> Report:
    """Overwrite the three stock tables. Each stage reads the previous stage's written output."""
    extracts = Extracts(spark, data_dir)
    extracts.check(*BASIS_TABLES, "price_rules")
    addresses, price_rules = extracts.read("address_book", "price_rules")
    label = run_label(TITLE, settings.as_of)
    with publish_report(
        spark, output_dir, label, settings.file_format, job=TITLE
    ) as report:
        report.write(
            Table("stock_cost_basis", read_cost_basis(extracts, settings), REPORT_ORDER)
        )
        priced_df = price_stock(
            report.read("stock_cost_basis"), addresses, price_rules, settings
        )
        report.write(Table("stock_priced", priced_df))
        report.write(
            Table("stock_offer_list", build_offer_list(report.read("stock_priced")))
        )
    return report


def stock_pricing_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the stock tables; return per-table row/item counts and quantity/price totals."""
    return compute_table_metrics(
        publish_stock(spark, data_dir, output_dir, settings), _build_stage_metrics
    )


def _build_stage_metrics(name: str, rows: DataFrame) -> dict[str, Column]:
    return {
        "item_count": F.count_distinct("item_id"),
        "qty_total": exact_sum("qty_available").cast(TOTAL_TYPE),
        "price_total": (
            exact_sum("offer_price") if "offer_price" in rows.columns else F.lit(0.0)
        ),
    }
