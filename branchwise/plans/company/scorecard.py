"""Scorecard of key metrics per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import rounded_sum
from branchwise.operators.stacking import union_tables
from branchwise.operators.summaries import aggregate
from branchwise.plans.addresses import fill_missing_branches, filter_report_branches
from branchwise.plans.returns.customer import filter_open_rma_lines
from branchwise.plans.returns.supplier import HEADER_KEY, pending
from branchwise.plans.stock.inventory import stock_value
from branchwise.plans.transfers.report import filter_stuck
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts


def branch_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize quote, order, RMA and stock value, stuck inbound transfers and open returns by branch."""
    extracts = Extracts(spark, data_dir)
    stuck_inbound = filter_stuck(extracts["transfers"], settings).selectExpr(
        "to_location_id AS location_id"
    )
    pending_header_keys = (
        pending(extracts["return_lines"], settings).select(HEADER_KEY).distinct()
    )
    open_returns = extracts["return_headers"].join(
        pending_header_keys, HEADER_KEY, "left_semi"
    )
    metrics = {
        "quote_value": (extracts["quote_lines"], F.sum("open_value")),
        "order_value": (extracts["open_order_lines"], F.sum("open_value")),
        "rma_value": (
            filter_open_rma_lines(extracts["rma_lines"]),
            F.sum("open_line_value"),
        ),
        "stock_value": (extracts["item_locations"], F.sum(stock_value())),
        "stuck_transfers": (stuck_inbound, F.count("*")),
        "open_returns": (open_returns, F.count("*")),
    }
    location_metrics = {
        name: aggregate(df, ["location_id"], **{name: measure})
        for name, (df, measure) in metrics.items()
    }
    addresses = extracts["address_book"]
    branch_metrics = aggregate(
        filter_report_branches(union_tables(location_metrics, "figure"), addresses),
        ["branch_code"],
        **{name: rounded_sum(name) for name in metrics},
    )
    return fill_missing_branches(addresses, branch_metrics).fillna(0)
