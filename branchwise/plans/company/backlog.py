"""Queries over the combined quote and order backlog."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import rounded_sum
from branchwise.operators.sketches import Sketch, aggregate_sketches
from branchwise.operators.stacking import union_tables
from branchwise.operators.summaries import (
    aggregate,
    alias_columns,
    aggregate_non_null_keys,
)
from branchwise.plans.addresses import filter_report_branches
from branchwise.plans.orders.report import read_orders
from branchwise.plans.quotes.report import read_quotes
from branchwise.sources.extracts import Extracts
from branchwise.sources.schemas import AMOUNT

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This sketch size limits the quantile rank error to about 0.02% of the rows.
_QUANTILE_SKETCH_SIZE = 16_384


def read_backlog(extracts: Extracts) -> DataFrame:
    """Union all quote and order lines, with a ``report`` column identifying the source."""
    return union_tables(
        {"quotes": read_quotes(extracts), "orders": read_orders(extracts)}, "report"
    )


def branch_backlog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report branches' quote and order lines, with the columns of both extracts."""
    extracts = Extracts(spark, data_dir)
    return filter_report_branches(read_backlog(extracts), extracts["address_book"])


def stack_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of all quote and order lines; columns an extract lacks are null."""
    return read_backlog(Extracts(spark, data_dir)).select(
        "report",
        "order_no",
        "line_no",
        "location_id",
        "order_date",
        "customer_name",
        "last_name",
        "salesrep",
        "item_id",
        "qty_ordered",
        "qty_open",
        "open_value",
    )


def monthly_backlog_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quote and order counts and values by branch, customer, order taker and month."""
    lines = branch_backlog_lines(spark, data_dir)
    keys = ["branch_code", "customer_name", "created_by", "month_start"]
    document_totals = aggregate_non_null_keys(
        lines.withColumn("month_start", F.trunc("order_date", "month")),
        [*keys, "report", "order_no"],
        value=F.sum("open_value"),
    )
    is_quote = F.col("report") == "quotes"
    return aggregate(
        document_totals,
        keys,
        quote_count=F.count_if(is_quote),
        quote_value=rounded_sum(F.when(is_quote, F.col("value"))),
        order_count=F.count_if(~is_quote),
        order_value=rounded_sum(F.when(~is_quote, F.col("value"))),
    )


def approx_backlog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line value for each branch's quotes and orders.

    The KLL sketch stores amounts as integers scaled by 10,000, so estimates are actual line values.
    """
    lines = branch_backlog_lines(spark, data_dir)
    scaled_value = (F.col("open_value") * 10**AMOUNT.scale).cast("long")
    sketches = aggregate_sketches(
        lines.filter(F.col("open_value").isNotNull()),
        ["report", "branch_code"],
        values=Sketch(
            build=F.kll_sketch_agg_bigint(scaled_value, _QUANTILE_SKETCH_SIZE),
            merge=lambda column: F.kll_merge_agg_bigint(column, _QUANTILE_SKETCH_SIZE),
        ),
    )
    inverse_scale = F.lit(Decimal(1).scaleb(-AMOUNT.scale))
    estimates = {
        name: (
            F.kll_sketch_get_quantile_bigint("values", F.lit(quantile)) * inverse_scale
        ).cast(AMOUNT)
        for name, quantile in QUANTILES.items()
    }
    return sketches.select(
        "report", "branch_code", "row_count", *alias_columns(estimates)
    )
