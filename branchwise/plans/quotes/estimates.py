"""Approximate quote history statistics, computed in a single pass with fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators.sketches import Sketch, aggregate_sketches
from branchwise.plans.quotes.report import (
    read_branch_quotes,
    read_quotes,
    with_order_period,
)
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import Table, publish_report

ALL_BRANCHES = "*"
ALL_YEARS = 0

_DISTINCT_COUNT_COLUMNS = {
    "quotes": "order_no",
    "customers": "customer_id",
    "items": "item_id",
}
# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The error in an item's count is bounded by this factor times the number of rows per counter.
_SKETCH_ERROR_FACTOR = 3.5
# Spark's limit on the number of counters per sketch.
_MAX_COUNTERS = 1_000_000


def sketch_quote_counts(detail: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of distinct quotes, customers and items per branch and year."""
    sketches = {}
    for name, column in _DISTINCT_COUNT_COLUMNS.items():
        # Hash the values first: the sketch ignores empty strings, which must be counted here.
        hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        sketches[name] = Sketch(
            F.hll_sketch_agg(hashed_value, _HLL_LG_CONFIG_K), F.hll_union_agg
        )
    dated_lines = detail.filter(F.col("order_date").isNotNull())
    return aggregate_sketches(dated_lines, ["branch_code", "order_year"], **sketches)


def roll_up_quote_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by branch and year, including totals, using only the sketches."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    totals = sketches.cube("branch_code", "order_year").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )
    return totals.fillna({"branch_code": ALL_BRANCHES, "order_year": ALL_YEARS})


def approx_quote_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct quotes, customers and items per branch and year; ``*`` and 0 mark totals.

    The sketches are published as ``quote_count_sketches``, so other rollups can reuse them without
    rescanning the detail.
    """
    detail = with_order_period(read_branch_quotes(Extracts(spark, data_dir)))
    with publish_report(spark, output_dir, "Quote_counts") as report:
        report.write(Table("quote_count_sketches", sketch_quote_counts(detail)))
    return roll_up_quote_counts(report.read("quote_count_sketches"))


def approx_frequent_items(
    spark: SparkSession, data_dir: str, min_share: float = 0.0035
) -> DataFrame:
    """Find items estimated to appear on at least ``min_share`` of the quote lines with an item ID.

    The sketch is sized for an error bound of one tenth of ``min_share``. Raises ``ValueError`` if
    ``min_share`` is above 1, or so small that the largest sketch's error could exceed half of it.
    """
    min_supported_share = 2 * _SKETCH_ERROR_FACTOR / _MAX_COUNTERS
    if not min_supported_share <= min_share <= 1:
        raise ValueError(
            f"min_share must be from {min_supported_share} to 1; count rarer items exactly"
        )
    max_items_tracked = min(
        math.ceil(10 * _SKETCH_ERROR_FACTOR / min_share), _MAX_COUNTERS
    )
    lines = read_quotes(Extracts(spark, data_dir)).filter(F.col("item_id").isNotNull())
    top_k_sketch = Sketch(
        build=F.expr(f"approx_top_k_accumulate(item_id, {max_items_tracked})"),
        merge=lambda column: F.expr(
            f"approx_top_k_combine({column}, {max_items_tracked})"
        ),
    )
    # Group by a constant key so that an empty extract yields no rows instead of an empty sketch.
    sketch_df = aggregate_sketches(
        lines.withColumn("whole", F.lit(True)), ["whole"], items=top_k_sketch
    )
    k = min(2 * math.ceil(1 / min_share), max_items_tracked)
    top_items = sketch_df.selectExpr(
        f"inline(approx_top_k_estimate(items, {k})) AS (item_id, approx_rows)",
        "row_count AS total_rows",
    )
    return top_items.filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
