"""Data quality checks for quote entry errors that distort the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum
from branchwise.operators.joins import join_skewed, salt_duplicates
from branchwise.operators.quantiles import MEDIAN, compute_cumulative_counts, quantile
from branchwise.operators.summaries import aggregate
from branchwise.plans.quotes.report import read_quotes
from branchwise.sources.extracts import Extracts


def quote_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose header line count or total is null or does not match their lines."""
    quotes = aggregate(
        read_quotes(Extracts(spark, data_dir)),
        ["order_no"],
        header_lines=F.max("line_count"),
        actual_lines=F.count("*"),
        header_total=F.max("total_price"),
        actual_total=exact_sum("extended_price"),
    )
    mismatch_flags = {
        "lines_differ": ~F.equal_null("header_lines", "actual_lines"),
        "total_differs": ~F.equal_null("header_total", "actual_total"),
    }
    return quotes.withColumns(mismatch_flags).filter(
        F.col("lines_differ") | F.col("total_differs")
    )


def quote_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 3, min_rows: int = 5
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their item's exact median price.

    Items with fewer than ``min_rows`` positively priced lines are skipped.
    """
    priced_lines = (
        read_quotes(Extracts(spark, data_dir))
        .filter(F.col("item_id").isNotNull() & (F.col("unit_price") > 0))
        .select("order_no", "line_no", "item_id", "unit_price")
    )
    median_prices = aggregate(
        compute_cumulative_counts(priced_lines, ["item_id"], "unit_price").filter(
            F.col("group_rows") >= min_rows
        ),
        ["item_id"],
        median_price=quantile("unit_price", MEDIAN),
        priced_rows=F.max("group_rows"),
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    joined = join_skewed(
        salt_duplicates(priced_lines, ["item_id"]), median_prices, ["item_id"]
    )
    return joined.filter(direction.isNotNull()).select(
        *priced_lines.columns,
        "median_price",
        "priced_rows",
        direction.alias("direction"),
    )
