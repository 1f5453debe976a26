"""Per-branch previews of the extracts, for the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators.ordering import top_n_per_group
from branchwise.plans.addresses import fill_missing_branches, filter_report_branches
from branchwise.sources.extracts import Extracts

_PREVIEW_COLUMNS = ("order_no", "line_no", "item_id", "open_value")


def get_first_lines_per_branch(
    lines: DataFrame, addresses: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each branch's first ``limit`` lines numbered from 1, or a placeholder row 0 if empty."""
    lines = filter_report_branches(lines, addresses).select(
        "branch_code", *_PREVIEW_COLUMNS
    )
    first_lines = top_n_per_group(
        lines, ["branch_code"], _PREVIEW_COLUMNS, limit, "place"
    )
    return fill_missing_branches(addresses, first_lines).select(
        "branch_code",
        F.coalesce("place", F.lit(0)).alias("row_no"),
        F.col("place").isNull().alias("is_empty"),
        *_PREVIEW_COLUMNS,
    )


def branch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five order lines of each branch, or a placeholder row if it has none."""
    return get_first_lines_per_branch(
        *Extracts(spark, data_dir).read("open_order_lines", "address_book")
    )


def branch_quote_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five quote lines of each branch, or a placeholder row if it has none."""
    return get_first_lines_per_branch(
        *Extracts(spark, data_dir).read("quote_lines", "address_book")
    )
