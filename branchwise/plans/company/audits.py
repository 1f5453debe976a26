"""Data quality audits for extract issues that silently drop or duplicate report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE, exact_sum
from branchwise.operators.stacking import union_tables
from branchwise.operators.summaries import aggregate
from branchwise.plans.returns.supplier import HEADER_KEY, with_headers
from branchwise.sources.extracts import Extracts


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report join key, count the rows with a null key or with zero, one or many matches."""
    extracts = Extracts(spark, data_dir)
    transfers, lines, headers, stock, item_suppliers = extracts.read(
        "transfers",
        "return_lines",
        "return_headers",
        "item_locations",
        "item_suppliers",
    )
    addresses = extracts["address_book"].select("address_id")
    stock_keys = ["inv_mast_uid", "location_id"]
    checks = {
        "transfer_from": (transfers.select("from_location_id"), addresses),
        "transfer_to": (transfers.select("to_location_id"), addresses),
        "return_header": (lines.select(HEADER_KEY), headers.select(HEADER_KEY)),
        "return_stock": (
            with_headers(lines, headers).select(*stock_keys),
            stock.select(*stock_keys),
        ),
        "stock_supplier": (stock.select("primary_supplier_id"), addresses),
        "stock_part": (
            stock.select("inv_mast_uid", "primary_supplier_id"),
            item_suppliers.select("inv_mast_uid", "supplier_id"),
        ),
    }
    return union_tables(
        {name: count_matches(*join_sides) for name, join_sides in checks.items()},
        "check_name",
    )


def count_matches(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count ``source`` rows by their number of matches in ``target``, pairing columns by position."""
    join_keys = source.columns
    source_counts = aggregate(source, join_keys, rows=F.count("*"))
    target_counts = aggregate(target.toDF(*join_keys), join_keys, matches=F.count("*"))
    has_null = F.exists(F.array(*join_keys), F.isnull)

    def count_rows_where(condition: Column) -> Column:
        return exact_sum(F.when(condition, F.col("rows")))

    return aggregate(
        source_counts.join(target_counts, join_keys, "left"),
        [],
        row_count=exact_sum("rows"),
        null_rows=count_rows_where(has_null),
        orphan_rows=count_rows_where(~has_null & F.col("matches").isNull()),
        single_rows=count_rows_where(F.col("matches") == 1),
        multiple_rows=count_rows_where(F.col("matches") > 1),
    )


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated document lines and the excess value added by exact duplicates."""
    extracts = Extracts(spark, data_dir)
    reports = {
        "quotes": summarize_duplicate_lines(extracts["quote_lines"], "open_value"),
        "orders": summarize_duplicate_lines(extracts["open_order_lines"], "open_value"),
        "rmas": summarize_duplicate_lines(extracts["rma_lines"], "open_line_value"),
    }
    return union_tables(reports, "report")


def summarize_duplicate_lines(lines: DataFrame, value_column: str) -> DataFrame:
    """Return the row count, distinct row count and value of exact duplicates per duplicated line."""
    keys = ["order_no", "line_no"]
    versions = aggregate(
        lines, [*keys, value_column, *_row_hash(lines)], copies=F.count("*")
    )
    return aggregate(
        versions,
        keys,
        row_count=F.sum("copies"),
        version_count=F.count("*"),
        copied_value=exact_sum(F.col(value_column) * (F.col("copies") - 1)).cast(
            TOTAL_TYPE
        ),
    ).filter(F.col("row_count") > 1)


def _row_hash(df: DataFrame) -> list[Column]:
    """Return a 128-bit row hash as two columns, to avoid shuffling long text fields."""
    # xxhash64 skips nulls, so each column is preceded by a null indicator.
    hash_inputs = ", ".join(f"isnull(`{column}`), `{column}`" for column in df.columns)
    return [F.expr(f"xxhash64({seed}, struct({hash_inputs}))") for seed in (1, 2)]
