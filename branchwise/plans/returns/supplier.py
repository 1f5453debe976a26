"""Reports on supplier returns that have been created but not yet shipped."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE, exact_sum, rounded_sum
from branchwise.operators.joins import left_join_skewed, join_skewed, salt_duplicates
from branchwise.operators.ordering import sort_for_output
from branchwise.operators.summaries import aggregate, crosstab, aggregate_non_null_keys
from branchwise.plans.addresses import with_address_names
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

HEADER_KEY = "inventory_return_hdr_uid"
REPORT_ORDER = ("return_number", "line_number")
DETAIL_TABLES = (
    "return_lines",
    "return_headers",
    "unvouched_lines",
    "item_locations",
    "address_book",
)


def pending(lines: DataFrame, settings: Settings) -> DataFrame:
    """Filter to lines whose status is non-null and not in ``settings.finished_statuses``."""
    return lines.filter(F.col("row_status_flag").isNotNull() & ~_is_finished(settings))


def status_text(status_column: str, settings: Settings) -> Column:
    """Map a status code to its configured label, or null if the code is unmapped."""
    status_labels = F.create_map(*map(F.lit, chain(*settings.return_statuses.items())))
    return status_labels.cast("map<int, string>")[F.col(status_column)]


def with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join lines to their headers, renaming the header status to ``header_status_flag``."""
    headers = headers.withColumnRenamed("row_status_flag", "header_status_flag")
    lines = salt_duplicates(lines, [HEADER_KEY, "line_number", "inv_mast_uid"])
    return join_skewed(lines, headers, [HEADER_KEY])


def with_stock_cost(lines: DataFrame, stock: DataFrame, how: str) -> DataFrame:
    """Add the item's moving-average cost at the returning location."""
    join_keys = ["inv_mast_uid", "location_id"]
    return join_skewed(
        lines, stock.select(*join_keys, "moving_average_cost"), join_keys, how
    )


def with_unvouched_cost(lines: DataFrame, unvouched: DataFrame) -> DataFrame:
    """Left join lines to the ledger, one row per match; ``unvouch_cost`` is null if unmatched.

    The return number is cast to a string rather than the document number to an integer: the ledger
    also contains other document types, and ``007`` must not match return 7.
    """
    ledger = unvouched.selectExpr(
        "unvouched_document_no AS document_no",
        "line_number",
        "extended_cost_home AS unvouch_cost",
    )
    return left_join_skewed(
        _with_document_no(lines), ledger, ["document_no", "line_number"]
    )


def value_at_cost() -> Column:
    """Value a line's unvouched quantity at moving-average cost, rounded to two decimal places."""
    return F.round(
        (F.col("qty_returned") - F.col("qty_vouched")) * F.col("moving_average_cost"), 2
    )


def fallback_value() -> Column:
    """Return :func:`value_at_cost` for zero-priced lines and 0 otherwise."""
    return (
        F.when(F.col("extended_price") == 0, value_at_cost())
        .otherwise(0)
        .cast("decimal(32,2)")
    )


def get_reportable_lines(
    lines: DataFrame,
    headers: DataFrame,
    stock: DataFrame,
    addresses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Select pending lines with a header, known location, matching stock and mapped statuses."""
    has_mapped_status = F.col("row_status_flag").isin(*settings.return_statuses)
    headers = with_address_names(
        headers.filter(has_mapped_status),
        addresses,
        "inner",
        location_name="location_id",
    )
    lines_with_headers = with_headers(
        pending(lines, settings).filter(has_mapped_status), headers
    )
    return with_stock_cost(lines_with_headers, stock, "inner")


def build_return_detail(
    lines: DataFrame,
    headers: DataFrame,
    unvouched: DataFrame,
    stock: DataFrame,
    addresses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the unsorted report detail from :func:`get_reportable_lines`."""
    reportable_lines = get_reportable_lines(lines, headers, stock, addresses, settings)
    return with_unvouched_cost(reportable_lines, unvouched).select(
        "buyer_id",
        "date_created",
        HEADER_KEY,
        "location_id",
        "return_number",
        "rma_number",
        "ship2_name",
        "supplier_id",
        "extended_price",
        fallback_value().alias("calc_ext_price"),
        "unvouch_cost",
        "item_id",
        "line_number",
        "qty_picked",
        "qty_returned",
        "qty_to_return",
        "qty_vouched",
        status_text("row_status_flag", settings).alias("line_status"),
        status_text("header_status_flag", settings).alias("header_status"),
        "supplier_part_number",
        F.col("unit_price").alias("l_unit_price"),
        F.col("unit_quantity").alias("l_unit_quantity"),
        "location_name",
        F.year("date_created").alias("created_year"),
    )


def crosstab_returns(
    detail: DataFrame, settings: Settings, amount_column: str = "l_unit_price"
) -> DataFrame:
    """Pivot distinct return counts and whole-unit ``amount_column`` sums by location and year."""
    measures = {
        "return_count": F.count_distinct(HEADER_KEY),
        amount_column: rounded_sum(amount_column),
    }
    return crosstab(
        detail, "location_name", "created_year", settings.report_years, **measures
    )


def unshipped_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List pending return lines with statuses and unvouched cost, sorted by return and line."""
    detail = build_return_detail(
        *Extracts(spark, data_dir).read(*DETAIL_TABLES), settings
    )
    return sort_for_output(detail, REPORT_ORDER)


def returns_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count pending supplier returns by location and year created.

    The amounts are sums of unit prices; see :func:`supplier_return_exposure` for the full value.
    """
    lines, headers, unvouched, stock, addresses = Extracts(spark, data_dir).read(
        *DETAIL_TABLES
    )
    reportable_lines = _with_document_no(
        get_reportable_lines(lines, headers, stock, addresses, settings)
    )
    # The detail repeats a line per ledger entry; weighting by the entry count avoids that fan-out.
    join_keys = ["document_no", "line_number"]
    ledger = unvouched.withColumnRenamed("unvouched_document_no", "document_no")
    joined = join_skewed(
        reportable_lines,
        aggregate_non_null_keys(ledger, join_keys, entries=F.count("*")),
        join_keys,
        "left",
    )
    weight = F.coalesce("entries", F.lit(1)).cast("decimal(14,0)")
    derived_columns = {
        "l_unit_price": F.col("unit_price") * weight,
        "created_year": F.year("date_created"),
    }
    return crosstab_returns(joined.withColumns(derived_columns), settings)


def supplier_return_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum the value of pending returns per supplier, valuing zero-priced lines at cost."""
    lines, headers, stock, addresses = Extracts(spark, data_dir).read(
        "return_lines", "return_headers", "item_locations", "address_book"
    )
    price = F.col("extended_price")
    lines_with_cost = with_stock_cost(
        with_headers(pending(lines, settings), headers), stock, "left"
    )
    lines_with_value = lines_with_cost.withColumn(
        "value", F.when(price == 0, value_at_cost()).otherwise(price)
    )
    measures = {
        "return_count": F.count_distinct(HEADER_KEY),
        "row_count": F.count("*"),
        "unvalued_rows": F.count_if(F.col("value").isNull()),
        "open_value": exact_sum("value").cast(TOTAL_TYPE),
        "oldest_created": F.min("date_created"),
    }
    supplier_totals = aggregate_non_null_keys(
        lines_with_value, ["supplier_id"], **measures
    )
    totals_with_names = with_address_names(
        supplier_totals, addresses, supplier_name="supplier_id"
    )
    return totals_with_names.select("supplier_id", "supplier_name", *measures)


def return_status_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate line counts and value by header and line status, marking the reportable pairs.

    Lines whose status has no label in the settings are silently dropped from ``unshipped_returns``.
    The ``unnamed_line`` and ``unnamed_header`` outcomes show what adding a label would restore.
    """
    lines, headers = Extracts(spark, data_dir).read("return_lines", "return_headers")
    measures = {
        "row_count": F.count("*"),
        "return_count": F.count_distinct(HEADER_KEY),
        "line_value": exact_sum("extended_price"),
    }
    status_columns = {"header": "header_status_flag", "line": "row_status_flag"}
    outcome = (
        F.when(_is_finished(settings), "finished")
        .when(status_text(status_columns["line"], settings).isNull(), "unnamed_line")
        .when(
            status_text(status_columns["header"], settings).isNull(), "unnamed_header"
        )
        .otherwise("pending")
    )
    return aggregate(
        with_headers(lines, headers), list(status_columns.values()), **measures
    ).select(
        *(
            F.col(column).alias(f"{level}_code")
            for level, column in status_columns.items()
        ),
        *(
            status_text(column, settings).alias(f"{level}_status")
            for level, column in status_columns.items()
        ),
        outcome.alias("outcome"),
        *measures,
    )


def unvouched_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile return lines with the unvouched ledger using a full outer join.

    Both sides are pre-aggregated by document line, so duplicates are summed without join fan-out.
    """
    lines, headers, unvouched = Extracts(spark, data_dir).read(
        "return_lines", "return_headers", "unvouched_lines"
    )
    join_keys = ["document_no", "line_number"]
    return_totals = aggregate(
        _with_document_no(with_headers(lines, headers)),
        join_keys,
        return_value=exact_sum("extended_price"),
    )
    ledger_totals = aggregate_non_null_keys(
        unvouched.withColumnRenamed("unvouched_document_no", "document_no"),
        join_keys,
        unvouched_value=exact_sum("extended_cost_home"),
    )
    outcome = (
        F.when(F.col("unvouched_value").isNull(), "return_only")
        .when(F.col("return_value").isNull(), "ledger_only")
        .when(F.col("return_value") == F.col("unvouched_value"), "equal")
        .otherwise("differs")
    )
    return return_totals.join(ledger_totals, join_keys, "full").withColumn(
        "outcome", outcome
    )


def _is_finished(settings: Settings) -> Column:
    return F.col("row_status_flag").isin(*settings.finished_statuses)


def _with_document_no(lines: DataFrame) -> DataFrame:
    return lines.withColumn("document_no", F.col("return_number").cast("string"))
