"""Transfer tables for the weekly logistics report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.aging import calendar_age_days
from branchwise.functions.flags import is_cleared, is_set, label_nulls, to_yes_no
from branchwise.operators.summaries import aggregate_non_null_keys
from branchwise.operators.windows import over_slices, row_number
from branchwise.plans.addresses import with_address_names
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

DETAIL_TABLES = ("transfers", "order_po_links", "address_book")
REPORT_ORDER = ("shipping_date", "received_date", "transfer_no")
PARTIAL_KEYS = ("transfer_no", "from_name", "to_name")
IN_TRANSIT_KEYS = (*PARTIAL_KEYS, "shipped_flag", "transfer_tracking_no")
DATE_COLUMNS = ("transfer_date", "shipping_date", "received_date", "date_created")


def filter_unfinished(transfers: DataFrame) -> DataFrame:
    """Filter to transfers explicitly flagged as neither deleted nor complete."""
    return transfers.filter(is_cleared("delete_flag") & is_cleared("complete_flag"))


def truncate_dates(transfers: DataFrame) -> DataFrame:
    """Truncate the timestamps in ``DATE_COLUMNS`` to dates."""
    return transfers.withColumns(
        {name: F.col(name).cast("date") for name in DATE_COLUMNS}
    )


def with_age(transfers: DataFrame, settings: Settings) -> DataFrame:
    """Add ``days_since_created``, which despite its name is measured from ``transfer_date``."""
    age = calendar_age_days(F.col("transfer_date"), settings.as_of)
    return transfers.withColumn("days_since_created", age)


def with_route_names(transfers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the source and destination names, which are null for unknown locations."""
    return with_address_names(
        transfers, addresses, from_name="from_location_id", to_name="to_location_id"
    )


def is_stuck(settings: Settings) -> Column:
    """Check whether an unfinished transfer has shipped and is at least ``stuck_after_days`` old."""
    return is_set("shipped_flag") & (
        F.col("days_since_created") >= settings.stuck_after_days
    )


def filter_stuck(transfers: DataFrame, settings: Settings) -> DataFrame:
    """Filter to stuck transfers and add their age."""
    return with_age(filter_unfinished(transfers), settings).filter(is_stuck(settings))


def get_max_linked_orders(links: DataFrame) -> DataFrame:
    """Return the highest order number per ``po_no``, to avoid fan-out when joined to transfers."""
    return aggregate_non_null_keys(links, ["po_no"], order_number=F.max("order_number"))


def enrich_unfinished_transfers(
    transfers: DataFrame, addresses: DataFrame, settings: Settings
) -> DataFrame:
    """Return unfinished transfers with truncated dates, age, location names and tracking labels."""
    unfinished = with_age(truncate_dates(filter_unfinished(transfers)), settings)
    tracking_no = label_nulls("transfer_tracking_no")
    return with_route_names(unfinished, addresses).withColumn(
        "transfer_tracking_no", tracking_no
    )


def build_transfer_detail(
    transfers: DataFrame, links: DataFrame, addresses: DataFrame, settings: Settings
) -> DataFrame:
    """Build the unsorted report detail rows for unfinished transfers."""
    enriched = enrich_unfinished_transfers(transfers, addresses, settings)
    enriched = with_address_names(
        enriched, addresses, carrier_name="carrier_id"
    ).fillna({"carrier_name": ""})
    linked_orders = get_max_linked_orders(links).withColumnRenamed(
        "po_no", "transfer_no"
    )
    return enriched.join(linked_orders, "transfer_no", "left").select(
        "transfer_no",
        "from_name",
        "to_name",
        "transfer_date",
        "shipping_date",
        "shipped_flag",
        "received_date",
        "order_number",
        "created_by",
        "date_created",
        "carrier_name",
        "approved",
        to_yes_no(is_set("complete_flag")).alias("completed"),
        "complete_flag",
        "transfer_tracking_no",
        "delete_flag",
        "days_since_created",
    )


def summarize_in_transit(detail: DataFrame, settings: Settings) -> DataFrame:
    """Return the age of each stuck transfer with non-null source and destination names."""
    stuck_transfers = detail.filter(is_stuck(settings)).dropna(
        subset=list(IN_TRANSIT_KEYS)
    )
    # The detail has one row per transfer, so this summary needs no shuffle.
    return stuck_transfers.select(
        *IN_TRANSIT_KEYS, F.col("days_since_created").cast("long")
    )


def summarize_partial(detail: DataFrame, settings: Settings) -> DataFrame:
    """Count receipts for the partially received transfers in :func:`summarize_in_transit`."""
    received = detail.filter(is_stuck(settings) & F.col("received_date").isNotNull())
    return aggregate_non_null_keys(
        received, PARTIAL_KEYS, received_count=F.count("received_date")
    )


def open_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unfinished transfers with route, carrier, linked order and age, unshipped first."""
    detail = build_transfer_detail(
        *Extracts(spark, data_dir).read(*DETAIL_TABLES), settings
    )
    # Transfer numbers are unique, so skip the extra tie-breaker, which would block filter pushdown.
    return detail.orderBy(*REPORT_ORDER)


def transfers_in_transit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open, shipped transfers at least ``stuck_after_days`` old (a week by default)."""
    transfers, addresses = Extracts(spark, data_dir).read("transfers", "address_book")
    return summarize_in_transit(
        enrich_unfinished_transfers(transfers, addresses, settings), settings
    )


def transfers_partial(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stuck transfers that were partially received but never completed."""
    transfers, addresses = Extracts(spark, data_dir).read("transfers", "address_book")
    return summarize_partial(
        enrich_unfinished_transfers(transfers, addresses, settings), settings
    )


def transfer_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open transfer's global row number across all of the report's files."""
    transfers = truncate_dates(
        filter_unfinished(Extracts(spark, data_dir)["transfers"])
    )
    sort_keys_df = transfers.select("transfer_no", "shipping_date", "received_date")
    return over_slices(sort_keys_df, [], REPORT_ORDER, row_no=row_number())
