"""Cost basis of on-hand stock, used to calculate offer prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE
from branchwise.operators.joins import join_skewed, join_lookup, salt_duplicates
from branchwise.operators.ordering import sort_for_output
from branchwise.operators.summaries import aggregate
from branchwise.plans.addresses import with_address_names
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

BASIS_TABLES = ("item_locations", "item_suppliers", "address_book")
REPORT_ORDER = ("item_id", "location_id")

# These values usually repeat across an item's rows. Keep them adjacent for shuffle compression.
_ITEM_COLUMNS = ("item_id", "inv_mast_uid", "item_desc", "primary_supplier_id")


def available_quantity() -> Column:
    """Return on-hand quantity minus allocations and backorders; negative if overcommitted."""
    return F.col("qty_on_hand") - F.col("qty_allocated") - F.col("qty_backordered")


def higher_cost() -> Column:
    """Return the higher of an item's standard and moving-average costs.

    Unlike ``greatest``, the result is null when the moving-average cost is null.
    """
    standard_cost = F.col("highest_std_cost")
    average_cost = F.col("highest_mac")
    return F.when(standard_cost > average_cost, standard_cost).otherwise(average_cost)


def filter_on_hand(stock: DataFrame) -> DataFrame:
    """Filter to stock rows with a non-zero on-hand quantity."""
    return stock.filter(F.col("qty_on_hand") != 0)


def aggregate_item_costs(stock: DataFrame) -> DataFrame:
    """Aggregate on-hand stock to the maximum costs and total available quantity per item."""
    return aggregate(
        filter_on_hand(stock),
        ["item_id"],
        highest_mac=F.max("moving_average_cost"),
        highest_std_cost=F.max("standard_cost"),
        total_qty_available=F.sum(available_quantity()).cast(TOTAL_TYPE),
    )


def with_item_costs(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Add each item's maximum costs across all on-hand rows in ``stock``."""
    return join_skewed(df, aggregate_item_costs(stock), ["item_id"])


def with_part_numbers(df: DataFrame, item_suppliers: DataFrame) -> DataFrame:
    """Join the primary supplier's part numbers, producing one row per stock row and part number."""
    # The join output is sorted by key, and keeping a supplier's rows together improves compression.
    join_keys = ["primary_supplier_id", "inv_mast_uid"]
    part_numbers = item_suppliers.selectExpr(
        "inv_mast_uid", "supplier_id AS primary_supplier_id", "supplier_part_no"
    )
    return join_skewed(df, salt_duplicates(part_numbers, join_keys), join_keys)


def filter_priceable_stock(
    stock: DataFrame, addresses: DataFrame, settings: Settings
) -> DataFrame:
    """Keep on-hand stock from known suppliers, dropping excluded items, locations and suppliers."""
    excluded_locations = addresses.filter("stock_excluded").selectExpr(
        "address_id AS location_id"
    )
    df = filter_on_hand(stock).filter(~F.col("item_id").isin(*settings.excluded_items))
    df = join_lookup(df, excluded_locations, "location_id", "left_anti")
    suppliers = _drop_excluded_addresses(addresses).selectExpr(
        "address_id AS primary_supplier_id"
    )
    return join_lookup(df, suppliers, "primary_supplier_id", "left_semi")


def build_cost_basis(
    stock: DataFrame,
    item_suppliers: DataFrame,
    addresses: DataFrame,
    settings: Settings,
    ordered: bool = False,
) -> DataFrame:
    """Build the cost basis for pricing. Excluded stock still counts towards item maximum costs.

    Each join causes a shuffle, as does the sort by :data:`REPORT_ORDER` when ``ordered`` is true.
    To keep shuffled rows narrow, supplier names are added after the joins and derived columns last.
    """
    df = filter_priceable_stock(stock, addresses, settings)
    df = df.select(*df.drop(*_ITEM_COLUMNS).columns, *_ITEM_COLUMNS)
    df = with_part_numbers(with_item_costs(df, stock), item_suppliers)
    df = with_address_names(
        df,
        _drop_excluded_addresses(addresses),
        "inner",
        supplier_name="primary_supplier_id",
    )
    if ordered:
        df = sort_for_output(df, REPORT_ORDER)
    return df.select(
        "item_id",
        "location_id",
        available_quantity().alias("qty_available"),
        "primary_supplier_id",
        "item_desc",
        "supplier_name",
        "supplier_part_no",
        "standard_cost",
        "moving_average_cost",
        "stockable",
        "highest_std_cost",
        "highest_mac",
        higher_cost().alias("highest_cost"),
    )


def read_cost_basis(
    extracts: Extracts, settings: Settings, ordered: bool = False
) -> DataFrame:
    """Read the required extracts and apply :func:`build_cost_basis`."""
    return build_cost_basis(*extracts.read(*BASIS_TABLES), settings, ordered)


def item_cost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's maximum costs and total available quantity across all locations."""
    return aggregate_item_costs(Extracts(spark, data_dir)["item_locations"])


def stock_cost_basis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return on-hand stock with supplier, part number and max costs, sorted by item and location."""
    return read_cost_basis(Extracts(spark, data_dir), settings, ordered=True)


def _drop_excluded_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.filter(~F.col("stock_excluded"))
