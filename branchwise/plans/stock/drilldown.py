"""Intermediate offer list stages, for debugging a price or an item's exclusion from the list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.flags import to_yes_no
from branchwise.operators.summaries import aggregate
from branchwise.plans.stock import costs, offers, rules
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

_STOCK_KEYS = ("item_id", "location_id")


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-hand, allocated, backordered and available quantities for each stock row."""
    quantity_cols = ("qty_on_hand", "qty_allocated", "qty_backordered")
    available = costs.available_quantity().alias("qty_available")
    return Extracts(spark, data_dir)["item_locations"].select(
        *_STOCK_KEYS, *quantity_cols, available
    )


def stock_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each on-hand row's costs with the item maximums to show which location sets them."""
    stock = Extracts(spark, data_dir)["item_locations"]
    return costs.with_item_costs(costs.filter_on_hand(stock), stock).select(
        *_STOCK_KEYS,
        "standard_cost",
        "highest_std_cost",
        "moving_average_cost",
        "highest_mac",
    )


def item_pricing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's maximum standard and moving-average costs and the one used for pricing."""
    return costs.item_cost_stats(spark, data_dir).select(
        "item_id",
        "highest_std_cost",
        "highest_mac",
        costs.higher_cost().alias("highest_cost"),
    )


def stock_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site name for each stock row."""
    return _read_stock_with_sites(spark, data_dir).select(*_STOCK_KEYS, "location_name")


def stock_at_priced_sites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stock rows, excluding those at withheld sites."""
    stock, addresses = Extracts(spark, data_dir).read("item_locations", "address_book")
    filtered_stock = offers.filter_priced_sites(stock, addresses, settings)
    return filtered_stock.select(*_STOCK_KEYS, "location_name", "qty_on_hand")


def location_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellable class and stock row count for each location with stock rows."""
    keys = ["location_id", "location_name", "sellable_class"]
    return aggregate(
        _read_stock_with_sites(spark, data_dir), keys, row_count=F.count("*")
    )


def stock_class_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's class key, which consumers use to filter the priced stock."""
    return _read_stock_with_sites(spark, data_dir).select(
        *_STOCK_KEYS, offers.class_key().alias("class_key")
    )


def stock_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock rows by location and class, including rows with a null stockable flag."""
    keys = ["location_id", offers.class_text().alias("class_text")]
    return aggregate(
        _read_stock_with_sites(spark, data_dir), keys, row_count=F.count("*")
    )


def stock_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's offer eligibility and the two columns that determine it."""
    eligible = to_yes_no(offers.is_eligible()).alias("eligible")
    return _read_stock_with_sites(spark, data_dir).select(
        *_STOCK_KEYS, "sellable_class", "stockable", eligible
    )


def applied_price_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cost basis row's offer price and applied rule (null for default pricing)."""
    extracts = Extracts(spark, data_dir)
    basis = costs.read_cost_basis(extracts, settings)
    price = rules.offer_price(settings).alias("offer_price")
    with_rule = rules.with_winning_rule(basis, extracts["price_rules"])
    return with_rule.select(
        *_STOCK_KEYS, "supplier_part_no", "primary_supplier_id", "rule.rule_no", price
    )


def stock_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each priced row's margin over its own cost, as an amount and a fraction of price."""
    return offers.stock_priced(spark, data_dir, settings).select(
        *_STOCK_KEYS, "offer_price", "moving_average_cost", "margin", "margin_ratio"
    )


def _read_stock_with_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.with_sites(
        *Extracts(spark, data_dir).read("item_locations", "address_book")
    )
