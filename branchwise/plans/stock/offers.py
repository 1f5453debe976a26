"""Pricing of on-hand stock and selection of items for the offer list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.flags import is_not_in, to_yes_no
from branchwise.operators.joins import join_lookup
from branchwise.operators.summaries import aggregate
from branchwise.plans.stock.costs import BASIS_TABLES, read_cost_basis
from branchwise.plans.stock.rules import offer_price, with_winning_rule
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

# Labels in the priced stock table. Downstream consumers filter on these values.
SELLABLE = "SELLABLE STOCK"
NOT_SELLABLE = "NO"
UNNAMED_SITE = "NULL"
UNKNOWN_FLAG = "None"


def with_sites(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the ``location_name`` and ``sellable_class`` of each row's site."""
    sites = addresses.selectExpr("address_id AS location_id", "site_name", "sellable")
    site_cols = {
        "location_name": F.coalesce("site_name", F.lit(UNNAMED_SITE)),
        "sellable_class": F.when(F.col("sellable"), SELLABLE).otherwise(NOT_SELLABLE),
    }
    return (
        join_lookup(df, sites, "location_id")
        .withColumns(site_cols)
        .drop("site_name", "sellable")
    )


def filter_priced_sites(
    df: DataFrame, addresses: DataFrame, settings: Settings
) -> DataFrame:
    """Apply :func:`with_sites` and filter out rows at withheld sites."""
    not_withheld = is_not_in("location_name", settings.withheld_sites)
    return with_sites(df, addresses).filter(not_withheld)


def class_key() -> Column:
    """Concatenate the sellable class and stockable flag, returning null if the flag is null."""
    return F.concat("sellable_class", F.lit("-"), "stockable")


def class_text() -> Column:
    """Return :func:`class_key` with ``UNKNOWN_FLAG`` substituted for a null flag."""
    return F.concat(
        "sellable_class", F.lit("-"), F.coalesce("stockable", F.lit(UNKNOWN_FLAG))
    )


def is_eligible() -> Column:
    """Check whether a row is a non-stocked item at a sellable site."""
    return (F.col("sellable_class") == SELLABLE) & (F.col("stockable") == "N")


def price_stock(
    basis: DataFrame, addresses: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Enrich the cost basis with site, price, eligibility and margin over each row's own cost."""
    with_rule = with_winning_rule(
        filter_priced_sites(basis, addresses, settings), rules
    )
    margin = F.col("offer_price") - F.col("moving_average_cost")
    return with_rule.withColumn("offer_price", offer_price(settings)).select(
        *basis.columns,
        "location_name",
        "offer_price",
        "sellable_class",
        class_text().alias("class_text"),
        margin.alias("margin"),
        class_key().alias("class_key"),
        to_yes_no(is_eligible()).alias("eligible"),
        F.try_divide(margin, "offer_price").alias("margin_ratio"),
    )


def build_offer_list(priced_stock: DataFrame) -> DataFrame:
    """Select the buyer-facing columns of eligible rows, regardless of quantity or margin."""
    return priced_stock.filter(is_eligible()).select(
        "item_id",
        "item_desc",
        "qty_available",
        "supplier_name",
        "offer_price",
        "location_name",
    )


def stock_priced(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Price cost basis rows using their first matching rule, regardless of eligibility."""
    extracts = Extracts(spark, data_dir)
    addresses, rules = extracts.read("address_book", "price_rules")
    return price_stock(read_cost_basis(extracts, settings), addresses, rules, settings)


def stock_offer_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the non-stocked items on hand that can be offered for sale, with their prices."""
    return build_offer_list(stock_priced(spark, data_dir, settings))


def offer_list_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each stock row's first exclusion reason (or ``offered``) and its value at cost.

    An offered row appears on the offer list once per supplier part number for the item, so
    ``offer_rows`` sums to the list's row count.
    """
    stock, listings, addresses = Extracts(spark, data_dir).read(*BASIS_TABLES)
    join_keys = ["inv_mast_uid", "primary_supplier_id"]
    listing_counts = aggregate(
        listings, ["inv_mast_uid", "supplier_id"], listed=F.count("*")
    )
    enriched = with_sites(
        stock.join(listing_counts.toDF(*join_keys, "listed"), join_keys, "left"),
        addresses,
    )
    for role, key in (("location", "location_id"), ("supplier", "primary_supplier_id")):
        exclusions = addresses.select("address_id", "stock_excluded").toDF(
            key, f"{role}_excluded"
        )
        enriched = join_lookup(enriched, exclusions, key)

    exclusion_rules = {
        "no_stock": F.coalesce("qty_on_hand", F.lit(0)) == 0,
        "excluded_item": F.col("item_id").isin(*settings.excluded_items),
        "excluded_location": F.col("location_excluded"),
        "unknown_supplier": F.col("supplier_excluded").isNull(),
        "excluded_supplier": F.col("supplier_excluded"),
        "not_listed": F.col("listed").isNull(),
        "withheld_site": F.col("location_name").isin(*settings.withheld_sites),
        "not_sellable": F.col("sellable_class") != SELLABLE,
        "stocked": ~F.col("stockable").eqNullSafe("N"),
    }
    exclusion_reason = F.coalesce(
        *(F.when(condition, name) for name, condition in exclusion_rules.items())
    )
    return enriched.withColumn(
        "outcome", F.coalesce(exclusion_reason, F.lit("offered"))
    ).select(
        "inv_mast_uid",
        "location_id",
        "item_id",
        "outcome",
        F.when(F.col("outcome") == "offered", F.col("listed"))
        .otherwise(0)
        .alias("offer_rows"),
        (F.col("qty_on_hand") * F.col("moving_average_cost")).alias("stock_value"),
    )


def margin_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all priced stock, flagging ineligible rows below the minimum margin with ``no``."""
    # Round off floating-point error so that a margin exactly at the minimum passes.
    below_minimum = F.round("margin", 8) < settings.minimum_margin
    final_check = F.when((F.col("eligible") != "Y") & below_minimum, "no").otherwise(
        "yes"
    )
    return stock_priced(spark, data_dir, settings).select(
        "item_id",
        "location_id",
        "supplier_part_no",
        "eligible",
        "margin",
        final_check.alias("final_check"),
    )
