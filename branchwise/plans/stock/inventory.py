"""Inventory analysis: ABC classification, idle stock and rebalancing between locations."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE
from branchwise.functions.dates import timestamp_ntz_literal
from branchwise.operators.joins import join_skewed, join_lookup
from branchwise.operators.summaries import aggregate, aggregate_non_null_keys
from branchwise.operators.windows import group_sum, over_slices, row_number, running_sum
from branchwise.plans.quotes.report import read_quotes
from branchwise.plans.stock.costs import available_quantity
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

# Upper bounds of classes A and B, as cumulative percentages of total stock value.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def stock_value() -> Column:
    """Return the unrounded value of a stock row at its moving-average cost."""
    return F.col("qty_on_hand") * F.col("moving_average_cost")


def filter_non_stocked(stock: DataFrame) -> DataFrame:
    """Filter to items on hand at a location that does not normally stock them."""
    return stock.filter((F.col("stockable") == "N") & (F.col("qty_on_hand") > 0))


def stock_value_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by stock value and assign ABC classes by the value share of preceding items."""
    stock = Extracts(spark, data_dir)["item_locations"]
    money_type = "decimal(28,2)"
    item_values = aggregate(
        stock.filter((F.col("qty_on_hand") > 0) & (F.col("moving_average_cost") > 0)),
        ["item_id"],
        stock_value=F.round(F.sum(stock_value()), 2).cast(money_type),
    )
    ranked = over_slices(
        item_values.filter(F.col("stock_value") > 0),
        [],
        [F.desc("stock_value"), "item_id"],
        rank_no=row_number(),
        running_value=running_sum("stock_value"),
        total_value=group_sum("stock_value"),
    )
    scaled_prior_sum = (F.col("running_value") - F.col("stock_value")) * 100
    total = F.col("total_value")
    abc_class = (
        F.when(scaled_prior_sum < total * CLASS_A_PERCENT, "A")
        .when(scaled_prior_sum < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "item_id",
        "stock_value",
        "rank_no",
        F.col("running_value").cast(money_type),
        abc_class.alias("abc_class"),
    )


def idle_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return non-stocked items with no open orders or recent quotes, to prioritize for offers."""
    extracts = Extracts(spark, data_dir)
    open_orders = (
        extracts["open_order_lines"]
        .select("item_id", "qty_open")
        .filter("qty_open > 0")
    )
    quotes = read_quotes(extracts).select("item_id", "order_date")
    demand = aggregate_non_null_keys(
        quotes.unionByName(open_orders, allowMissingColumns=True),
        ["item_id"],
        last_quoted=F.max("order_date"),
        on_order=F.max("qty_open"),
    )
    cutoff_date = settings.as_of.date() - timedelta(days=settings.idle_after_days)
    recently_quoted = F.col("last_quoted") >= timestamp_ntz_literal(
        datetime.combine(cutoff_date, time.min)
    )
    is_idle = F.col("on_order").isNull() & ~recently_quoted.eqNullSafe(True)
    joined = join_skewed(
        filter_non_stocked(extracts["item_locations"]), demand, ["item_id"], "left"
    )
    return joined.filter(is_idle).select(
        "inv_mast_uid",
        "location_id",
        "item_id",
        "qty_on_hand",
        stock_value().alias("stock_value"),
        "last_quoted",
    )


def stock_rebalance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers that cover each item's shortages from its surpluses, largest first.

    The cumulative sums of surpluses and of shortages are merged into one sequence of breakpoints.
    Each interval between consecutive breakpoints that has both a source and a destination
    location becomes one transfer.
    """
    stock, addresses = Extracts(spark, data_dir).read("item_locations", "address_book")
    included_locations = addresses.filter(~F.col("stock_excluded")).selectExpr(
        "address_id AS location_id"
    )
    balance = F.col("balance")
    balances = (
        join_lookup(stock, included_locations, "location_id", "left_semi")
        .select("inv_mast_uid", "location_id", available_quantity().alias("balance"))
        .filter(balance != 0)
    )
    # An item has at most one row per address book location, so window partitions stay small.
    item_window = Window.partitionBy("inv_mast_uid")
    balance_window = item_window.orderBy(F.abs(balance).desc(), "location_id")
    running_surplus = F.sum(F.when(balance > 0, balance)).over(balance_window)
    running_shortage = F.sum(F.when(balance < 0, -balance)).over(balance_window)
    breakpoints = balances.withColumn(
        "mark", F.when(balance > 0, running_surplus).otherwise(running_shortage)
    )

    reverse_window = item_window.orderBy(F.desc("mark"), "location_id")
    source = F.last(F.when(balance > 0, F.col("location_id")), ignorenulls=True).over(
        reverse_window
    )
    destination = F.last(
        F.when(balance < 0, F.col("location_id")), ignorenulls=True
    ).over(reverse_window)
    transfer_qty = F.col("mark") - F.lead("mark", default=0).over(reverse_window)
    transfers = breakpoints.select(
        "inv_mast_uid",
        source.alias("from_location_id"),
        destination.alias("to_location_id"),
        transfer_qty.cast(TOTAL_TYPE).alias("qty_moved"),
    )
    return transfers.dropna().filter(F.col("qty_moved") > 0)
