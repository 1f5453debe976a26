"""Source quotes, stock allocation and substitute items for open orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE
from branchwise.operators.as_of import join_as_of
from branchwise.operators.joins import join_skewed
from branchwise.operators.ordering import top_n_per_group
from branchwise.operators.summaries import aggregate, aggregate_non_null_keys
from branchwise.operators.windows import SkewAwareWindow, running_sum
from branchwise.plans.orders.report import read_orders
from branchwise.plans.quotes.report import read_quotes
from branchwise.plans.stock.interchange import get_interchangeable_stock
from branchwise.sources.extracts import Extracts

_STOCK_KEYS = ("item_id", "source_loc_id")


def order_source_quote(
    spark: SparkSession, data_dir: str, max_quote_age: timedelta = timedelta(days=90)
) -> DataFrame:
    """Join each order line to the customer's latest prior quote for the item and add the price change.

    Ties on quote date are broken by highest quote number, then lowest line number and lowest price.
    """
    extracts = Extracts(spark, data_dir)
    join_keys = ["customer_id", "item_id"]
    orders = read_orders(extracts).select(
        "order_no", "line_no", *join_keys, "unit_price", "order_date"
    )
    quotes = read_quotes(extracts).selectExpr(
        *join_keys,
        "order_no AS quote_no",
        "order_date AS quote_date",
        "unit_price AS quoted_price",
        "line_no AS quote_line",
    )
    tie_break = [
        F.bitwise_not("quote_no"),
        "quote_line",
        F.isnull("quoted_price"),
        "quoted_price",
    ]
    joined = join_as_of(
        orders, quotes, join_keys, "order_date", "quote_date", max_quote_age, tie_break
    )
    price_change = F.col("unit_price") - F.col("quoted_price")
    return joined.withColumn("price_change", price_change).drop(
        "order_date", "quote_line"
    )


def allocate_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate each item's stock at the shipping location to its open orders, oldest first (FIFO).

    Stock on hand is sorted first as negative demand, so the running sum at each order is the
    cumulative shortfall up to and including that order.
    """
    lines = orders.filter(F.col("qty_open") > 0)
    demand = aggregate_non_null_keys(
        lines,
        [*_STOCK_KEYS, "order_no"],
        qty_wanted=F.sum("qty_open"),
        ordered=F.min("order_date"),
    )
    supply = aggregate(
        stock.filter(F.col("qty_on_hand") > 0),
        ["item_id", F.col("location_id").alias("source_loc_id")],
        qty_wanted=-F.sum("qty_on_hand"),
    )
    is_order = F.col("order_no").isNotNull()
    running_totals = SkewAwareWindow(lines, _STOCK_KEYS).over(
        demand.unionByName(supply, allowMissingColumns=True),
        [is_order, F.asc_nulls_last("ordered"), "order_no"],
        lacking=running_sum("qty_wanted"),
    )
    shortfall = F.least("qty_wanted", F.greatest("lacking", F.lit(0))).cast(TOTAL_TYPE)
    return running_totals.filter(is_order).select(
        *_STOCK_KEYS,
        "order_no",
        "qty_wanted",
        (F.col("qty_wanted") - shortfall).cast(TOTAL_TYPE).alias("qty_filled"),
        shortfall.alias("qty_short"),
    )


def order_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity each open order can ship from stock on hand, and its shortfall."""
    extracts = Extracts(spark, data_dir)
    return allocate_stock(read_orders(extracts), extracts["item_locations"])


def get_remaining_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Return ``qty_left`` for each item and location with stock left after :func:`allocate_stock`."""
    supply = stock.filter(F.col("qty_on_hand") > 0).select(
        "item_id", "location_id", "qty_on_hand"
    )
    demand = orders.filter(F.col("qty_open") > 0).select(
        *_STOCK_KEYS, -F.col("qty_open")
    )
    movements = supply.union(demand).toDF(*_STOCK_KEYS, "qty")
    return aggregate_non_null_keys(
        movements, _STOCK_KEYS, qty_left=F.sum("qty")
    ).filter(F.col("qty_left") > 0)


def order_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order shortfall, suggest the interchangeable item with the most surplus at its location.

    Surplus is the stock remaining after allocation to all of an item's open orders. Suggestions
    do not reserve stock, so several orders may be offered the same surplus.
    """
    extracts = Extracts(spark, data_dir)
    orders = read_orders(extracts)
    stock = extracts["item_locations"]
    item_groups = get_interchangeable_stock(stock, extracts["item_suppliers"])
    item_groups = item_groups.select("item_id", "group_id").distinct()
    surplus = join_skewed(
        get_remaining_stock(orders, stock), item_groups, ["item_id"]
    ).selectExpr(
        "group_id",
        "source_loc_id",
        "item_id AS substitute_id",
        "qty_left AS substitute_qty",
    )

    # An item with a shortfall has no surplus, so it is never selected as its own substitute.
    order_by = [F.desc("substitute_qty"), "substitute_id"]
    best_per_group = top_n_per_group(
        surplus, ["group_id", "source_loc_id"], order_by, 1, "place"
    )
    candidates = join_skewed(item_groups, best_per_group, ["group_id"])
    best_substitutes = top_n_per_group(candidates, _STOCK_KEYS, order_by, 1, "choice")

    shortfalls = allocate_stock(orders, stock).filter("qty_short > 0")
    return join_skewed(shortfalls, best_substitutes, _STOCK_KEYS).select(
        "order_no", *_STOCK_KEYS, "qty_short", "substitute_id", "substitute_qty"
    )
