"""Interchangeable items, identified by a shared supplier and part number."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE, exact_sum
from branchwise.operators.components import assign_groups
from branchwise.operators.summaries import aggregate
from branchwise.plans.stock.costs import available_quantity
from branchwise.sources.extracts import Extracts


def group_interchangeable_items(listings: DataFrame) -> DataFrame:
    """Group items by supplier and part number, ignoring surrounding spaces and ASCII case."""
    part_no = F.translate(F.trim("supplier_part_no"), ascii_lowercase, ascii_uppercase)
    normalized = listings.withColumn("part_no", F.nullif(part_no, F.lit("")))
    return assign_groups(normalized, "inv_mast_uid", ["supplier_id", "part_no"])


def get_interchangeable_stock(stock: DataFrame, listings: DataFrame) -> DataFrame:
    """Return stock rows for items in groups of two or more, with the group ID and size."""
    return stock.join(
        group_interchangeable_items(listings).filter(F.col("group_size") > 1),
        "inv_mast_uid",
    )


def interchangeable_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components linked by shared supplier part numbers."""
    return group_interchangeable_items(Extracts(spark, data_dir)["item_suppliers"])


def pooled_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the available stock for each group of two or more interchangeable items.

    Overcommitted stock at one location offsets availability elsewhere, so a total may be
    negative. Groups with no stock have a total of 0.
    """
    stock, listings = Extracts(spark, data_dir).read("item_locations", "item_suppliers")
    item_totals = aggregate(stock, ["inv_mast_uid"], qty=F.sum(available_quantity()))
    return aggregate(
        group_interchangeable_items(listings)
        .filter(F.col("group_size") > 1)
        .join(item_totals, "inv_mast_uid", "left"),
        ["group_id", "group_size"],
        items_available=F.count_if(F.col("qty") > 0),
        qty_available=exact_sum("qty").cast(TOTAL_TYPE),
    )
