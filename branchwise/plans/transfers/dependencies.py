"""Sales orders that depend on transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE
from branchwise.operators.components import assign_groups
from branchwise.operators.joins import join_in_blocks, join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.plans.orders.versions import LINE_KEYS
from branchwise.plans.transfers.report import (
    get_max_linked_orders,
    filter_stuck,
    filter_unfinished,
)
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.storage import materialize


def aggregate_waiting_orders(links: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate order count, customer count and value per ``transfer_no`` from distinct ``links``.

    For each transfer, the line with the most customers uses a pre-aggregated count, which avoids
    join fan-out when a line has many customers and many transfers. Customers on the other lines
    are joined in blocks and counted only if they are not on that largest line.
    """
    per_customer = aggregate(
        lines, [*LINE_KEYS, "customer_id"], value=F.sum("open_value")
    )
    per_line = aggregate(
        per_customer, LINE_KEYS, value=F.sum("value"), customers=F.count("customer_id")
    )
    linked_lines = join_skewed(links, per_line, LINE_KEYS)
    totals = materialize(
        aggregate(
            linked_lines,
            ["transfer_no"],
            order_count=F.count_distinct("order_no"),
            waiting_value=F.sum("value").cast(TOTAL_TYPE),
            largest=F.max(F.struct("customers", F.struct(*LINE_KEYS).alias("line"))),
        )
    )

    line_key = F.struct(*LINE_KEYS)
    largest_lines = totals.select("transfer_no", F.col("largest.line").alias("largest"))
    other_lines = join_skewed(links, largest_lines, ["transfer_no"]).filter(
        line_key != F.col("largest")
    )
    line_customers = per_customer.select(*LINE_KEYS, "customer_id").dropna()
    other_customers = (
        join_in_blocks(other_lines, line_customers, LINE_KEYS)
        .drop(*LINE_KEYS)
        .distinct()
    )
    counted_customers = line_customers.select(line_key.alias("largest"), "customer_id")
    extra_customers = join_skewed(
        other_customers, counted_customers, counted_customers.columns, "left_anti"
    )
    extra_counts = aggregate(extra_customers, ["transfer_no"], more=F.count("*"))
    customer_count = F.col("largest.customers") + F.coalesce("more", F.lit(0))
    return totals.join(extra_counts, "transfer_no", "left").select(
        "transfer_no",
        "order_count",
        customer_count.alias("customer_count"),
        "waiting_value",
    )


def orders_held_by_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the open orders, customers and order value blocked by each stuck transfer."""
    transfers, links, lines = Extracts(spark, data_dir).read(
        "transfers", "order_po_links", "open_order_lines"
    )
    stuck_transfers = filter_stuck(transfers, settings).select(
        "transfer_no", "days_since_created"
    )
    links = links.select("po_no", "order_number", "line_number").toDF(
        "transfer_no", *LINE_KEYS
    )
    order_totals = aggregate_waiting_orders(
        links.distinct().join(stuck_transfers, "transfer_no"), lines
    )
    return stuck_transfers.join(order_totals, "transfer_no", "left").fillna(0)


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders into connected components linked by shared transfers and purchase orders.

    Rescheduling one order can affect its whole group. ``open_transfer_count`` is the number of
    unfinished transfers in the group.
    """
    links, transfers = Extracts(spark, data_dir).read("order_po_links", "transfers")
    groups = assign_groups(links, "order_number", ["po_no"])
    open_transfer_keys = filter_unfinished(transfers).selectExpr("transfer_no AS po_no")
    # All orders on a transfer share a group, so any one of them identifies the transfer's group.
    open_links = get_max_linked_orders(links).join(
        open_transfer_keys, "po_no", "left_semi"
    )
    per_order = aggregate(open_links, ["order_number"], transfers=F.count("*"))
    counts = aggregate(
        groups.join(per_order, "order_number"),
        ["group_id"],
        open_transfer_count=F.sum("transfers"),
    )
    return join_skewed(groups, counts, ["group_id"], "left").fillna(
        {"open_transfer_count": 0}
    )
