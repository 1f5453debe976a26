"""Demand analysis from quote history: conversion rates, trends and item co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE
from branchwise.functions.amounts import rounded_sum
from branchwise.operators.baskets import find_frequent_pairs
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate, aggregate_non_null_keys
from branchwise.plans.quotes.report import (
    quote_outcome,
    read_branch_quotes,
    read_quotes,
)
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.storage import materialize


def quote_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, decided and won counts, win rate and won value by branch and quote month."""
    quotes = aggregate(
        read_branch_quotes(Extracts(spark, data_dir)),
        ["branch_code", "order_no"],
        month_start=F.trunc(F.min("order_date"), "month"),
        outcome=quote_outcome(),
        value=F.sum("extended_price"),
    )
    is_won = F.col("outcome") == 1
    return aggregate_non_null_keys(
        quotes,
        ["branch_code", "month_start"],
        quote_count=F.count("*"),
        decided_count=F.count("outcome"),
        won_count=F.count_if(is_won),
        win_rate=F.avg("outcome"),
        won_value=rounded_sum(F.when(is_won, F.col("value"))),
    )


def item_demand_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a least-squares trend to each item's monthly quoted quantity and forecast the next month.

    Months are indexed from 1, from the start of history to the last complete month. Months without
    quotes count as zero; they do not affect the sums, so no gap filling is needed.
    """
    start = settings.history_start
    as_of = settings.as_of
    num_months = (as_of.year - start.year) * 12 + as_of.month - start.month
    if num_months < 2:
        raise ValueError("a trend needs at least two complete months of history")
    month_index = (
        (F.year("order_date") - start.year) * 12
        + F.month("order_date")
        - start.month
        + 1
    )
    lines = read_quotes(Extracts(spark, data_dir)).withColumn("month", month_index)
    monthly_demand = aggregate_non_null_keys(
        lines.filter(
            (F.col("qty_ordered") > 0) & F.col("month").between(1, num_months)
        ),
        ["item_id", "month"],
        qty=F.sum("qty_ordered"),
    )
    item_totals = aggregate(
        monthly_demand,
        ["item_id"],
        total_qty=F.sum("qty").cast(TOTAL_TYPE),
        active_months=F.count("*").cast("int"),
        weighted_qty=F.sum(F.col("qty") * F.col("month")),
    )

    sum_x = sum(range(1, num_months + 1))
    sum_xx = sum(x * x for x in range(1, num_months + 1))
    sum_y = F.col("total_qty")
    sum_xy = F.col("weighted_qty")
    # Keep the numerators as exact decimals; only the final division uses floating point.
    denominator = float(num_months * sum_xx - sum_x**2)
    slope_numerator = sum_xy * num_months - sum_y * sum_x
    intercept_numerator = sum_y * sum_xx - sum_xy * sum_x
    forecast_numerator = F.greatest(
        intercept_numerator + slope_numerator * (num_months + 1), F.lit(0)
    )
    return item_totals.select(
        "item_id",
        "total_qty",
        "active_months",
        F.round(slope_numerator / denominator, 6).alias("slope"),
        F.round(intercept_numerator / denominator, 6).alias("intercept"),
        F.round(forecast_numerator / denominator, 6).alias("forecast_qty"),
    )


def items_quoted_together(
    spark: SparkSession, data_dir: str, min_quotes: int = 5
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_quotes`` quotes, as bundle candidates.

    ``confidence`` is the fraction of the first item's quotes that also contain the second.
    ``lift`` is the ratio of observed co-occurrence to that expected for independent items.
    """
    lines = read_quotes(Extracts(spark, data_dir)).filter(F.col("item_id").isNotNull())
    basket_items = materialize(
        lines.select("order_no", "item_id").toDF("basket", "item").distinct()
    )
    quote_count = basket_items.select("basket").distinct().count()
    frequent_items = aggregate(basket_items, ["item"], quotes=F.count("*")).filter(
        F.col("quotes") >= min_quotes
    )

    pairs = find_frequent_pairs(
        join_skewed(basket_items, frequent_items, ["item"], "left_semi"), min_quotes
    )
    for side in "ab":
        item_counts = frequent_items.toDF(f"item_{side}", f"{side}_quotes")
        pairs = join_skewed(pairs, item_counts, [f"item_{side}"])
    pair_count = F.col("baskets").cast("double")
    item_a_count = F.col("a_quotes").cast("double")
    return pairs.select(
        "item_a",
        "item_b",
        F.col("baskets").alias("pair_quotes"),
        "a_quotes",
        "b_quotes",
        (pair_count / item_a_count).alias("confidence"),
        (pair_count * quote_count / (item_a_count * F.col("b_quotes"))).alias("lift"),
    )
