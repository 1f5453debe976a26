"""Exact quantiles computed without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.operators.summaries import aggregate
from branchwise.operators.windows import (
    SkewAwareWindow,
    group_sum,
    over_small_groups,
    running_sum,
)

MEDIAN = Fraction(1, 2)


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, few_values: bool = False
) -> DataFrame:
    """Return the cumulative frequency distribution of ``value_col`` within each group.

    Each distinct value gets its count (``rows_at``), cumulative count (``rows_up_to``) and group
    total (``group_rows``). Set ``few_values`` to skip skew handling when the number of distinct
    values is bounded, so no window partition can be large.
    """
    counts = aggregate(df, [*keys, value_col], rows_at=F.count("*"))
    window_aggs = {
        "rows_up_to": running_sum("rows_at"),
        "group_rows": group_sum("rows_at"),
    }
    if few_values:
        return over_small_groups(counts, keys, [value_col], **window_aggs)
    return SkewAwareWindow(df, keys).over(counts, [value_col], **window_aggs)


def quantile(value_col: str, probability: Fraction) -> Column:
    """Return an aggregate selecting the value at rank ``ceil(probability * n)`` of a group's n rows.

    Apply it to the output of :func:`compute_cumulative_counts`.
    """
    reaches_rank = (
        F.col("rows_up_to") * probability.denominator
        >= F.col("group_rows") * probability.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))
