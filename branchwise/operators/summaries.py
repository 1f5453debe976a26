"""Aggregation helpers, including spreadsheet-style pivot summaries that exclude null keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Group by ``keys``, including null keys, and compute the named measures."""
    return rows.groupBy(*keys).agg(*alias_columns(measures))


def aggregate_non_null_keys(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Drop rows with a null in any key, then apply :func:`aggregate`."""
    for key in keys:
        # Unlike dropna, separate null checks are pushed down to the scan.
        rows = rows.filter(F.col(key).isNotNull())
    return aggregate(rows, keys, **measures)


def crosstab(
    rows: DataFrame,
    index_col: str,
    pivot_col: str,
    values: Sequence | None,
    /,
    **measures: Column,
) -> DataFrame:
    """Pivot the ``values`` of ``pivot_col`` into ``<measure>_<value>`` columns; empty cells are 0.

    Columns are ordered by measure and then by value. If ``values`` is ``None``, an extra scan
    collects them, so ``pivot_col`` should have low cardinality, such as a calendar year.
    """
    if values is None:
        distinct_values = (
            rows.dropna(subset=[index_col, pivot_col]).select(pivot_col).distinct()
        )
        values = sorted(value for (value,) in distinct_values.collect())
    aggregated = aggregate_non_null_keys(
        rows.filter(F.col(pivot_col).isin(list(values))),
        [index_col, pivot_col],
        **measures,
    )
    pivot_exprs = {
        f"{name}_{value}": F.sum(
            F.when(F.col(pivot_col) == value, F.col(name)).otherwise(0)
        )
        for name in measures
        for value in values
    }
    return (
        aggregate(aggregated, [index_col], **pivot_exprs)
        if pivot_exprs
        else aggregated.select(index_col)
    )
