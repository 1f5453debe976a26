"""Output sorting and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_for_output(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort globally across all output files, ascending with nulls first.

    Spark keeps rows with equal sort keys in the same partition. Breaking ties by source partition
    ID lets a hot key be split across several tasks.
    """
    return df.orderBy(*keys, F.spark_partition_id())


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, which avoids
    shuffling entire groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
