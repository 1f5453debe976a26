"""Union of tables by column name."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union ``tables`` by column name, prepending ``source_col`` with each row's source table name.

    Columns missing from a table are filled with nulls.
    """
    labelled_dfs = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
