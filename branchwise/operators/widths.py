"""Compute the column widths needed to display every value in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField, TimestampNTZType

PADDING = 2
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def compute_column_widths(df: DataFrame, group_key: str) -> DataFrame:
    """Return the padded ``width`` of the longest value or header per ``group_key`` and ``column_name``.

    Nulls and zeros are ignored, as they display as blank cells. All columns are measured in one pass.
    """
    length_exprs = [
        f"{_max_length_sql(field)} AS `{field.name}`"
        for field in df.schema
        if field.name != group_key
    ]
    max_lengths = df.groupBy(group_key).agg(*map(F.expr, length_exprs))
    width = F.greatest("longest", F.length("column_name")) + PADDING
    unpivoted = max_lengths.unpivot(group_key, None, "column_name", "longest")
    return unpivoted.select(group_key, "column_name", width.alias("width"))


def _max_length_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    if isinstance(field.dataType, TimestampNTZType):
        return f"if(count({column}) > 0, {_TIMESTAMP_LENGTH}, NULL)"
    if isinstance(field.dataType, (IntegralType, DecimalType)):
        # The longest number is either the min or the max, so only those two are cast to string.
        bound_lengths = (
            f"length(string({agg_func}(nullif({column}, 0))))"
            for agg_func in ("min", "max")
        )
        return f"greatest({', '.join(bound_lengths)})"
    return f"max(length(string({column})))"
