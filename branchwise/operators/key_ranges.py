"""Key range predicates for data skipping on sorted tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64


def build_key_range_predicate(df: DataFrame, key: str) -> Column:
    """Return a range predicate covering every value of the integer column ``key`` in ``df``.

    Values are grouped into equal-width buckets, and each non-empty bucket yields one range. Unlike
    a join, the predicate is pushed down to the Parquet reader, which skips non-matching row groups.
    """
    value = F.col(key)
    min_key, max_key = df.agg(F.min(value), F.max(value)).first()
    if min_key is None:
        return value.isNull()
    bucket = F.shiftright(
        value.cast("long"), ((max_key - min_key) // MAX_RANGES).bit_length()
    )
    ranges = (
        df.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    predicates = (
        f"(`{key}` >= {low}L AND `{key}` <= {high}L)" for _, low, high in sorted(ranges)
    )
    return value.isNull() | F.expr(" OR ".join(predicates))
