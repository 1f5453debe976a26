"""Detection of hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.operators.summaries import aggregate

HOT_ROWS = 100_000
SAMPLE_SHARE = 0.001


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows with a hot key, or ``None`` if there are no hot keys.

    Hot keys are estimated from a sample. This is safe because the predicate only affects
    partitioning, never which rows are processed.
    """
    key_hash = F.xxhash64(*keys)
    sample = rows.select(*keys).sample(fraction=SAMPLE_SHARE, seed=0)
    key_counts = aggregate(sample, [key_hash], size=F.count("*") / SAMPLE_SHARE)
    # With n partitions, a key outside the top n has under 1/n of the rows, the average per task.
    hot_keys = (
        key_counts.filter(F.col("size") > HOT_ROWS)
        .orderBy(F.desc("size"))
        .take(get_shuffle_partitions(rows))
    )
    return key_hash.isin([row[0] for row in hot_keys]) if hot_keys else None


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
