"""As-of join: match each row to the latest event at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.operators.windows import SkewAwareWindow, last_non_null


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    within: timedelta,
    tie_break: Sequence[Column | str],
) -> DataFrame:
    """Left join each row to the latest event with the same keys that is at most ``within`` older.

    Among events with the same timestamp, the first in ascending ``tie_break`` order is used. Null
    keys and timestamps never match, and unmatched rows get null event columns.

    Rows and events are unioned into one timeline per key and the latest event is forward-filled,
    so the cost scales with the sum of the input sizes rather than their product.
    """
    event_cols = [column for column in events.columns if column not in keys]
    valid_events = events.dropna(subset=[*keys, event_time_col]).withColumn(
        row_time_col, F.col(event_time_col)
    )
    timeline = df.unionByName(valid_events, allowMissingColumns=True)
    is_left_row = F.col(event_time_col).isNull()
    # Within a timestamp, events sort before left rows, with the preferred event last. Rows with equal
    # keys and timestamps can be in any order; the source partition ID lets them split across slices.
    order_by = [
        row_time_col,
        is_left_row,
        *map(F.desc_nulls_last, tie_break),
        "_origin",
    ]
    filled = SkewAwareWindow(timeline, keys).over(
        timeline.withColumn("_origin", F.spark_partition_id()),
        order_by,
        latest=last_non_null(F.when(~is_left_row, F.struct(*event_cols))),
    )

    min_event_time = F.col(row_time_col) - F.expr(
        f"INTERVAL {within // timedelta.resolution} MICROSECONDS"
    )
    match = F.when(F.col("latest")[event_time_col] >= min_event_time, F.col("latest"))
    return (
        filled.filter(is_left_row)
        .withColumn("latest", match)
        .select(*df.columns, "latest.*")
    )
