"""Ordered window functions that scale to skewed groups too large for one task.

A Spark window processes each group in a single task, and an unpartitioned window does so for the
whole dataset. To avoid this, rows are range-partitioned into slices of similar size. The window is
evaluated per segment (the rows of one group within one slice), and results for groups that span a
slice boundary are then merged using one summary row from each side of the boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from branchwise.operators.hot_keys import (
    build_hot_key_predicate,
    get_shuffle_partitions,
)
from branchwise.operators.joins import is_broadcastable, join_skewed
from branchwise.operators.summaries import alias_columns
from branchwise.storage import materialize

_SLICE = "_slice"
_IS_SEGMENT_END = "_ends_piece"
_UNSLICED = "_whole"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per segment and merged across slices.

    Attributes:
        local: Evaluates the function over a single segment.
        summary: Computes the state other segments need, read from this segment's last row.
        carry: Computes a segment's carry value from a window over the group's segment summaries.
        merge: Combines the local value and the carry (null if there is none) into the final value.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row. ``value`` must not be null."""

    def cumulative_sum(window: WindowSpec) -> Column:
        return F.sum(value).over(_cumulative_frame(window, Window.currentRow))

    return WindowMeasure(
        local=cumulative_sum,
        summary=cumulative_sum,
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        merge=lambda local, carry: F.coalesce(local + carry, local),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""

    def unbounded_sum(column: Column | str, window: WindowSpec) -> Column:
        return F.sum(column).over(_cumulative_frame(window, Window.unboundedFollowing))

    return WindowMeasure(
        local=lambda window: unbounded_sum(value, window),
        summary=lambda window: unbounded_sum(value, window),
        carry=unbounded_sum,
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def last_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value through the current row (forward fill)."""

    def forward_fill(window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, Window.currentRow)
        )

    return WindowMeasure(
        local=forward_fill,
        summary=forward_fill,
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def lag_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's value. ``value`` must not be null."""
    return WindowMeasure(
        local=lambda window: F.lag(value).over(window),
        summary=lambda window: F.last(value).over(
            _cumulative_frame(window, Window.currentRow)
        ),
        carry=lambda summary, window: F.lag(summary).over(window),
    )


def lead_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value. ``value`` must not be null."""
    return WindowMeasure(
        local=lambda window: F.lead(value).over(window),
        summary=lambda window: F.first(value).over(
            _cumulative_frame(window, Window.currentRow)
        ),
        carry=lambda summary, window: F.lead(summary).over(window),
    )


class SkewAwareWindow:
    """A window partitioned by ``keys`` that slices hot keys and uses a plain window for the rest.

    It can be applied to ``source`` or to any filtered or aggregated version of it.
    """

    def __init__(self, source: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        self._is_hot = build_hot_key_predicate(source, keys)

    def over(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add a column for each of ``measures``, computed over each group of ``rows``."""
        if self._is_hot is None:
            return over_small_groups(rows, self._keys, order_by, **measures)
        small_groups = over_small_groups(
            rows.filter(~self._is_hot), self._keys, order_by, **measures
        )
        hot_groups = over_slices(
            rows.filter(self._is_hot), self._keys, order_by, **measures
        )
        return small_groups.unionByName(hot_groups)


def over_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` per group, or globally if ``keys`` is empty, using range-partitioned slices.

    Rows that tie in ``order_by`` stay in one slice, in nondeterministic order. The slices are
    materialized eagerly because their boundaries are sampled and would change on recomputation.
    """
    if not keys:
        # A constant key avoids the single-partition warning for the window over the summary rows.
        keyed = rows.withColumn(_UNSLICED, F.lit(True))
        return over_slices(keyed, [_UNSLICED], order_by, **measures).drop(_UNSLICED)
    segment_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    sliced = (
        rows.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        # The window's own hash partitioning would assign several slices to the same task.
        .repartitionById(get_shuffle_partitions(rows), _SLICE)
    )
    segments = materialize(
        sliced.select(
            "*",
            F.lead(F.lit(False), default=True)
            .over(segment_window)
            .alias(_IS_SEGMENT_END),
            *(
                measure.local(segment_window).alias(name)
                for name, measure in measures.items()
            ),
            *(
                measure.summary(segment_window).alias(f"_{name}")
                for name, measure in measures.items()
            ),
        )
    )
    # Safe to broadcast: at most two rows per slice, regardless of input size.
    carry_values = F.broadcast(_compute_carry_values(segments, keys, measures))
    merged_columns = {
        name: measure.merge(F.col(name), F.col(f"_carry_{name}")).cast(
            segments.schema[name].dataType
        )
        for name, measure in measures.items()
    }
    joined = join_skewed(segments, carry_values, [_SLICE, *keys], "left")
    return joined.select(*rows.columns, *alias_columns(merged_columns))


def with_global_window_measures(
    rows: DataFrame, order_by: Sequence[Column | str], **measures: WindowMeasure
) -> DataFrame:
    """Add ``measures`` over all rows, in one task if the input is known to be small, else in slices."""
    apply_window = over_small_groups if is_broadcastable(rows) else over_slices
    return apply_window(
        rows.withColumn(_UNSLICED, F.lit(True)), [_UNSLICED], order_by, **measures
    ).drop(_UNSLICED)


def over_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` like :func:`over_slices`, using a plain window for groups of bounded size."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: measure.local(window) for name, measure in measures.items()}
    )


def _compute_carry_values(
    segments: DataFrame, keys: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Compute carry values for each slice's first and last group; only these can span slices."""
    summary = F.struct(*keys, *(f"_{name}" for name in measures))
    boundary_summaries = (
        segments.filter(_IS_SEGMENT_END)
        .groupBy(_SLICE)
        .agg(F.array_distinct(F.array(F.min(summary), F.max(summary))).alias("outer"))
        .select(_SLICE, F.inline("outer"))
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_columns = {
        f"_carry_{name}": measure.carry(F.col(f"_{name}"), window)
        for name, measure in measures.items()
    }
    return boundary_summaries.select(_SLICE, *keys, *alias_columns(carry_columns))


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
