"""Deduplication and change history for order lines, which are re-sent on every edit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE, exact_sum
from branchwise.functions.dates import report_day_on_or_before
from branchwise.operators.summaries import aggregate
from branchwise.operators.windows import (
    SkewAwareWindow,
    lead_value,
    lag_value,
    row_number,
)
from branchwise.sources.extracts import Extracts

LINE_KEYS = ("order_no", "line_no")
VERSION_COLUMNS = (*LINE_KEYS, "qty_open", "open_value", "date_last_modified")


def version_precedence() -> Column:
    """Build a sort key whose maximum identifies the current version of a line.

    The latest modification ranks highest, and a null timestamp is treated as oldest. Ties are
    broken by lowest quantity, then lowest value (nulls last), so input order has no effect.
    """
    # Negate the amounts so that max() picks the lowest while nulls still rank last.
    return F.struct(
        "date_last_modified",
        (-F.col("qty_open")).alias("minus_qty"),
        (-F.col("open_value")).alias("minus_value"),
    )


def get_latest_versions(lines: DataFrame, keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Deduplicate by ``keys``, keeping the version with the highest :func:`version_precedence`."""
    return aggregate(lines, keys, winner=F.max(version_precedence())).select(
        *LINE_KEYS,
        (-F.col("winner.minus_qty")).alias("qty_open"),
        (-F.col("winner.minus_value")).alias("open_value"),
        "winner.date_last_modified",
    )


def is_open(quantity_column: str = "qty_open") -> Column:
    """Check whether a line is open. Only a quantity of exactly 0 is closed; null is open."""
    return ~F.col(quantity_column).eqNullSafe(0)


def detect_line_changes(lines: DataFrame, line_window: SkewAwareWindow) -> DataFrame:
    """Return the versions that changed a line's open quantity or value.

    Each row has the new ``state``, effective from ``valid_from``, and the previous state in
    ``before``. A version with a null timestamp is treated as oldest.
    """
    versions = get_latest_versions(lines, [*LINE_KEYS, "date_last_modified"]).select(
        *LINE_KEYS,
        F.col("date_last_modified").alias("valid_from"),
        F.struct("qty_open", "open_value").alias("state"),
    )
    with_previous_state = line_window.over(
        versions, ["valid_from"], before=lag_value("state")
    )
    return with_previous_state.filter(~F.equal_null("state", "before"))


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of order lines, with each state valid until the next change."""
    lines = Extracts(spark, data_dir)["open_order_lines"]
    dated_lines = lines.filter(F.col("date_last_modified").isNotNull())
    line_window = SkewAwareWindow(dated_lines, LINE_KEYS)
    changes = detect_line_changes(dated_lines, line_window).drop("before")
    history = line_window.over(
        changes,
        ["valid_from"],
        version_no=row_number(),
        valid_to=lead_value("valid_from"),
    )
    return history.select(
        *LINE_KEYS, F.col("version_no").cast("int"), "valid_from", "valid_to", "state.*"
    )


def weekly_backlog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, edited and closed line counts and the net value change per report week.

    A line is counted at most once per week in each category. Corrections to closed lines are not
    counted. Undated versions are grouped under a null week, so changes sum to the current backlog.
    """
    lines = Extracts(spark, data_dir)["open_order_lines"]
    changes = detect_line_changes(lines, SkewAwareWindow(lines, LINE_KEYS))
    is_now_open = is_open("state.qty_open")
    was_open = is_open("before.qty_open")
    is_first_version = F.col("before").isNull()
    week_start = report_day_on_or_before(F.col("valid_from").cast("date")).alias(
        "week_start"
    )
    weekly_line_changes = aggregate(
        changes,
        [*LINE_KEYS, week_start],
        new=F.bool_or(is_now_open & is_first_version),
        edited=F.bool_or(is_now_open & ~is_first_version),
        closed=F.bool_or(was_open & ~is_now_open),
        added=exact_sum(F.when(is_now_open, F.col("state.open_value"))),
        removed=exact_sum(F.when(was_open, F.col("before.open_value"))),
    )
    return aggregate(
        weekly_line_changes,
        ["week_start"],
        **{f"{kind}_lines": F.count_if(kind) for kind in ("new", "edited", "closed")},
        value_change=F.sum(F.col("added") - F.col("removed")).cast(TOTAL_TYPE),
    )
