"""Backfill of weekly order backlog snapshots from the order line change history."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum, round_whole
from branchwise.functions.dates import timestamp_ntz_literal
from branchwise.operators.summaries import aggregate
from branchwise.plans.orders.report import open_order_detail
from branchwise.plans.orders.versions import LINE_KEYS, is_open, version_precedence
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.stored_tables import StoredTable
from branchwise.storage import create_scratch_folder

_WEDNESDAY = 2
_WEEK = timedelta(weeks=1)
_BRANCH_LINE_KEYS = ("branch_code", *LINE_KEYS)
_BRANCH_BUCKET_KEYS = ("branch_code", "day_range")


def get_history_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the history table written by :func:`order_backlog_backfill`."""
    schema = "report_date date, branch_code string, day_range string, open_lines long, open_value long"
    return StoredTable(spark, f"{output_dir}/backlog_history", schema, ["report_date"])


def order_backlog_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Backfill weekly open line counts and value by branch and age bucket; return the history.

    The range defaults to the history start through the as-of date. Snapshots are taken on
    Wednesdays at the as-of time of day. A run atomically overwrites only the requested dates.
    """
    first_date = first_date or settings.history_start
    first_date += timedelta(days=(_WEDNESDAY - first_date.weekday()) % 7)
    num_reports = ((last_date or settings.as_of.date()) - first_date) // _WEEK + 1
    if num_reports < 1:
        raise ValueError("there is no Wednesday between the first and the last date")

    first_as_of = datetime.combine(first_date, settings.as_of.time())
    snapshots = compute_weekly_backlog(
        open_order_detail(spark, data_dir), first_as_of, num_reports, settings
    )
    report_dates = spark.range(num_reports).select(_report_date(first_as_of, "id"))
    history = get_history_table(spark, output_dir or create_scratch_folder(spark))
    history.replace(history.last_step + 1, snapshots, cleared=report_dates)
    return history.read()


def compute_weekly_backlog(
    lines: DataFrame, first_as_of: datetime, num_reports: int, settings: Settings
) -> DataFrame:
    """Compute open line counts and value per branch and age bucket for ``num_reports`` weeks.

    To avoid exploding each version into one row per week, emit a positive delta when it enters a
    bucket and a negative delta when it leaves. Only the running totals are exploded into weeks.
    """
    intervals = _get_bucket_intervals(
        _get_open_versions(lines, first_as_of, num_reports), first_as_of, settings
    )
    value = F.col("open_value")
    entry_exit_deltas = F.stack(
        F.lit(2), "enters", F.lit(1), value, "leaves", F.lit(-1), -value
    )
    deltas = aggregate(
        intervals.select(
            *_BRANCH_BUCKET_KEYS, entry_exit_deltas.alias("report_no", "lines", "value")
        ),
        [*_BRANCH_BUCKET_KEYS, "report_no"],
        lines=F.sum("lines"),
        value=exact_sum("value"),
    )
    bucket_window = Window.partitionBy(*_BRANCH_BUCKET_KEYS).orderBy("report_no")
    running_totals = deltas.withColumns(
        {
            "open_lines": F.sum("lines").over(bucket_window),
            "open_value": round_whole(F.sum("value").over(bucket_window)),
            "next_move": F.lead("report_no").over(bucket_window),
        }
    )
    return (
        running_totals.filter(F.col("open_lines") > 0)
        .withColumn("week", F.explode(F.sequence("report_no", F.col("next_move") - 1)))
        .select(
            _report_date(first_as_of, "week"),
            *_BRANCH_BUCKET_KEYS,
            "open_lines",
            "open_value",
        )
    )


def _get_open_versions(
    lines: DataFrame, first_as_of: datetime, num_reports: int
) -> DataFrame:
    """Return open versions with their validity intervals ``[since, until)`` as report indexes."""
    valid_from = F.greatest(
        _report_index_at_or_after(F.col("date_last_modified"), first_as_of), F.lit(0)
    )
    # Only the latest version as of each report matters; deduplicate to one row per line and report.
    weekly_versions = aggregate(
        lines,
        [*_BRANCH_LINE_KEYS, F.least(valid_from, F.lit(num_reports)).alias("since")],
        version=F.max(version_precedence()),
        ordered=F.min("order_date"),
    )
    line_window = Window.partitionBy(*_BRANCH_LINE_KEYS)
    return weekly_versions.withColumns(
        {
            "ordered": F.min("ordered").over(line_window),
            "until": F.lead("since", default=num_reports).over(
                line_window.orderBy("since")
            ),
            "open_value": -F.col("version.minus_value"),
        }
    ).filter(is_open("version.minus_qty") & F.col("ordered").isNotNull())


def _get_bucket_intervals(
    versions: DataFrame, first_as_of: datetime, settings: Settings
) -> DataFrame:
    """Return the report index interval ``[enters, leaves)`` per version and ``day_range``."""
    buckets = settings.age_buckets
    starts = [
        _report_index_at_or_after(
            F.col("ordered"), first_as_of - timedelta(days=edge + 1)
        )
        for edge in buckets.edges
    ]
    interval_structs = [
        F.struct(
            F.lit(label).alias("day_range"),
            F.greatest("since", start).alias("enters"),
            F.least("until", end).alias("leaves"),
        )
        for label, start, end in zip(buckets.labels, starts, [*starts[1:], "until"])
    ]
    intervals = versions.select(
        "branch_code", "open_value", F.inline(F.array(*interval_structs))
    )
    return intervals.filter(F.col("enters") < F.col("leaves"))


def _report_index_at_or_after(timestamp: Column, first_as_of: datetime) -> Column:
    """Return the zero-based index of the first report at or after ``timestamp``.

    The index is negative for timestamps a week or more before ``first_as_of``.
    """
    seconds = (
        (timestamp - timestamp_ntz_literal(first_as_of))
        .cast("interval second")
        .cast("decimal(18,6)")
    )
    return F.ceil(seconds / (_WEEK // timedelta(seconds=1))).cast("long")


def _report_date(first_as_of: datetime, index_col: str) -> Column:
    days = (7 * F.col(index_col)).cast("int")
    return F.date_add(F.lit(first_as_of.date()), days).alias("report_date")
