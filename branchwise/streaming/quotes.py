"""Streaming aggregation of quoted value by branch and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum
from branchwise.functions.dates import report_day_on_or_before
from branchwise.operators.stacking import union_tables
from branchwise.operators.summaries import aggregate
from branchwise.plans.addresses import filter_report_branches
from branchwise.sources.extracts import Extracts
from branchwise.sources.stored_tables import StoredTable
from branchwise.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    cached,
    run_stream,
    prepare_stream_folder,
)

WEEK_KEYS = ("branch_code", "week_start")
_METRIC_COLUMNS = ("row_count", "quote_count", "quoted_value", "late_rows")


def intake_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of :func:`stream_quote_intake`."""
    schema = (
        "branch_code string, week_start date, row_count bigint, quote_count bigint, "
        "quoted_value decimal(28,4), late_rows bigint"
    )
    return StoredTable(spark, f"{output_dir}/quote_intake", schema, WEEK_KEYS)


def stream_quote_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Aggregate line count, quote count and value by branch and report week (Wednesday to Tuesday).

    A line booked after its week ended counts as late but still updates that week. Because weeks
    are never finalized, quote deduplication state is kept in a table instead of executor memory.
    """
    folder = prepare_stream_folder(spark, output_dir, "quote intake")
    intake = intake_table(spark, folder)
    quote_schema = "branch_code string, week_start date, order_no bigint"
    seen_quotes = StoredTable(
        spark, f"{folder}/counted_quotes", quote_schema, ["order_no", *WEEK_KEYS]
    )

    def update_weekly_totals(batch_df: DataFrame, batch_id: int) -> None:
        quote_totals = aggregate(
            batch_df,
            seen_quotes.keys,
            row_count=F.count("*"),
            quoted_value=F.sum("extended_price"),
            late_rows=F.count_if(F.datediff("date_booked", "week_start") >= 7),
        )
        with cached(quote_totals):
            new_quotes = seen_quotes.append_new(
                batch_id, quote_totals.select(*seen_quotes.keys)
            )
            changed_weeks = quote_totals.select(*WEEK_KEYS).distinct()
            partials = {
                "published": intake.read().join(
                    changed_weeks, list(WEEK_KEYS), "left_semi"
                ),
                "lines": quote_totals,
                "quotes": new_quotes.withColumn("quote_count", F.lit(1)),
            }
            sums = {name: exact_sum(name) for name in _METRIC_COLUMNS}
            intake.replace(
                batch_id, aggregate(union_tables(partials, "origin"), WEEK_KEYS, **sums)
            )

    extracts = Extracts(spark, data_dir)
    quote_stream = extracts.stream("quote_lines", pace.files_per_batch)
    lines_with_week = (
        filter_report_branches(quote_stream, extracts["address_book"])
        .filter(F.col("order_date").isNotNull())
        .withColumn(
            "week_start", report_day_on_or_before(F.col("order_date").cast("date"))
        )
        .select(*WEEK_KEYS, "order_no", "extended_price", "date_booked")
    )
    run_stream(
        lines_with_week.writeStream.foreachBatch(update_weekly_totals), folder, pace
    )
    return intake.read()
