"""Streaming updates to the order backlog from incoming order extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum, rounded_sum
from branchwise.jobs.backlog_table import BacklogTable
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.plans.aging import AGING_KEYS, bucket_lines_by_age
from branchwise.plans.orders.report import build_order_detail
from branchwise.plans.orders.versions import VERSION_COLUMNS
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.stored_tables import StoredTable
from branchwise.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    cached,
    run_stream,
    prepare_stream_folder,
)


def aging_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of :func:`stream_order_aging`."""
    schema = (
        "sales_location string, day_range string, row_count bigint, open_value bigint"
    )
    return StoredTable(spark, f"{output_dir}/order_aging", schema, AGING_KEYS)


def open_orders_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of :func:`stream_live_backlog`."""
    schema = "order_no bigint, open_lines bigint, open_value decimal(28,4), last_modified timestamp_ntz"
    return StoredTable(spark, f"{output_dir}/open_orders", schema, ["order_no"])


def stream_order_aging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Compute order aging at a fixed as-of time, updating it after each micro-batch.

    The streaming state is one exact sum per location and age bucket, so no watermark is needed,
    late data is never dropped, and values are rounded only once, on output.
    """
    folder = prepare_stream_folder(
        spark, output_dir, "order aging", settings.as_of, settings.age_edges
    )
    extracts = Extracts(spark, data_dir)
    lines = extracts.stream("open_order_lines", pace.files_per_batch)
    totals = aggregate(
        bucket_lines_by_age(
            build_order_detail(lines, extracts["address_book"]), settings
        ),
        AGING_KEYS,
        row_count=F.count("*"),
        open_value=rounded_sum("open_value"),
    )
    aging = aging_table(spark, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == aging.last_step:
            # A replayed batch is already published, but must still run to commit the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            aging.replace(batch_id, batch_df)

    run_stream(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch), folder, pace
    )
    return aging.read()


def stream_live_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each order's open line count and value from possibly out-of-order line updates.

    Updates are merged into a stored backlog. Only the changed orders are re-aggregated, and an
    order is deleted from the table when its last line closes.
    """
    folder = prepare_stream_folder(spark, output_dir, "live backlog")
    backlog = BacklogTable(spark, f"{folder}/order_lines")
    orders = open_orders_table(spark, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            changed_orders = (
                backlog.merge(batch_df, batch_id).select("order_no").distinct()
            )
        totals = aggregate(
            join_skewed(
                backlog.read(near=changed_orders),
                changed_orders,
                ["order_no"],
                "left_semi",
            ),
            ["order_no"],
            open_lines=F.count("*"),
            open_value=exact_sum("open_value"),
            last_modified=F.max("date_last_modified"),
        )
        orders.replace(batch_id, totals, cleared=changed_orders)

    lines = Extracts(spark, data_dir).stream("open_order_lines", pace.files_per_batch)
    run_stream(
        lines.select(*VERSION_COLUMNS).writeStream.foreachBatch(merge_batch),
        folder,
        pace,
    )
    return orders.read()
