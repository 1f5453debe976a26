"""Streaming alerts for stuck transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.plans.transfers.report import enrich_unfinished_transfers, is_stuck
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_stream,
    prepare_stream_folder,
)


def stream_stuck_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append exactly one alert per stuck transfer to the Parquet table ``<output_dir>/alerts``.

    The deduplication state holds only alerted transfer numbers, and Spark's file sink commits each
    micro-batch exactly once, so neither a redelivered record nor a restart duplicates an alert.
    """
    stream_dir = prepare_stream_folder(
        spark, output_dir, "alerts", settings.as_of, settings.stuck_after_days
    )
    extracts = Extracts(spark, data_dir)
    transfers_stream = extracts.stream("transfers", pace.files_per_batch)
    alert_type = F.when(F.isnull("received_date"), "in_transit").otherwise("partial")
    detail_columns = (
        "from_name",
        "to_name",
        "transfer_tracking_no",
        "days_since_created",
    )
    alerts_df = (
        enrich_unfinished_transfers(
            transfers_stream, extracts["address_book"], settings
        )
        .filter(is_stuck(settings))
        .select("transfer_no", alert_type.alias("alert"), *detail_columns)
        .dropDuplicates(["transfer_no"])
    )
    alerts_path = f"{stream_dir}/alerts"
    run_stream(
        alerts_df.writeStream.format("parquet").option("path", alerts_path),
        stream_dir,
        pace,
    )
    return spark.read.schema(alerts_df.schema).parquet(alerts_path)
