"""Test that streaming results are independent of input batching, arrival order and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from branchwise.settings import DEFAULT_SETTINGS
from branchwise.sources.schemas import SchemaError
from branchwise.streaming.orders import (
    aging_table,
    stream_live_backlog,
    stream_order_aging,
)
from branchwise.streaming.quotes import stream_quote_intake
from branchwise.streaming.returns import stream_return_matching
from branchwise.streaming.runner import TriggerConfig
from branchwise.streaming.stock import stream_stock_offers
from branchwise.streaming.transfers import stream_stuck_transfers
from tests.builders import CLOSED_DEPOT, build_extract, days_ago, append_extract_file
from tests.compare import collect_sorted_rows

ONE_FILE_AT_A_TIME = TriggerConfig(files_per_batch=1)

# Maps each stream to its source extracts and the number of tables it commits per micro-batch.
STREAMS = {
    stream_order_aging: (["open_order_lines"], 1),
    stream_live_backlog: (["open_order_lines"], 2),
    stream_quote_intake: (["quote_lines"], 2),
    stream_return_matching: (["return_headers", "return_lines"], 3),
    stream_stock_offers: (["item_locations"], 2),
}


def test_stuck_transfer_alerts_are_deduplicated_across_restarts(
    spark, extracts, tmp_path
):
    input_dir = extracts(transfers=[{"transfer_no": 1}])
    stream_stuck_transfers(spark, input_dir, str(tmp_path))
    received_transfers = [
        {"transfer_no": transfer_no, "received_date": days_ago(1)}
        for transfer_no in (1, 2)
    ]
    for _ in range(2):
        append_extract_file(input_dir, "transfers", received_transfers)
    alerts_df = stream_stuck_transfers(
        spark, input_dir, str(tmp_path), pace=ONE_FILE_AT_A_TIME
    )
    assert collect_sorted_rows(alerts_df.select("transfer_no", "alert")) == [
        (1, "in_transit"),
        (2, "partial"),
    ]


def test_backlog_removes_closed_order_and_ignores_stale_update(
    spark, extracts, tmp_path
):
    input_dir = extracts(open_order_lines=[{"date_last_modified": days_ago(9)}])
    assert stream_live_backlog(spark, input_dir, str(tmp_path)).count() == 1
    for qty, age_days in ((0, 1), (7, 5)):
        update = {"qty_open": qty, "date_last_modified": days_ago(age_days)}
        append_extract_file(input_dir, "open_order_lines", [update])
        assert stream_live_backlog(spark, input_dir, str(tmp_path)).isEmpty()


def test_higher_cost_at_excluded_location_reprices_offer(spark, extracts, tmp_path):
    def collect_offer_prices():
        return collect_sorted_rows(
            stream_stock_offers(spark, input_dir, str(tmp_path)).select("offer_price")
        )

    input_dir = extracts(
        item_locations=[{"moving_average_cost": 9}], item_suppliers=[{}]
    )
    assert collect_offer_prices() == [(10.0,)]
    append_extract_file(
        input_dir,
        "item_locations",
        [{"moving_average_cost": 18, "location_id": CLOSED_DEPOT}],
    )
    assert collect_offer_prices() == [(20.0,)]


def test_order_aging_ingests_file_with_old_mtime_and_rounds_after_aggregation(
    spark, extracts, tmp_path
):
    input_dir = extracts(open_order_lines=[{"open_value": "0.4"}])
    stream_order_aging(spark, input_dir, str(tmp_path))
    os.utime(
        append_extract_file(input_dir, "open_order_lines", [{"open_value": "0.4"}]),
        (1e9, 1e9),
    )
    assert collect_sorted_rows(stream_order_aging(spark, input_dir, str(tmp_path))) == [
        ("North", "0-30", 2, 1)
    ]


def test_stream_rejects_restart_with_different_as_of_time(spark, extracts, tmp_path):
    input_dir = extracts(open_order_lines=[{}])
    stream_order_aging(spark, input_dir, str(tmp_path))
    with pytest.raises(ValueError, match="was started as"):
        stream_order_aging(
            spark, input_dir, str(tmp_path), DEFAULT_SETTINGS.last_week()
        )


def test_stream_accepts_empty_source_but_rejects_invalid_schema(spark, tmp_path):
    assert stream_live_backlog(spark, str(tmp_path)).isEmpty()
    append_extract_file(
        tmp_path,
        "open_order_lines",
        build_extract("open_order_lines", [{}]).drop("qty_open"),
    )
    with pytest.raises(SchemaError, match="qty_open is missing"):
        stream_live_backlog(spark, str(tmp_path))


def test_polling_stream_publishes_results_while_running(spark, extracts, tmp_path):
    input_dir = extracts(open_order_lines=[{}])
    output_dir = str(tmp_path)
    trigger_config = TriggerConfig(poll_every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_order_aging, spark, input_dir, output_dir, pace=trigger_config
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            append_extract_file(input_dir, "open_order_lines", [{}])
            query.processAllAvailable()
            assert collect_sorted_rows(aging_table(spark, output_dir).read()) == [
                ("North", "0-30", 2, 2)
            ]
        finally:
            query.stop()
    assert future.result().count() == 1
