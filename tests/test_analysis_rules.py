"""Boundary and tie-breaking tests for the analyses, on inputs small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

from branchwise.plans.company.audits import duplicate_line_audit
from branchwise.plans.company.customers import duplicate_customer_accounts
from branchwise.plans.orders.fulfilment import order_source_quote, order_substitutes
from branchwise.plans.orders.versions import order_line_history
from branchwise.plans.quotes.checks import quote_price_outliers
from branchwise.plans.quotes.demand import item_demand_trend
from branchwise.plans.stock.inventory import idle_stock, stock_value_abc
from branchwise.plans.transfers.dependencies import orders_held_by_transfers
from branchwise.plans.transfers.transit import transfers_in_transit_history
from branchwise.settings import DEFAULT_SETTINGS
from tests.builders import NORTH, SOUTH, days_ago
from tests.compare import collect_sorted_rows

TICK = timedelta.resolution


def test_source_quote_ninety_day_lookback_is_inclusive(spark, extracts):
    order_ts = datetime(2025, 6, 15)
    lookback = timedelta(days=90)
    quoted_at = {
        1: order_ts - lookback - TICK,
        2: order_ts - lookback,
        3: order_ts,
        4: order_ts + TICK,
    }
    input_dir = extracts(
        open_order_lines=[
            {"customer_id": n, "order_date": "2025-06-15"} for n in quoted_at
        ],
        quote_lines=[
            {"customer_id": n, "order_date": ts} for n, ts in quoted_at.items()
        ],
    )
    matched_df = order_source_quote(spark, input_dir).select("customer_id", "quote_no")
    assert collect_sorted_rows(matched_df) == [(1, None), (2, 1), (3, 1), (4, None)]


def test_history_skips_no_op_edits_but_keeps_reverts(spark, extracts):
    edits = {9: None, 8: None, 7: 2, 6: None}
    lines = [
        {"date_last_modified": days_ago(age), "qty_open": qty}
        for age, qty in edits.items()
    ]
    history_df = order_line_history(spark, extracts(open_order_lines=lines))
    assert collect_sorted_rows(
        history_df.select("version_no", "valid_from", "valid_to", "qty_open")
    ) == [
        (1, days_ago(9), days_ago(7), None),
        (2, days_ago(7), days_ago(6), 2),
        (3, days_ago(6), None, None),
    ]


def test_price_at_threshold_is_not_an_outlier(spark, extracts):
    prices = ["2.9999", 3, 9, 10, 27, "27.0001"]
    outliers_df = quote_price_outliers(
        spark, extracts(quote_lines=[{"unit_price": p} for p in prices])
    )
    assert collect_sorted_rows(
        outliers_df.select("unit_price", "median_price", "direction")
    ) == [
        (Decimal("2.9999"), 9, "low"),
        (Decimal("27.0001"), 9, "high"),
    ]


def test_item_starting_at_abc_threshold_is_in_next_class(spark, extracts):
    costs = {"w": 80, "x": 15, "y": 5, "z": "0.004"}
    stock = [
        {"inv_mast_uid": uid, "item_id": item, "moving_average_cost": cost}
        for uid, (item, cost) in enumerate(costs.items())
    ]
    abc_df = stock_value_abc(spark, extracts(item_locations=stock)).select(
        "item_id", "abc_class"
    )
    assert collect_sorted_rows(abc_df) == [("w", "A"), ("x", "B"), ("y", "C")]


def test_stock_is_idle_when_last_quote_precedes_cutoff(spark, extracts):
    cutoff = datetime(2024, 12, 27)
    input_dir = extracts(
        item_locations=[{}, {"inv_mast_uid": 2, "item_id": "B"}],
        quote_lines=[
            {"order_date": cutoff},
            {"item_id": "B", "order_date": cutoff - TICK},
        ],
    )
    assert collect_sorted_rows(idle_stock(spark, input_dir).select("item_id")) == [
        ("B",)
    ]


def test_trend_includes_empty_months_and_clamps_forecast_at_zero(spark, extracts):
    quantities = {3: 4, 4: 2, 6: 100}
    lines = [
        {"order_date": datetime(2025, m, 1), "qty_ordered": q}
        for m, q in quantities.items()
    ]
    settings = replace(DEFAULT_SETTINGS, history_start=date(2025, 3, 1))
    trend_df = item_demand_trend(spark, extracts(quote_lines=lines), settings)
    assert collect_sorted_rows(trend_df) == [("A", 6, 2, -2.0, 6.0, 0.0)]


def test_transfer_is_in_transit_on_shipping_date_but_not_received_date(spark, extracts):
    shipped_at = datetime(2025, 6, 4, 23)
    received_at = datetime(2025, 6, 18, 23)
    transfer = {
        "transfer_date": shipped_at,
        "shipping_date": shipped_at,
        "received_date": received_at,
    }
    assert collect_sorted_rows(
        transfers_in_transit_history(spark, extracts(transfers=[transfer]))
    ) == [
        (date(2025, 6, 4), SOUTH, 1, 0, 0),
        (date(2025, 6, 11), SOUTH, 1, 1, 7),
    ]


def test_distinct_waiting_customer_count_handles_boundary_ids(spark, extracts):
    customer_ids = [0, 63, 64, 128, -1, -64, 2**63 - 1, None]
    input_dir = extracts(
        transfers=[{}],
        order_po_links=[
            {"po_no": 1, "order_number": 1, "line_number": n} for n in (1, 2, 2)
        ],
        open_order_lines=[
            {"line_no": n, "customer_id": c} for n in (1, 2) for c in customer_ids
        ],
    )
    assert collect_sorted_rows(orders_held_by_transfers(spark, input_dir)) == [
        (1, 24, 1, 7, 16)
    ]


def test_substitutes_for_short_item_are_resolved_transitively(spark, extracts):
    part_numbers = [(1, "p-1"), (2, " P-1"), (2, "P-2"), (3, "P-2")]
    stock = [(1, "A", 50), (2, "B", 3), (3, "C", 8)]
    input_dir = extracts(
        open_order_lines=[{"qty_open": 60}],
        item_suppliers=[
            {"inv_mast_uid": n, "supplier_part_no": part} for n, part in part_numbers
        ],
        item_locations=[
            {"inv_mast_uid": n, "item_id": i, "qty_on_hand": q} for n, i, q in stock
        ],
    )
    assert collect_sorted_rows(order_substitutes(spark, input_dir)) == [
        (1, "A", NORTH, 10, "C", 8)
    ]


def test_same_value_in_different_column_is_a_distinct_version(spark, extracts):
    first = {"po_no": "x", "job_name": None}
    second = {"po_no": None, "job_name": "x"}
    audit_df = duplicate_line_audit(
        spark, extracts(open_order_lines=[first, first, second])
    )
    assert collect_sorted_rows(audit_df) == [("orders", 1, 1, 3, 2, 1)]


def test_account_matching_requires_same_postal_code_and_is_not_transitive(
    spark, extracts
):
    accounts = [
        ("ACME, Inc.", "1"),
        ("acme inc 12", "1"),
        ("acmeinc1234", "1"),
        ("ACME Inc", "01"),
    ]
    lines = [
        {"customer_id": customer_id, "customer_name": name, "ship2_zip": postal_code}
        for customer_id, (name, postal_code) in enumerate(accounts)
    ]
    pairs_df = duplicate_customer_accounts(spark, extracts(quote_lines=lines))
    assert collect_sorted_rows(pairs_df) == [(0, 1, 2), (1, 2, 2)]
