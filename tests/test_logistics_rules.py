"""Tests for transfer, return and stock queries on small datasets that can be checked by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

from branchwise.jobs.drills import weekly_run_restart
from branchwise.jobs.summary_pages import summary_column_widths, weekly_summary_pages
from branchwise.plans.company.audits import orphan_key_audit
from branchwise.plans.orders.fulfilment import order_substitutes
from branchwise.plans.returns.customer import rma_aging
from branchwise.plans.returns.supplier import (
    HEADER_KEY,
    return_status_audit,
    supplier_return_exposure,
    unshipped_returns,
    unvouched_reconciliation,
)
from branchwise.plans.stock.costs import item_cost_stats
from branchwise.plans.stock.interchange import pooled_stock
from branchwise.plans.stock.offers import offer_list_reconciliation, stock_offer_list
from branchwise.plans.transfers.report import transfer_report_order
from branchwise.plans.transfers.transit import late_transfers
from branchwise.settings import DEFAULT_SETTINGS, Settings
from tests.builders import (
    AS_OF,
    CLOSED_DEPOT,
    EXCLUDED_SUPPLIER,
    NORTH,
    SOUTH,
    SUPPLIER,
    UNKNOWN,
    WITHHELD_DEPOT,
    days_ago,
)
from tests.compare import collect_sorted_rows


def add_sequential_keys(key, rows):
    return [{key: number, **row} for number, row in enumerate(rows, start=1)]


def test_transfers_are_numbered_by_day_with_nulls_first(spark, extracts):
    early = datetime(2025, 6, 2, 1)
    late = datetime(2025, 6, 2, 23)
    transfers = [
        {"shipping_date": early, "received_date": late},
        {"shipping_date": late},
        {"shipping_date": early},
        {},
        {"delete_flag": None},
    ]
    numbered_df = transfer_report_order(
        spark, extracts(transfers=add_sequential_keys("transfer_no", transfers))
    )
    assert collect_sorted_rows(numbered_df.select("row_no", "transfer_no")) == [
        (1, 4),
        (2, 2),
        (3, 3),
        (4, 1),
    ]


def test_late_transfers_use_most_specific_baseline_with_history(spark, extracts):
    def make_received(hours, **columns):
        return {
            **make_in_transit(hours, **columns),
            "received_date": AS_OF,
            "complete_flag": "Y",
        }

    def make_in_transit(hours, **columns):
        return {"shipping_date": AS_OF - timedelta(hours=hours), **columns}

    transfers = [
        *(make_in_transit(hours) for hours in (10, 11)),
        *(make_in_transit(hours, carrier_id=None) for hours in (20, 21)),
        *(make_in_transit(hours, to_location_id=None) for hours in (30, 31)),
        *(
            make_received(10),
            make_received(20, carrier_id=None),
            make_received(30, to_location_id=None),
        ),
    ]
    late_df = late_transfers(
        spark, extracts(transfers=add_sequential_keys("transfer_no", transfers))
    )
    assert collect_sorted_rows(
        late_df.select("transfer_no", "standard", "history_count", "p90_hours")
    ) == [
        (2, "carrier", 1, 10),
        (4, "lane", 2, 20),
        (6, "overall", 3, 30),
    ]


def test_readers_see_previous_report_until_restart_completes(spark, extracts):
    phases_df = weekly_run_restart(
        spark, extracts(transfers=[{"transfer_date": days_ago(10)}])
    )
    assert phases_df.count() == 14
    assert collect_sorted_rows(phases_df.filter("row_count > 0")) == [
        ("restarted", "open_transfers", 1, 10, "Wednesday_report_25_Jun_2025"),
        ("restarted", "transfers_in_transit", 1, 10, "Wednesday_report_25_Jun_2025"),
        ("stopped", "open_transfers", 1, 3, "Wednesday_report_18_Jun_2025"),
    ]


def test_rma_aging_follows_order_aging_rules(spark, extracts):
    value_by_age = {30: "2.5", 31: None, 0.5: 9}
    lines = [
        {"order_date": days_ago(age), "open_line_value": value}
        for age, value in value_by_age.items()
    ]
    lines += [
        {"qty_open": 0, "open_line_value": 9},
        {"location_name": None, "open_line_value": 9},
    ]
    actual = collect_sorted_rows(rma_aging(spark, extracts(rma_lines=lines)))
    assert actual == [("North", "0-30", 2), ("North", "30-60", 0)]


def test_zero_price_return_line_falls_back_to_cost_when_available(spark, extracts):
    zero_price = {"extended_price": 0, "qty_returned": 3, "qty_vouched": 2}
    unvalued = [
        {**zero_price, "inv_mast_uid": 2},
        {**zero_price, "qty_vouched": None},
        {HEADER_KEY: 2},
    ]
    ignored = [
        {"row_status_flag": status, "extended_price": 9} for status in (974, None)
    ]
    data_dir = extracts(
        return_headers=[
            {},
            {HEADER_KEY: 2, "supplier_id": UNKNOWN, "date_created": None},
        ],
        return_lines=[
            zero_price,
            {"extended_price": 10, "row_status_flag": 978},
            *unvalued,
            *ignored,
        ],
        item_locations=[{"moving_average_cost": "0.125"}],
    )
    assert collect_sorted_rows(supplier_return_exposure(spark, data_dir)) == [
        (SUPPLIER, "Valves Ltd", 1, 4, 2, Decimal("10.13"), datetime(2025, 6, 15)),
        (UNKNOWN, None, 1, 1, 1, 0, None),
    ]


def test_ledger_reconciliation_aggregates_both_sides_then_joins_on_exact_string(
    spark, extracts
):
    ledger = [
        ("7", 1, 4),
        ("7", 1, 6),
        ("7", 2, "0.0001"),
        ("007", 3, None),
        (None, 1, 1),
    ]
    columns = ("unvouched_document_no", "line_number", "extended_cost_home")
    data_dir = extracts(
        return_headers=[{}],
        return_lines=[
            *[{"extended_price": 5}] * 2,
            {"line_number": 2},
            {"line_number": 3},
        ],
        unvouched_lines=[dict(zip(columns, entry)) for entry in ledger],
    )
    assert collect_sorted_rows(unvouched_reconciliation(spark, data_dir)) == [
        ("007", 3, None, 0, "ledger_only"),
        ("7", 1, 10, 10, "equal"),
        ("7", 2, 0, Decimal("0.0001"), "differs"),
        ("7", 3, 0, None, "return_only"),
    ]


def test_mapping_status_code_includes_its_lines_in_report(spark, extracts):
    codes = [(1, 702), (1, 978), (1, 978), (1, None), (2, 702), (2, 974), (3, 702)]
    data_dir = extracts(
        return_headers=[{}, {HEADER_KEY: 2, "row_status_flag": 978}],
        return_lines=[
            {HEADER_KEY: n, "row_status_flag": c, "extended_price": 2} for n, c in codes
        ],
        item_locations=[{}],
    )
    assert collect_sorted_rows(return_status_audit(spark, data_dir)) == [
        (702, None, "Open", None, "unnamed_line", 1, 1, 2),
        (702, 702, "Open", "Open", "pending", 1, 1, 2),
        (702, 978, "Open", None, "unnamed_line", 2, 1, 4),
        (978, 702, None, "Open", "unnamed_header", 1, 1, 2),
        (978, 974, None, "Shipped", "finished", 1, 1, 2),
    ]
    settings = Settings.from_json(
        AS_OF, {"return_statuses": {"702": "Open", "978": "Disputed"}}
    )
    assert unshipped_returns(spark, data_dir).count() == 1
    assert unshipped_returns(spark, data_dir, settings).count() == 4
    unmapped_df = return_status_audit(
        spark, data_dir, replace(settings, return_statuses={})
    )
    assert {row.outcome for row in unmapped_df.collect()} == {
        "finished",
        "unnamed_line",
    }


def test_orphan_key_audit_counts_nulls_orphans_and_single_or_multiple_matches(
    spark, extracts
):
    suppliers = [SUPPLIER, SUPPLIER, UNKNOWN, None]
    data_dir = extracts(
        transfers=[
            {"from_location_id": None, "to_location_id": UNKNOWN},
            {"transfer_no": 2},
        ],
        return_headers=[{}],
        return_lines=[
            {},
            {},
            {"inv_mast_uid": None},
            {"inv_mast_uid": 9},
            {HEADER_KEY: 2},
        ],
        item_locations=add_sequential_keys(
            "inv_mast_uid", [{"primary_supplier_id": s} for s in suppliers]
        ),
        item_suppliers=[{}, {}, {"inv_mast_uid": 2}],
    )
    assert collect_sorted_rows(orphan_key_audit(spark, data_dir)) == [
        ("return_header", 5, 0, 1, 4, 0),
        ("return_stock", 4, 1, 1, 2, 0),
        ("stock_part", 4, 1, 1, 1, 1),
        ("stock_supplier", 4, 1, 1, 2, 0),
        ("transfer_from", 2, 1, 0, 1, 0),
        ("transfer_to", 2, 0, 1, 1, 0),
    ]


def test_item_cost_stats_ignore_zero_stock_and_null_amounts(spark, extracts):
    stock = [
        {"qty_on_hand": -2, "moving_average_cost": 5, "location_id": CLOSED_DEPOT},
        {"qty_on_hand": 7, "qty_allocated": 1, "standard_cost": 3},
        {"qty_on_hand": 0, "moving_average_cost": 99},
        {"item_id": "a", "qty_backordered": None},
    ]
    stats_df = item_cost_stats(
        spark, extracts(item_locations=add_sequential_keys("inv_mast_uid", stock))
    )
    assert collect_sorted_rows(stats_df) == [("A", 5, 3, 4), ("a", None, None, None)]


def test_pooled_stock_nets_shortfalls_and_lists_every_group(spark, extracts):
    parts = [{"supplier_part_no": part} for part in "ppqqrrs"]
    stock = [{"qty_on_hand": qty} for qty in (10, -4, -1, -2)]
    data_dir = extracts(
        item_suppliers=add_sequential_keys("inv_mast_uid", parts),
        item_locations=add_sequential_keys("inv_mast_uid", stock),
    )
    assert collect_sorted_rows(pooled_stock(spark, data_dir)) == [
        (1, 2, 1, 6),
        (3, 2, 0, -3),
        (5, 2, 0, 0),
    ]


def test_substitutes_use_only_stock_in_excess_of_their_own_orders(spark, extracts):
    on_hand = {"A": 1, "B": 50, "C": 8}
    ordered = {"A": 3, "B": 51, "C": 5}
    stock = [{"item_id": item, "qty_on_hand": qty} for item, qty in on_hand.items()]
    data_dir = extracts(
        open_order_lines=[
            {"item_id": item, "qty_open": qty} for item, qty in ordered.items()
        ],
        item_suppliers=add_sequential_keys("inv_mast_uid", [{}] * 3),
        item_locations=add_sequential_keys("inv_mast_uid", stock),
    )
    actual = collect_sorted_rows(order_substitutes(spark, data_dir))
    assert actual == [(1, "A", NORTH, 2, "C", 3), (1, "B", NORTH, 1, "C", 3)]


def test_offer_reconciliation_reports_first_exclusion_reason(spark, extracts):
    cases = {
        "offered": {"qty_on_hand": "-1.5", "moving_average_cost": "0.0001"},
        "no_stock": {"qty_on_hand": None, "item_id": "QXA-W7730"},
        "excluded_item": {"item_id": "QXA-W7730", "location_id": CLOSED_DEPOT},
        "excluded_location": {"location_id": CLOSED_DEPOT, "primary_supplier_id": None},
        "unknown_supplier": {"primary_supplier_id": UNKNOWN},
        "excluded_supplier": {"primary_supplier_id": EXCLUDED_SUPPLIER},
        "withheld_site": {"location_id": WITHHELD_DEPOT},
        "not_sellable": {"location_id": UNKNOWN, "stockable": "Y"},
        "stocked": {"stockable": None},
        "not_listed": {"location_id": SOUTH},
    }
    data_dir = extracts(
        item_locations=add_sequential_keys("inv_mast_uid", cases.values()),
        item_suppliers=[
            {"supplier_part_no": None},
            *add_sequential_keys("inv_mast_uid", [{}] * 9),
        ],
    )
    actual = collect_sorted_rows(offer_list_reconciliation(spark, data_dir))
    assert [row[3] for row in actual] == list(cases)
    assert [row[4:] for row in actual] == [(2, Decimal("-0.00015")), *[(0, None)] * 9]
    assert stock_offer_list(spark, data_dir).count() == 2
    # Settings built without overrides have no withheld sites.
    assert stock_offer_list(spark, data_dir, Settings(AS_OF)).count() == 3


def test_summary_pages_are_sorted_and_only_amounts_use_separators(
    spark, extracts, tmp_path
):
    data_dir = extracts(
        transfers=[
            {"transfer_no": 10000},
            {"transfer_no": 9000, "transfer_tracking_no": ""},
        ],
        rma_lines=[{"open_line_value": "-1200.5"}],
        quote_lines=[
            {"order_date": days_ago(age), "open_value": 1000} for age in (200, 40)
        ],
    )
    settings = replace(DEFAULT_SETTINGS, report_years=(2025,))
    weekly_summary_pages(spark, data_dir, str(tmp_path), settings.last_week())
    cells_by_row = {}
    for page, section, table, row, _, _, text, label in collect_sorted_rows(
        weekly_summary_pages(spark, data_dir, str(tmp_path), settings)
    ):
        assert label.endswith("_report_25_Jun_2025")
        cells_by_row.setdefault((page, section, table, row), []).append(text)
    route = ["North", "South", "Y"]
    null_label = "Not available (blank)"
    assert cells_by_row == {
        ("logistics", 1, "transfers_in_transit", 1): ["9000", *route, "", "24"],
        ("logistics", 1, "transfers_in_transit", 2): [
            "10000",
            *route,
            null_label,
            "24",
        ],
        ("logistics", 3, "rmas_by_year", 1): ["North", "1", "-1,200"],
        ("sales", 2, "quote_aging", 1): ["North", "30-60", "1,000"],
        ("sales", 2, "quote_aging", 2): ["North", "180+", "1,000"],
    }


def test_empty_sheet_column_widths_fall_back_to_headers(spark, extracts):
    data_dir = extracts(transfers=[{}], open_order_lines=[{"po_no": "a long number"}])
    widths = {
        row[:3]: row[3]
        for row in collect_sorted_rows(summary_column_widths(spark, data_dir))
    }
    assert widths["transfers_in_transit", None, "transfer_tracking_no"] == 23
    assert widths["transfers_partial", None, "received_count"] == 16
    assert widths["orders_by_customer", "BRL", "order_date"] == 21
    assert [widths["orders_by_taker", code, "po_no"] for code in ("BRL", "QWK")] == [
        15,
        7,
    ]
