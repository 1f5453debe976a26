"""Test the weekly reports' business rules on datasets small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchwise.operators.text_dates import UnreadableDateError
from branchwise.plans.orders import checks
from branchwise.plans.orders import report as orders
from branchwise.plans.orders.fulfilment import order_stock_allocation
from branchwise.plans.quotes import report as quotes
from branchwise.plans.quotes.drilldown import quote_aging_in_order
from branchwise.plans.returns import customer, supplier
from branchwise.plans.stock import costs, inventory, offers
from branchwise.plans.stock.rules import price_rule_coverage
from branchwise.plans.transfers import report as transfers
from branchwise.plans.transfers.drilldown import shipping_sequence
from branchwise.settings import DEFAULT_SETTINGS
from tests import builders as made
from tests.builders import days_ago
from tests.compare import collect_sorted_rows


def test_line_with_null_po_is_included_in_aging_but_not_summaries(spark, extracts):
    input_dir = extracts(open_order_lines=[{"po_no": None, "open_value": 5}])
    assert collect_sorted_rows(orders.order_aging(spark, input_dir)) == [
        ("North", "0-30", 5)
    ]
    assert orders.orders_by_taker(spark, input_dir).isEmpty()
    assert orders.orders_by_customer(spark, input_dir).isEmpty()
    reconciliation_df = checks.backlog_reconciliation(spark, input_dir)
    assert collect_sorted_rows(reconciliation_df) == [("BRL", "counted", False, 1, 5)]


def test_null_job_name_excludes_quote_but_not_order(spark, extracts):
    input_dir = extracts(
        quote_lines=[{"job_name": None}], open_order_lines=[{"job_name": None}]
    )
    assert quotes.quote_summary(spark, input_dir).isEmpty()
    assert (
        orders.orders_by_taker(spark, input_dir).first().job_name
        == "Not available (blank)"
    )


def test_summary_groups_by_branch_and_excludes_other_locations(spark, extracts):
    location_ids = (made.NORTH, made.SOUTH, made.DEPOT, made.UNKNOWN, None)
    input_dir = extracts(
        open_order_lines=[{"location_id": location_id} for location_id in location_ids]
    )
    summary_df = orders.orders_by_taker(spark, input_dir).select(
        "branch_code", "open_value"
    )
    assert collect_sorted_rows(summary_df) == [("BRL", 1), ("QWK", 1)]


def test_aging_uses_settings_and_sorts_buckets_by_age(spark, extracts):
    input_dir = extracts(
        quote_lines=[{"order_date": days_ago(days)} for days in (7, 8, 15, 200)]
    )
    last_week_settings = replace(DEFAULT_SETTINGS.last_week(), age_edges=(0, 7, 100))
    rows = quote_aging_in_order(spark, input_dir, last_week_settings).collect()
    assert rows == [("North", "0-7", 1), ("North", "7-100", 1), ("North", "100+", 1)]


def test_strict_date_check_reports_invalid_date_in_report_branch(spark, extracts):
    lines = [{"order_date": "soon"}, {"order_date": "later", "location_id": made.DEPOT}]
    strict_settings = replace(DEFAULT_SETTINGS, strict_order_dates=True)
    with pytest.raises(UnreadableDateError, match="'soon'"):
        checks.strict_date_check(
            spark, extracts(open_order_lines=lines), strict_settings
        )


def test_transfer_is_stuck_from_seventh_calendar_day(spark, extracts):
    input_dir = extracts(
        transfers=[
            {"transfer_no": 1, "transfer_date": datetime(2025, 6, 19)},
            {"transfer_no": 2, "transfer_date": datetime(2025, 6, 18, 23, 59)},
            {"transfer_no": 3, "received_date": days_ago(2), "complete_flag": "y"},
            {"transfer_no": 4, "to_location_id": made.UNKNOWN},
            {"transfer_no": 5, "delete_flag": None},
        ]
    )

    def get_transfer_numbers(query):
        return sorted(row.transfer_no for row in query(spark, input_dir).collect())

    assert get_transfer_numbers(transfers.open_transfers) == [1, 2, 3, 4]
    assert get_transfer_numbers(transfers.transfers_in_transit) == [2, 3]
    assert get_transfer_numbers(transfers.transfers_partial) == [3]


def test_multiple_ledger_matches_duplicate_return_line_and_unit_price(spark, extracts):
    input_dir = extracts(
        return_headers=[{}],
        return_lines=[{"unit_price": 10, "unit_quantity": 3}],
        item_locations=[{}],
        unvouched_lines=[
            {"unvouched_document_no": number, "line_number": 1}
            for number in ("7", "7", "007")
        ],
    )
    all_years_settings = replace(DEFAULT_SETTINGS, report_years=None)
    result = (
        supplier.returns_by_year(spark, input_dir, all_years_settings).first().asDict()
    )
    assert result == {
        "location_name": "North",
        "return_count_2025": 1,
        "l_unit_price_2025": 20,
    }


def test_only_zero_priced_lines_are_valued_at_cost(spark, extracts):
    input_dir = extracts(
        return_headers=[{}],
        return_lines=[
            {
                "line_number": line,
                "extended_price": price,
                "qty_returned": 1,
                "qty_vouched": 0,
            }
            for line, price in enumerate([0, 5, None])
        ],
        item_locations=[{"moving_average_cost": "0.125"}],
    )
    values = [
        row.calc_ext_price
        for row in supplier.unshipped_returns(spark, input_dir).collect()
    ]
    assert values == [Decimal("0.13"), 0, 0]


def test_excluded_stock_contributes_to_highest_cost(spark, extracts):
    stock = [
        {"moving_average_cost": 10},
        {"moving_average_cost": 20, "location_id": made.CLOSED_DEPOT},
    ]
    cost_basis_df = costs.stock_cost_basis(
        spark, extracts(item_locations=stock, item_suppliers=[{}])
    )
    assert collect_sorted_rows(cost_basis_df.select("location_id", "highest_cost")) == [
        (made.NORTH, 20)
    ]


def test_cost_basis_drops_ineligible_suppliers_and_fans_out_on_duplicate_keys(
    spark, extracts
):
    suppliers = (
        made.SUPPLIER,
        made.OTHER_SUPPLIER,
        made.EXCLUDED_SUPPLIER,
        made.UNKNOWN,
        None,
    )
    duplicate_addresses = [
        {"address_id": made.SUPPLIER, "address_name": name, "stock_excluded": excluded}
        for name, excluded in (("", False), ("Barred", True), ("Undecided", None))
    ]
    stock = [
        {"primary_supplier_id": s, "moving_average_cost": n}
        for n, s in enumerate(suppliers)
    ]
    input_dir = extracts(
        address_book=[*made.ADDRESS_BOOK, *duplicate_addresses],
        item_locations=[*stock, {"item_id": None}],
        item_suppliers=[
            *({"supplier_id": s} for s in suppliers),
            {"supplier_part_no": None},
        ],
    )
    cost_basis_df = costs.stock_cost_basis(spark, input_dir)
    assert collect_sorted_rows(
        cost_basis_df.select("supplier_name", "supplier_part_no", "highest_cost")
    ) == [
        (None, "P-1", 4),
        ("", None, 4),
        ("", "P-1", 4),
        ("Valves Ltd", None, 4),
        ("Valves Ltd", "P-1", 4),
    ]


def test_offer_price_is_null_with_only_standard_cost(spark, extracts):
    input_dir = extracts(item_locations=[{"standard_cost": 5}], item_suppliers=[{}])
    assert collect_sorted_rows(
        offers.stock_offer_list(spark, input_dir).select("offer_price")
    ) == [(None,)]


def test_location_determines_pricing_and_offer_eligibility(spark, extracts):
    location_ids = (made.NORTH, made.SOUTH, made.UNKNOWN, made.WITHHELD_DEPOT)
    input_dir = extracts(
        item_locations=[{"location_id": loc} for loc in location_ids],
        item_suppliers=[{}],
    )
    priced_df = offers.stock_priced(spark, input_dir).select(
        "location_name", "eligible"
    )
    assert collect_sorted_rows(priced_df) == [
        ("NORTH", "Y"),
        ("NULL", "N"),
        ("SOUTH", "N"),
    ]
    no_exclusion_settings = replace(
        DEFAULT_SETTINGS, withheld_sites=(), excluded_items=()
    )
    assert offers.stock_priced(spark, input_dir, no_exclusion_settings).count() == 4


def test_lowest_numbered_matching_rule_shadows_later_rules(spark, extracts):
    input_dir = extracts(
        item_locations=[{"moving_average_cost": 75}],
        item_suppliers=[{"supplier_part_no": "early"}, {"supplier_part_no": "late"}],
        price_rules=[
            {
                "rule_no": 1,
                "supplier_part_no": "early",
                "formula": "flat",
                "amount": 240,
            },
            {
                "rule_no": 2,
                "supplier_id": made.SUPPLIER,
                "formula": "cost_over",
                "amount": 0.75,
            },
            {"rule_no": 3, "supplier_part_no": "late", "formula": "flat", "amount": 1},
        ],
    )
    prices_df = offers.stock_priced(spark, input_dir).select(
        "supplier_part_no", "offer_price"
    )
    assert collect_sorted_rows(prices_df) == [("early", 240.0), ("late", 100.0)]
    coverage = collect_sorted_rows(price_rule_coverage(spark, input_dir))
    assert coverage == [(1, 1, 1, 1, None), (2, 2, 1, 1, 1), (3, 1, 0, 0, 2)]


def test_margin_equal_to_minimum_passes(spark, extracts):
    # In floating point, 16.4 - 6.4 is just under 10.
    input_dir = extracts(
        item_locations=[
            {"location_id": made.NORTH, "moving_average_cost": 16},
            {"location_id": made.SOUTH, "moving_average_cost": "6.4"},
            {"location_id": made.DEPOT, "moving_average_cost": "6.41"},
        ],
        item_suppliers=[{}],
        price_rules=[
            {"rule_no": 1, "supplier_part_no": "P-1", "formula": "flat", "amount": 16.4}
        ],
    )
    result_df = offers.margin_gate(spark, input_dir).select(
        "location_id", "final_check"
    )
    assert collect_sorted_rows(result_df) == [
        (made.NORTH, "yes"),
        (made.SOUTH, "yes"),
        (made.DEPOT, "no"),
    ]


def test_stock_is_allocated_to_oldest_orders_first_and_undated_last(spark, extracts):
    dates = {1: "TBD", 2: "2025-06-02", 3: "2025-06-01"}
    lines = [
        {"order_no": order, "order_date": day, "qty_open": 4}
        for order, day in dates.items()
    ]
    input_dir = extracts(open_order_lines=lines, item_locations=[{"qty_on_hand": 5}])
    allocations_df = order_stock_allocation(spark, input_dir).select(
        "order_no", "qty_filled", "qty_short"
    )
    assert collect_sorted_rows(allocations_df) == [(1, 0, 4), (2, 1, 3), (3, 4, 0)]


def test_largest_surplus_covers_largest_shortage_first(spark, extracts):
    balances = {made.NORTH: 3, made.SOUTH: 10, made.DEPOT: -8, made.WITHHELD_DEPOT: -7}
    stock = [
        {"location_id": location_id, "qty_on_hand": qty}
        for location_id, qty in balances.items()
    ]
    assert collect_sorted_rows(
        inventory.stock_rebalance_plan(spark, extracts(item_locations=stock))
    ) == [
        (1, made.NORTH, made.WITHHELD_DEPOT, 3),
        (1, made.SOUTH, made.DEPOT, 8),
        (1, made.SOUTH, made.WITHHELD_DEPOT, 2),
    ]


def test_reconciliation_totals_match_order_detail(spark, sample_dir):
    reconciliation_df = checks.backlog_reconciliation(spark, sample_dir)
    detail_df = orders.open_order_detail(spark, sample_dir)
    assert collect_sorted_rows(
        reconciliation_df.agg(F.sum("row_count"), F.sum("open_value"))
    ) == collect_sorted_rows(detail_df.agg(F.count("*"), F.sum("open_value")))


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (transfers.open_transfers, ["shipping_date", "received_date"]),
        (shipping_sequence, ["shipping_date", "received_date"]),
        (customer.open_rmas, ["rma_number", "line_no"]),
        (supplier.unshipped_returns, ["return_number"]),
        (costs.stock_cost_basis, ["item_id", "location_id"]),
    ],
)
def test_detail_rows_are_sorted_with_nulls_first(
    spark, odd_dir, many_tasks, query, order
):
    rows = query(spark, odd_dir).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in order] for row in rows
    ]
    assert len(sort_keys) > 10
    assert sort_keys == sorted(sort_keys)
