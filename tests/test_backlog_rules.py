"""Tests for the sales backlog views, on inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from branchwise.jobs.backfill import order_backlog_backfill
from branchwise.plans.company.backlog import monthly_backlog_breakdown
from branchwise.plans.company.customers import customer_exposure
from branchwise.plans.company.scorecard import branch_scorecard
from branchwise.plans.orders.breakdowns import (
    aging_bucket_moves,
    backlog_subtotals,
    customer_aging_matrix,
    top_backlog_customers,
)
from branchwise.plans.orders.report import aging_digest
from branchwise.plans.orders.versions import weekly_backlog_changes
from branchwise.plans.quotes.checks import quote_header_check
from branchwise.plans.quotes.demand import quote_conversion
from branchwise.plans.quotes.drilldown import strict_quote_dates
from branchwise.plans.quotes.report import column_width_profile
from tests.builders import DEPOT, NORTH, SOUTH, build_extract, days_ago
from tests.compare import collect_sorted_rows


def make_aged_order_line(age_days, value=1, **columns):
    """Build an order line dated ``age_days`` days ago."""
    return {
        "order_date": f"{days_ago(age_days):%Y-%m-%d %H:%M:%S}",
        "open_value": value,
        **columns,
    }


def edit(modified_at, qty, value, **columns):
    return {
        "date_last_modified": modified_at,
        "qty_open": qty,
        "open_value": value,
        **columns,
    }


def test_aging_digest_sorts_by_bucket_and_avoids_negative_zero(spark, extracts):
    lines = [
        make_aged_order_line(181, "1234567.5"),
        make_aged_order_line(31, -1200),
        make_aged_order_line(30, "-0.4"),
        make_aged_order_line(0.9, 5),
    ]
    lines += [
        make_aged_order_line(1, None, sales_location="east"),
        make_aged_order_line(1, 7, sales_location=None),
    ]
    label = "Weekly_OrdersnQuotes_report_25_Jun_2025"
    assert collect_sorted_rows(
        aging_digest(spark, extracts(open_order_lines=lines))
    ) == [
        (1, "North", "0-30", "0", label),
        (2, "North", "30-60", "-1,200", label),
        (3, "North", "180+", "1,234,568", label),
        (4, "east", "0-30", "0", label),
    ]


def test_column_width_fits_header_and_longest_value(spark, extracts):
    lines = [
        {"po_no": "🔧🔧\n🔧🔧 ", "unit_cost": "-1234.5", "order_no": -123456789},
        {"po_no": ""},
    ]
    widths_df = column_width_profile(spark, extracts(quote_lines=lines))
    width_by_column = {name: width for _, name, width in collect_sorted_rows(widths_df)}
    assert widths_df.count() == 53
    columns = ("po_no", "unit_cost", "order_no", "order_date", "date_booked")
    assert [width_by_column[name] for name in columns] == [8, 12, 12, 21, 13]


def test_subtotals_aggregate_source_lines_and_keep_null_groups(spark, extracts):
    lines = [{"open_value": "0.5"}, {"open_value": "0.5", "customer_name": None}]
    lines += [
        {"order_no": 2, "created_by": None, "open_value": None},
        {"location_id": DEPOT},
    ]
    assert collect_sorted_rows(
        backlog_subtotals(spark, extracts(open_order_lines=lines))
    ) == [
        (0, None, None, None, 2, 1),
        (1, "BRL", None, None, 2, 1),
        (2, "BRL", None, None, 1, 0),
        (2, "BRL", "pat", None, 1, 1),
        (3, "BRL", None, "Acme", 1, 0),
        (3, "BRL", "pat", None, 1, 0),
        (3, "BRL", "pat", "Acme", 1, 0),
    ]


def test_aging_matrix_uses_inclusive_upper_bounds_and_preserves_total(spark, extracts):
    ages = [30, 31, 60.9, 90, 180, 181, 0.5, -3]
    lines = [make_aged_order_line(age, 2**index) for index, age in enumerate(ages)]
    lines += [
        {"order_date": "TBD", "open_value": 256},
        make_aged_order_line(5, 999, customer_id=None),
    ]
    matrix_df = customer_aging_matrix(spark, extracts(open_order_lines=lines))
    assert collect_sorted_rows(matrix_df) == [("BRL", 1, 1, 6, 8, 16, 32, 448, 511)]


def test_lines_change_bucket_in_week_they_cross_boundary(spark, extracts):
    lines = [
        make_aged_order_line(0.5),
        make_aged_order_line(7),
        make_aged_order_line(8),
        make_aged_order_line(31),
        make_aged_order_line(37, None),
        make_aged_order_line(38),
        {"order_date": None},
    ]
    assert collect_sorted_rows(
        aging_bucket_moves(spark, extracts(open_order_lines=lines))
    ) == [
        ("BRL", "0-30", "0-30", 1, 1),
        ("BRL", "0-30", "30-60", 2, 1),
        ("BRL", "30-60", "30-60", 1, 1),
        ("BRL", "new", "0-30", 1, 1),
        ("BRL", "new", "new", 1, 1),
    ]


def test_top_customers_count_only_aged_lines_and_break_ties_by_lowest_id(
    spark, extracts
):
    lines = [
        make_aged_order_line(91, 5, customer_id=customer)
        for customer in (*range(12), None)
    ]
    lines += [
        make_aged_order_line(200, 1, customer_id=11, order_no=2),
        make_aged_order_line(90, 99, customer_id=10),
    ]
    assert collect_sorted_rows(
        top_backlog_customers(spark, extracts(open_order_lines=lines))
    ) == [
        ("BRL", 1, 11, 6, 2, 200),
        *(("BRL", customer + 2, customer, 5, 1, 91) for customer in range(9)),
    ]


def test_header_check_flags_missing_or_mismatched_totals(spark, extracts):
    valid_line = {"line_count": 1, "total_price": 5, "extended_price": 5}
    lines = [valid_line, *[{**valid_line, "order_no": 2}] * 2, {"order_no": 4}]
    lines.append({**valid_line, "order_no": 3, "total_price": "5.0001"})
    assert collect_sorted_rows(
        quote_header_check(spark, extracts(quote_lines=lines))
    ) == [
        (2, 1, 2, 5, 10, True, True),
        (3, 1, 1, Decimal("5.0001"), 5, False, True),
        (4, None, 1, None, 0, True, True),
    ]


def test_monthly_breakdown_zero_fills_missing_quotes_or_orders(spark, extracts):
    end_of_may = datetime(2025, 6, 1) - timedelta.resolution
    input_dir = extracts(
        quote_lines=[
            *[{"order_date": end_of_may, "open_value": "1.25"}] * 2,
            {"created_by": None},
        ],
        open_order_lines=[
            {"order_date": "2025-06-01", "open_value": "3.5"},
            {"order_date": "TBD"},
        ],
    )
    assert collect_sorted_rows(monthly_backlog_breakdown(spark, input_dir)) == [
        ("BRL", "Acme", "pat", date(2025, 5, 1), 1, 2, 0, 0),
        ("BRL", "Acme", "pat", date(2025, 6, 1), 0, 0, 1, 4),
    ]


def test_exposure_excludes_closed_lines_and_uses_most_frequent_name(spark, extracts):
    closed = [
        {"completed": "Y", "customer_name": "b"},
        {"cancel_flag": "Y", "customer_name": "b"},
    ]
    rma_line = {"customer_id": 2, "open_line_value": 3}
    input_dir = extracts(
        quote_lines=[
            {"completed": "y", "customer_name": "b"},
            *closed,
            {"customer_id": None},
        ],
        open_order_lines=[{"customer_name": "B", "open_value": None}],
        rma_lines=[rma_line, rma_line, {"customer_id": 3, "qty_open": 0}],
    )
    assert collect_sorted_rows(customer_exposure(spark, input_dir)) == [
        (1, "B", 1, 1, 1, 0, 0, 0),
        (2, None, 0, 0, 0, 0, 1, 6),
    ]


def test_scorecard_counts_inbound_transfers_and_distinct_returns(spark, extracts):
    week_old = datetime(2025, 6, 18, 23)
    six_days_old = datetime(2025, 6, 19)
    input_dir = extracts(
        quote_lines=[{"open_value": "2.5"}],
        open_order_lines=[{"open_value": "1.75"}] * 2,
        rma_lines=[
            {"location_id": NORTH, "open_line_value": 5, "qty_open": qty}
            for qty in (1, 0)
        ],
        item_locations=[
            {"qty_on_hand": -2, "moving_average_cost": 3},
            {"inv_mast_uid": 2},
        ],
        transfers=[
            {"transfer_date": week_old},
            {"transfer_no": 2, "transfer_date": six_days_old},
        ],
        return_headers=[{}, {"inventory_return_hdr_uid": 2}],
        return_lines=[{}, {}, {"inventory_return_hdr_uid": 2, "row_status_flag": None}],
    )
    actual = collect_sorted_rows(branch_scorecard(spark, input_dir))
    assert actual == [("BRL", 2, 4, 5, -6, 0, 1), ("QWK", 0, 0, 0, 0, 1, 0)]


def test_quote_converts_on_any_completed_line_and_counts_in_first_month(
    spark, extracts
):
    lines = [
        {"completed": "Y", "extended_price": 2},
        {
            "cancel_flag": "Y",
            "extended_price": "0.5",
            "order_date": datetime(2025, 7, 1),
        },
        {"order_no": 2, "cancel_flag": "Y", "extended_price": 9},
        {"order_no": 3},
        {"order_no": 4, "order_date": None, "completed": "Y"},
        {"order_no": 5, "location_id": SOUTH},
    ]
    assert collect_sorted_rows(
        quote_conversion(spark, extracts(quote_lines=lines))
    ) == [
        ("BRL", date(2025, 6, 1), 3, 2, 1, 0.5, 2),
        ("QWK", date(2025, 6, 1), 1, 0, 0, None, 0),
    ]


def test_weekly_changes_deduplicate_edits_and_closures_and_keep_null_dates(
    spark, extracts
):
    lines = [
        edit(datetime(2025, 6, 3, 23), 9, 90),
        *(edit(datetime(2025, 6, day), day, 10 * day) for day in (4, 5, 6)),
        edit(datetime(2025, 6, 11), 0, 60),
        edit(datetime(2025, 6, 18), 0, 0),
        edit(None, 1, 7, line_no=2),
        edit(datetime(2025, 6, 18), 2, 14, line_no=2),
    ]
    assert collect_sorted_rows(
        weekly_backlog_changes(spark, extracts(open_order_lines=lines))
    ) == [
        (None, 1, 0, 0, 7),
        (date(2025, 5, 28), 1, 0, 0, 90),
        (date(2025, 6, 4), 0, 1, 0, -30),
        (date(2025, 6, 11), 0, 0, 1, -60),
        (date(2025, 6, 18), 0, 1, 0, 7),
    ]


def test_strict_date_parsing_keeps_all_rows_or_raises(spark, extracts):
    def parse_dates(*dates):
        lines = build_extract("quote_lines", [{}] * len(dates)).drop("order_date")
        input_dir = extracts(quote_lines=lines.append_column("order_date", [dates]))
        return collect_sorted_rows(
            strict_quote_dates(spark, input_dir).select("order_date")
        )

    assert parse_dates("2025-06-01", "", None) == [
        (None,),
        (None,),
        (datetime(2025, 6, 1),),
    ]
    with pytest.raises(Exception, match="unreadable date 'TBD'"):
        parse_dates("2025-06-01", "TBD")


def test_backfill_uses_noon_cutoff_and_overwrites_only_requested_weeks(
    spark, extracts, tmp_path
):
    noon = datetime(2025, 6, 4, 12)
    overrides = {"order_date": "2025-05-11 12:00:00"}
    lines = [
        edit(None, 1, 10, **overrides),
        edit(noon, 3, 30),
        edit(noon, 2, "20.5"),
        edit(noon + timedelta(weeks=1, microseconds=1), 0, 0),
        edit(noon + timedelta(weeks=3), None, None),
        edit(None, 1, 99, line_no=2, order_date="TBD"),
    ]
    expected = [
        (date(2025, 5, 28), "BRL", "0-30", 1, 10),
        (date(2025, 6, 4), "BRL", "0-30", 1, 20),
        (date(2025, 6, 11), "BRL", "30-60", 1, 20),
        (date(2025, 6, 25), "BRL", "30-60", 1, 0),
    ]
    input_dir = extracts(open_order_lines=lines * 2)
    output_dir = str(tmp_path)
    first_run = order_backlog_backfill(
        spark, input_dir, output_dir, first_date=date(2025, 5, 22)
    )
    assert collect_sorted_rows(first_run) == expected
    rerun_range = {"first_date": noon.date(), "last_date": date(2025, 6, 10)}
    second_run = order_backlog_backfill(spark, extracts(), output_dir, **rerun_range)
    assert collect_sorted_rows(second_run) == [expected[0], *expected[2:]]
