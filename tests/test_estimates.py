"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from branchwise.definitions import load_sql_definition
from branchwise.plans.company.backlog import QUANTILES, approx_backlog_quantiles
from branchwise.plans.quotes.estimates import (
    approx_frequent_items,
    approx_quote_counts,
    roll_up_quote_counts,
)
from branchwise.sources.reports import open_report
from tests.builders import build_extract
from tests.compare import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent_at_every_level(spark, data_dir):
    exact_rows = fetch_sql_rows(
        f"""
        SELECT coalesce(branch_code, '*'), coalesce(order_year, 0), count(*),
               count(DISTINCT order_no), count(DISTINCT customer_id), count(DISTINCT item_id)
        FROM ({load_sql_definition("quote_detail")}) WHERE order_date IS NOT NULL
        GROUP BY CUBE (branch_code, order_year) HAVING count(*) > 0
        """,
        data_dir,
    )
    for estimate, expected in zip(
        collect_sorted_rows(approx_quote_counts(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_rollup_from_stored_sketches_matches_original_totals(spark, odd_dir, tmp_path):
    expected = collect_sorted_rows(approx_quote_counts(spark, odd_dir, str(tmp_path)))
    sketches_df = open_report(spark, str(tmp_path)).read("quote_count_sketches")
    assert collect_sorted_rows(roll_up_quote_counts(sketches_df)) == expected


def test_reports_all_frequent_items_and_excludes_rare_items(spark, data_dir):
    query = "SELECT item_id, count(*) FROM quote_lines WHERE item_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(fetch_sql_rows(query, data_dir))
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(approx_frequent_items(spark, data_dir))
    assert {item for item, n in exact_counts.items() if n >= 0.004 * total} <= {
        row[0] for row in actual
    }
    for item, estimate, total_rows in actual:
        assert exact_counts[item] >= 0.003 * total
        assert abs(estimate - exact_counts[item]) <= 0.001 * total
        assert total_rows == total


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(
        f"""
        SELECT report, branch_code, count(*), list(open_value ORDER BY open_value)
        FROM ({load_sql_definition("branch_backlog_lines")}) WHERE open_value IS NOT NULL GROUP BY ALL
        """,
        data_dir,
    )
    actual = collect_sorted_rows(approx_backlog_quantiles(spark, data_dir))
    for row, (*group, values) in zip(actual, exact_rows, strict=True):
        assert list(row[:3]) == group
        tolerance = 0.001 * len(values) + 1
        for estimate, quantile in zip(row[3:], QUANTILES.values(), strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark, extracts):
    amount = Decimal("99999999999999.9999")
    input_dir = extracts(quote_lines=[{"open_value": amount}])
    assert approx_backlog_quantiles(spark, input_dir).first().p50 == amount


def test_small_min_share_is_accepted_only_within_supported_range(spark, extracts):
    lines = build_extract("quote_lines", [{}]).take([0] * 30_000).drop("item_id")
    input_dir = extracts(
        quote_lines=lines.append_column("item_id", [list(map(str, range(30_000)))])
    )
    assert approx_frequent_items(spark, input_dir, min_share=0.00001).count() == 30_000
    with pytest.raises(ValueError, match="min_share must be"):
        approx_frequent_items(spark, input_dir, min_share=0.000001)
