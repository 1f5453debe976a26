"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from branchwise.functions import amounts, dates, flags
from branchwise.functions.aging import AgeBuckets, calendar_age_days, elapsed_age_days
from branchwise.settings import DEFAULT_SETTINGS

DATETIMES = st.datetimes(datetime(2020, 1, 1), datetime(2026, 1, 1))


def evaluate(spark, data_type, values, expression):
    """Evaluate ``expression`` on a DataFrame whose column ``x`` holds ``values``."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parse_lenient_accepts_only_valid_dates_in_supported_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    # Synthetic data entry errors.
    invalid = [
        None,
        "",
        "TBD",
        "2025",
        "2025-2-3",
        "2025-02-30",
        "2025-02-03 ",
        "2025-02-03\n",
    ]
    invalid += [
        "2025-02-03T10:00:00",
        "2025-02-03 24:00:00",
        "0000-01-01",
        "２０２５-02-03",
    ]
    parsed = evaluate(
        spark, "string", [*valid, *invalid], dates.parse_lenient(F.col("x"))
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_strict_allows_missing_dates_and_reports_invalid_value(spark):
    parse_expr = dates.parse_strict(F.col("x"))
    assert evaluate(spark, "string", [None, ""], parse_expr) == [None, None]
    with pytest.raises(PySparkException, match="unreadable date 'TBD'"):
        evaluate(spark, "string", ["2025-01-01", "TBD"], parse_expr)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(as_of=DATETIMES, samples=st.lists(DATETIMES, max_size=20))
def test_age_days_match_python_date_arithmetic(spark, as_of, samples):
    tick = timedelta.resolution
    day = timedelta(days=1)
    timestamps = [
        *samples,
        *(as_of - d * day + t * tick for d in (0, 1, 31) for t in (-1, 0, 1)),
    ]
    ages = F.array(
        elapsed_age_days(F.col("x"), as_of), calendar_age_days(F.col("x"), as_of)
    )
    assert evaluate(spark, "timestamp_ntz", timestamps, ages) == [
        [(as_of - ts).days, (as_of.date() - ts.date()).days] for ts in timestamps
    ]


def test_age_buckets_include_upper_bound_and_exclude_zero(spark):
    expected = {
        None: None,
        -1: None,
        0: None,
        1: "0-30",
        30: "0-30",
        31: "30-60",
        60: "30-60",
    }
    expected |= {90: "60-90", 91: "90-180", 180: "90-180", 181: "180+"}
    label = DEFAULT_SETTINGS.age_buckets.label(F.col("x"))
    assert evaluate(spark, "int", expected, label) == list(expected.values())


@pytest.mark.parametrize("edges", [(), (0, 30, 30), (30, 0)])
def test_bucket_edges_must_be_strictly_increasing(edges):
    with pytest.raises(ValueError, match="rising order"):
        AgeBuckets(edges)


def test_elapsed_hours_ignores_dst_and_returns_null_for_negative_durations(spark):
    start = datetime(2025, 3, 9)
    ends = [start + timedelta(hours=hours) for hours in (-0.5, 0, 0.99, 24)]
    hours = dates.elapsed_hours(dates.timestamp_ntz_literal(start), F.col("x"))
    assert evaluate(spark, "timestamp_ntz", ends, hours) == [None, 0, 0, 24]


def test_report_day_bounds_are_inclusive_of_wednesday(spark):
    day = F.col("x")
    bounds = F.array(
        dates.report_day_on_or_before(day), dates.report_day_on_or_after(day)
    )
    actual = evaluate(spark, "date", [date(2025, 6, 24), date(2025, 6, 25)], bounds)
    assert actual == [[date(2025, 6, 18), date(2025, 6, 25)], [date(2025, 6, 25)] * 2]


def test_run_label_has_an_unpadded_day():
    assert (
        dates.run_label("Stock_reports", datetime(2025, 5, 7))
        == "Stock_reports_7_May_2025"
    )


def test_format_amount_rounds_half_to_even_without_negative_zero(spark):
    expected = {
        "2.5": "2",
        "3.5": "4",
        "-2.5": "-2",
        "-0.4": "0",
        "-1234567.5": "-1,234,568",
    }
    actual = evaluate(
        spark, "decimal(18,4)", map(Decimal, expected), amounts.format_amount("x")
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize(("values", "total"), [([Decimal("0.4")] * 2, 1), ([None], 0)])
def test_sums_are_rounded_once_and_never_null(spark, values, total):
    assert evaluate(spark, "decimal(18,4)", values, amounts.rounded_sum("x")) == [total]


def test_null_flag_is_neither_set_nor_cleared(spark):
    predicates = F.array(flags.is_set("x"), flags.is_cleared("x"))
    actual = evaluate(spark, "string", ["Y", "y", "", None], predicates)
    assert actual == [[True, False], [False, True], [False, True], [False, None]]


def test_label_nulls_replaces_only_nulls(spark):
    labelled = evaluate(spark, "string", [None, "", " "], flags.label_nulls("x"))
    assert labelled == ["Not available (blank)", "", " "]


@pytest.mark.parametrize(
    ("listed", "kept"), [(["a"], [False, True, True]), ([], [True] * 3)]
)
def test_is_not_in_returns_true_for_null(spark, listed, kept):
    assert (
        evaluate(spark, "string", ["a", "b", None], flags.is_not_in("x", listed))
        == kept
    )
