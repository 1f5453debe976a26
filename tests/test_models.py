"""Tests for the models on holdout data and on degenerate training data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from branchwise.models import buyers, convergence, transit_times
from branchwise.models.quote_wins import quote_win_model, weighted_quote_backlog
from branchwise.models.segments import customer_segments
from branchwise.models.transit_times import transit_time_model
from branchwise.settings import DEFAULT_SETTINGS
from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.odd_rows import generate_edge_case_tables

CUTOFF = DEFAULT_SETTINGS.training_cutoff
MODELS = [
    quote_win_model,
    transit_time_model,
    customer_segments,
    buyers.offer_buyer_suggestions,
]

RECENT_QUOTES_SQL = """
    SELECT order_no,
           CASE WHEN bool_or(completed = 'Y') THEN 1 WHEN bool_or(cancel_flag = 'Y') THEN 0 END
               AS outcome
    FROM quote_lines GROUP BY order_no HAVING min(order_date) >= '2025-01-01'
"""
SHIPMENTS_SQL = """
    SELECT transfer_no,
           CASE WHEN received_date >= shipping_date
                THEN floor(epoch(received_date - shipping_date) / 3600)::BIGINT END AS actual_hours
    FROM transfers WHERE delete_flag <> 'Y' AND shipping_date {} '2025-01-01'
"""
CUSTOMERS_SQL = """
    SELECT customer_id, count(DISTINCT order_no) AS quote_count,
           coalesce(sum(extended_price), 0)::DECIMAL(28,4) AS quoted_value,
           (DATE '2025-06-25' - max(order_date)::DATE)::INT AS days_since_quote
    FROM quote_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
"""
REQUESTS_SQL = """
    SELECT DISTINCT item_id, customer_id FROM quote_lines
    WHERE item_id IS NOT NULL AND customer_id IS NOT NULL AND order_date {} '2025-01-01'
"""
OFFERED_ITEMS_SQL = """
    SELECT DISTINCT item_id FROM item_locations JOIN address_book ON address_id = location_id
    WHERE sellable AND stockable = 'N' AND qty_on_hand > 0
"""


def test_quote_win_model_auc_and_calibration_on_holdout(spark, large_sample_dir):
    labelled_pdf = (
        quote_win_model(spark, large_sample_dir).dropna(subset="outcome").toPandas()
    )
    won = labelled_pdf.outcome == 1
    mean_rank_of_wins = labelled_pdf.win_probability.rank()[won].mean()
    auc = (mean_rank_of_wins - (won.sum() + 1) / 2) / (~won).sum()
    assert auc > 0.70
    assert labelled_pdf.win_probability.mean() == pytest.approx(won.mean(), abs=0.03)


def test_backlog_weights_undecided_quotes_by_win_probability(spark, extracts):
    train_date = datetime(2024, 5, 1)
    won = [{"order_no": 1, "order_date": train_date, "completed": "Y"}]
    lost = [
        {"order_no": n, "order_date": train_date, "cancel_flag": "Y"} for n in (2, 3, 4)
    ]
    undecided = [{"order_no": 5, "open_value": 300}, {"order_no": 6, "open_value": 100}]
    undecided += [
        {"order_no": order_no, "order_date": order_date, "open_value": 200}
        for order_no, order_date in ((9, train_date), (10, None))
    ]
    ignored = [{"order_no": 7, "completed": "Y"}, {"order_no": 8, "location_id": None}]
    # All quotes have identical features, so the model can only predict the 25% base win rate.
    lines = [{**line, "customer_id": None} for line in won + lost + undecided + ignored]
    backlog_df = weighted_quote_backlog(spark, extracts(quote_lines=lines))
    assert collect_sorted_rows(backlog_df) == [("BRL", 4, 800, 200)]


def test_logs_non_convergence_at_iteration_limit(spark, odd_dir, monkeypatch, caplog):
    for module in (convergence, transit_times):
        monkeypatch.setattr(module, "ITERATION_LIMIT", 1)
    transit_time_model(spark, odd_dir)
    assert (
        "the transit time model had not settled after 1 iterations" in caplog.messages
    )


def test_transit_model_beats_median_baseline_on_holdout(
    spark, large_sample_dir, caplog
):
    ((median_hours,),) = fetch_sql_rows(
        f"SELECT median(actual_hours) FROM ({SHIPMENTS_SQL.format('<')})",
        large_sample_dir,
    )
    received_pdf = (
        transit_time_model(spark, large_sample_dir)
        .dropna(subset="actual_hours")
        .toPandas()
    )
    mae = (received_pdf.predicted_hours - received_pdf.actual_hours).abs().mean()
    assert mae < 0.7 * (median_hours - received_pdf.actual_hours).abs().mean()
    assert "not settled" not in caplog.text


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_converged(spark, request, folder):
    customers_pdf = customer_segments(spark, request.getfixturevalue(folder)).toPandas()
    features = customers_pdf[
        ["quote_count", "quoted_value", "days_since_quote"]
    ].to_numpy(float)
    points = np.log1p(features.clip(min=0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[customers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == customers_pdf.segment).mean() >= 0.97
    assert (
        np.square(points - centroids[customers_pdf.segment]).sum()
        <= 0.42 * np.square(points).sum()
    )


def test_suggestions_beat_popularity_baseline_on_holdout(spark, large_sample_dir):
    train_pairs = set(fetch_sql_rows(REQUESTS_SQL.format("<"), large_sample_dir))
    holdout_pairs = set(fetch_sql_rows(REQUESTS_SQL.format(">="), large_sample_dir))
    suggestions_df = buyers.offer_buyer_suggestions(spark, large_sample_dir)
    suggested_pairs = set(
        collect_sorted_rows(suggestions_df.select("item_id", "customer_id"))
    )

    customer_counts = Counter(customer for _, customer in train_pairs)
    most_active = sorted(
        customer_counts, key=lambda customer: (-customer_counts[customer], customer)
    )
    baseline_pairs = set()
    for item in {item for item, _ in suggested_pairs}:
        candidates = (
            customer for customer in most_active if (item, customer) not in train_pairs
        )
        baseline_pairs.update((item, next(candidates)) for _ in range(10))
    assert len(suggested_pairs & holdout_pairs) > 1.25 * len(
        baseline_pairs & holdout_pairs
    )


def test_suggestions_match_brute_force_ranking(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(buyers, "PLACES_PER_TASK", 4)
    rng = np.random.default_rng(5)
    pairs = {
        (f"item {item}", int(c))
        for item in range(30)
        for c in rng.integers(40, size=item)
    }
    lines_df = spark.createDataFrame(pairs, "item_id string, customer_id long")
    history_df = buyers.build_request_history(lines_df)
    family_by_item = dict(collect_sorted_rows(buyers.assign_item_families(history_df)))
    customer_counts = Counter(customer for _, customer in pairs)
    family_counts = Counter(
        (family_by_item[item], customer) for item, customer in pairs
    )

    def rank_candidates(item):
        prior = buyers.PRIOR_REQUESTS / len(pairs)
        candidates = (
            customer for customer in customer_counts if (item, customer) not in pairs
        )
        return sorted(
            candidates,
            key=lambda c: (
                -family_counts[family_by_item[item], c] - customer_counts[c] * prior,
                c,
            ),
        )

    suggestions_df = buyers.suggest_buyers(history_df, history_df, count=5).drop(
        "score"
    )
    assert collect_sorted_rows(suggestions_df) == [
        (item, rank, customer)
        for item in family_by_item
        for rank, customer in enumerate(rank_candidates(item)[:5], 1)
    ]


def test_scores_all_edge_case_quotes(spark, extracts):
    lines = generate_edge_case_tables(seed=1)["quote_lines"]
    data_dir = extracts(
        quote_lines=[{**row, "order_no": n // 2} for n, row in enumerate(lines)]
    )
    scored_df = quote_win_model(spark, data_dir).where(
        "win_probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(scored_df.drop("win_probability"), RECENT_QUOTES_SQL, data_dir)


def test_predicts_transit_time_for_all_edge_case_shipments(spark, odd_dir):
    predictions_df = transit_time_model(spark, odd_dir).where(
        "predicted_hours BETWEEN 0 AND 1e6"
    )
    assert_matches_sql(
        predictions_df.drop("predicted_hours"), SHIPMENTS_SQL.format(">="), odd_dir
    )


def test_segments_all_edge_case_customers(spark, odd_dir):
    segments_df = customer_segments(spark, odd_dir).where("segment BETWEEN 0 AND 4")
    assert_matches_sql(segments_df.drop("segment"), CUSTOMERS_SQL, odd_dir)


def test_suggests_all_eligible_customers_when_below_limit(spark, odd_dir):
    customers_by_item = defaultdict(set)
    for item, customer in fetch_sql_rows(REQUESTS_SQL.format("<"), odd_dir):
        customers_by_item[item].add(customer)
    all_customers = set().union(*customers_by_item.values())
    target_items = {
        item for (item,) in fetch_sql_rows(OFFERED_ITEMS_SQL, odd_dir)
    } & set(customers_by_item)
    expected = sorted(
        (item, customer)
        for item in target_items
        for customer in all_customers - customers_by_item[item]
    )
    suggestions_df = buyers.offer_buyer_suggestions(spark, odd_dir).select(
        "item_id", "customer_id"
    )
    assert expected and collect_sorted_rows(suggestions_df) == expected


def test_predictions_have_no_target_leakage(spark, extracts):
    tables = generate_edge_case_tables(seed=4)
    tables["quote_lines"] = [
        {**row, "order_no": n} for n, row in enumerate(tables["quote_lines"])
    ]
    labelled_dir = extracts(**tables)
    for row in tables["quote_lines"]:
        if row["order_date"] and row["order_date"] >= CUTOFF:
            row.update(completed=None, cancel_flag=None, open_value=None)
    for row in tables["transfers"]:
        if row["shipping_date"] and row["shipping_date"] >= CUTOFF:
            row.update(received_date=None, complete_flag=None)
    masked_dir = extracts(**tables)
    for model in (quote_win_model, transit_time_model):
        with_outcomes = [
            row[-1] for row in collect_sorted_rows(model(spark, labelled_dir))
        ]
        without_outcomes = [
            row[-1] for row in collect_sorted_rows(model(spark, masked_dir))
        ]
        assert len(set(with_outcomes)) > 10
        assert with_outcomes == pytest.approx(without_outcomes)


def test_constant_training_labels_give_constant_predictions(spark, extracts):
    train_date = datetime(2024, 5, 1)
    holdout_date = datetime(2025, 5, 1)
    data_dir = extracts(
        quote_lines=[
            {"order_date": train_date, "completed": "Y"},
            {"order_no": 2, "order_date": holdout_date},
        ],
        transfers=[
            {"shipping_date": train_date, "received_date": datetime(2024, 5, 3)},
            {"transfer_no": 2, "shipping_date": holdout_date},
        ],
    )
    assert collect_sorted_rows(quote_win_model(spark, data_dir)) == [(2, None, 1.0)]
    assert collect_sorted_rows(transit_time_model(spark, data_dir)) == [
        (2, None, pytest.approx(48))
    ]
    assert customer_segments(spark, data_dir).first().segment == 0


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_predictions(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()
