"""Test distributed operators against brute-force results on data spread across many tasks."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, combinations_with_replacement, product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from branchwise.operators import components, joins, similar_text, summaries, windows
from branchwise.operators.as_of import join_as_of
from branchwise.operators.baskets import find_frequent_pairs
from branchwise.operators.ordering import sort_for_output
from branchwise.operators.quantiles import compute_cumulative_counts, quantile
from branchwise.operators.routes import find_cheapest_routes
from branchwise.operators.stacking import union_tables
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_sliced_windows_match_standard_windows(spark, chance, keys):
    groups = ["hot"] * 10 + [None] * 6 + ["a", "b", "z"]
    df = spark.createDataFrame(
        [
            (
                chance.choice(groups),
                i,
                chance.randint(-5, 5),
                i if i % 150 == 7 else None,
            )
            for i in range(400)
        ],
        "key string, at int, amount int, rare int",
    )
    measures = {
        "position": windows.row_number(),
        "running": windows.running_sum("amount"),
        "total": windows.group_sum("amount"),
        "latest": windows.last_non_null("rare"),
        "previous": windows.lag_value("amount"),
        "next": windows.lead_value("amount"),
    }
    sliced_df = windows.over_slices(df, keys, [F.desc("at")], **measures)
    expected_df = windows.over_small_groups(df, keys, [F.desc("at")], **measures)
    assert sliced_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(expected_df)


def test_skew_aware_window_detects_and_splits_hot_key(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id div 3) AS key", "id")
    numbered_df = windows.SkewAwareWindow(df, ["key"]).over(
        df, ["id"], place=windows.row_number()
    )
    assert len(numbered_df.inputFiles()) == 8
    expected = [(n, n % 3 or n // 3 + 1) for n in range(9000)]
    assert collect_sorted_rows(numbered_df.select("id", "place")) == expected


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_match_nearest_rank_values(spark, chance, few_values):
    groups = {
        size: sorted(chance.choices(range(60), k=size))
        for size in (1, 2, 3, 10, 11, 300)
    }
    probabilities = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    rows = [(size, value) for size, values in groups.items() for value in values]
    cumulative_df = compute_cumulative_counts(
        spark.createDataFrame(rows, "key int, x int"), ["key"], "x", few_values
    )
    result_df = summaries.aggregate(
        cumulative_df,
        ["key"],
        **{n: quantile("x", p) for n, p in probabilities.items()},
    )
    assert collect_sorted_rows(result_df) == [
        (size, *(values[math.ceil(p * size) - 1] for p in probabilities.values()))
        for size, values in groups.items()
    ]


def test_as_of_join_matches_latest_event_within_tolerance(spark, chance):
    def generate_rows(count):
        days = [
            None,
            *(datetime(2025, 1, 1) + timedelta(days=day) for day in range(80)),
        ]
        return [
            (chance.choice([1, 1, 1, 2, None]), chance.choice(days), n)
            for n in range(count)
        ]

    rows = generate_rows(200)
    events = generate_rows(60)
    tolerance = timedelta(days=3)

    def find_latest_event_no(key, timestamp):
        if key is None or timestamp is None:
            return None
        key_events = [
            (at, -number) for event_key, at, number in events if event_key == key and at
        ]
        candidates = [
            event
            for event in key_events
            if timestamp - tolerance <= event[0] <= timestamp
        ]
        return -max(candidates)[1] if candidates else None

    joined_df = join_as_of(
        spark.createDataFrame(rows, "key int, at timestamp_ntz, row_no int"),
        spark.createDataFrame(events, "key int, event_at timestamp_ntz, event_no int"),
        ["key"],
        "at",
        "event_at",
        within=tolerance,
        tie_break=["event_no"],
    )
    assert collect_sorted_rows(joined_df.select("row_no", "event_no")) == [
        (n, find_latest_event_no(k, t)) for k, t, n in rows
    ]


def test_connected_components_handle_long_chains_and_large_stars(spark, chance):
    chain = [
        (member, f"chain {member + step}") for member in range(300) for step in (0, 1)
    ]
    star = [(member, "star") for member in range(1000, 1200)]
    random_edges = [
        (chance.randint(-150, -1), f"knot {chance.randrange(150)}") for _ in range(200)
    ]
    rows = [
        *chain,
        *star,
        *random_edges,
        *star[:5],
        (5000, None),
        (5001, None),
        (2**62, "star"),
    ]

    groups = {member: {member} for member, _ in rows}
    first_member_by_key = {}
    for member, shared_key in rows:
        if shared_key is not None:
            merged = (
                groups[member]
                | groups[first_member_by_key.setdefault(shared_key, member)]
            )
            groups.update(dict.fromkeys(merged, merged))

    df = spark.createDataFrame(rows, "member long, shared string")
    assert collect_sorted_rows(
        components.assign_groups(df, "member", ["shared"])
    ) == sorted((member, min(group), len(group)) for member, group in groups.items())


def test_connected_components_merge_across_arrow_batches(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(components, "BATCHES_PER_MERGE", 1)
    chain = [(member, member + step) for member in range(40) for step in (0, 1)]
    df = spark.createDataFrame(chain, "member long, shared long")
    result_df = components.assign_groups(df, "member", ["shared"])
    assert collect_sorted_rows(result_df) == [(member, 0, 40) for member in range(40)]


def test_routes_minimize_cost_then_leg_count(spark, chance):
    nodes = range(24)
    edges = {(node, node + 1): chance.randint(0, 2) for node in nodes[:-1]}
    edges |= {
        tuple(chance.sample(nodes[:20], 2)): chance.randint(0, 30) for _ in range(15)
    }

    best = {edge: (cost, 1) for edge, cost in edges.items()}
    for via, start, end in product(nodes, repeat=3):
        if start != end and (start, via) in best and (via, end) in best:
            candidate = tuple(map(sum, zip(best[start, via], best[via, end])))
            best[start, end] = min(candidate, best.get((start, end), candidate))

    edges_df = spark.createDataFrame(
        [(*k, v) for k, v in edges.items()], "a long, b long, cost long"
    )
    assert max(legs for _, legs in best.values()) > 8
    assert collect_sorted_rows(
        find_cheapest_routes(edges_df, "a", "b", "cost")
    ) == sorted((*endpoints, *route) for endpoints, route in best.items())


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(1, 4), (3, 4), (5, 1), (3, 256)]
)
def test_frequent_pair_counts_are_exact_across_thresholds(
    spark, chance, min_baskets, large_basket
):
    sizes = [30, 30, 20, *chance.choices(range(1, 9), k=30)]
    baskets = [sorted(chance.sample(range(30), size)) for size in sizes]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))

    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items_df = spark.createDataFrame(rows, "basket long, item int")
    assert collect_sorted_rows(
        find_frequent_pairs(basket_items_df, min_baskets, large_basket)
    ) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    # Pairing these 300,000 items would produce 45 billion rows.
    large_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_df = spark.createDataFrame(product([1, 2, 3, 4], [7, 9]), large_df.schema)
    assert collect_sorted_rows(
        find_frequent_pairs(large_df.union(small_df), min_baskets=5)
    ) == [(7, 9, 5)]


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize(
    ("texts_per_segment", "crowd"),
    [(8.0, 32), (3.0, 32), (2.0, 32), (1.4, 32), (8.0, -60), (3.0, 2)],
)
def test_similar_texts_finds_every_pair_with_any_number_of_segments(
    spark, chance, monkeypatch, texts_per_segment, crowd
):
    monkeypatch.setattr(similar_text, "TEXTS_PER_SEGMENT", texts_per_segment)
    monkeypatch.setattr(similar_text, "CROWD", crowd)

    def add_typo(text):
        pos = chance.randint(0, len(text))
        return (
            text[:pos]
            + chance.choice(["", "a", "é", "🔧"])
            + text[pos + chance.randint(0, 1) :]
        )

    blocks = defaultdict(set)
    for length in [*range(14), 17, 24, 41]:
        name = "".join(chance.choices("abé🔧", k=length))
        for _ in range(8):
            variant = add_typo(name)
            blocks[length // 3] |= {
                name,
                variant,
                add_typo(variant),
                add_typo(add_typo(variant)),
            }

    expected = [
        (block, left, right, distance)
        for block, names in sorted(blocks.items())
        for left, right in combinations_with_replacement(sorted(names), 2)
        if (distance := edit_distance(left, right)) <= 2
    ]
    rows = [(block, name) for block, names in blocks.items() for name in names]
    rows += [*rows[:9], (None, "a"), (0, None)]
    df = spark.createDataFrame(rows, "zip int, name string")
    assert (
        collect_sorted_rows(similar_text.find_similar_texts(df, "zip", "name"))
        == expected
    )


def test_sort_splits_hot_key_across_partitions_and_preserves_order(spark):
    df = spark.range(0, 8000, 1, 8).selectExpr("if(id % 10 = 0, id, NULL) AS key")
    sorted_rows = (
        sort_for_output(df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.key for row in sorted_rows] == [None] * 7200 + list(range(0, 8000, 10))
    assert max(Counter(row.task for row in sorted_rows).values()) < 8000 / 3


def test_crosstab_infers_pivot_values_and_fills_empty_cells(spark):
    rows = [("a", 2001, 1), ("b", 2000, 2), ("a", None, 4), (None, 1999, 8)]
    df = spark.createDataFrame(rows, "place string, year int, x int")
    result_df = summaries.crosstab(
        df, "place", "year", None, n=F.count("*"), x=F.sum("x")
    )
    assert result_df.columns == ["place", "n_2000", "n_2001", "x_2000", "x_2001"]
    assert collect_sorted_rows(result_df) == [("a", 0, 1, 0, 1), ("b", 1, 0, 2, 0)]
    assert summaries.crosstab(
        df.limit(0), "place", "year", None, n=F.count("*")
    ).isEmpty()


def test_crosstab_handles_high_cardinality_pivot_column(spark):
    df = spark.range(0, 1001, 1, 1).withColumn("place", F.lit("a"))
    result_df = summaries.crosstab(df, "place", "id", None, n=F.count("*"))
    assert result_df.columns == ["place", *(f"n_{value}" for value in range(1001))]
    assert collect_sorted_rows(result_df) == [("a", *[1] * 1001)]


def test_block_join_distributes_key_skewed_on_both_sides(spark):
    left_df = spark.range(300).selectExpr(
        "if(id < 290, 1, nullif(id, 299)) AS key", "id AS one"
    )
    right_df = left_df.withColumnRenamed("one", "other")
    joined_df = joins.join_in_blocks(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 290**2 / 4


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark, chance):
    prefix = "thenorthernplumbingandheatingsupply"
    names = sorted(
        prefix + "".join(chance.choices(ascii_lowercase, k=8)) for _ in range(600)
    )
    near_duplicates = [
        (1, names[0], names[0] + "12", 2),
        (1, names[1][1:], names[1], 1),
    ]
    rows = [
        (1, name) for name in (*names, near_duplicates[0][2], near_duplicates[1][1])
    ]
    texts_df = spark.createDataFrame(rows, "zip int, text string")
    assert similar_text.generate_candidate_pairs(texts_df, "zip").count() < len(names)
    result_df = similar_text.find_similar_texts(texts_df, "zip", "text").filter(
        "distance > 0"
    )
    assert collect_sorted_rows(result_df) == sorted(near_duplicates)


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    tables = {
        "one": spark.createDataFrame([(1, "x")] * 2, "a int, b string"),
        "two": spark.createDataFrame([(True, 2)], "c boolean, a int"),
    }
    expected = [("one", 1, "x", None), ("one", 1, "x", None), ("two", 2, None, True)]
    assert collect_sorted_rows(union_tables(tables, "source")) == expected
