"""Tests that the Jaccard similarity join exactly matches an all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from branchwise.llm import divide_skip, jaccard_join, shingles
from branchwise.llm.batches import sizes_to_offsets
from branchwise.llm.divide_skip import InvertedIndex
from branchwise.llm.documents import read_table
from branchwise.llm.jaccard_join import JoinSettings, group_similar_documents
from branchwise.llm.queries import similar_documents
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_text,
)


@pytest.mark.parametrize("density", [0.05, 0.5, 0.97])
def test_divide_skip_matches_brute_force(monkeypatch, density):
    monkeypatch.setattr(divide_skip, "_WINDOW", 16)
    rng = np.random.default_rng(1)
    membership = rng.random((200, 60)) < density
    index = InvertedIndex(
        np.nonzero(membership)[1], sizes_to_offsets(membership.sum(axis=1))
    )
    for _ in range(200):
        query = np.flatnonzero(rng.random(70) < 0.7)
        overlaps = membership[:, query[query < 60]].sum(axis=1)
        start, end = sorted(rng.integers(0, 201, 2))
        min_overlaps = max(1, int(overlaps.mean())) + rng.integers(0, 3, end - start)
        expected = start + np.flatnonzero(overlaps[start:end] >= min_overlaps)
        assert index.search(query, start, min_overlaps).tolist() == expected.tolist()


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("similar_documents", read_table(spark, sample_dir))
    assert_same_table(similar_documents(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("count_links", [True, False])
def test_skewed_clusters_chains_and_edge_cases_across_small_shards(
    spark, many_tasks, monkeypatch, count_links
):
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 1000)
    rng = random.Random(5)
    base_words = generate_text(1, 70).split()
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Écho",
        "écho",
        "a a a a a",
        "a a a a a a a",
    ]
    for i in range(120):
        edited_words = list(base_words)
        for _ in range(rng.randint(0, 3)):
            edited_words[rng.randrange(70)] = f"edit{rng.randrange(9)}"
        texts.append(" ".join(edited_words))
        texts.append(
            f"{generate_text(3, 40)} {generate_text(100 + i, rng.randint(0, 25))}"
        )
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    texts += [generate_text(4, 8000), generate_text(4, 7000)]
    edge_case_id_rows = [(30, texts[30]), (None, texts[-1]), (None, "alone")]
    docs = documents(spark, [*enumerate(texts), *edge_case_id_rows])

    # A low `scouts` value leaves clusters fragmented, so the full search has to merge them.
    settings = JoinSettings(shard_shingles=1500, count_links=count_links, scouts=2)
    actual = group_similar_documents(docs, settings).drop("kept", "key")
    expected = run_reference_sql("similar_documents", docs)
    assert_same_table(
        actual.toArrow(), expected.drop_columns([] if count_links else ["n_links"])
    )


def test_groups_large_cluster_without_probing_all_its_shards(spark, monkeypatch):
    def make_edited_text(prefix, *edits):
        words = [f"{prefix}{position}" for position in range(100)]
        for position, word in edits:
            words[position] = word
        return " ".join(words)

    # Two clusters of about 40 shards each, plus a chain of edits to one text in the first cluster.
    texts = [
        make_edited_text("ab"[n % 2], (n // 2 % 100, f"own{n}")) for n in range(1200)
    ]
    edit_chain = [
        (50, "own100"),
        (10, "p"),
        (20, "q"),
        (30, "r"),
        (40, "s"),
        (60, "t"),
        (70, "u"),
    ]
    texts += [make_edited_text("a", *edit_chain[:length]) for length in (3, 5, 7)]
    probe_counts = []
    original_search = jaccard_join._search

    def search_spy(sets_df, searches_df, *args, **kwargs):
        probe_counts.append(searches_df.filter("is_query").count())
        return original_search(sets_df, searches_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    settings = JoinSettings(shard_shingles=2200, count_links=False, scouts=8)
    actual = group_similar_documents(documents(spark, enumerate(texts)), settings)
    component_ids = [
        component_id
        for _, component_id in collect_sorted_rows(
            actual.select("doc_id", "component_id")
        )
    ]
    assert component_ids == [0, 1] * 600 + [0] * 3
    assert sum(probe_counts) < 3 * len(texts)


def test_large_cluster_does_not_replicate_shingles_of_unrelated_texts(
    spark, monkeypatch
):
    def make_near_duplicate(prefix, length, variant_id):
        return " ".join(
            [
                *(f"{prefix}_{position}" for position in range(length)),
                f"own{variant_id}",
            ]
        )

    pair_texts = [make_near_duplicate(f"pair{n // 2}", 1000, n) for n in range(20)]
    cluster_texts = [make_near_duplicate("crowd", 20, n) for n in range(70)]
    materialized_counts = []
    original_materialize = jaccard_join.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(jaccard_join, "materialize", materialize_spy)
    settings = JoinSettings(shard_shingles=2200, count_links=False)
    actual = group_similar_documents(
        documents(spark, enumerate(pair_texts + cluster_texts)), settings
    )
    component_ids = [
        component_id
        for _, component_id in collect_sorted_rows(
            actual.select("doc_id", "component_id")
        )
    ]
    assert component_ids == [n - n % 2 for n in range(20)] + [20] * 70
    # Candidate lookup uses a quarter of each set's shingles, which only need materializing once.
    assert sum(materialized_counts) < 2 * len(pair_texts) * 1000 / 4


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    extended_text = long_text + "".join(f" v{i}" for i in range(60_000))
    texts = ["a b", "a b c", "x y z", "x y z p q", long_text, extended_text]
    settings = JoinSettings(shingle_words=1, threshold=Fraction(2, 3))
    actual = group_similar_documents(documents(spark, enumerate(texts)), settings)
    assert [
        row[1] for row in collect_sorted_rows(actual.select("doc_id", "component_id"))
    ] == [0, 0, 2, 3, 4, 5]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_has_no_matches(spark, rows):
    actual = group_similar_documents(documents(spark, rows)).drop("key")
    assert collect_sorted_rows(actual) == [
        (doc_id, 0, doc_id, 0, True) for doc_id, _ in rows
    ]
