"""Tests for source mixing: targets, splitting-tree sampling and shard layout."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from branchwise.llm.mixing import (
    MixSettings,
    cycling_weights,
    mix_sources,
    weights_by_name,
)
from branchwise.llm.queries import source_mix
from branchwise.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents


def make_sized_doc(doc_id, num_words, source):
    return doc_id, " w" * num_words, None, source


def test_samples_follow_hypergeometric_distribution(spark):
    sample_expr = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (20, 14, 9)), F.col("id")
    )
    observed_counts = dict(spark.range(20_000).groupBy(sample_expr).count().collect())
    assert set(observed_counts) == set(range(3, 10))
    for outcome, count in observed_counts.items():
        probability = (
            math.comb(14, outcome) * math.comb(6, 9 - outcome) / math.comb(20, 9)
        )
        assert count / 20_000 == pytest.approx(probability, abs=0.01)


def test_assigns_each_block_once_with_random_shuffle_distribution(spark):
    quotas, num_shards = [9000, 0, 2999, 1], 301
    quotas_df = spark.createDataFrame(enumerate(quotas), "source_no int, quota long")
    assignments = assign_blocks_to_shards(quotas_df, num_shards, seed=1).collect()
    blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted((row.source_no, row.block) for row in assignments) == blocks
    shard_sizes = Counter(row.shard for row in assignments)
    assert set(shard_sizes) == set(range(num_shards)) and set(shard_sizes.values()) == {
        39,
        40,
    }
    first_source_counts = Counter(
        row.shard for row in assignments if row.source_no == 0
    )
    assert pvariance(first_source_counts.values()) == pytest.approx(
        40 * 0.75 * 0.25, rel=0.25
    )


def test_assignment_across_source_pools_matches_joint_sampling(spark):
    quotas = [1 + source % 59 for source in range(300)]
    num_shards = 200
    quotas_df = spark.createDataFrame(enumerate(quotas), "source_no int, quota long")
    assignments = assign_blocks_to_shards(quotas_df, num_shards, seed=2).collect()
    blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted((row.source_no, row.block) for row in assignments) == blocks
    assert set(Counter(row.shard for row in assignments).values()) == {44, 45}
    # Check one full pool, then a subset that spans every pool.
    for source_subset in (range(128), range(0, 300, 3)):
        fraction = sum(quotas[source] for source in source_subset) / len(blocks)
        counts = Counter(
            row.shard for row in assignments if row.source_no in source_subset
        )
        expected_variance = len(blocks) / num_shards * fraction * (1 - fraction)
        assert pvariance(counts.values()) == pytest.approx(expected_variance, rel=0.25)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Uncapped, 1,000 words would split into 385, 154, 77 and 385. "Z" hits its cap first, then "a".
    rows = [
        make_sized_doc(1, 10, "Z"),
        make_sized_doc(2, 70, "a"),
        make_sized_doc(3, 600, "é"),
        make_sized_doc(4, 320, None),
    ]
    mix = mix_sources(documents(spark, rows), cycling_weights((5, 2, 1)))
    actual = mix.words_taken().orderBy("doc_id").collect()
    assert [row.target for row in actual] == pytest.approx(
        [30, 210, 760 / 6, 5 * 760 / 6]
    )
    assert [row.taken for row in actual] == [30, 210, 0, 640]


def test_edge_case_layout_is_complete_and_independent_of_input_order(spark, many_tasks):
    rng = random.Random(4)
    rows = [
        make_sized_doc(n, rng.randint(1, 60), rng.choice("aaaabc")) for n in range(300)
    ]
    rows += [
        make_sized_doc(None, 5, "b"),
        (400, None, None, "d"),
        (401, " ", None, "a"),
        *rows[:20],
    ]
    rows.append(make_sized_doc(402, 300_000, "left out"))
    weights = weights_by_name({"a": 1, "b": 2, "c": 1, "d": 9})
    settings = MixSettings(share=0.025, block_words=50, min_shards=7)

    def collect_layout(mix):
        return collect_sorted_rows(
            mix.draws.select("shard", "position", "key.doc_id", "source", "size")
        )

    docs = documents(spark, rows)
    mix = mix_sources(docs, weights, settings)
    draws = collect_layout(mix)
    assert draws == collect_layout(
        mix_sources(documents(spark, rows[::-1]).coalesce(1), weights, settings)
    )
    for shard, count in Counter(draw[0] for draw in draws).items():
        assert [draw[1] for draw in draws if draw[0] == shard] == list(range(count))
    for source, target in mix.documents.select("source", "target").distinct().collect():
        assert sum(draw[4] for draw in draws if draw[3] == source) == pytest.approx(
            target, abs=30
        )
    mixed_df = mix.rows(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        draw[2] for draw in draws
    )


def test_sample_mix_approximates_targets_without_python_udfs(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    actual = mix_df.toPandas()
    source_stats = actual.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert len(actual) == 1000 and (actual["taken"] <= 3 * actual["size"]).all()
    assert source_stats["target"].sum() == pytest.approx(actual["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert not any(
        operator in get_physical_plan(mix_df)
        for operator in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_returns_empty_mix_for_empty_input_and_enforces_max_sources(spark):
    assert (
        mix_sources(documents(spark, []), cycling_weights([1])).words_taken().isEmpty()
    )
    two_source_docs = documents(
        spark, [make_sized_doc(1, 1, "a"), make_sized_doc(2, 1, None)]
    )
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(two_source_docs, cycling_weights([1]), MixSettings(max_sources=1))
