"""Tests for HNSW embedding deduplication against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from branchwise.llm.embedding_dedup import DedupSettings, group_similar_vectors
from branchwise.llm.hnsw import HnswGraph
from branchwise.llm.queries import embedding_duplicates
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def make_clustered_vectors(seed, cluster_sizes, noise, dimensions=24):
    """Generate unit vectors in clusters of the given sizes, in random order."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), dimensions)), cluster_sizes, axis=0
    )
    vectors = rng.permutation(centroids + rng.normal(0, noise, centroids.shape))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_expected_adjacency(vectors, labels, threshold):
    adjacency = (vectors @ vectors.T >= threshold) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(vectors), dtype=bool)


def test_hnsw_finds_neighbours_of_unindexed_vectors():
    vectors = make_clustered_vectors(1, [2] * 1500 + [400], noise=0.1, dimensions=48)
    graph = HnswGraph.build(vectors[:2800], beam=48)
    queries = vectors[2800:]
    assert [len(layer) for layer in graph.layers] == [2800, 175, 11, 1]
    ground_truth = queries @ graph.vectors.T >= 0.9
    neighbours = list(graph.within(queries, 0.9, beam=64))
    for row, nodes in zip(ground_truth, neighbours):
        assert row[nodes].all() and len(set(nodes)) == len(nodes)
    assert (
        np.mean(
            [
                len(nodes) / row.sum()
                for row, nodes in zip(ground_truth, neighbours)
                if row.any()
            ]
        )
        > 0.97
    )


def test_skewed_label_across_shards_approximates_brute_force(spark, many_tasks):
    # This noise level puts many cosine similarities just above or below the threshold.
    vectors = make_clustered_vectors(2, [300, 40] + [3] * 150 + [1] * 400, noise=0.26)
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    embeddings_df = embeddings(spark, zip(range(len(vectors)), vectors, labels))
    actual = group_similar_vectors(
        embeddings_df, DedupSettings(shard_vectors=300, first_beam=1)
    )
    actual = actual.orderBy("vec_id").toPandas()

    adjacency = compute_expected_adjacency(vectors, labels, 0.93)
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        component_ids,
        next_ids := np.where(adjacency, component_ids, component_ids[:, None]).min(
            axis=1
        ),
    ):
        component_ids = next_ids
    assert (actual["n_links"] <= adjacency.sum(axis=1)).all()
    assert actual["n_links"].sum() >= 0.99 * adjacency.sum()
    assert (actual["component_id"] >= component_ids).all()
    assert (actual["component_id"] == component_ids).mean() > 0.99
    assert (actual["kept"] == (actual["component_id"] == actual["vec_id"])).all()
    assert actual["audit_recall"][0] >= 0.99 and actual["beam"][0] > 1


@pytest.mark.parametrize(("near_copies", "audit_queries"), [(0, 2), (2000, 8)])
def test_finds_rare_pairs_undersampled_by_recall_audit(
    spark, near_copies, audit_queries
):
    vectors = make_clustered_vectors(
        3, [near_copies] + [2] * 60 + [1] * 3000, noise=0.2, dimensions=128
    )
    labels = np.zeros(len(vectors), int)
    embeddings_df = embeddings(spark, zip(range(len(vectors)), vectors, labels))
    settings = DedupSettings(
        shard_vectors=2000, audit_queries=audit_queries, first_beam=1
    )
    actual = group_similar_vectors(embeddings_df, settings).orderBy("vec_id").toPandas()
    assert (actual["n_links"] == 1).sum() == 120
    assert (
        actual["n_links"]
        == compute_expected_adjacency(vectors, labels, 0.93).sum(axis=1)
    ).all()


def test_recall_audit_with_many_pairs_widens_beam_without_full_scan(spark):
    vectors = make_clustered_vectors(4, [2] * 4000, noise=0.15)
    embeddings_df = embeddings(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors))
    )
    settings = DedupSettings(shard_vectors=4000, audit_queries=4000, first_beam=1)
    actual = group_similar_vectors(embeddings_df, settings).toPandas()
    assert (actual["n_links"] == 1).mean() >= 0.99
    assert 1 < actual["beam"][0] < 1000


def test_invalid_vectors_never_match_and_valid_duplicates_always_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    unmatched_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
    ]
    unmatched_rows += [(33, [1.0, 2.0, 0.0], 1), (34, [-1.0, -2.0], 1)]
    similar_rows = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (None, [1.0, 2.1], 1),
    ]
    actual = group_similar_vectors(
        embeddings(spark, similar_rows + unmatched_rows)
    ).drop("audit_recall", "beam")
    assert collect_sorted_rows(actual) == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(embeddings(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir):
    embeddings_pdf = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    vectors = np.stack(embeddings_pdf["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = compute_expected_adjacency(
        vectors, embeddings_pdf["label"].to_numpy(), 0.93
    ).sum(axis=1)
    actual = collect_sorted_rows(
        embedding_duplicates(spark, sample_dir).select("vec_id", "n_links")
    )
    assert actual == list(zip(embeddings_pdf["vec_id"], expected))
