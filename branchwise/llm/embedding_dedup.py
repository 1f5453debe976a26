"""Group near-duplicate embeddings using one HNSW graph per shard.

Each label's distinct vectors are hash-partitioned into shards of bounded size, each with a graph.
Every vector queries its own shard and all lower-numbered shards, so each shard pair is searched
once. Each search first audits its recall against brute force and increases the beam width until it
meets the target. If the audit sample has too few edges to estimate recall, the search falls back to
an exact scan. All matches are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import (
    build_list_array,
    flatten_list_array,
    sizes_to_offsets,
)
from branchwise.llm.hnsw import MAX_DEGREE, HnswGraph
from branchwise.llm.links import (
    EDGE_RESULTS_SCHEMA,
    EdgeCollector,
    build_duplicate_groups,
)
from branchwise.operators.hot_keys import get_shuffle_partitions
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.storage import materialize, release_materialized

# Graph search uses single precision, so lower its threshold slightly to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-4
# Rule of three: a sample with three expected misses contains at least one with 95% probability.
_EXPECTED_MISSES = 3


@dataclass(frozen=True)
class DedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum cosine similarity for an edge between two vectors.
        recall: Fraction of true edges that the audit must find. Verifying it takes 3 / (1 - recall)
            independent edges; with fewer, the search falls back to an exact scan.
        audit_queries: Maximum number of queries per search to compare against brute force.
        shard_vectors: Target vectors per shard. A task holds two shards, and the number of searches
            is quadratic in a label's shard count, so use the largest value that fits in memory.
        build_beam: Beam width used to find a new node's neighbours (HNSW ``efConstruction``).
        first_beam: Initial beam width for searches (HNSW ``ef``).
    """

    threshold: float = 0.93
    recall: float = 0.99
    audit_queries: int = 1024
    shard_vectors: int = 32_768
    build_beam: int = 48
    first_beam: int = 16


def group_similar_vectors(
    embeddings: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Group similar ``embedding`` vectors within each ``label`` into connected components.

    A vector matches nothing if its label is null, or if it is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths never match. Equal vectors always do, including
    duplicate rows, and rows with the same id get the same decision. Null ids are ignored when
    choosing a component id. Empty input returns no rows, and other columns are ignored.

    Returns:
        For every row: ``vec_id``, ``n_links`` (the number of other rows it matches directly),
        ``component_id`` (the lowest id in its component) and ``kept`` (whether that is its own id).
        ``audit_recall`` and ``beam`` are the minimum recall and maximum final beam width across all
        searches. An exact scan reports a recall of 1 and a beam width equal to its shard size.
    """
    hashed_df = embeddings.select(
        "vec_id", "label", "embedding", _embedding_digest().alias("digest")
    )
    distinct_vectors = aggregate(
        hashed_df.filter(F.col("digest").isNotNull()),
        [
            "digest",
            F.struct("label", F.size("embedding").alias("length")).alias("space"),
        ],
        vector=F.first("embedding"),
        first=F.min("vec_id"),
        copies=F.count("*"),
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    graphs = _build_graphs(nodes, settings)
    search_results = _search_all_shards(graphs, settings)
    release_materialized(graphs)
    min_recall, max_beam = search_results.agg(F.min("recall"), F.max("beam")).first()

    groups = build_duplicate_groups(
        nodes, search_results.filter(F.col("node").isNotNull())
    )
    component_id = F.coalesce("leader", "vec_id")
    return join_skewed(hashed_df, groups, ["digest"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(min_recall).cast("double").alias("audit_recall"),
        F.lit(max_beam).cast("long").alias("beam"),
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if either is invalid."""
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("embedding", lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return F.when(is_valid, F.struct(*hashes))


def _build_graphs(nodes: DataFrame, settings: DedupSettings) -> DataFrame:
    """Build one HNSW graph per shard.

    Returns each node with its ``shard``, shard-local index ``place`` and per-layer ``neighbours``.
    """

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("luck")
        layers = HnswGraph.build(_normalize_vectors(table), settings.build_beam).layers
        node_ids = np.concatenate([np.arange(len(layer)) for layer in layers])
        adjacency = np.vstack(layers)[np.argsort(node_ids, kind="stable")]
        neighbours = build_list_array(
            adjacency.ravel(), MAX_DEGREE * sizes_to_offsets(np.bincount(node_ids))
        )
        indexed_table = table.append_column("place", pa.array(np.arange(len(table))))
        return indexed_table.append_column("neighbours", neighbours)

    shard_counts = aggregate(
        nodes, ["space"], shards=F.ceil(F.count("*") / settings.shard_vectors)
    )
    sharded_df = join_skewed(nodes, shard_counts, ["space"]).select(
        *("space", "shards", "node", "copies", "vector"),
        F.pmod("digest.high", "shards").alias("shard"),
        F.col("digest.low").alias("luck"),
    )
    schema = (
        f"{sharded_df.schema.toNullable().toDDL()}, place long, neighbours array<int>"
    )
    # Graph builds are expensive for their input size, so set the partition count rather than use AQE.
    partitioned_df = sharded_df.repartition(
        get_shuffle_partitions(nodes), "space", "shard"
    )
    return materialize(
        partitioned_df.groupBy("space", "shard")
        .applyInArrow(build_shard_graph, schema)
        .drop("luck")
    )


def _search_all_shards(graphs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Search every shard pair and return the edge results.

    Each search also emits one row with a null ``node`` that holds its ``recall`` and ``beam``.
    """

    def search_shard_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
        shard_ids = table["shard"].to_numpy()
        index_rows, query_rows = (
            np.flatnonzero(shard_ids == shard_id.as_py()) for shard_id in key[1:]
        )
        collector = EdgeCollector(table["node"].to_numpy(), table["copies"].to_numpy())
        beam, recall = settings.first_beam, 1.0
        if index_rows.size and query_rows.size:
            index = _ShardIndex(
                _normalize_vectors(table),
                table["neighbours"].take(index_rows),
                settings.threshold,
            )
            # Nodes are in random order, so a strided sample is unbiased.
            audit_sample = query_rows[:: -(-len(query_rows) // settings.audit_queries)]
            beam, recall = index.widen_beam(audit_sample, beam, settings.recall)
            for query, matches in zip(query_rows, index.matches(query_rows, beam)):
                collector.add(query, matches)
        audit_metrics = pa.table({"recall": [recall], "beam": [beam]})
        return pa.concat_tables(
            [collector.findings(), audit_metrics], promote_options="default"
        )

    shard_pairs = (
        graphs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .withColumn("searched", F.least("shard", "other"))
        .withColumn("searching", F.greatest("shard", "other"))
    )
    group_keys = ("space", "searched", "searching")
    grouped_pairs = shard_pairs.repartition(
        get_shuffle_partitions(graphs), *group_keys
    ).groupBy(*group_keys)
    return materialize(
        grouped_pairs.applyInArrow(
            search_shard_pair, f"{EDGE_RESULTS_SCHEMA}, recall double, beam long"
        )
    )


class _ShardIndex:
    """HNSW index over a prefix of ``vectors``. Queries are row indices into the full array.

    A query only matches vectors with a lower index, so each pair is considered once.
    """

    def __init__(
        self, vectors: np.ndarray, neighbours: pa.ChunkedArray, threshold: float
    ) -> None:
        neighbour_ids, offsets = flatten_list_array(neighbours)
        adjacency = neighbour_ids.reshape(-1, MAX_DEGREE)
        node_starts = offsets[:-1] // MAX_DEGREE
        layer_counts = np.diff(offsets) // MAX_DEGREE
        layers = [
            adjacency[node_starts[layer_counts > level] + level]
            for level in range(layer_counts[0])
        ]
        self._graph = HnswGraph(vectors[: len(neighbours)], layers)
        self._vectors = vectors
        self._size = len(neighbours)
        self._threshold = threshold

    def widen_beam(
        self, queries: np.ndarray, beam: int, target_recall: float
    ) -> tuple[int, float]:
        """Double the beam width until ``queries`` reach the target recall; return width and recall.

        Recall is the minimum of the micro average (over all edges) and the macro average (over
        queries with matches), so a few large groups cannot mask missed pairs, or vice versa.

        With too few edges to estimate recall, the width is the shard size (an exact scan). Queries
        with the same first match count once, as a near-duplicate group tests only one graph region.
        """
        true_counts = np.zeros(len(queries), np.int64)
        first_matches = set()
        for i, matches in enumerate(self.matches(queries, beam=None)):
            true_counts[i] = len(matches)
            first_matches.update(matches[:1])
        if len(first_matches) * (1 - target_recall) < _EXPECTED_MISSES:
            return self._size, 1.0
        queries, true_counts = queries[true_counts > 0], true_counts[true_counts > 0]
        while beam < self._size:
            found_counts = np.array(
                [len(matches) for matches in self.matches(queries, beam)]
            )
            recall = min(
                found_counts.sum() / true_counts.sum(),
                (found_counts / true_counts).mean(),
            )
            if recall >= target_recall:
                return beam, float(recall)
            beam *= 2
        return self._size, 1.0

    def matches(self, queries: np.ndarray, beam: int | None) -> Iterator[np.ndarray]:
        """Yield the verified matches for each query.

        Uses an exact scan if ``beam`` is None or at least the shard size.
        """
        relaxed_threshold = self._threshold - _ROUNDING_TOLERANCE
        if beam is None or beam >= self._size:
            candidates = self._scan(queries, relaxed_threshold)
        else:
            query_nodes = queries if queries[0] < self._size else None
            candidates = self._graph.within(
                self._vectors[queries], relaxed_threshold, beam, query_nodes
            )
        for query, nodes in zip(queries, candidates):
            nodes = nodes[nodes < query]
            yield nodes[self._vectors[nodes] @ self._vectors[query] >= self._threshold]

    def _scan(self, queries: np.ndarray, min_cosine: float) -> Iterator[np.ndarray]:
        for batch in np.array_split(queries, -(-len(queries) // 64)):
            cosines = self._vectors[batch] @ self._vectors[: self._size].T
            yield from map(np.flatnonzero, cosines >= min_cosine)


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    """L2-normalize the ``vector`` column in double precision, rescaling first to avoid overflow."""
    vectors = (
        flatten_list_array(table["vector"])[0]
        .reshape(len(table), -1)
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
