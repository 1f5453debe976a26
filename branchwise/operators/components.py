"""Connected components by iterative graph contraction.

In each iteration, every task merges the edges in its partition, and only conflicting
representatives go on to the next iteration. Representatives are chosen in pseudorandom order, so a
steady fraction of the nodes is eliminated each time. The number of iterations is therefore
logarithmic in the component size, even for a single long chain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.storage import materialize, release_materialized

# Limits memory per task: five million edges at Arrow's default batch size.
BATCHES_PER_MERGE = 500


def assign_groups(rows: DataFrame, id_col: str, match_keys: Sequence[str]) -> DataFrame:
    """Return each distinct ``id_col`` with its component's ``group_id`` (min ID) and ``group_size``.

    IDs must be integers. Two IDs are connected if they have rows that match on all ``match_keys``.
    Rows with a null in any of those columns create no edges.
    """
    node_keys = rows.select(id_col, *match_keys).dropna().distinct()
    # Connect each node to one anchor per key to avoid generating all pairwise edges.
    anchors = aggregate(
        node_keys, match_keys, anchor=F.min(id_col), members=F.count("*")
    )
    links = join_skewed(node_keys, anchors.filter(F.col("members") > 1), match_keys)
    roots = find_connected_components(
        links.select(id_col, "anchor").toDF("node", "other")
    )

    nodes = rows.select(F.col(id_col).alias("node")).distinct()
    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = aggregate(roots, ["root"], group_id=F.min("node"), group_size=F.count("*"))
    return join_skewed(node_roots, groups, ["root"], "left").select(
        F.col("node").alias(id_col),
        F.coalesce("group_id", "node").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each node in the (``node``, ``other``) edge list to its component's ``root``."""
    levels: list[DataFrame] = []
    root = F.array_min("claims").alias("root")
    while not levels or not levels[-1].filter(F.size("claims") > 1).isEmpty():
        local_roots = _merge_within_partitions(links, seed=len(levels))
        # A node gets one local root from each merge that includes it, regardless of its degree.
        levels.append(
            materialize(
                aggregate(local_roots, ["node"], claims=F.collect_set("claimed"))
            )
        )
        root_links = levels[-1].select(F.explode("claims"), root).toDF("node", "other")
        links = root_links.filter(F.col("node") != F.col("other")).distinct()

    materialized = levels.pop()
    roots = materialized.select("node", root)
    for level in reversed(levels):
        parent_roots = roots.toDF("root", "top")
        joined = join_skewed(level.select("node", root), parent_roots, ["root"], "left")
        roots = materialize(
            joined.select("node", F.coalesce("top", "root").alias("root"))
        )
        release_materialized(materialized, level)
        materialized = roots
    return roots


def _merge_within_partitions(links: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its local root (``claimed``) from every task that processes it."""
    node = F.col("node").cast("long")
    other = F.col("other").cast("long")
    bidirectional_links = F.array(
        F.struct(node.alias("node"), other.alias("other")),
        F.struct(other.alias("node"), node.alias("other")),
    )
    # Co-locate each node's edges in one partition, unless the rebalance hint splits it due to skew.
    partitioned = links.select(F.inline(bidirectional_links)).hint("rebalance", "node")
    # Sort for determinism: a retried task must merge the same chunks and produce the same roots.
    partitioned = partitioned.sortWithinPartitions("node", "other")
    ranks = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("node", "other")
    ]
    ranked = partitioned.select("node", "other", *ranks)
    return ranked.mapInArrow(_merger(BATCHES_PER_MERGE), "node long, claimed long")


def _merger(batches_per_merge: int) -> Callable:
    """Build the ``mapInArrow`` function.

    Closures are serialized by value, so executors do not need to import this module.
    """

    def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the smallest connected index for each node index below ``num_nodes``."""
        root = np.arange(num_nodes)
        while left.size:
            # Union-find: attach each edge's higher root to its lower root, then compress paths.
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            is_unmerged = root[left] != root[right]
            left = root[left[is_unmerged]]
            right = root[right[is_unmerged]]
        return root

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_merge)):
            links = pa.Table.from_batches(chunk)
            endpoints = np.concatenate([links["node"], links["other"]])
            ranks = np.concatenate([links["node_rank"], links["other_rank"]])
            nodes, first_idx, inverse_idx = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            # Index nodes in rank order so that the smallest index is the representative.
            rank_order = np.argsort(ranks[first_idx], kind="stable")
            sorted_nodes = nodes[rank_order]
            endpoint_idx = np.argsort(rank_order)[inverse_idx]
            root = find_roots(len(nodes), *np.split(endpoint_idx, 2))
            yield pa.record_batch(
                [sorted_nodes, sorted_nodes[root]], names=["node", "claimed"]
            )

    return merge_batches
