"""Merge edges found by individual tasks into duplicate groups without materializing all pairs.

A node represents a set of exact duplicate rows. Each task aggregates the edges it finds and emits
one row per matched node, so a thousand near-duplicates produce a thousand rows, not a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.components import find_connected_components
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate

EDGE_RESULTS_SCHEMA = "node long, other long, links long"


class EdgeCollector:
    """Union-find over one task's ``nodes``, with edge counts weighted by each node's ``copies``."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._parents = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)

    def add(self, query: int, matches: np.ndarray) -> None:
        """Add edges from a node to distinct others, by index. Each pair must be added only once."""
        if not matches.size:
            return
        self._links[query] += self._copies[matches].sum()
        self._links[matches] += self._copies[query]
        roots = endpoints = np.append(matches, query)
        while not np.array_equal(parents := self._parents[roots], roots):
            roots = parents
        self._parents[roots] = self._parents[endpoints] = roots.min()

    def findings(self) -> pa.Table:
        """Return each matched ``node``, its parent (``other``) and its edge count (``links``)."""
        matched = np.flatnonzero(self._links)
        parents = self._nodes[self._parents[matched]]
        return pa.table(
            {
                "node": self._nodes[matched],
                "other": parents,
                "links": self._links[matched],
            }
        )


def build_duplicate_groups(nodes: DataFrame, edge_results: DataFrame) -> DataFrame:
    """Merge the edge results of all tasks into duplicate groups.

    Args:
        nodes: ``node``, its content ``digest``, its row count (``copies``), and ``first``, any
            orderable value that identifies its first row.
        edge_results: Combined output of :meth:`EdgeCollector.findings`.

    Returns:
        One row per ``digest`` whose rows match any other row: ``n_links``, the number of rows each
        one matches, and ``leader``, the lowest ``first`` in its connected component.
    """
    edges = edge_results.select("node", "other").filter("node != other")
    edge_counts = aggregate(edge_results, ["node"], links=F.sum("links"))
    matched_nodes = edge_counts.join(find_connected_components(edges), "node")
    group_members = (
        nodes.join(matched_nodes, "node", "left")
        .filter("copies > 1 OR links > 0")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    representatives = aggregate(group_members, ["root"], leader=F.min("first"))
    return join_skewed(group_members, representatives, ["root"]).select(
        "digest", "n_links", "leader"
    )
