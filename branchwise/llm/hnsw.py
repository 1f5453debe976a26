"""Hierarchical navigable small-world (HNSW) graphs (Malkov and Yashunin, 2018) over unit vectors.

Nodes are numbered in random order. Each layer holds the first sixteenth of the layer below it,
so node 0 is the entry point. Search and insertion are vectorized over batches of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Neighbours selected per new node (M in the paper). Later insertions may add as many again.
SELECTED_NEIGHBOURS = 16
MAX_DEGREE = 2 * SELECTED_NEIGHBOURS

_NO_NODE = -1
_BATCH_SIZE = 512


class HnswGraph:
    """HNSW graph stored as one adjacency array per layer.

    ``layers[l][node]`` lists a node's neighbours, padded with -1. Layer 0 contains every node.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors.astype(np.float32, copy=False)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int) -> HnswGraph:
        """Build top-down: copy each layer from the one above, then insert its remaining nodes."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 1:
            layer_sizes.append(-(-layer_sizes[-1] // SELECTED_NEIGHBOURS))
        graph = cls(
            vectors, [np.full((layer_sizes.pop(), MAX_DEGREE), _NO_NODE, np.int32)]
        )
        for size in reversed(layer_sizes):
            num_inserted = len(graph.layers[0])
            padding = ((0, size - num_inserted), (0, 0))
            graph.layers.insert(
                0, np.pad(graph.layers[0], padding, constant_values=_NO_NODE)
            )
            while num_inserted < size:
                new_nodes = np.arange(
                    num_inserted,
                    min(size, num_inserted + min(num_inserted, _BATCH_SIZE)),
                )
                graph._insert(new_nodes, beam)
                num_inserted += len(new_nodes)
        return graph

    def within(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam: int,
        query_nodes: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Range search: yield all nodes found with similarity >= ``min_cosine`` to each query.

        If the queries are nodes of this graph, ``query_nodes`` adds them as entry points.
        """
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE].astype(np.float32)
            entry_points = self._descend(batch)
            if query_nodes is not None:
                batch_nodes = query_nodes[start : start + _BATCH_SIZE, None]
                entry_points = np.hstack(
                    [
                        batch_nodes,
                        np.where(entry_points == batch_nodes, _NO_NODE, entry_points),
                    ]
                )
            nodes, cosines = self._search_layer(
                self.layers[0], batch, entry_points, beam
            )
            for query, candidates, is_match in zip(batch, nodes, cosines >= min_cosine):
                yield (
                    self._flood(query, candidates, min_cosine)
                    if is_match.all()
                    else candidates[is_match]
                )

    def _flood(
        self, query: np.ndarray, frontier: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Expand a beam full of matches by breadth-first search through matching neighbours."""
        visited = np.zeros(len(self.vectors) + 1, bool)
        matches = [frontier]
        visited[frontier] = visited[_NO_NODE] = True
        while frontier.size:
            neighbours = self.layers[0][frontier].ravel()
            unvisited = np.unique(neighbours[~visited[neighbours]])
            visited[unvisited] = True
            frontier = unvisited[self.vectors[unvisited] @ query >= min_cosine]
            matches.append(frontier)
        return np.concatenate(matches)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Greedily search the upper layers to find an entry point near each query."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes, _ = self._search_layer(layer, queries, nodes, beam=1)
        return nodes

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search: return each query's ``beam`` nearest nodes and cosines, unordered."""
        nodes = np.full((len(queries), beam), _NO_NODE)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        # A node's priority is its cosine similarity until it is expanded, then -inf.
        priorities = cosines.copy()
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = True

        active = np.arange(len(queries))
        candidates = entry_points
        while active.size:
            candidate_cosines = self._cosines(queries[active], candidates)
            candidate_cosines[visited[active[:, None], candidates]] = -np.inf
            visited[active[:, None], candidates] = True
            merged_cosines = np.hstack([cosines[active], candidate_cosines])
            top_indices = np.argpartition(merged_cosines, -beam, axis=1)[:, -beam:]
            top_indices = (
                top_indices + merged_cosines.shape[1] * np.arange(len(active))[:, None]
            )
            cosines[active] = merged_cosines.take(top_indices)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_indices)
            priorities[active] = active_priorities = np.hstack(
                [priorities[active], candidate_cosines]
            ).take(top_indices)

            has_unexpanded = active_priorities.max(axis=1) > -np.inf
            active = active[has_unexpanded]
            slots = active_priorities.argmax(axis=1)[has_unexpanded]
            priorities[active, slots] = -np.inf
            candidates = layer[nodes[active, slots]]
        return np.where(cosines > -np.inf, nodes, _NO_NODE), cosines

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        """Insert nodes into the current bottom layer. Nodes in a batch can link to each other."""
        layer = self.layers[0]
        vectors = self.vectors[new_nodes]
        graph_candidates, _ = self._search_layer(
            layer, vectors, self._descend(vectors), beam
        )
        batch_candidates = new_nodes[
            np.argsort(-(vectors @ vectors.T), axis=1)[:, :SELECTED_NEIGHBOURS]
        ]
        batch_candidates[batch_candidates == new_nodes[:, None]] = _NO_NODE
        layer[new_nodes, :SELECTED_NEIGHBOURS] = neighbours = self._choose(
            new_nodes,
            np.hstack([graph_candidates, batch_candidates]),
            SELECTED_NEIGHBOURS,
        )

        sources = np.repeat(new_nodes, SELECTED_NEIGHBOURS)
        targets = neighbours.ravel()
        needs_reverse_edge = (targets != _NO_NODE) & (
            layer[targets] != sources[:, None]
        ).all(axis=1)
        self._link_back(sources[needs_reverse_edge], targets[needs_reverse_edge])

    def _link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add reverse edges from targets to sources, pruning lists that exceed ``MAX_DEGREE``."""
        layer = self.layers[0]
        target_order = np.argsort(targets, kind="stable")
        sources = sources[target_order]
        targets = targets[target_order]
        edge_ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
        for first_rank in range(0, edge_ranks.max(initial=-1) + 1, SELECTED_NEIGHBOURS):
            in_chunk = (edge_ranks >= first_rank) & (
                edge_ranks < first_rank + SELECTED_NEIGHBOURS
            )
            nodes, row_indices = np.unique(targets[in_chunk], return_inverse=True)
            new_neighbours = np.full((len(nodes), SELECTED_NEIGHBOURS), _NO_NODE)
            new_neighbours[row_indices, edge_ranks[in_chunk] - first_rank] = sources[
                in_chunk
            ]
            candidates = np.sort(np.hstack([layer[nodes], new_neighbours]), axis=1)[
                :, ::-1
            ]
            layer[nodes] = candidates[:, :MAX_DEGREE]
            overflow_rows = np.flatnonzero(candidates[:, MAX_DEGREE] != _NO_NODE)
            for start in range(0, len(overflow_rows), _BATCH_SIZE):
                batch = overflow_rows[start : start + _BATCH_SIZE]
                # Leave spare slots so the next reverse edge does not trigger another prune.
                layer[nodes[batch]] = _NO_NODE
                pruned_degree = MAX_DEGREE - SELECTED_NEIGHBOURS // 4
                layer[nodes[batch], :pruned_degree] = self._choose(
                    nodes[batch], candidates[batch], pruned_degree
                )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select diverse neighbours, nearest first, using the HNSW selection heuristic.

        Candidates closer to an already selected neighbour than to the node itself are ranked last.
        """
        pad_width = max(0, num_neighbours - candidates.shape[1])
        candidates = np.pad(
            candidates, ((0, 0), (0, pad_width)), constant_values=_NO_NODE
        )
        cosines = self._cosines(self.vectors[nodes], candidates)
        cosines[candidates == _NO_NODE] = -np.inf
        nearest_first = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, nearest_first, axis=1)
        cosines = np.take_along_axis(cosines, nearest_first, axis=1)

        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_diverse = candidates != _NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_diverse[:, rank + 1 :] &= ~(
                is_diverse[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        selected_indices = np.argsort(~is_diverse, axis=1, kind="stable")[
            :, :num_neighbours
        ]
        return np.take_along_axis(candidates, selected_indices, axis=1)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
