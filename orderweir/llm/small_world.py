"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard.

Vectors must be unit length and randomly ordered, so the first 1/16 of a layer can serve as the
layer above it. Searches are batched for vectorisation, with one expansion per query per NumPy step,
and inserts are batched for the same reason. Unused link slots are padded with self-links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderweir.llm import arrays

MAX_DEGREE = 32
LINKS_PER_INSERT = 16
BUILD_BEAM_WIDTH = 40
LAYER_RATIO = 16
SEARCH_BATCH_SIZE = 512


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. `layers[0]` has `MAX_DEGREE` links per vector; upper layers cover subsets."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        """Build the graph top-down, initialising each layer from the one above it."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > LAYER_RATIO:
            layer_sizes.append(layer_sizes[-1] // LAYER_RATIO)
        graph, num_inserted = cls(vectors, []), 1
        for size in reversed(layer_sizes):
            links = np.repeat(
                np.arange(size, dtype=np.int32)[:, None], MAX_DEGREE, axis=1
            )
            if graph.layers:
                links[:num_inserted] = graph.layers[0]
            graph.layers.insert(0, links)
            while num_inserted < size:
                batch_size = min(
                    size - num_inserted, num_inserted // 8 + 1, SEARCH_BATCH_SIZE
                )
                graph._insert(
                    np.arange(num_inserted, num_inserted + batch_size, dtype=np.int32)
                )
                num_inserted += batch_size
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query indices and node ids of beam search results with cosine >= `min_cosine`."""
        pairs = [(np.zeros(0, int), np.zeros(0, int))]
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            nodes, cosines = self._search(
                queries[start : start + SEARCH_BATCH_SIZE], beam_width
            )
            rows, cols = np.nonzero(cosines >= min_cosine)
            pairs.append((start + rows, nodes[rows, cols]))
        return tuple(map(np.concatenate, zip(*pairs)))

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:0:-1]:
            entry_points, _ = self._search_layer(links, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search until every frontier is empty. Unused beam slots have cosine -inf."""
        nodes = np.repeat(entry_points, beam_width, axis=1)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, :1] = self._cosines(queries, entry_points)
        frontier = cosines.copy()
        active = np.arange(len(queries))
        visited = np.zeros(len(queries) * len(links), bool)
        visited[active[:, None] * len(links) + entry_points] = True

        while len(active):
            best = frontier[active].argmax(axis=1)
            frontier[active, best] = -np.inf
            neighbours = links[nodes[active, best]]
            flat_idx = active[:, None] * len(links) + neighbours
            new_cosines = np.where(
                visited[flat_idx], -np.inf, self._cosines(queries[active], neighbours)
            )
            visited[flat_idx] = True

            top_idx = np.argpartition(
                np.hstack([cosines[active], new_cosines]), MAX_DEGREE, axis=1
            )[:, MAX_DEGREE:]
            top_idx = top_idx + np.arange(len(active))[:, None] * (
                beam_width + MAX_DEGREE
            )
            for current, added in (
                (nodes, neighbours),
                (cosines, new_cosines),
                (frontier, new_cosines),
            ):
                current[active] = np.hstack([current[active], added]).take(top_idx)
            active = active[frontier[active].max(axis=1) > -np.inf]
        return nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Insert nodes into the bottom layer and add reverse links from their neighbours."""
        links = self.layers[0]
        nearest, cosines = self._search(self.vectors[new_nodes], BUILD_BEAM_WIDTH)
        selected = self._diverse(
            new_nodes,
            np.where(cosines > -np.inf, nearest, new_nodes[:, None]),
            LINKS_PER_INSERT,
        )
        links[new_nodes, :LINKS_PER_INSERT] = selected

        rows, cols = np.nonzero(selected != new_nodes[:, None])
        targets, target_idx = np.unique(selected[rows, cols], return_inverse=True)
        order = np.argsort(target_idx, kind="stable")
        reverse_links = np.repeat(targets[:, None], LINKS_PER_INSERT, axis=1)
        slots = arrays.positions_in_runs(target_idx[order]) % LINKS_PER_INSERT
        reverse_links[target_idx[order], slots] = new_nodes[rows[order]]

        merged = _sort_self_links_last(
            targets, np.hstack([links[targets], reverse_links])
        )
        needs_pruning = merged[:, MAX_DEGREE] != targets
        links[targets] = merged[:, :MAX_DEGREE]
        links[targets[needs_pruning]] = self._diverse(
            targets[needs_pruning], merged[needs_pruning], MAX_DEGREE
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select the nearest candidates that are closer to the node than to any already selected.

        Without this heuristic, a cluster of near duplicates would link only to each other.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(arr, order, 1) for arr in (candidates, cosines)
        )
        vectors = self.vectors[candidates]
        closer_to_node = vectors @ vectors.swapaxes(1, 2) < cosines[:, None, :]
        is_selected = candidates != nodes[:, None]
        for i in range(candidates.shape[1]):
            is_selected[:, i + 1 :] &= (
                closer_to_node[:, i, i + 1 :] | ~is_selected[:, i, None]
            )
        return _sort_self_links_last(
            nodes, np.where(is_selected, candidates, nodes[:, None])
        )[:, :max_links]


def _sort_self_links_last(nodes: np.ndarray, links: np.ndarray) -> np.ndarray:
    return np.take_along_axis(
        links, np.argsort(links == nodes[:, None], 1, kind="stable"), 1
    )
