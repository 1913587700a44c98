"""A hierarchical navigable small-world (HNSW) graph over unit vectors, with batched search.

Nodes are numbered from the highest level down, so a layer of size n holds the first n nodes, and
node 0 is the entry point. Each layer is a matrix with one row of neighbours per node, padded with
-1. Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search" (2018).
"""

import numpy as np

from ledgerlight.llm.kernels.arrays import lengths_to_offsets, concat_ranges

NO_NODE = -1
# Batch size for inserting nodes and running queries.
WAVE_SIZE = 256

# Each candidate is packed into an int64, so a plain sort puts the nearest first. From the highest
# bits down, it holds the bits of the cosine distance, the node id and the expanded flag.
_EXPANDED_FLAG = 1
_EMPTY_CANDIDATE = np.int64(np.float32(np.inf).view(np.int32)) << 32 | 2**32 - 1


class Graph:
    """An HNSW graph whose ``layers``, lowest first, are views of one flat ``neighbours`` array."""

    def __init__(
        self,
        unit_vectors: np.ndarray,
        layer_sizes: list[int],
        degree: int,
        neighbours=None,
    ):
        widths = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        offsets = lengths_to_offsets(np.multiply(layer_sizes, widths))
        self.units = unit_vectors
        self.sizes = layer_sizes
        self.degree = degree
        self.neighbours = (
            np.full(offsets[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        parts = np.split(self.neighbours, offsets[1:-1])
        self.layers = [
            part.reshape(size, -1)
            for part, size in zip(parts, layer_sizes, strict=True)
        ]

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, breadth: int) -> "Graph":
        """Build a graph by inserting vectors in growing batches. They must be in random order."""
        layer_sizes = [len(unit_vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(unit_vectors, layer_sizes, degree)
        num_inserted = 1
        while num_inserted < len(unit_vectors):
            batch = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted, WAVE_SIZE), len(unit_vectors)),
            )
            graph._insert(batch, breadth)
            num_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Return up to ``breadth`` approximate nearest neighbours per query, nearest first."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._beam(layer, queries, entry_points, 1)[0][:, 0]
        return self._beam(self.layers[0], queries, entry_points, breadth)[0]

    def _insert(self, batch: np.ndarray, breadth: int) -> None:
        queries = self.units[batch]
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nodes, scores = self._beam(
                layer, queries, entry_points, breadth if len(new_nodes) else 1
            )
            entry_points = nodes[:, 0]
            if count := len(new_nodes):
                # Nodes in this batch aren't in the graph yet, so compare them pairwise.
                batch_scores = queries[:count] @ queries[:count].T
                np.fill_diagonal(batch_scores, -np.inf)
                batch_nodes = np.where(np.isfinite(batch_scores), new_nodes, NO_NODE)
                candidates = np.hstack([nodes[:count], batch_nodes]), np.hstack(
                    [scores[:count], batch_scores]
                )
                selected = self._diverse(
                    *_select_top_k(*candidates, breadth), self.degree, self.degree
                )
                layer[new_nodes, : selected.shape[1]] = selected
                self._link_back(layer, new_nodes)

    def _beam(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        breadth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search, expanding each query's nearest unexpanded node per step."""
        active = np.arange(len(queries))
        beams = np.full((len(queries), breadth), _EMPTY_CANDIDATE)
        beams[:, 0] = self._candidates(queries, entry_points)
        # Each query has a flag for NO_NODE, which counts as visited, followed by one per node.
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        flag_offsets = active * (len(layer) + 1) + 1
        visited[flag_offsets + NO_NODE] = visited[flag_offsets + entry_points] = True

        while True:
            nearest = (beams[active].astype(np.uint8) & _EXPANDED_FLAG).argmin(axis=1)
            has_unexpanded = beams[active, nearest] & _EXPANDED_FLAG == 0
            active = active[has_unexpanded]
            nearest = nearest[has_unexpanded]
            if not len(active):
                return _unpack_nodes(beams), 1 - (beams >> 32).astype(np.int32).view(
                    np.float32
                )
            beams[active, nearest] |= _EXPANDED_FLAG
            neighbours = layer.take(
                _unpack_nodes(beams[active, nearest]), axis=0
            ).ravel()
            query_indices = active.repeat(layer.shape[1])
            flag_indices = flag_offsets[query_indices] + neighbours
            unvisited = np.flatnonzero(~visited[flag_indices])
            visited[flag_indices[unvisited]] = True
            new_candidates = np.full(len(neighbours), _EMPTY_CANDIDATE)
            new_candidates[unvisited] = self._candidates(
                queries.take(query_indices[unvisited], axis=0), neighbours[unvisited]
            )
            candidates = np.hstack(
                [beams[active], new_candidates.reshape(len(active), -1)]
            )
            candidates.sort(axis=1)
            beams[active] = candidates[:, :breadth]

    def _candidates(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack each node as an unexpanded candidate for the corresponding query."""
        distances = np.maximum(
            1 - np.einsum("nd,nd->n", queries, self.units.take(nodes, 0)), 0
        )
        return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = np.matmul(self.units.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes == NO_NODE, np.float32(-np.inf), similarities)

    def _diverse(
        self, nodes: np.ndarray, scores: np.ndarray, max_links: int, min_links: int
    ) -> np.ndarray:
        """Select candidates that are closer to the new node than to any already selected.

        This preserves links leading out of a tight cluster. Candidates must be sorted by descending
        score. The nearest remaining ones are added as needed to reach ``min_links``.
        """
        rows = np.arange(len(nodes))
        vectors = self.units.take(nodes, axis=0)
        pairwise_scores = vectors @ vectors.transpose(0, 2, 1)
        eligible = nodes != NO_NODE
        selected = np.zeros(nodes.shape, bool)
        for _ in range(max_links):
            best = eligible.argmax(axis=1)
            selected[rows, best] |= eligible[rows, best]
            eligible &= pairwise_scores[rows, best] < scores
            eligible[rows, best] = False
        selected |= np.cumsum(~selected, axis=1) <= min_links - selected.sum(
            axis=1, keepdims=True
        )
        order = np.argsort(~selected, axis=1, kind="stable")[:, :max_links]
        return np.take_along_axis(np.where(selected, nodes, NO_NODE), order, axis=1)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add the reverse of each new link, and prune neighbour lists that overflow."""
        width = layer.shape[1]
        sources = np.repeat(new_nodes, width)
        targets = layer[new_nodes].ravel()
        is_new = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        round_ids, column = np.divmod(
            concat_ranges(0, np.unique(targets, return_counts=True)[1]), self.degree
        )

        for in_round in (round_ids == round_id for round_id in np.unique(round_ids)):
            nodes, row = np.unique(targets[in_round], return_inverse=True)
            candidates = np.hstack(
                [layer[nodes], np.full((len(nodes), self.degree), NO_NODE, np.int32)]
            )
            candidates[row, width + column[in_round]] = sources[in_round]
            candidates = np.sort(candidates, axis=1)[:, ::-1]
            layer[nodes] = candidates[:, :width]
            nodes = nodes[candidates[:, width] != NO_NODE]
            candidates = candidates[candidates[:, width] != NO_NODE]
            ranked = _select_top_k(
                candidates,
                self._scores(self.units[nodes], candidates),
                candidates.shape[1],
            )
            layer[nodes] = self._diverse(*ranked, width, self.degree)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two, so squaring doesn't overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each vector."""
    return np.sqrt((vectors * vectors).sum(axis=-1))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return unit vectors as float32, which is precise enough for graph traversal."""
    return (vectors / lengths(vectors)[:, None]).astype(np.float32)


def _unpack_nodes(candidates: np.ndarray) -> np.ndarray:
    """Extract node ids from packed candidates, with NO_NODE for empty slots."""
    return candidates.astype(np.int32) >> 1


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    order += np.arange(len(order))[:, None] * scores.shape[1]
    return nodes.take(order), scores.take(order)
