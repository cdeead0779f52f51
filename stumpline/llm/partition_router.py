"""Learned space partitioning for nearest neighbour search (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions with a small edge cut.
A softmax classifier then generalises that partitioning from the sample to every vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 15
_MIN_POINTS_PER_PARTITION = 32
_HOLDOUT_DIVISOR = 8
_SMOOTHING_STEPS = 30
_SWAP_STEPS = 10
_TRAINING_STEPS = 120
_MATMUL_BATCH_ROWS = 512


@dataclass(frozen=True)
class Router:
    """A linear classifier over normalised vectors, with the number of partitions to probe per query."""

    weights: np.ndarray
    probes: int

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return self.weights.shape[0] - 1

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return self.weights.shape[1]

    def likeliest(self, vectors: np.ndarray, top_n: int) -> np.ndarray:
        """Return the ``top_n`` partitions for each vector, in descending order of probability."""
        logits = _build_features(vectors) @ self.weights
        if top_n == 1:
            return logits.argmax(axis=1, keepdims=True)
        return np.argsort(-logits, axis=1, kind="stable")[:, :top_n]


def fit_router(sample: np.ndarray, partitions: int, k: int, recall: float) -> Router:
    """Fit a router on a shuffled sample, tuning the probe count to reach ``recall`` on a holdout.

    The partition count is reduced if the sample is too small for ``partitions``. Neighbours
    are further apart in a sample than in the full table, so full-table recall tends to be higher.
    """
    sample = (sample / np.abs(sample).max(initial=1e-300)).astype(np.float32)
    holdout, train = np.split(sample, [len(sample) // _HOLDOUT_DIVISOR])
    partitions = min(partitions, len(train) // _MIN_POINTS_PER_PARTITION)
    if partitions < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1), np.float32), 1)

    graph = _nearest_neighbours(train, len(train), _GRAPH_DEGREE)
    assignments = partition_graph(graph, partitions)
    # Soft labels include the neighbours' partitions, since a query at this point should probe them.
    soft_labels = np.zeros((len(train), partitions), np.float32)
    for partition_ids in (assignments, *assignments[graph].T):
        soft_labels[np.arange(len(train)), partition_ids] += 1 / (graph.shape[1] + 1)
    router = Router(
        _fit_softmax_regression(_build_features(train), soft_labels), partitions
    )

    ranks = np.argsort(router.likeliest(holdout, partitions), axis=1)
    neighbour_partitions = router.likeliest(sample, 1)[:, 0][
        _nearest_neighbours(sample, len(holdout), k)
    ]
    rank_cutoff = np.quantile(
        np.take_along_axis(ranks, neighbour_partitions, axis=1), recall, method="higher"
    )
    return Router(router.weights, int(rank_cutoff) + 1)


def partition_graph(graph: np.ndarray, num_parts: int) -> np.ndarray:
    """Split a graph, given as adjacency lists, into balanced partitions by recursive bisection."""
    rng = np.random.default_rng(0)
    assignments = np.zeros(len(graph), np.int64)
    edges = np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    stack = [(np.arange(len(graph)), np.hstack([edges, edges[::-1]]), 0, num_parts)]
    while stack:
        nodes, edges, first_id, num_parts = stack.pop()
        assignments[nodes] = first_id
        if num_parts > 1:
            half = num_parts // 2
            is_upper = _bisect(
                edges, rng.normal(size=len(nodes)), len(nodes) * half // num_parts
            )
            for mask, *id_range in (
                (~is_upper, first_id, half),
                (is_upper, first_id + half, num_parts - half),
            ):
                subgraph_edges = (np.cumsum(mask) - 1)[
                    edges[:, mask[edges].all(axis=0)]
                ]
                stack.append((nodes[mask], subgraph_edges, *id_range))
    return assignments


def _bisect(edges: np.ndarray, signal: np.ndarray, lower_size: int) -> np.ndarray:
    """Bisect by smoothing ``signal`` towards the Fiedler vector, then refine with pairwise swaps."""

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], len(signal))

    degrees = sum_neighbours(np.ones(len(signal)))
    for _ in range(_SMOOTHING_STEPS):
        signal = (signal + sum_neighbours(signal)) / (1 + degrees)
        signal -= signal.mean()
    is_upper = np.argsort(np.argsort(signal)) >= lower_size

    for _ in range(_SWAP_STEPS):
        signs = np.where(is_upper, 1.0, -1.0)
        gains = -signs * sum_neighbours(signs)
        by_gain = np.argsort(-gains)
        max_swaps = 1 + lower_size // 10
        to_lower = by_gain[is_upper[by_gain]][:max_swaps]
        to_upper = by_gain[~is_upper[by_gain]][:max_swaps]
        should_swap = gains[to_lower] + gains[to_upper] > 0
        is_upper[to_lower[should_swap]], is_upper[to_upper[should_swap]] = False, True
    return is_upper


def _nearest_neighbours(points: np.ndarray, num_queries: int, k: int) -> np.ndarray:
    """Return the top ``k`` other points by inner product for the first ``num_queries`` points."""
    k, neighbours = min(k, len(points) - 1), []
    for start in range(0, num_queries, _MATMUL_BATCH_ROWS):
        query_idx = np.arange(start, min(start + _MATMUL_BATCH_ROWS, num_queries))
        products = points[query_idx] @ points.T
        products[query_idx - start, query_idx] = -np.inf
        neighbours.append(np.argpartition(products, -k, axis=1)[:, -k:].copy())
    return np.concatenate(neighbours)


def _build_features(vectors: np.ndarray) -> np.ndarray:
    """Normalise each vector to unit RMS and append a bias term."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-37)
    scaled /= np.maximum(np.sqrt(np.mean(scaled**2, axis=1, keepdims=True)), 1e-37)
    return np.column_stack([scaled, np.ones(len(vectors))]).astype(np.float32)


def _fit_softmax_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise cross entropy with Nesterov acceleration, using Böhning's bound on the Hessian."""
    hessian_bound = features.T @ features / 2 + 1e-3 * len(features) * np.eye(
        features.shape[1]
    )
    preconditioner = np.linalg.inv(hessian_bound).astype(np.float32)
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    for step in range(_TRAINING_STEPS):
        logits = features @ lookahead
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        prev_weights = weights
        weights = lookahead - preconditioner @ (features.T @ (probs - targets))
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
