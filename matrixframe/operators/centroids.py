"""K-means for tall matrices. Each pass scans all rows on Spark and collects only a few vectors per centroid."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from matrixframe.plans.blocks import tree_aggregate_rows

Transform = Callable[[np.ndarray], np.ndarray]

_SAMPLING_ROUNDS = 3
_MIN_SAMPLE_SIZE = 64
_RESTARTS = 3
_LLOYD_ITERATIONS = 15


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances from each point to each centroid, along a new last axis. Fast, but imprecise near 0."""
    dot_products = (points.reshape(-1, points.shape[-1]) @ centroids.T).reshape(
        *points.shape[:-1], len(centroids)
    )
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * dot_products
        + (centroids**2).sum(axis=1)
    )


def init_centroids(
    rows: DataFrame, k: int, seed: int, transform: Transform = np.asarray
) -> np.ndarray:
    """Initialize up to ``k`` centroids for non-empty Rows, after ``transform``, with k-means|| (Bahmani et al., 2012).

    A few passes sample candidates, weighting each row by its squared distance to the nearest existing candidate.
    A final pass computes the mean and count of each candidate's rows, and the means are clustered, weighted by count.
    """
    rng = np.random.default_rng(seed)
    candidates = None
    for _ in range(_SAMPLING_ROUNDS):
        sampled = _sample_candidates(
            rows,
            transform,
            candidates,
            max(2 * k, _MIN_SAMPLE_SIZE),
            int(rng.integers(1 << 62)),
        )
        candidates = sampled if candidates is None else np.vstack([candidates, sampled])
    means, weights = _compute_cluster_means(rows, transform, candidates)
    solutions = (_fit_weighted_kmeans(means, weights, k, rng) for _ in range(_RESTARTS))
    return min(
        solutions,
        key=lambda centroids: weights @ squared_distances(means, centroids).min(axis=1),
    )


def fit_centroids(
    rows: DataFrame,
    k: int,
    seed: int,
    transform: Transform = np.asarray,
    passes: int = 2,
) -> np.ndarray:
    """Run ``init_centroids`` and refine the result with ``passes`` iterations of Lloyd's algorithm."""
    centroids = init_centroids(rows, k, seed, transform)
    for _ in range(passes):
        centroids, _ = _compute_cluster_means(rows, transform, centroids)
    return centroids


def _sample_candidates(
    rows: DataFrame,
    transform: Transform,
    existing_candidates: np.ndarray | None,
    count: int,
    seed: int,
) -> np.ndarray:
    """Draw a weighted sample of distinct rows by keeping the smallest keys, each an exponential draw divided by weight.

    A row's draw is derived from a hash of its values, so the sample is stable across partitionings and task retries.
    """

    def take_smallest(
        sampling_keys: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.unique(sampling_keys, return_index=True)[1][:count]
        return sampling_keys[indices], points[indices]

    def sample_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.full(len(block), seed, np.uint64)
        for column in block.view(np.uint64).T:
            hashes = (hashes ^ column ^ (column >> np.uint64(32))) * np.uint64(
                0x9E3779B97F4A7C15
            )
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(
                0xBF58476D1CE4E5B9
            )
        points = transform(block)
        sampling_keys = -np.log(((hashes >> np.uint64(11)) + 0.5) / 2**53)
        if existing_candidates is not None:
            min_sq_dists = (
                (
                    points
                    - existing_candidates[
                        squared_distances(points, existing_candidates).argmin(axis=1)
                    ]
                )
                ** 2
            ).sum(axis=1)
            points = points[min_sq_dists > 0]
            sampling_keys = (
                sampling_keys[min_sq_dists > 0] / min_sq_dists[min_sq_dists > 0]
            )
        return take_smallest(sampling_keys, points)

    return tree_aggregate_rows(
        rows,
        sample_block,
        lambda left, right: take_smallest(*map(np.concatenate, zip(left, right))),
    )[1]


def _compute_cluster_means(
    rows: DataFrame, transform: Transform, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign rows to their nearest centroid and return the mean and row count of each non-empty cluster."""

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        points = transform(block)
        sums = np.zeros((len(centroids), block.shape[1] + 1))
        nearest = squared_distances(points, centroids).argmin(axis=1)
        np.add.at(
            sums,
            nearest,
            np.column_stack([points - centroids[nearest], np.ones(len(points))]),
        )
        return sums

    sums = tree_aggregate_rows(rows, aggregate_block, np.add)
    non_empty = sums[:, -1] > 0
    return (
        centroids[non_empty] + sums[non_empty, :-1] / sums[non_empty, -1:],
        sums[non_empty, -1],
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster a small set of weighted points with k-means++ initialization and Lloyd's algorithm."""
    initial_centroids = []
    min_sq_dists = np.inf
    sampling_weights = weights
    while len(initial_centroids) < k and sampling_weights.sum() > 0:
        initial_centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - initial_centroids[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_dists

    centroids = np.array(initial_centroids)
    for _ in range(_LLOYD_ITERATIONS):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        normalized_weights = weights / np.bincount(nearest, weights)[nearest]
        np.add.at(
            centroids,
            nearest,
            (points - centroids[nearest]) * normalized_weights[:, None],
        )
    return centroids
