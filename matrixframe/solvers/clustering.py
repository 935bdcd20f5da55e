"""k-means clustering on the rows of a tall matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matrixframe.functions.arrow import to_matrix
from matrixframe.operators.centroids import init_centroids
from matrixframe.plans.blocks import tree_aggregate_rows
from matrixframe.plans.workspace import materialize_with_count
from matrixframe.solvers import NotConvergedError

_ASSIGNMENT_SCHEMA = "i bigint, cluster_no int, squared_distance double"


def cluster_rows(
    rows: DataFrame,
    k: int,
    tolerance: float = 0.005,
    seed: int = 0,
    max_passes: int = 300,
) -> DataFrame:
    """Run k-means and return ``(i, cluster_no, squared_distance)`` per row, with distances to the cluster mean.

    Produces ``k`` non-empty clusters, or one per distinct vector if there are fewer. The result has converged when
    reassigning every row to its nearest mean would reduce the total cost by a fraction of at most ``tolerance``.
    """
    rows, n_rows = materialize_with_count(rows)
    if not n_rows:
        return rows.sparkSession.createDataFrame([], _ASSIGNMENT_SCHEMA)

    centers = init_centroids(rows, k, seed)
    prev_centers, cost_at_means = None, 0.0
    for _ in range(max_passes):
        counts, offset_sums, cost, (max_distance, farthest_row) = (
            _compute_cluster_stats(rows, centers)
        )
        if prev_centers is not None and cost >= (1 - tolerance) * cost_at_means:
            return _assign_clusters(rows, prev_centers, means=centers)

        non_empty = counts > 0
        shifts = offset_sums[non_empty] / counts[non_empty, None]
        prev_centers = centers[non_empty]
        cost_at_means = cost - (offset_sums[non_empty] * shifts).sum()
        centers = prev_centers + shifts
        if len(centers) < k and max_distance > 0:
            prev_centers = None
            centers = np.vstack([centers, farthest_row])
    raise NotConvergedError(f"clusters did not settle within {max_passes} passes")


def _find_nearest_centers(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of the nearest center for each row.

    Distances are computed per row rather than by a matrix product, so identical rows always get the same cluster.
    """
    return np.argmin(
        [((block - center) ** 2).sum(axis=1) for center in centers], axis=0
    )


def _compute_cluster_stats(rows: DataFrame, centers: np.ndarray) -> tuple:
    """Compute per-cluster counts and offset sums, the total cost and the row farthest from its center, in one pass."""

    def compute_block_stats(block: np.ndarray) -> tuple:
        nearest = _find_nearest_centers(block, centers)
        offsets = block - centers[nearest]
        distances = (offsets**2).sum(axis=1)
        mask = nearest == np.arange(len(centers))[:, None]
        return (
            mask.sum(axis=1),
            mask @ offsets,
            distances.sum(),
            (distances.max(), block[distances.argmax()].tolist()),
        )

    def merge_stats(left: tuple, right: tuple) -> tuple:
        return (
            left[0] + right[0],
            left[1] + right[1],
            left[2] + right[2],
            max(left[3], right[3]),
        )

    return tree_aggregate_rows(rows, compute_block_stats, merge_stats)


def _assign_clusters(
    rows: DataFrame, centers: np.ndarray, means: np.ndarray
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = to_matrix(batch["vec"])
            nearest = _find_nearest_centers(block, centers)
            distances = ((block - means[nearest]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {
                    "i": batch["i"],
                    "cluster_no": np.int32(nearest),
                    "squared_distance": distances,
                }
            )

    return rows.mapInArrow(assign_batches, _ASSIGNMENT_SCHEMA)
