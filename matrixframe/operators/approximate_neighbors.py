"""Approximate nearest neighbor search by cosine similarity, for matrices too tall to compare all pairs.

Rows are assigned to cells of about a thousand rows, and each row probes only its few nearest cells. A cell's centre
is the sum of one centroid from each of a few small codebooks (residual quantization), so a few hundred vectors can
describe billions of cells. The codebooks are trained on all rows. The number of probes is calibrated against exact
results for a sample of a thousand rows.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr

from matrixframe.functions.arrow import to_matrix
from matrixframe.operators import neighbors
from matrixframe.operators.centroids import fit_centroids, squared_distances
from matrixframe.operators.tall import ROWS_SCHEMA, sample_rows
from matrixframe.plans.blocks import count_heavy_pairs
from matrixframe.plans.ordering import top_k_per_group
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize, materialize_with_count

_MAX_CODEBOOK_SIZE = 256
_CALIBRATION_QUERIES = 1_000
_MAX_DISTANCES_PER_BATCH = 1 << 22


def approximate_nearest_rows(
    rows: DataFrame, k: int, recall: float = 0.92, cell_rows: int = 1_024, seed: int = 0
) -> DataFrame:
    """Return ``(i, place, neighbor, score)`` for up to ``k`` neighbors per row, scored by exact cosine similarity.

    ``recall`` is the approximate fraction of true nearest neighbors found. All-zero rows are excluded.
    """
    fingerprinted = materialize(
        neighbors.normalize_rows(rows).selectExpr(
            "*", "struct(xxhash64(vec), hash(vec)) AS fingerprint"
        )
    )
    # A vector with more than k duplicates needs no search, and its first k + 1 occurrences can represent the rest.
    first_occurrences = top_k_per_group(
        fingerprinted, ["fingerprint"], ["i"], k + 1
    ).groupBy("fingerprint")
    duplicate_groups = first_occurrences.agg(collect_list("i").alias("copies")).where(
        f"size(copies) > {k}"
    )
    with_duplicates = Lookup.of(duplicate_groups, ["fingerprint"]).join(
        fingerprinted, "left", spread_by="i"
    )
    candidates = with_duplicates.selectExpr(
        "i", "explode(copies) AS neighbor", "1d AS score"
    )

    rows_to_index = with_duplicates.where("copies IS NULL OR array_contains(copies, i)")
    items, n_items = materialize_with_count(
        rows_to_index.selectExpr("i", "vec", "copies IS NULL AS searches")
    )
    if n_items:
        candidates = candidates.union(
            _search_nearest_cells(items, n_items, k + 1, cell_rows, recall, seed)
        )
    return neighbors.select_top_candidates(candidates.where("i <> neighbor"), k)


def _search_nearest_cells(
    items: DataFrame, n_items: int, k: int, cell_rows: int, recall: float, seed: int
) -> DataFrame:
    n_cells = max(n_items / cell_rows, n_items ** (1 / 3))
    n_levels = max(math.ceil(math.log(n_cells, _MAX_CODEBOOK_SIZE)), 1)
    codebook_size = math.ceil(n_cells ** (1 / n_levels))
    codebooks = _train_codebooks(items, n_levels, codebook_size, seed)
    n_probes = _estimate_probe_count(
        items,
        sample_rows(items, n_items, _CALIBRATION_QUERIES, seed),
        codebooks,
        k,
        recall,
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(
                max(_MAX_DISTANCES_PER_BATCH // (n_probes * codebook_size), 1)
            ):
                cells = _find_nearest_cells(
                    to_matrix(chunk["vec"]), codebooks, n_probes
                )
                cell_lists = pa.FixedSizeListArray.from_arrays(
                    cells.ravel(), cells.shape[1]
                ).cast(pa.list_(pa.int64()))
                yield chunk.append_column("cells", cell_lists)

    assigned = materialize(
        items.mapInArrow(
            assign_cells, f"{ROWS_SCHEMA}, searches boolean, cells array<bigint>"
        )
    )
    queries = assigned.where("searches").selectExpr(
        "i", "vec", "explode(cells) AS cell"
    )
    indexed_items = assigned.selectExpr("i", "vec", "cells[0] AS cell")

    rows_by_cell = (
        queries.selectExpr("cell", "true AS asks")
        .union(indexed_items.selectExpr("cell", "false"))
        .groupBy("cell")
    )
    block_counts = rows_by_cell.agg(
        expr(
            f"greatest(ceil(count_if(asks) / {neighbors.MAX_BLOCK_ROWS}), 1) AS query_blocks"
        ),
        expr(
            f"greatest(ceil(count_if(NOT asks) / {neighbors.MAX_BLOCK_ROWS}), 1) AS item_blocks"
        ),
    )
    oversized_cells = Lookup.of(
        block_counts.where("query_blocks * item_blocks > 1"), ["cell"]
    )
    default_block_counts = {"query_blocks": 1, "item_blocks": 1}
    queries, indexed_items = (
        oversized_cells.join(side, "left", spread_by="i").fillna(default_block_counts)
        for side in (queries, indexed_items)
    )
    n_values = n_items * (n_probes + 1) * codebooks[0].shape[1]
    return neighbors.search_cells(
        queries,
        indexed_items,
        k,
        heavy_pairs=count_heavy_pairs(n_values, codebook_size**n_levels),
    )


def _train_codebooks(
    items: DataFrame, n_levels: int, size: int, seed: int
) -> list[np.ndarray]:
    """Train each codebook on the residuals of all rows after quantization by the previous codebooks."""
    codebooks = []

    def compute_residuals(block: np.ndarray) -> np.ndarray:
        for codebook in codebooks:
            block = block - codebook[squared_distances(block, codebook).argmin(axis=1)]
        return block

    for _ in range(n_levels):
        codebooks.append(fit_centroids(items, size, seed, compute_residuals))
    return codebooks


def _find_nearest_cells(
    points: np.ndarray, codebooks: Sequence[np.ndarray], count: int
) -> np.ndarray:
    """Return the IDs of up to ``count`` cells near each point, nearest first, using beam search over the codebooks."""
    point_ids = np.arange(len(points))[:, None]
    residuals = points[:, None, :]
    cells = np.zeros((len(points), 1), dtype=np.int64)
    for codebook in codebooks:
        distances = squared_distances(residuals, codebook).reshape(len(points), -1)
        beam = np.argpartition(distances, min(count, distances.shape[1]) - 1, axis=1)[
            :, :count
        ]
        parent, code = np.divmod(
            beam[point_ids, distances[point_ids, beam].argsort(axis=1)], len(codebook)
        )
        residuals = residuals[point_ids, parent] - codebook[code]
        cells = cells[point_ids, parent] * len(codebook) + code
    return cells


def _estimate_probe_count(
    items: DataFrame,
    sample_queries: pa.Table,
    codebooks: Sequence[np.ndarray],
    k: int,
    recall: float,
) -> int:
    """Estimate the minimum number of cells to probe to reach the target ``recall`` on ``sample_queries``."""
    ground_truth = neighbors.top_inner_products(
        items.sparkSession.createDataFrame(sample_queries), items, k
    ).where("i <> neighbor")
    # `ground_truth` has at most k rows per sample query, so it is safe to broadcast and to collect.
    true_neighbors = (
        items.selectExpr("i AS neighbor", "vec")
        .join(broadcast(ground_truth), "neighbor")
        .select("i", "vec")
        .toArrow()
    )
    query_indices = pc.index_in(
        true_neighbors["i"], sample_queries["i"].combine_chunks()
    ).to_numpy()

    n_probes = 1
    while true_neighbors.num_rows and n_probes < math.prod(
        len(codebook) for codebook in codebooks
    ):
        probed_cells = _find_nearest_cells(
            to_matrix(sample_queries["vec"]), codebooks, n_probes
        )[query_indices]
        neighbor_cells = _find_nearest_cells(
            to_matrix(true_neighbors["vec"]), codebooks, n_probes
        )[:, :1]
        if (probed_cells == neighbor_cells).any(axis=1).mean() >= recall:
            break
        n_probes = math.ceil(n_probes * 1.25)
    return n_probes
