"""Exact maximum inner product search.

Results are ``(i, place, neighbor, score)``, ranked by descending score and then ascending neighbor index. Tasks score
one block at a time and emit only each block's top k, so the full cross join is never materialized.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc, lit

from matrixframe.functions.arrow import to_matrix
from matrixframe.plans.blocks import apply_to_block_pairs
from matrixframe.plans.ordering import top_k_per_group
from matrixframe.plans.sizing import estimate_task_count
from matrixframe.plans.workspace import materialize_with_count

MAX_BLOCK_ROWS = 32_768

_MAX_BROADCAST_QUERIES = 1_024

# Scores are scanned repeatedly, so they are computed in batches that fit in the CPU cache.
_SCORES_AT_ONCE = 1 << 18
_MIN_QUERIES_AT_ONCE = 64


def normalize_rows(rows: DataFrame) -> DataFrame:
    """Scale Rows to unit L2 norm, dropping all-zero rows."""
    normalize_expr = "aggregate(vec, 0d, (length, x) -> hypot(length, x), length -> transform(vec, x -> x / length))"
    return rows.where("array_max(vec) > 0 OR array_min(vec) < 0").selectExpr(
        "i", f"{normalize_expr} AS vec"
    )


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, exclude: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` items for each query, skipping the ``(i, neighbor)`` pairs in ``exclude``.

    A small query set without exclusions is broadcast to the tasks that scan the items, so only the top candidates are
    shuffled. Otherwise, queries and items are compared block by block. Duplicate records of an item count once.
    ``queries`` is read twice.
    """
    n_queries = queries.count()
    if exclude is not None or n_queries > _MAX_BROADCAST_QUERIES:
        items, n_items = materialize_with_count(items.dropDuplicates(["i"]))
        return select_top_candidates(
            _search_brute_force(queries, n_queries, items, n_items, k, exclude), k
        )

    local_queries = queries.select("i", "vec").toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_block(local_queries, pa.table(batch), k).to_batches()

    candidates = items.select("i", "vec").mapInArrow(
        search_partition, _schema(queries, items)
    )
    return select_top_candidates(candidates, k).distinct()


def nearest_rows(rows: DataFrame, k: int) -> DataFrame:
    """Return each row's ``k`` nearest neighbors by cosine similarity, excluding itself. All-zero rows are ignored.

    The cost is quadratic in the row count. Use ``approximate_neighbors`` to avoid this.
    """
    normalized, n_rows = materialize_with_count(normalize_rows(rows))
    return select_top_candidates(
        _search_brute_force(normalized, n_rows, normalized, n_rows, k + 1).where(
            "i <> neighbor"
        ),
        k,
    )


def select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` of each row's ``(i, neighbor, score)`` candidates."""
    top_k = top_k_per_group(candidates, ["i"], [desc("score"), "neighbor"], k)
    return top_k.select("i", "place", "neighbor", "score")


def _search_brute_force(
    queries: DataFrame,
    n_queries: int,
    items: DataFrame,
    n_items: int,
    k: int,
    exclude: DataFrame | None = None,
) -> DataFrame:
    # Use as few item blocks as memory allows, since each block adds k candidates per query.
    item_blocks = max(math.ceil(n_items / MAX_BLOCK_ROWS), 1)
    n_tasks = estimate_task_count(
        queries.sparkSession, n_queries * n_items, _SCORES_AT_ONCE, MAX_BLOCK_ROWS**2
    )
    query_blocks = math.ceil(max(n_queries / MAX_BLOCK_ROWS, n_tasks / item_blocks))
    grid_cols = {
        "cell": lit(0),
        "query_blocks": lit(query_blocks),
        "item_blocks": lit(item_blocks),
    }
    if exclude is not None:
        exclude = exclude.selectExpr(
            "*", f"pmod(xxhash64(neighbor), {item_blocks}) AS item_block"
        )
    return search_cells(
        queries.withColumns(grid_cols),
        items.withColumns(grid_cols),
        k,
        exclude,
        query_blocks * item_blocks,
    )


def search_cells(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    heavy_pairs: int = 0,
) -> DataFrame:
    """Return candidates that include each query's top ``k`` among the items in the same ``cell``.

    Both inputs need ``query_blocks`` and ``item_blocks`` columns, giving the number of blocks that the cell's queries
    and items are hash-partitioned into. ``exclude`` holds ``(i, neighbor, item_block)`` for the pairs to skip.
    """
    block_keys = ["cell", "query_block", "item_block"]

    def assign_blocks(rows: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        replicated = rows.selectExpr(
            "*",
            f"pmod(xxhash64(i), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )
        return replicated.selectExpr(
            *block_keys,
            "cell + query_block * item_blocks + item_block AS turn",
            "i",
            "vec",
        )

    left = assign_blocks(queries, "query_block", "item_block")
    right = assign_blocks(items, "item_block", "query_block")
    if exclude is not None:
        exclusions = exclude.groupBy("i", "item_block").agg(
            collect_set("neighbor").alias("skip")
        )
        left = left.join(exclusions, ["i", "item_block"], "left")

    def search_block(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return _top_k_in_block(query_block, item_block, k)

    return apply_to_block_pairs(
        left, right, block_keys, search_block, _schema(queries, items), heavy_pairs
    )


def _schema(queries: DataFrame, items: DataFrame) -> str:
    query_id_type, item_id_type = (
        df.schema["i"].dataType.simpleString() for df in (queries, items)
    )
    return f"i {query_id_type}, neighbor {item_id_type}, score double"


def _top_k_in_block(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items, breaking ties by the smaller index."""
    _, unique_indices = np.unique(items["i"].to_numpy(), return_index=True)
    items = items.take(unique_indices)
    results = [
        pa.table(
            {
                "i": queries["i"][:0],
                "neighbor": items["i"][:0],
                "score": pa.array([], pa.float64()),
            }
        )
    ]
    if not items.num_rows:
        return results[0]

    item_matrix = to_matrix(items["vec"])
    duplicates, originals = _find_duplicate_rows(item_matrix)
    for batch in queries.to_batches(
        max(_SCORES_AT_ONCE // len(item_matrix), _MIN_QUERIES_AT_ONCE)
    ):
        query_matrix = to_matrix(batch["vec"]).reshape(
            batch.num_rows, item_matrix.shape[1]
        )
        scores = query_matrix @ item_matrix.T
        # Floating-point rounding in a matrix product depends on row position. Identical rows must tie exactly, so
        # they share one score for ranking, and the returned scores are recomputed pair by pair.
        scores[:, duplicates] = scores[:, originals]
        if "skip" in batch.column_names:
            scores[_get_excluded_indices(batch["skip"], items["i"])] = -np.inf
        query_idx, item_idx = _pop_top_k(scores, k)
        pair_scores = (query_matrix[query_idx] * item_matrix[item_idx]).sum(axis=1)
        results.append(
            pa.table(
                {
                    "i": batch["i"].take(query_idx),
                    "neighbor": items["i"].take(item_idx),
                    "score": pair_scores,
                }
            )
        )
    return pa.concat_tables(results)


def _find_duplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate rows and the index of each one's first occurrence."""
    row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    _, first_indices, group_ids = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    duplicates = np.flatnonzero(first_indices[group_ids] != np.arange(len(matrix)))
    return duplicates, first_indices[group_ids[duplicates]]


def _get_excluded_indices(
    excluded_ids: pa.ListArray, item_ids: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each query's excluded items in the score matrix."""
    col_indices = pc.index_in(pc.list_flatten(excluded_ids), item_ids.combine_chunks())
    return (
        pc.list_parent_indices(excluded_ids).filter(col_indices.is_valid()).to_numpy(),
        col_indices.drop_null().to_numpy(),
    )


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, ignoring ``-inf``. Mutates ``scores``."""
    all_rows = np.arange(len(scores))
    row_indices, col_indices = [], []
    for _ in range(min(k, scores.shape[1])):
        best_cols = scores.argmax(axis=1)
        is_valid = scores[all_rows, best_cols] > -np.inf
        row_indices.append(all_rows[is_valid])
        col_indices.append(best_cols[is_valid])
        scores[all_rows, best_cols] = -np.inf
    return np.concatenate(row_indices), np.concatenate(col_indices)
