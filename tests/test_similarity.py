"""Tests for nearest neighbor search, column similarity and triangle counting against brute-force results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from matrixframe.operators import approximate_neighbors, neighbors
from matrixframe.operators.similarity import column_cosines, similar_columns
from matrixframe.operators.triangles import count_triangles
from tests.support import (
    entries_of,
    make_df,
    rows_of,
    make_skewed_sparse_matrix,
    collect_sorted_tuples,
)


def pairwise_cosine_similarity(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def recall_at_k(results, matrix, k) -> float:
    cosines = pairwise_cosine_similarity(matrix)
    i, _, neighbor, score = map(np.array, zip(*results))
    assert len(set(zip(i, neighbor))) == len(results)
    assert_allclose(score, cosines[i, neighbor], atol=1e-12)
    return np.sum(score >= np.sort(cosines, axis=1)[i, -k] - 1e-9) / (k * len(matrix))


@pytest.mark.parametrize("n_queries", [5, 1_100])
def test_top_inner_products_breaks_ties_by_index_on_both_code_paths(spark, n_queries):
    rng = np.random.default_rng(0)
    queries = rng.integers(-2, 3, (n_queries, 3)) * 1.0
    items = rng.integers(-2, 3, (700, 3)) * 1.0
    duplicated_items_df = (
        rows_of(spark, items).union(rows_of(spark, items)).repartition(3)
    )
    top_k_df = neighbors.top_inner_products(
        rows_of(spark, queries), duplicated_items_df, 4
    )
    expected = np.argsort(-queries @ items.T, axis=1, kind="stable")[:, :4]
    assert [
        neighbor for _, _, neighbor, _ in collect_sorted_tuples(top_k_df)
    ] == expected.ravel().tolist()


def test_top_inner_products_skips_excluded_pairs(spark):
    items_df = rows_of(spark, np.arange(600.0)[:, None])
    exclude_df = make_df(
        spark,
        "i bigint, neighbor bigint",
        [(0, n) for n in range(1, 600)] + [(1, 598), (1, 7_000)],
    )
    top_k_df = neighbors.top_inner_products(
        rows_of(spark, [[1.0], [1.0]]), items_df, 2, exclude_df
    )
    assert collect_sorted_tuples(top_k_df.select("i", "place", "neighbor")) == [
        (0, 1, 0),
        (1, 1, 599),
        (1, 2, 597),
    ]


def test_exclusions_apply_per_query_across_chunks_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_BLOCK_ROWS", 16)
    monkeypatch.setattr(neighbors, "_SCORES_AT_ONCE", 1)
    monkeypatch.setattr(neighbors, "_MIN_QUERIES_AT_ONCE", 3)
    queries_df = rows_of(spark, np.ones((40, 1)))
    items_df = rows_of(spark, np.arange(40.0)[:, None])
    exclude_df = make_df(
        spark,
        "i bigint, neighbor bigint",
        [(i, n) for i in range(40) for n in range(i + 1, 40)],
    )
    top_k_df = neighbors.top_inner_products(queries_df, items_df, 1, exclude_df)
    assert collect_sorted_tuples(top_k_df.select("i", "neighbor")) == [
        (i, i) for i in range(40)
    ]


def test_exact_neighbors_rank_duplicates_by_index(spark):
    matrix = np.random.default_rng(0).standard_normal((700, 37))
    matrix[::3] = matrix[0]
    results = collect_sorted_tuples(neighbors.nearest_rows(rows_of(spark, matrix), 3))
    assert recall_at_k(results, matrix, 3) == 1
    assert [neighbor for i, _, neighbor, _ in results if i in (3, 699)] == [
        0,
        6,
        9,
        0,
        3,
        6,
    ]


def test_approximate_neighbors_meet_recall_target_on_unclustered_data(spark):
    matrix = np.random.default_rng(0).standard_normal((1_500, 24))
    neighbors_df = approximate_neighbors.approximate_nearest_rows(
        rows_of(spark, matrix), 5
    )
    assert recall_at_k(collect_sorted_tuples(neighbors_df), matrix, 5) > 0.87


def test_approximate_neighbors_handle_multiple_codebooks_oversized_cells_and_duplicates(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(approximate_neighbors, "_MAX_CODEBOOK_SIZE", 5)
    monkeypatch.setattr(neighbors, "MAX_BLOCK_ROWS", 40)
    matrix = np.random.default_rng(0).standard_normal((1_500, 6))
    matrix[::3] = matrix[0]
    rows_df = rows_of(spark, matrix)
    results = collect_sorted_tuples(
        approximate_neighbors.approximate_nearest_rows(rows_df, 5, cell_rows=64)
    )
    assert recall_at_k(results, matrix, 5) > 0.87
    assert (
        collect_sorted_tuples(
            approximate_neighbors.approximate_nearest_rows(
                rows_df.repartition(3), 5, cell_rows=64
            )
        )
        == results
    )


@pytest.mark.parametrize("threshold", [0.21, 0.52, 0.83])
def test_prefix_filter_has_no_false_negatives(spark, as_if_large, threshold):
    matrix = make_skewed_sparse_matrix(60, 0)
    cosines = pairwise_cosine_similarity(matrix.T)
    overlap_counts = (matrix.T != 0).astype(int) @ (matrix != 0)
    results = collect_sorted_tuples(
        similar_columns(entries_of(spark, matrix), threshold)
    )
    expected = [
        (p, q, overlap_counts[p, q], cosines[p, q])
        for p, q in np.argwhere(np.triu(cosines >= threshold))
    ]
    assert_allclose(results, expected)


def test_dense_row_of_small_values_produces_no_column_pairs(spark):
    # Enumerating every column pair in the dense row would produce five billion records.
    entries_df = spark.range(1, 100_001).selectExpr(
        "stack(2, 0L, id, 0.1d, id, id, 1d) AS (i, j, v)"
    )
    assert similar_columns(entries_df, 0.5).isEmpty()


def test_column_cosines_cover_all_pairs_that_share_a_row(spark):
    matrix = make_skewed_sparse_matrix(20, 1)
    results = collect_sorted_tuples(column_cosines(entries_of(spark, matrix)))
    expected = pairwise_cosine_similarity(matrix.T)[np.triu_indices(20, 1)]
    assert_allclose([cosine for *_, cosine in results], expected, atol=1e-12)


def test_triangle_counts_equal_half_the_diagonal_of_cubed_adjacency_matrix(
    spark, as_if_large
):
    matrix = make_skewed_sparse_matrix(50, 2)
    adjacency = ((matrix != 0) | (matrix.T != 0)).astype(int)
    np.fill_diagonal(adjacency, 0)
    expected = zip(
        range(50),
        adjacency.sum(axis=1),
        np.diag(np.linalg.matrix_power(adjacency, 3)) // 2,
    )
    assert collect_sorted_tuples(count_triangles(entries_of(spark, matrix))) == list(
        expected
    )
