"""Tests for solvers and factorizations on small edge-case matrices, with NumPy as the reference."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from matrixframe.operators.centroids import fit_centroids
from matrixframe.solvers import (
    NotConvergedError,
    clustering,
    decompositions,
    least_squares,
    nonnegative,
    spectral,
)
from matrixframe.solvers.pinned import pinned
from tests.support import (
    ENTRIES_SCHEMA,
    entries_of,
    make_df,
    rows_of,
    make_skewed_sparse_matrix,
    to_numpy,
    collect_sorted_tuples,
)


def test_pinned_products_with_skewed_keys_leave_session_config_unchanged(
    spark, as_if_large
):
    matrix = make_skewed_sparse_matrix(30, 0)
    block = np.random.default_rng(0).standard_normal((30, 2))
    original_conf = spark.conf.getAll
    with pinned(entries_of(spark, matrix)) as a:
        product_df = a.transposed.times_rows(a.times_rows(rows_of(spark, block), 2), 2)
        assert_allclose(to_numpy(product_df), matrix.T @ matrix @ block)
        assert spark.conf.getAll == original_conf
    assert spark.conf.getAll == original_conf


def test_svd_handles_low_rank_matrix_with_repeated_and_small_singular_values(spark):
    rng = np.random.default_rng(0)
    u, v = (np.linalg.qr(rng.standard_normal((size, 3)))[0] for size in (25, 30))
    matrix = u @ np.diag([7.0, 7.0, 0.001]) @ v.T
    svd = spectral.truncated_svd(entries_of(spark, matrix), 5)
    left = to_numpy(svd.left)
    right = to_numpy(svd.right)
    assert_allclose(svd.values, [7, 7, 0.001, 0, 0], rtol=1e-4)
    assert_allclose([left.T @ left, right.T @ right], [np.eye(3)] * 2, atol=1e-6)
    assert_allclose(left * svd.values[:3] @ right.T, matrix, atol=1e-8)


def test_svd_finds_top_singular_values_in_nearly_flat_spectrum(spark):
    diagonal_df = spark.range(20_000).selectExpr(
        "id AS i", "id AS j", "if(id = 777, 1.1d, 1d) AS v"
    )
    assert_allclose(
        spectral.truncated_svd(diagonal_df, 2).values, [1.1, 1.0], rtol=0.01
    )


def test_solvers_handle_matrix_of_explicit_zeros(spark):
    zeros_df = make_df(spark, ENTRIES_SCHEMA, [(0, 4, 0.0), (1, 5, 2.0), (1, 5, -2.0)])
    assert spectral.truncated_svd(zeros_df, 2).values.tolist() == [0, 0]
    assert collect_sorted_tuples(spectral.power_iteration(zeros_df, 2)) == [
        (4, 0.0, 0.0),
        (5, 0.0, 0.0),
    ]
    assert collect_sorted_tuples(nonnegative.fit_nmf(zeros_df, 2).v) == [
        (4, [0, 0]),
        (5, [0, 0]),
    ]


def test_nmf_recovers_block_diagonal_structure(spark):
    matrix = np.kron(np.diag([3.0, -2.0]), np.outer([1, 2, 3], [2, 1]))
    u, v, gain = nonnegative.fit_nmf(entries_of(spark, matrix), 3)
    assert_allclose(to_numpy(u) @ to_numpy(v).T, np.abs(matrix), atol=1e-8)
    assert gain == pytest.approx((matrix**2).sum())


def test_nmf_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        nonnegative.fit_nmf(
            entries_of(spark, make_skewed_sparse_matrix(20, 0)),
            4,
            tolerance=1e-9,
            max_steps=1,
        )


def test_fit_centroids_uses_all_rows_regardless_of_partitioning(spark):
    matrix = np.random.default_rng(0).normal(0, 0.1, (20_000, 3))
    matrix[[7, 9_000, 19_999]] += 500 * np.eye(3)
    expected = sorted(
        [
            *matrix[[7, 9_000, 19_999]].tolist(),
            np.delete(matrix, [7, 9_000, 19_999], 0).mean(0).tolist(),
        ]
    )
    for num_partitions in (1, 5):
        assert_allclose(
            sorted(
                fit_centroids(
                    rows_of(spark, matrix).repartition(num_partitions), 4, 0
                ).tolist()
            ),
            expected,
        )


def test_sparse_ridge_raises_when_not_converged(spark):
    target_df = spark.range(20).selectExpr("id AS i", "double(id % 3) AS v")
    with pytest.raises(NotConvergedError):
        least_squares.solve_sparse_ridge(
            entries_of(spark, make_skewed_sparse_matrix(20, 0)),
            target_df,
            0.1,
            1e-10,
            max_steps=2,
        )


def test_qr_returns_orthonormal_q_for_nearly_dependent_columns(spark):
    matrix = np.random.default_rng(0).standard_normal((80, 4))
    matrix[:, 3] = matrix[:, 0] + 1e-9 * matrix[:, 3]
    q, r = decompositions.tall_qr(rows_of(spark, matrix), 4)
    q = to_numpy(q)
    assert_allclose(q.T @ q, np.eye(4), atol=1e-12)
    assert_allclose(q @ r, matrix, atol=1e-12)
    assert (np.diag(r) > 0).all() and not np.tril(r, -1).any()


def test_qr_returns_none_for_linearly_dependent_columns(spark):
    matrix = np.random.default_rng(0).standard_normal((80, 3))
    assert (
        decompositions.tall_qr(
            rows_of(spark, np.c_[matrix, matrix[:, 0] - matrix[:, 1] / 3]), 4
        )
        is None
    )
    assert decompositions.tall_qr(rows_of(spark, matrix[:2]), 3) is None


def test_pca_scores_are_centered_and_uncorrelated(spark):
    matrix = (
        np.random.default_rng(0).standard_normal((90, 4)) @ np.triu(np.ones((4, 4)))
        + 50
    )
    _, variances, scores = decompositions.fit_pca(rows_of(spark, matrix), 4, 2)
    scores = to_numpy(scores)
    assert_allclose(scores.mean(axis=0), 0, atol=1e-10)
    assert_allclose(np.cov(scores.T), np.diag(variances), atol=1e-10)


def test_outliers_are_assigned_to_singleton_clusters(spark):
    matrix = np.full((3_000, 2), 0.1)
    matrix[[5, 2_000]] = [[9.0, 9.0], [-4.0, 0.3]]
    assignments = collect_sorted_tuples(
        clustering.cluster_rows(rows_of(spark, matrix), 4)
    )
    assert sorted(np.bincount([cluster for _, cluster, _ in assignments])) == [
        1,
        1,
        2_998,
    ]
    assert max(distance for *_, distance in assignments) == 0
