"""Tests for queries with no SQL equivalent, whose guarantees are checked by brute force or on held-out data."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from matrixframe.queries import (
    clicks,
    diagnostics,
    inputs,
    models,
    products,
    similarity,
    text_files,
)
from tests.support import run_sql, to_numpy, collect_sorted_tuples


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def columns(sql, data_dir):
    return [np.array(column.to_pylist()) for column in run_sql(sql, data_dir).columns]


def load_dense_x(data_dir):
    return columns(f"WITH {inputs.DENSE_MATRICES_SQL} FROM x_rows ORDER BY i", data_dir)


def load_sparse_a(data_dir):
    """Return matrix A with empty rows and columns dropped, along with the remaining row and column indices."""
    i, j, v = columns(f"WITH {inputs.SPARSE_MATRICES_SQL} FROM a", data_dir)
    (row_ids, i), (col_ids, j) = np.unique(i, return_inverse=True), np.unique(
        j, return_inverse=True
    )
    matrix = np.zeros((len(row_ids), len(col_ids)))
    matrix[i, j] = v
    return matrix, row_ids, col_ids


def assert_uniform(values, tolerance):
    assert values.min() >= -5 and values.max() < 5
    assert_allclose(
        np.histogram(values, bins=10, range=(-5, 5))[0] / values.size,
        0.1,
        atol=tolerance,
    )


def abs_correlation(x, y):
    return abs(np.corrcoef(x.ravel(), y.ravel())[0, 1])


def test_random_vectors_are_uniform_and_independent(spark, sample_tables):
    i, x, y = np.array(
        collect_sorted_tuples(text_files.random_vector_job(spark, sample_tables))
    ).T
    assert_array_equal(
        i, np.arange(run_sql("FROM vector_lines", sample_tables).num_rows)
    )
    for values in (x, y):
        assert_uniform(values, 2 / np.sqrt(len(i)))
    assert abs_correlation(x, y) < 6 / np.sqrt(len(i))


def test_random_matrices_are_uniform_and_independent(spark, sample_tables):
    cells_df = text_files.random_matrix_job(spark, sample_tables)
    a, b = (to_numpy(cells_df.where(f"operand = '{name}'")) for name in "AB")
    assert (
        a.shape
        == b.shape
        == (int(np.sqrt(run_sql("FROM matrix_cells", sample_tables).num_rows)),) * 2
    )
    for matrix in (a, b):
        assert_uniform(matrix, 2 / len(a))
    assert max(
        abs_correlation(a, b),
        abs_correlation(a[1:], a[:-1]),
        abs_correlation(a[:, 1:], a[:, :-1]),
    ) < 7 / len(a)


def test_sorted_export_preserves_all_records(spark, tables):
    pos, key, v = np.array(
        collect_sorted_tuples(text_files.keyed_sorted_export(spark, tables))
    ).T
    expected = columns(
        "SELECT j, v FROM matrix_cells WHERE operand = 'A' AND v IS NOT NULL ORDER BY ALL",
        tables,
    )
    assert_array_equal(
        [pos, key, v[np.lexsort([v, key])]], [np.arange(len(pos)), *expected]
    )


def test_approximate_product_is_within_error_bound(spark, tables):
    _, x, y = columns(
        f"WITH {inputs.DENSE_MATRICES_SQL} FROM x_rows JOIN y_rows USING (i)", tables
    )
    estimate = to_numpy(products.approximate_product(spark, tables))
    assert np.linalg.norm(estimate - x.T @ y) <= 0.05 * np.linalg.norm(
        x
    ) * np.linalg.norm(y)


def test_random_projection_preserves_pairwise_distances(spark, tables):
    ids, embeddings = columns(
        f"WITH {inputs.EMBEDDINGS_SQL} FROM e ORDER BY vec_id", tables
    )
    projected = np.array(
        collect_sorted_tuples(products.random_projection(spark, tables))
    )[:, 2].reshape(len(ids), 32)
    p, q = np.triu_indices(len(ids), 1)
    original_dist, projected_dist = (
        np.linalg.norm(points[p] - points[q], axis=1)
        for points in (embeddings, projected)
    )
    assert not projected_dist[original_dist == 0].any()
    assert (
        np.mean(
            np.abs(
                projected_dist[original_dist > 0] / original_dist[original_dist > 0] - 1
            )
            <= 0.35
        )
        >= 0.95
    )


def test_product_size_estimate(spark, tables):
    pair_counts_sql = (
        "SELECT a.j, count(*) FROM a JOIN b ON a.j = b.i GROUP BY 1 ORDER BY 1"
    )
    join_keys, pair_counts = columns(
        f"WITH {inputs.SPARSE_MATRICES_SQL} {pair_counts_sql}", tables
    )
    size = diagnostics.product_size_estimate(spark, tables).first()
    assert size[:3] == (
        pair_counts.sum(),
        join_keys[pair_counts.argmax()],
        pair_counts.max(),
    )
    assert size.cells_estimate == pytest.approx(
        run_sql(products.SPARSE_PRODUCT_SQL, tables).num_rows, rel=0.05
    )


def test_approximate_nearest_neighbors_meet_recall_threshold(spark, tables):
    ids, x = load_dense_x(tables)
    ids, x = ids[x.any(axis=1)], x[x.any(axis=1)]
    normalized = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 3 * np.eye(len(ids))
    i, _, neighbor, cosine = map(
        np.array,
        zip(*collect_sorted_tuples(similarity.nearest_rows_approximate(spark, tables))),
    )
    i = ids.searchsorted(i)
    neighbor = ids.searchsorted(neighbor)
    assert_allclose(cosine, cosines[i, neighbor], atol=1e-9)
    assert np.sum(cosine >= np.sort(cosines)[i, -10] - 1e-9) >= 0.8 * 10 * len(ids)


def test_ridge_regression_matches_numpy(spark, tables):
    labeled_sql = "FROM x_rows JOIN (SELECT DISTINCT i, v FROM vector_cells WHERE vector_name = 'target') USING (i)"
    _, x, target = columns(
        f"WITH {inputs.DENSE_MATRICES_SQL} {labeled_sql} WHERE isfinite(v)", tables
    )
    design_matrix = np.block(
        [[np.ones((len(x), 1)), x], [np.zeros((32, 1)), np.eye(32)]]
    )
    expected = np.linalg.lstsq(design_matrix, np.r_[target, np.zeros(32)])[0]
    assert_allclose(
        collect_sorted_tuples(models.least_squares_fit(spark, tables)),
        list(enumerate(expected, -1)),
        atol=1e-9,
    )


def test_qr_r_factor_matches_cholesky_of_gram_matrix(spark, tables):
    _, x = load_dense_x(tables)
    assert_allclose(
        to_numpy(models.tall_qr(spark, tables)),
        np.linalg.cholesky(x.T @ x).T,
        atol=1e-9,
    )


def test_principal_components(spark, tables):
    covariance = np.cov(load_dense_x(tables)[1].T)
    components = np.array(
        collect_sorted_tuples(models.principal_components(spark, tables))
    ).reshape(5, 32, 4)
    loadings = components[:, :, 2]
    variances = components[:, 0, 3]
    assert_allclose(variances, np.linalg.eigvalsh(covariance)[::-1][:5])
    assert_allclose(loadings @ covariance @ loadings.T, np.diag(variances), atol=1e-9)
    assert_array_equal(loadings.max(axis=1), np.abs(loadings).max(axis=1))


def test_row_clusters_converge(spark, tables):
    ids, x = load_dense_x(tables)
    i, cluster, sq_distance = map(
        np.array, zip(*collect_sorted_tuples(models.row_clusters(spark, tables)))
    )
    assert_array_equal(i, ids)
    assert set(cluster) == set(range(12))
    centroid_sq_distances = np.array(
        [((x - x[cluster == k].mean(axis=0)) ** 2).sum(axis=1) for k in range(12)]
    )
    assert_allclose(
        sq_distance, centroid_sq_distances[cluster, np.arange(len(x))], atol=1e-9
    )
    assert centroid_sq_distances.min(axis=0).sum() >= 0.99 * sq_distance.sum()


def test_sparse_least_squares_meets_residual_tolerance(spark, tables):
    a, row_ids, col_ids = load_sparse_a(tables)
    y = dict(zip(*columns(f"WITH {inputs.VECTORS_SQL} FROM y_vector", tables)))
    y = np.array([y.get(i, 0.0) for i in row_ids])
    j, z = np.array(collect_sorted_tuples(models.sparse_least_squares(spark, tables))).T
    assert_array_equal(j, col_ids)
    assert np.linalg.norm(a.T @ (a @ z - y) + 100 * z) <= 1e-4 * np.linalg.norm(a.T @ y)


def test_singular_values_match_numpy(spark, tables):
    expected = np.linalg.svd(load_sparse_a(tables)[0], compute_uv=False)[:5]
    assert_allclose(
        collect_sorted_tuples(models.truncated_svd(spark, tables)),
        list(enumerate(expected, 1)),
        rtol=0.01,
    )


def test_nmf_error_reduction_is_close_to_svd_optimum(spark, tables):
    a, row_ids, col_ids = load_sparse_a(tables)
    factors = np.array(
        [
            row[1:]
            for row in collect_sorted_tuples(models.nonnegative_factors(spark, tables))
        ]
    ).reshape(-1, 4, 3)
    assert_array_equal(factors[:, 0, 0], np.r_[row_ids, col_ids])
    u, v = np.split(factors[:, :, 2], [len(row_ids)])
    error_reduction = (a**2).sum() - ((np.abs(a) - u @ v.T) ** 2).sum()
    assert min(u.min(), v.min()) >= 0
    assert (
        error_reduction
        >= 0.85 * (np.linalg.svd(np.abs(a), compute_uv=False)[:4] ** 2).sum()
    )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, tables):
    delays_sql = f"""
        WITH {inputs.IMPRESSIONS_SQL}
        SELECT ad_id, list(delay ORDER BY delay) FROM (
            SELECT ad_id, min(epoch_us(clicked_at) - epoch_us(shown_at)) / 1e6 AS delay
            FROM shown JOIN click_log USING (impression_id) WHERE clicked_at >= shown_at GROUP BY ad_id, impression_id)
        GROUP BY ad_id"""
    delays_by_ad = dict(zip(*run_sql(delays_sql, tables).to_pydict().values()))
    quantile_rows = clicks.click_delay_quantiles(spark, tables).collect()
    assert {row.ad_id: row.n_delays for row in quantile_rows} == {
        ad: len(values) for ad, values in delays_by_ad.items()
    }
    for ad_id, n, *quantiles in quantile_rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.array(delays_by_ad[ad_id]) == value) + 1
            assert np.abs(ranks - probability * n).min() <= 0.01 * n + 1


def test_click_model_beats_base_rate_on_held_out_week(spark, sample_tables):
    split_sql = f"""
        WITH {inputs.IMPRESSIONS_SQL}
        SELECT impression_id, clicked, shown_at::DATE > max(shown_at::DATE) OVER () - 7
        FROM shown WHERE shown_at IS NOT NULL ORDER BY 1"""
    ids, labels, is_held_out = columns(split_sql, sample_tables)
    scored_ids, clicked, probability = np.array(
        collect_sorted_tuples(clicks.click_model(spark, sample_tables))
    ).T
    assert_array_equal([scored_ids, clicked], [ids[is_held_out], labels[is_held_out]])

    def log_loss(p):
        return -np.mean(np.log(np.where(clicked, p, 1 - p)))

    assert log_loss(probability) < 0.98 * log_loss(labels[~is_held_out].mean())


def test_recommendations_exclude_ads_already_shown_for_referrer(spark, sample_tables):
    shown_sql = f"WITH {inputs.IMPRESSIONS_SQL} SELECT referrer, ad_id FROM rates WHERE referrer || ad_id IS NOT NULL"
    referrers, ads = columns(shown_sql, sample_tables)
    recommendations = clicks.ad_recommendations(spark, sample_tables).collect()
    assert not {(row.referrer, row.ad_id) for row in recommendations} & set(
        zip(referrers, ads)
    )
    assert (
        len(recommendations)
        == np.minimum(
            len(set(ads)) - np.unique(referrers, return_counts=True)[1], 5
        ).sum()
    )


EMPTY_INPUT_ROW_COUNTS = {
    text_files.random_vector_job: 0,
    text_files.random_matrix_job: 0,
    text_files.keyed_sorted_export: 0,
    products.approximate_product: 1024,
    products.random_projection: 0,
    diagnostics.product_size_estimate: 1,
    similarity.nearest_rows_approximate: 0,
    models.least_squares_fit: 0,
    models.tall_qr: 0,
    models.principal_components: 0,
    models.row_clusters: 0,
    models.sparse_least_squares: 0,
    models.truncated_svd: 5,
    models.nonnegative_factors: 0,
    clicks.click_delay_quantiles: 0,
    clicks.click_model: 0,
    clicks.ad_recommendations: 0,
}


@pytest.mark.parametrize(
    "query", EMPTY_INPUT_ROW_COUNTS, ids=lambda query: query.__name__
)
def test_row_count_on_empty_tables(spark, empty_tables, query):
    assert len(query(spark, empty_tables).collect()) == EMPTY_INPUT_ROW_COUNTS[query]
