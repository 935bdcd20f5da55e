"""Tests for the side outputs and physical plans of the queries."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from matrixframe.queries import (
    clicks,
    inputs,
    models,
    products,
    reshaping,
    similarity,
    text_files,
    updates,
)
from tests.support import get_physical_plan, run_sql, collect_sorted_tuples


def read_stored_matrix(path) -> np.ndarray:
    return np.array(pq.read_table(path).sort_by("i")["vec"].to_pylist())


@pytest.fixture
def x(sample_tables):
    rows = run_sql(
        f"WITH {inputs.DENSE_MATRICES_SQL} FROM x_rows ORDER BY i", sample_tables
    )
    return np.array(rows["vec"].to_pylist())


def test_transpose_is_written_in_row_major_order(spark, odd_tables, tmp_path):
    cells_df = reshaping.dense_transpose(spark, odd_tables, str(tmp_path / "out"))
    chunks = [
        chunk
        for part_file in sorted(tmp_path.glob("out/part-*"))
        for chunk in pq.read_table(part_file).to_pylist()
    ]
    assert [
        (chunk["i"], j) for chunk in chunks for j in chunk["cols"]
    ] == collect_sorted_tuples(cells_df.select("i", "j"))


def test_stack_side_by_side_reports_unmatched_row_indices(spark, odd_tables, tmp_path):
    reshaping.stack_side_by_side(spark, odd_tables, str(tmp_path / "out"))
    unmatched_sql = "SELECT i FROM kept WHERE matrix_name IN ('X', 'Y') GROUP BY i HAVING count(*) = 1 ORDER BY i"
    expected = run_sql(f"WITH {inputs.DENSE_MATRICES_SQL} {unmatched_sql}", odd_tables)
    assert pq.read_table(tmp_path / "out").sort_by("i")["i"].equals(expected["i"])


def test_qr_writes_q_with_orthonormal_columns_spanning_x(
    spark, sample_tables, tmp_path, x
):
    models.tall_qr(spark, sample_tables, str(tmp_path / "out"))
    q = read_stored_matrix(tmp_path / "out")
    assert_allclose(q.T @ q, np.eye(32), atol=1e-12)
    assert_allclose(q @ np.triu(q.T @ x), x, atol=1e-10)


def test_pca_writes_projection_of_every_centered_row(spark, sample_tables, tmp_path, x):
    components_df = models.principal_components(
        spark, sample_tables, str(tmp_path / "out")
    )
    loadings = np.array(collect_sorted_tuples(components_df))[:, 2].reshape(5, 32)
    assert_allclose(
        read_stored_matrix(tmp_path / "out"),
        (x - x.mean(axis=0)) @ loadings.T,
        atol=1e-10,
    )


def test_svd_writes_orthonormal_singular_vectors(spark, odd_tables, tmp_path):
    models.truncated_svd(spark, odd_tables, str(tmp_path))
    for side in ("left", "right"):
        vectors = read_stored_matrix(tmp_path / f"{side}-singular-vectors")
        assert_allclose(vectors.T @ vectors, np.eye(5), atol=1e-10)


def test_product_refresh_is_idempotent(spark, odd_tables, tmp_path):
    assert not updates.product_refresh(spark, odd_tables, str(tmp_path)).isEmpty()
    assert updates.product_refresh(spark, odd_tables, str(tmp_path)).isEmpty()


EXPECTED_SHUFFLE_COUNTS = {
    products.quantity_discount_dot: 1,
    products.random_projection: 0,
    products.embedding_gram_matrix: 1,
    products.cellwise_sum_and_product: 1,
    products.row_dot_products: 2,
    products.sparse_product: 3,
    reshaping.sparse_transpose: 1,
    similarity.probe_top_rows: 1,
    text_files.operand_shape_report: 1,
    clicks.click_attribution: 2,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_has_expected_shuffle_count(spark, sample_tables, query):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_physical_plan(query(spark, sample_tables)),
                re.M,
            )
        )
        == EXPECTED_SHUFFLE_COUNTS[query]
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_tables):
    assert "EqualTo(operand,A)" in get_physical_plan(
        products.sparse_times_vector(spark, sample_tables)
    )
    assert "referrer" not in get_physical_plan(
        clicks.daily_click_rates(spark, sample_tables)
    )
