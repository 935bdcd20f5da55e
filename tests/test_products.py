"""Tests that compare the dense, packed, sparse and tall-and-skinny matrix products with NumPy and with each other."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from matrixframe.operators import (
    dense,
    estimates,
    generate,
    packed,
    reshape,
    sparse,
    tall,
    verify,
)
from matrixframe.operators.layouts import to_entries, to_segments
from tests.support import (
    ENTRIES_SCHEMA,
    entries_of,
    make_df,
    rows_of,
    make_skewed_sparse_matrix,
    to_numpy,
    collect_sorted_tuples,
)


def uniform(*shape, seed=0):
    return np.random.default_rng(seed).uniform(-5, 5, shape)


def test_packed_dense_and_sparse_products_match_numpy(spark):
    a, b = uniform(7, 5), uniform(5, 9, seed=1)
    pairs_df = packed.pair_rows_with_columns(rows_of(spark, a), rows_of(spark, b))
    assert_allclose(
        to_numpy(packed.matmul_packed(pairs_df.select("pos", "a", "b"), n_cols=9)),
        a @ b,
    )
    assert_allclose(to_numpy(dense.matmul(rows_of(spark, a), rows_of(spark, b))), a @ b)
    assert_allclose(
        to_numpy(sparse.matmul_entries(entries_of(spark, a), entries_of(spark, b))),
        a @ b,
    )


@pytest.mark.parametrize(
    "vec", ["vec", "cast(vec AS array<float>)", "cast(vec AS array<int>)"]
)
def test_generated_rows_and_narrower_numeric_types_multiply_as_doubles(spark, vec):
    rows_df = generate.random_matrix(spark, 6, 6).selectExpr(
        "int(i) AS i", f"{vec} AS vec"
    )
    matrix = to_numpy(rows_df)
    assert_allclose(
        to_numpy(dense.matmul(rows_df, rows_df)), matrix @ matrix, rtol=1e-12
    )
    assert_allclose(
        to_numpy(tall.multiply_by_local_matrix(rows_df, matrix)),
        matrix @ matrix,
        rtol=1e-12,
    )
    assert_allclose(
        to_numpy(tall.gram_matrix(rows_df, 6)), matrix.T @ matrix, rtol=1e-12
    )


@pytest.mark.parametrize("shape", [(11, 13, 9), (90, 2, 3), (1, 17, 1), (2, 1, 70)])
def test_tiled_matmul_handles_arbitrary_shapes(spark, shape):
    a = uniform(*shape[:2])
    b = uniform(*shape[1:], seed=1)
    assert_allclose(
        to_numpy(dense.matmul(rows_of(spark, a), rows_of(spark, b), side=4)), a @ b
    )


def test_nan_and_infinity_propagate_only_to_dependent_cells(spark):
    a, b = uniform(6, 5), uniform(5, 6, seed=1)
    a[0, 4], a[1, 0], a[2, 1], b[1, 5] = np.nan, np.inf, 0.0, -np.inf
    with np.errstate(invalid="ignore"):
        expected = (a[:, :, None] * b).sum(axis=1)
    assert_allclose(
        to_numpy(dense.matmul(rows_of(spark, a), rows_of(spark, b), side=4)), expected
    )


RAGGED_ROWS = st.dictionaries(
    st.integers(0, 7), st.lists(st.integers(-3, 3).map(float), min_size=1, max_size=8)
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(a=RAGGED_ROWS, b=RAGGED_ROWS)
def test_ragged_and_missing_rows_yield_only_cells_with_contributing_terms(
    shared_session, a, b
):
    expected = {}
    for i, row in a.items():
        for k, left in enumerate(row):
            for j, right in enumerate(b.get(k, [])):
                expected[i, j] = expected.get((i, j), 0.0) + left * right
    tiling = dense.Tiling(3, {"a_rows": 8, "a_cols": 8, "b_cols": 8})
    left, right = (
        tiling.split(rows_of(shared_session, rows.values(), rows)) for rows in (a, b)
    )
    assert collect_sorted_tuples(to_entries(tiling.multiply(left, right))) == sorted(
        (*cell, v) for cell, v in expected.items()
    )


def test_grouped_matmul_supports_different_shapes_per_group(spark, as_if_large):
    operands = {
        0: (uniform(9, 6), uniform(6, 10)),
        1: (uniform(2, 3, seed=1), uniform(3, 1, seed=2)),
    }
    a_df, b_df = (
        rows_of(spark, operands[0][side])
        .selectExpr("0 AS job", "*")
        .union(rows_of(spark, operands[1][side]).selectExpr("1", "*"))
        for side in (0, 1)
    )
    product_df = dense.matmul(a_df, b_df, by=["job"], side=4)
    for job, (left, right) in operands.items():
        assert_allclose(to_numpy(product_df.where(f"job = {job}")), left @ right)


def test_shape_mismatch_raises_value_error(spark):
    wide_df = rows_of(spark, uniform(2, 3))
    for operator in (dense.matmul, packed.pair_rows_with_columns):
        with pytest.raises(ValueError, match="mismatch"):
            operator(wide_df, wide_df)


def test_segments_of_known_shape_multiply_without_conversion_to_rows(spark):
    a, b = uniform(3, 300), uniform(300, 140, seed=1)
    tiling = dense.Tiling.for_shape(spark, 3, 300, 140)
    left_df, right_df = (
        to_segments(entries_of(spark, matrix), tiling.side) for matrix in (a, b)
    )
    assert_allclose(to_numpy(tiling.multiply(left_df, right_df)), a @ b)


def test_matrix_power(spark):
    a = uniform(6, 6)
    assert_allclose(
        to_numpy(dense.matrix_power(rows_of(spark, a), 5, side=4)),
        np.linalg.matrix_power(a, 5),
    )


def test_packing_matches_hstack_of_repeated_rows_and_tiled_columns(spark):
    a_df = rows_of(spark, uniform(3, 2))
    b_df = rows_of(spark, uniform(2, 4, seed=1))
    stacked_df = reshape.hstack(
        reshape.repeat_rows(a_df, 4), reshape.tile_rows(reshape.transpose(b_df), 3)
    )
    assert collect_sorted_tuples(
        packed.pair_rows_with_columns(a_df, b_df).selectExpr("pos", "concat(a, b)")
    ) == collect_sorted_tuples(stacked_df)


@pytest.mark.parametrize("numbers_per_unit", [1, 8, 50])
def test_pairs_are_ordered_for_any_unit_size(spark, monkeypatch, numbers_per_unit):
    monkeypatch.setattr(packed, "_NUMBERS_PER_UNIT", numbers_per_unit)
    pairs_df = packed.pair_rows_with_columns(
        rows_of(spark, uniform(9, 3)), rows_of(spark, uniform(3, 7))
    )
    assert [row.pos for row in pairs_df.collect()] == list(range(63))


def test_sparse_products_handle_hot_key_on_both_sides(spark, as_if_large):
    a = make_skewed_sparse_matrix(40, 0)
    b = make_skewed_sparse_matrix(40, 1)
    x = uniform(40, 3)
    a_df = entries_of(spark, a)
    x_df = rows_of(spark, x)
    assert_array_equal(
        to_numpy(sparse.matmul_entries(a_df, entries_of(spark, b))), a @ b
    )
    assert_allclose(to_numpy(sparse.times_rows(a_df, x_df, 3)), a @ x)
    matvec_df = sparse.times_vector(a_df, x_df.selectExpr("i", "vec[0] AS v"))
    assert_allclose([v for _, _, v in collect_sorted_tuples(matvec_df)], a @ x[:, 0])
    masked_df = sparse.masked_product(a_df, x_df, x_df, 3).selectExpr(
        "i", "j", "dot AS v"
    )
    assert_allclose(to_numpy(masked_df), (x @ x.T) * (a != 0))


def test_duplicate_entries_on_both_sides_are_summed_before_multiplying(spark):
    duplicates_df = spark.range(1_000_000).selectExpr("7L AS i", "7L AS j", "1d AS v")
    assert collect_sorted_tuples(
        sparse.matmul_entries(duplicates_df, duplicates_df)
    ) == [(7, 7, 1e12)]


def test_identical_rows_yield_identical_products_across_partitions(spark):
    matrix = np.tile(uniform(1, 37), (101, 1))
    weights = uniform(37, 5, seed=1)
    product = to_numpy(
        tall.multiply_by_local_matrix(rows_of(spark, matrix).repartition(7), weights)
    )
    assert (product == product[0]).all()
    assert_allclose(product, matrix @ weights)


def test_covariances_are_stable_with_large_offset_and_detect_constant_columns(spark):
    matrix = np.c_[uniform(200, 2), np.full(200, 0.1)]
    stats_by_pair = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            tall.column_covariances(rows_of(spark, matrix + [1e9, 0, 0]), 3)
        )
    }
    assert stats_by_pair[0, 1] == pytest.approx(
        (np.cov(matrix.T)[0, 1], np.corrcoef(matrix[:, :2].T)[0, 1]), abs=1e-6
    )
    assert stats_by_pair[0, 2] == stats_by_pair[2, 2] == (0.0, None)


def test_sampled_product_is_within_error_bound_with_high_norm_rows(spark):
    x = uniform(6_000, 4) * np.where(np.arange(6_000) % 1_000 == 0, 40, 1)[:, None]
    y = x[:, :3] + uniform(6_000, 3, seed=1)
    x_df = rows_of(spark, x)
    estimate = to_numpy(
        estimates.estimate_transposed_product(
            x_df.union(x_df), rows_of(spark, y), 4, 3, samples=400
        )
    )
    error = np.linalg.norm(estimate - x.T @ y) / (np.linalg.norm(x) * np.linalg.norm(y))
    assert 0 < error < 1 / np.sqrt(400)


def test_size_estimate_for_product_much_larger_than_operands(spark):
    a_df = spark.range(300).selectExpr(
        "id AS i", "explode(array(0L, 1L)) AS j", "1d AS v"
    )
    b_df = spark.range(50_000).selectExpr(
        "explode(array(0L, 1L)) AS i", "id AS j", "1d AS v"
    )
    size = estimates.estimate_product_size(a_df, b_df).first()
    assert size[:3] == (30_000_000, 0, 15_000_000)
    assert size.cells_estimate == pytest.approx(15_000_000, rel=0.03)


def test_compare_counts_and_writes_mismatches(spark, tmp_path):
    common_entries = [(0, 0, np.nan), (0, 1, np.inf)]
    expected_df = make_df(
        spark,
        ENTRIES_SCHEMA,
        [*common_entries, (1, 0, 3.0), (1, 1, 4.0), (2, 2, np.inf), (3, 3, 1e-9)],
    )
    actual_df = make_df(
        spark,
        ENTRIES_SCHEMA,
        [*common_entries, (1, 0, 3.00001), (1, 1, 4.5), (2, 2, -np.inf), (4, 4, 0.25)],
    )
    assert collect_sorted_tuples(verify.compare(actual_df, expected_df)) == [
        (7, 1, 1, 3, 0.5)
    ]
    assert collect_sorted_tuples(
        verify.compare(actual_df, expected_df, mismatches_path=str(tmp_path / "wrong"))
    ) == [(7, 1, 1, 3, 0.5)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "wrong")).drop("error")
    ) == [
        (1, 1, 4.5, 4.0),
        (2, 2, -np.inf, np.inf),
        (4, 4, 0.25, None),
    ]


def test_randomized_check_detects_errors_that_cancel_in_row_sum(spark):
    a = make_skewed_sparse_matrix(30, 0)
    b = make_skewed_sparse_matrix(30, 1)
    corrupted_product = a @ b + 1e-7
    corrupted_product[3, 0] += 0.01
    corrupted_product[3, 5] -= 0.01
    corrupted_product[8] = 0
    row_flags_df = verify.find_suspect_rows(
        *(entries_of(spark, matrix) for matrix in (a, b, corrupted_product)),
        tolerance=0.005,
    )
    assert collect_sorted_tuples(row_flags_df) == [(i, i in (3, 8)) for i in range(30)]
