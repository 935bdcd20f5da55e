"""Tests for vector products, layout conversions, reshaping and random data generation."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.errors import PySparkException

from matrixframe.operators import generate, layouts, reshape, vectors
from tests.support import (
    ENTRIES_SCHEMA,
    entries_of,
    make_df,
    rows_of,
    to_numpy,
    collect_sorted_tuples,
)

A = np.array([[1.0, 2.0], [3.0, 4.0]])
B = np.array([[5.0, 6.0], [7.0, 8.0]])
WIDE_MATRIX = np.array([[1.0, 0.0, 2.0], [0.0, 3.0, -1.0]])


def test_dot_sums_elementwise_products(spark):
    pairs_df = make_df(spark, "x double, y int", [(0.1, 4), (3.0, 5), (4.0, 4)])
    assert collect_sorted_tuples(
        vectors.elementwise_product(pairs_df).select("product")
    ) == [(0.4,), (15.0,), (16.0,)]
    assert vectors.dot(pairs_df).first().dot == pytest.approx(31.4)
    assert vectors.dot(pairs_df.limit(0)).first().dot == 0.0


def test_dot_raises_on_null(spark):
    with pytest.raises(PySparkException, match="null in x or y"):
        vectors.dot(
            make_df(spark, "x double, y double", [(1.0, 2.0), (None, 3.0)])
        ).collect()


def test_split_halves_drops_unpaired_last_element_before_row_dot(spark):
    records_df = make_df(
        spark, "fields array<double>", [([1.0, 2.0, 3.0, 4.0, 5.0],), ([7.0],)]
    )
    products_df = vectors.row_dot(vectors.split_halves(records_df, "fields"))
    assert collect_sorted_tuples(products_df.select("a", "b", "dot")) == [
        ([], [], 0.0),
        ([1.0, 2.0], [3.0, 4.0], 11.0),
    ]


def test_row_dot_raises_on_length_mismatch(spark):
    with pytest.raises(PySparkException, match="differ in length"):
        vectors.row_dot(
            make_df(spark, "a array<double>, b array<double>", [([1.0], [1.0, 2.0])])
        ).collect()


def test_column_extracts_matrix_column_as_vector(spark):
    assert collect_sorted_tuples(vectors.column(rows_of(spark, A), 1)) == [
        (0, 2.0),
        (1, 4.0),
    ]


def test_to_rows_sums_duplicates_and_zero_fills_missing_entries(spark):
    entries_df = make_df(
        spark, ENTRIES_SCHEMA, [(0, 3, 1.0), (0, 1, 2.0), (0, 3, 0.5), (4, 0, 7.0)]
    )
    assert collect_sorted_tuples(layouts.to_rows(entries_df, width=5)) == [
        (0, [0, 2, 0, 1.5, 0]),
        (4, [7, 0, 0, 0, 0]),
    ]


def test_segments_round_trip(spark):
    matrix = np.arange(1.0, 22.0).reshape(3, 7)
    segments_df = layouts.split_rows(rows_of(spark, matrix), 3)
    assert collect_sorted_tuples(segments_df) == collect_sorted_tuples(
        layouts.to_segments(entries_of(spark, matrix), 3)
    )
    assert_array_equal(to_numpy(segments_df), matrix)
    assert collect_sorted_tuples(layouts.concat_segments(segments_df)) == list(
        enumerate(matrix.tolist())
    )


def test_to_sparse_rows_keeps_long_row_in_single_record(spark):
    entries_df = spark.range((1 << 20) + 1).selectExpr(
        "0L AS i", "id * 100 AS j", "1d AS v"
    )
    assert collect_sorted_tuples(
        layouts.to_sparse_rows(entries_df).selectExpr("size(cols)", "cols[1]")
    ) == [((1 << 20) + 1, 100)]


def test_to_sparse_chunks_splits_only_oversized_rows(spark):
    entries = [(0, j, float(j)) for j in range(-2, 8)] + [(1, 100, 1.0), (1, 0, 2.0)]
    chunks_df = layouts.to_sparse_chunks(
        make_df(spark, ENTRIES_SCHEMA, entries), max_cells=4
    )
    assert collect_sorted_tuples(chunks_df.drop("vals")) == [
        (0, 0, 10, [-2, -1]),
        (0, 2, 10, [0, 1, 2, 3]),
        (0, 6, 10, [4, 5, 6, 7]),
        (1, 0, 2, [0, 100]),
    ]


@pytest.mark.parametrize("layout", [rows_of, entries_of])
def test_transpose_preserves_layout(spark, layout):
    transposed_df = reshape.transpose(layout(spark, WIDE_MATRIX))
    assert transposed_df.columns == layout(spark, WIDE_MATRIX).columns
    assert_array_equal(to_numpy(transposed_df), WIDE_MATRIX.T)


def test_transpose_in_strips_splits_long_rows_into_bounded_chunks(spark):
    chunks_df = reshape.transpose_in_strips(
        rows_of(spark, WIDE_MATRIX.T, [0, 3, 4]), strip=4
    )
    assert collect_sorted_tuples(chunks_df) == [
        (0, 0, [0, 3], [1, 0]),
        (0, 4, [4], [2]),
        (1, 0, [0, 3], [0, 3]),
        (1, 4, [4], [-1]),
    ]


def test_repeat_tile_and_stack_match_numpy(spark):
    a, b = rows_of(spark, A), rows_of(spark, B)
    assert_array_equal(to_numpy(reshape.repeat_rows(a, 2)), np.repeat(A, 2, axis=0))
    assert_array_equal(to_numpy(reshape.tile_rows(a, 3)), np.tile(A, (3, 1)))
    assert_array_equal(to_numpy(reshape.hstack(a, b)), np.hstack([A, B]))
    assert_array_equal(to_numpy(reshape.vstack(a, b)), np.vstack([A, B]))
    assert_array_equal(
        to_numpy(reshape.vstack(a, b, top_rows=3)), np.vstack([A, [0, 0], B])
    )


@pytest.mark.parametrize("operator", [reshape.repeat_rows, reshape.tile_rows])
def test_repeat_and_tile_reject_counts_below_one(spark, operator):
    with pytest.raises(ValueError, match="at least 1"):
        operator(rows_of(spark, A), 0)


def test_hstack_raises_on_unmatched_rows_or_drops_them_when_not_strict(spark):
    a = rows_of(spark, A)
    b = rows_of(spark, B, [1, 2])
    assert collect_sorted_tuples(reshape.hstack(a, b, strict=False)) == [
        (1, [3, 4, 5, 6])
    ]
    assert collect_sorted_tuples(reshape.unmatched_rows(a, b)) == [
        (0, "left"),
        (2, "right"),
    ]
    with pytest.raises(PySparkException, match="only one of the matrices"):
        reshape.hstack(a, b).collect()


def test_union_operands_offsets_right_operand(spark):
    union_df = reshape.union_operands(rows_of(spark, A), rows_of(spark, B), offset=10)
    assert collect_sorted_tuples(union_df.select("operand", "slot")) == [
        ("A", 0),
        ("A", 1),
        ("B", 10),
        ("B", 11),
    ]


def test_random_data_depends_on_seed_but_not_on_partitioning(spark, monkeypatch):
    matrix = to_numpy(generate.random_matrix(spark, 40, 3))
    pairs = collect_sorted_tuples(generate.random_vector_pairs(spark, 50))
    monkeypatch.setattr(generate, "_NUMBERS_PER_TASK", (1, 4))
    assert_array_equal(to_numpy(generate.random_matrix(spark, 40, 3)), matrix)
    assert collect_sorted_tuples(generate.random_vector_pairs(spark, 50)) == pairs
    assert not np.any(to_numpy(generate.random_matrix(spark, 40, 3, seed=1)) == matrix)
    assert not set(
        collect_sorted_tuples(generate.random_vector_pairs(spark, 50, seed=1))
    ) & set(pairs)
