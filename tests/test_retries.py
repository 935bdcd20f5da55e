"""Tests that results are unchanged when a task fails after emitting its rows and is retried."""

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import TaskContext

from matrixframe.jobs.exports import export_sorted
from matrixframe.operators.sparse import matmul_entries
from matrixframe.operators.tall import column_moments
from matrixframe.plans.workspace import materialize_with_count
from tests.support import (
    entries_of,
    rows_of,
    make_skewed_sparse_matrix,
    to_numpy,
    collect_sorted_tuples,
)


def inject_task_failure(df):
    def yield_then_fail(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise RuntimeError("lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_materialized_row_count_is_correct_after_task_retry(spark):
    materialized_df, row_count = materialize_with_count(
        inject_task_failure(spark.range(100_000, numPartitions=2))
    )
    assert row_count == materialized_df.count() == 100_000


def test_sliced_matmul_is_correct_after_task_retry(spark, as_if_large):
    matrix = make_skewed_sparse_matrix(30, 0)
    entries_df = inject_task_failure(entries_of(spark, matrix))
    assert_array_equal(
        to_numpy(matmul_entries(entries_df, entries_df)), matrix @ matrix
    )


def test_tree_reduction_is_correct_after_task_retry(spark):
    matrix = np.random.default_rng(0).standard_normal((100, 3))
    count, _, scatter = column_moments(inject_task_failure(rows_of(spark, matrix)), 3)
    assert_allclose(scatter / (count - 1), np.cov(matrix.T))


def test_sorted_export_is_correct_after_task_retry(spark, tmp_path):
    records_df = spark.range(1_000).selectExpr("id % 3 AS key", "double(id) AS v")
    export = export_sorted(
        inject_task_failure(records_df), "key", "v", str(tmp_path / "out")
    )
    assert collect_sorted_tuples(export.rows) == [
        (pos, *record) for pos, record in enumerate(collect_sorted_tuples(records_df))
    ]
