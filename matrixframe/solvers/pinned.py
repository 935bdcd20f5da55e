"""A sparse matrix that is partitioned and cached once, so that repeated products shuffle only vectors."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from matrixframe.functions.numeric import weighted_vector_sum
from matrixframe.operators.reshape import transpose
from matrixframe.plans.sizing import estimate_task_count
from matrixframe.plans.skew import HotKeys
from matrixframe.plans.workspace import (
    release_materialized,
    materialize_with_count,
    materialize_with_metrics,
    step_settings,
)
from matrixframe.session import bind_to_session

# Target minimum and maximum number of cells per task.
_CELLS_PER_TASK = (25_000, 2_000_000)

_log = logging.getLogger(__name__)


class PinnedMatrix:
    """Deduplicated Entries, partitioned by column and cached, with hot columns salted. Created by ``pinned``.

    The cache is only an optimization: lost partitions are recomputed from a materialized table in shared storage.
    """

    def __init__(
        self, cells: DataFrame, num_partitions: int, exit_stack: ExitStack
    ) -> None:
        self.cells = cells
        self._tasks = num_partitions
        self._cleanup = exit_stack
        self._hot = HotKeys.measure(cells, ["j"])
        self._by_column = (
            self._hot.scatter(cells, spread_by="i")
            .repartition(num_partitions, *self._hot.join_keys)
            .persist()
        )
        exit_stack.callback(self._by_column.unpersist)

    @cached_property
    def transposed(self) -> "PinnedMatrix":
        """The transpose, partitioned and cached in the same way."""
        return PinnedMatrix(transpose(self.cells), self._tasks, self._cleanup)

    def times_vector(self, vector: DataFrame) -> DataFrame:
        """Multiply by a Vector. Matrix rows that match none of its components are omitted."""
        return (
            self._terms(vector.selectExpr("i AS j", "v AS x"))
            .groupBy("i")
            .agg(expr("sum(v * x) AS v"))
        )

    def times_rows(self, rows: DataFrame, width: int) -> DataFrame:
        """Multiply by narrow Rows. Matrix rows that match none of them are omitted."""
        terms = self._terms(rows.selectExpr("i AS j", "vec"))
        return terms.groupBy("i").agg(
            weighted_vector_sum("v", "vec", width).alias("vec")
        )

    def column_squares(self) -> DataFrame:
        """Return the sum of squares of each stored column as a Vector."""
        return self.cells.groupBy(expr("j AS i")).agg(expr("sum(v * v) AS v"))

    def _terms(self, operand: DataFrame) -> DataFrame:
        return self._by_column.join(
            self._hot.replicate(operand).hint("shuffle_hash"), self._hot.join_keys
        )


@contextmanager
def pinned(cells: DataFrame) -> Iterator[PinnedMatrix]:
    """Partition and cache deduplicated Entries for the duration of the context. Materialize results before it exits.

    Steps run in an isolated session, with shuffle partitions sized to the matrix and adaptive query execution off:
    every step has the same known plan, so replanning it at each stage would only add latency.
    """
    spark = cells.sparkSession
    materialized, num_cells = materialize_with_count(cells)
    num_partitions = max(estimate_task_count(spark, num_cells, *_CELLS_PER_TASK), 2)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with step_settings(spark, settings) as isolated_session, ExitStack() as exit_stack:
        yield PinnedMatrix(
            bind_to_session(materialized, isolated_session), num_partitions, exit_stack
        )


class IterationState:
    """The materialized state of an iterative algorithm. Each new state releases the previous one."""

    def __init__(self) -> None:
        self._stored: DataFrame | None = None

    def advance(
        self, state_df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next state and return it with the values of the named aggregates."""
        previous = self._stored
        self._stored, metric_values = materialize_with_metrics(
            state_df, rows=count("*"), **metrics
        )
        _log.info("stored a step with %s", metric_values)
        if previous is not None:
            release_materialized(previous)
        return self._stored, metric_values
