"""Run NumPy kernels on bounded-size blocks that Spark groups and shuffles."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from matrixframe.functions.arrow import to_matrix
from matrixframe.plans.sizing import MAX_TASKS, get_shuffle_partition_count

Summary = TypeVar("Summary")

# Maximum number of summaries collected to the driver, regardless of the matrix's partition count.
_NUM_BUCKETS = 64

# Consecutive blocks of this size can fill a Python worker's socket buffers in both directions.
_HEAVY_PAIR_BYTES = 4 << 20


def count_heavy_pairs(total_doubles: float, num_pairs: float) -> int:
    """Return how many block pairs need a dedicated task: all of them if the average pair is large, otherwise 0."""
    return (
        math.ceil(num_pairs)
        if 8 * total_doubles >= _HEAVY_PAIR_BYTES * num_pairs
        else 0
    )


def apply_to_block_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    num_heavy_pairs: int = 0,
) -> DataFrame:
    """Cogroup both sides by key and apply ``kernel`` to each group. Either side may be empty; both must fit in memory.

    Both sides need a ``turn`` column that numbers the keys sequentially. Keys are assigned to tasks round-robin in
    that order: they are few and large, so hash partitioning would overload some tasks and leave others idle. Enough
    tasks are used to give each of ``num_heavy_pairs`` keys its own, so large blocks do not queue in a worker's socket.
    """
    num_tasks = min(
        max(get_shuffle_partition_count(left.sparkSession), num_heavy_pairs), MAX_TASKS
    )

    def partition_and_group(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        assigned_df = df.toDF(*df.columns).withColumn(
            "turn", expr(f"int(pmod(turn, {num_tasks}))")
        )
        return assigned_df.repartitionById(num_tasks, "turn").groupBy("turn", *keys)

    return (
        partition_and_group(left)
        .cogroup(partition_and_group(right))
        .applyInArrow(kernel, schema)
    )


def tree_aggregate_rows(
    df: DataFrame,
    summarize: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Summarize each batch of ``vec`` rows and tree-reduce the summaries. Return None for empty input.

    Summaries are NumPy arrays or plain tuples of them, and ``merge`` must be commutative and associative.
    """

    def merge_and_serialize(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        acc = None
        for summary in summaries:
            acc = summary if acc is None else merge(acc, summary)
        if acc is not None:
            yield pa.record_batch({"summary": [pickle.dumps(acc)]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            summarize(to_matrix(batch["vec"])) for batch in batches if batch.num_rows
        )

    def aggregate_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(summary)
            for batch in batches
            for summary in batch["summary"].to_pylist()
        )

    partial_df = df.select("vec").mapInArrow(aggregate_partition, "summary binary")
    bucketed_df = partial_df.selectExpr(
        "summary",
        "spark_partition_id() AS part",
        f"spark_partition_id() % {_NUM_BUCKETS} AS lane",
    )
    merged_df = (
        bucketed_df.repartition("lane")
        .sortWithinPartitions("part")
        .mapInArrow(aggregate_buckets, "summary binary")
    )
    summaries = [pickle.loads(row.summary) for row in merged_df.collect()]
    return reduce(merge, summaries) if summaries else None
