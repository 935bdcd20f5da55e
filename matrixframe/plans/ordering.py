"""Distributed sorting, row numbering and ranking that avoid processing an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_and_release,
)


def with_row_number(
    rows: DataFrame,
    name: str,
    *,
    group: Sequence[str],
    block: Sequence[str],
    order: str,
) -> DataFrame:
    """Add column ``name`` with the zero-based row number per group, ordered by ``block`` and then the unique ``order``.

    Blocks must be bounded in size. Where ``order`` is contiguous within a block, the row number is computed from an
    offset; only blocks with gaps are shuffled. The input is scanned more than once.
    """
    keys = [*group, *block]
    block_stats_df = rows.groupBy(*keys).agg(
        expr("count(*) AS _size"),
        expr(f"min(`{order}`) AS _first"),
        expr(f"max(`{order}`) - min(`{order}`) >= count(*) AS _gaps"),
    )
    offsets_df = _compute_block_offsets(block_stats_df, group, block)
    offsets_df, stats = materialize_with_metrics(
        offsets_df, size=Lookup.measure(offsets_df), gaps=F.max("_gaps")
    )
    joined_df = Lookup(offsets_df, keys, stats["size"]).join(rows, spread_by=order)
    numbered_df = joined_df.where("NOT _gaps").withColumn(
        name, expr(f"`{order}` - _first + _start")
    )
    if stats["gaps"]:
        index_in_block = row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1
        numbered_df = numbered_df.union(
            joined_df.where("_gaps").withColumn(name, col("_start") + index_in_block)
        )
    return numbered_df.drop("_first", "_gaps", "_start")


def with_running_total(
    rows: DataFrame,
    name: str,
    amount: str,
    *,
    group: Sequence[str],
    block: Sequence[str],
    order: str,
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``amount`` per group, ordered by ``block``, then ``order``.

    Blocks must be bounded in size because each is summed in a single task. The input is scanned twice.
    """
    keys = [*group, *block]
    offsets_df = _compute_block_offsets(
        rows.groupBy(*keys).agg(F.sum(amount).alias("_size")), group, block
    )
    local_sums_df = rows.withColumn(
        name, _exclusive_prefix_sum(amount, Window.partitionBy(*keys).orderBy(order))
    )
    return (
        local_sums_df.join(offsets_df, keys)
        .withColumn(name, expr(f"`{name}` + _start"))
        .drop("_start")
    )


def with_offset(
    rows: DataFrame, name: str, amount: str, order: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the global exclusive prefix sum of ``amount``, ordered by the unique ``order``.

    Range partitioning handles any distribution of values, and only one total per range is sent to a single task.
    The result is materialized.
    """
    ranged_df = materialize_and_release(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offsets_df = _compute_block_offsets(
        ranged_df.groupBy("_range").agg(F.sum(amount).alias("_size")), [], ["_range"]
    )
    local_sums_df = ranged_df.withColumn(
        name,
        _exclusive_prefix_sum(amount, Window.partitionBy("_range").orderBy(*order)),
    )
    global_sums_df = local_sums_df.join(broadcast(offsets_df), "_range").withColumn(
        name, expr(f"`{name}` + _start")
    )
    return materialize_and_release(global_sums_df.drop("_range", "_start"), ranged_df)


def _compute_block_offsets(
    sizes_df: DataFrame, group: Sequence[str], block: Sequence[str]
) -> DataFrame:
    """Compute each block's start offset. Only this step sorts an entire group, and it reads just one row per block."""
    return sizes_df.withColumn(
        "_start",
        _exclusive_prefix_sum("_size", Window.partitionBy(*group).orderBy(*block)),
    ).drop("_size")


def _exclusive_prefix_sum(amount: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def sort_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Stable-sort by ``key`` in ascending order, keeping duplicates. A hot key can span multiple partitions."""
    # Materialize the tie-breaker so that a task retry cannot assign different values.
    numbered_df = materialize(rows.withColumn("_tie", monotonically_increasing_id()))
    return numbered_df.orderBy(key, "_tie").drop("_tie")


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based dense rank in column ``place``. Ties share a rank.

    Spark applies the limit in each partition before the shuffle, so a skewed group sends ``k`` rows per partition.
    """
    ranked_df = rows.withColumn(
        "place", dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(f"place <= {k}")
