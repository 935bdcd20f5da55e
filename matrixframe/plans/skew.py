"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and it cannot predict
the fan-out of a many-to-many join. These joins profile the keys first and salt the hot ones. Profiling scans the key
columns again, so pass scans or materialized DataFrames. It affects only partitioning, never the result.

``spread_by`` names a column that varies among the rows of a key; its hash determines a row's salt bucket.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from matrixframe.plans.sizing import get_shuffle_partition_count, estimate_task_count
from matrixframe.plans.workspace import release_materialized, materialize_with_metrics

# Broadcast threshold for lookup tables, in narrow rows (a few short columns each).
MAX_BROADCAST_ROWS = 500_000

# Every this many bytes of string, binary or nested data count as one extra row towards the broadcast threshold.
_NARROW_ROW_BYTES = 32

# Salting a key with fewer narrow rows than this costs more than it saves.
MIN_SLICE_ROWS = 2_000

# Sampling about this many rows from the smallest salt bucket is enough to detect hot keys.
_SAMPLED_ROWS_PER_BUCKET = 20

_SALT_BUCKETS_PER_TASK = 4

# Minimum and maximum number of row pairs per task.
_PAIRS_PER_TASK = (20_000, 20_000_000)

_log = logging.getLogger(__name__)


def _find_skewed_keys(
    loads_df: DataFrame, min_load: float, **metrics: Column
) -> tuple[pa.Table | None, dict[str, float]]:
    """Return the keys whose ``_load`` exceeds the skew threshold (or None), and the metrics, including ``total``.

    Column ``_shares`` holds each key's load in multiples of the threshold, rounded up. The threshold is at least
    ``total / num_buckets``, so fewer than ``num_buckets`` keys exceed it, regardless of data size. This bounds what
    is collected here and broadcast later.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partition_count(
        loads_df.sparkSession
    )
    materialized_df, stats = materialize_with_metrics(
        loads_df,
        total=expr("coalesce(sum(_load), 0)"),
        heaviest=expr("coalesce(max(_load), 0)"),
        **metrics,
    )
    skew_threshold = max(stats["total"] / num_buckets, min_load)
    skewed_keys = None
    if stats["heaviest"] > skew_threshold:
        salt_count = ceil(col("_load") / skew_threshold).cast("int")
        skewed_keys = (
            materialized_df.where(col("_load") > skew_threshold)
            .withColumn("_shares", salt_count)
            .drop("_load")
            .toArrow()
        )
        _log.info(
            "slicing %d keys; the heaviest has %d of %d",
            skewed_keys.num_rows,
            stats["heaviest"],
            stats["total"],
        )
    release_materialized(materialized_df)
    return skewed_keys, stats


def _assign_salt(spread_by: str, salt_count_col: str) -> Column:
    """Return a salt for each row. Hashing the partition id spreads exact duplicates and is stable across retries."""
    return expr(
        f"pmod(hash(`{spread_by}`, spark_partition_id()), coalesce({salt_count_col}, 1))"
    )


def _explode_salts(salt_count_col: str) -> Column:
    return expr(f"explode(sequence(0, coalesce({salt_count_col}, 1) - 1))")


@dataclass(frozen=True)
class HotKeys:
    """Salting for a many-to-one join: a hot key's rows are salted, and its matching lookup row is replicated."""

    keys: list[str]
    shares: DataFrame | None

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect the hot keys in ``rows``. A small sample is enough to identify them."""
        sample_fraction = min(_SAMPLED_ROWS_PER_BUCKET / MIN_SLICE_ROWS, 1.0)
        counts_df = (
            rows.select(*keys)
            .sample(sample_fraction, seed=0)
            .groupBy(*keys)
            .agg(expr("count(*) AS _load"))
        )
        skewed_keys, _ = _find_skewed_keys(counts_df, MIN_SLICE_ROWS * sample_fraction)
        if skewed_keys is None:
            return cls(list(keys), None)
        # Salt buckets are hash-partitioned, so many small ones balance better. Each costs one copy of the lookup row.
        salt_counts_df = rows.sparkSession.createDataFrame(skewed_keys).withColumn(
            "_shares", expr("_shares * 4")
        )
        return cls(list(keys), broadcast(salt_counts_df))

    @property
    def join_keys(self) -> list[str]:
        """The join keys between the salted rows and the replicated table."""
        return self.keys if self.shares is None else [*self.keys, "_slice"]

    def scatter(self, rows: DataFrame, *, spread_by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the ``spread_by`` column."""
        return self._with_slice(rows, _assign_salt(spread_by, "_shares"))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._with_slice(table, _explode_salts("_shares"))

    def join(
        self, rows: DataFrame, table: DataFrame, how: str = "inner", *, spread_by: str
    ) -> DataFrame:
        """Join ``rows`` with a ``table`` that has one row per key. Supports inner, left, semi and anti joins."""
        return (
            self.scatter(rows, spread_by=spread_by)
            .join(self.replicate(table), self.join_keys, how)
            .drop("_slice")
        )

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.shares is None:
            return df
        return (
            df.join(self.shares, self.keys, "left")
            .withColumn("_slice", salt)
            .drop("_shares")
        )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, with a large ``table`` that has one row per key."""
    return HotKeys.measure(rows, keys).join(rows, table, how, spread_by=spread_by)


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, and its size in narrow rows. Usually, but not always, small."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize a table and measure its size."""
        materialized_df, stats = materialize_with_metrics(
            table, size=cls.measure(table)
        )
        return cls(materialized_df, keys, stats["size"])

    @staticmethod
    def measure(table: DataFrame) -> Column:
        """Return the aggregate expression that computes a table's ``size``."""
        variable_width_cols = (
            name
            for name, dtype in table.dtypes
            if dtype in ("string", "binary") or "<" in dtype
        )
        row_bytes = " + ".join(
            [
                "0",
                *(
                    f"coalesce(octet_length(string(`{name}`)), 0)"
                    for name in variable_width_cols
                ),
            ]
        )
        return expr(f"coalesce(sum(1 + ({row_bytes}) div {_NARROW_ROW_BYTES}), 0)")

    def where(self, condition: str) -> "Lookup":
        """Filter the table by a condition. ``size`` is kept as an upper bound."""
        return replace(self, table=self.table.where(condition))

    def join(self, rows: DataFrame, how: str = "inner", *, spread_by: str) -> DataFrame:
        """Join ``rows`` with the table, using a broadcast join if it is small enough and a salted join otherwise."""
        if self.size <= MAX_BROADCAST_ROWS:
            return rows.join(broadcast(self.table), list(self.keys), how)
        return salted_join(rows, self.table, self.keys, how, spread_by=spread_by)


def with_bounded_salt(
    rows: DataFrame,
    name: str,
    key: str,
    weight: Column,
    max_weight: int,
    *,
    spread_by: str,
) -> DataFrame:
    """Add column ``name`` with a salted key, shared by a key's rows unless their total weight exceeds ``max_weight``.

    Larger keys are split into buckets averaging at most ``max_weight``. The input is scanned more than once.
    """
    salt_counts_df = (
        rows.groupBy(key)
        .agg(ceil(F.sum(weight) / max_weight).alias("_parts"))
        .where("_parts > 1")
    )
    joined_df = Lookup.of(salt_counts_df, [key]).join(rows, "left", spread_by=spread_by)
    salt = pmod(xxhash64(spread_by), coalesce("_parts", lit(1)))
    return joined_df.withColumn(name, xxhash64(key, salt)).drop("_parts")


@dataclass(frozen=True)
class PairGrid:
    """Partitioning for a many-to-many join. A hot key's row pairs are split into a grid, one tile per salt bucket.

    ``expansion`` is the fan-out: output pairs per input row. If it is at most 1, Spark can size the shuffle itself.
    """

    keys: list[str]
    grids: DataFrame | None
    expansion: float
    tasks: int

    @classmethod
    def measure(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str], pair_cost: int = 1
    ) -> "PairGrid":
        """Count rows per key on both sides and size the grids. ``pair_cost`` is the cost of a pair in narrow rows."""
        tagged_df = left.selectExpr(*keys, "1 AS _left").union(
            right.selectExpr(*keys, "0")
        )
        counts_df = tagged_df.groupBy(*keys).agg(
            expr("double(sum(_left)) AS _left"), expr("sum(1 - _left) AS _right")
        )
        loads_df = counts_df.selectExpr(
            "*", f"_left * _right * {pair_cost} + _left + _right AS _load"
        )
        pairs_per_row = expr("coalesce(sum(_load) / sum(_left + _right) - 1, 0)")
        skewed_keys, stats = _find_skewed_keys(
            loads_df, max(MIN_SLICE_ROWS, 2 * pair_cost), expansion=pairs_per_row
        )
        num_tasks = estimate_task_count(
            left.sparkSession, stats["total"], *_PAIRS_PER_TASK
        )
        if skewed_keys is None:
            return cls(list(keys), None, stats["expansion"], num_tasks)

        # Keep tiles as square as possible to minimize row replication.
        n_left, n_right, salt_counts = (
            skewed_keys[name].to_numpy() for name in ("_left", "_right", "_shares")
        )
        n_grid_rows = np.clip(
            np.rint(np.sqrt(salt_counts * (n_left + 1) / (n_right + 1))), 1, salt_counts
        )
        grids = skewed_keys.select(keys).append_column(
            "_down", pa.array(n_grid_rows, pa.int32())
        )
        grids = grids.append_column(
            "_across", pa.array(np.ceil(salt_counts / n_grid_rows), pa.int32())
        )
        return cls(
            list(keys),
            broadcast(left.sparkSession.createDataFrame(grids)),
            stats["expansion"],
            num_tasks,
        )

    @property
    def join_keys(self) -> list[str]:
        """The join keys that identify a tile."""
        return (
            self.keys
            if self.grids is None
            else [*self.keys, "_down_slice", "_across_slice"]
        )

    def place(
        self, left: DataFrame, right: DataFrame, *, spread_by: tuple[str, str]
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each side by its ``spread_by`` column and replicate it so that every pair joins in exactly one tile."""
        return self._place(left, spread_by[0], "_down", "_across"), self._place(
            right, spread_by[1], "_across", "_down"
        )

    def join(
        self, left: DataFrame, right: DataFrame, *, spread_by: tuple[str, str]
    ) -> DataFrame:
        """Return the inner join of both sides."""
        left, right = self.place(left, right, spread_by=spread_by)
        return left.join(right, self.join_keys).drop("_down_slice", "_across_slice")

    def _place(
        self, side: DataFrame, spread_by: str, scatter: str, replicate: str
    ) -> DataFrame:
        if self.grids is not None:
            side = (
                side.join(self.grids, self.keys, "left")
                .withColumn(f"{scatter}_slice", _assign_salt(spread_by, scatter))
                .withColumn(f"{replicate}_slice", _explode_salts(replicate))
                .drop(scatter, replicate)
            )
        return (
            side.repartition(self.tasks, *self.join_keys)
            if self.expansion > 1
            else side
        )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Run a many-to-many inner join with evenly partitioned output, even if one key produces most of it."""
    return PairGrid.measure(left, right, keys).join(left, right, spread_by=spread_by)
