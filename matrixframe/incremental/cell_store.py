"""Sparse matrices stored in a versioned table and updated from a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from matrixframe.functions.numeric import is_finite
from matrixframe.operators.cleaning import filter_finite_entries, sum_duplicate_entries
from matrixframe.plans.workspace import release_materialized, materialize
from matrixframe.sources.keyed_table import KeyedTable

CELL = ("operand", "i", "j")

# `stamp` orders a cell's updates. Deletes leave a tombstone (null `v`), so an older update cannot restore the cell.
_SCHEMA = (
    "operand string, i bigint, j bigint, v double, "
    "stamp struct<updated_at: timestamp_ntz, update_id: bigint>, in_base boolean"
)


class MatrixEntryStore:
    """Stores the entries of multiple matrices, identified by ``operand``. Version 0 is the initial snapshot.

    The table is range-partitioned by row index. ``rows_per_partition`` must not change once the table exists.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_partition: int = 1 << 20
    ) -> None:
        self.table = KeyedTable(
            spark, path, _SCHEMA, CELL, partition=f"i div {rows_per_partition}"
        )

    def load(self, entries: DataFrame) -> None:
        """Write the initial snapshot unless it already exists. Non-finite entries are skipped."""
        base_entries = sum_duplicate_entries(
            filter_finite_entries(entries), ["operand"]
        )
        self.table.commit(
            0, base_entries.selectExpr("*", "NULL AS stamp", "true AS in_base")
        )

    def merge(self, updates: DataFrame, version: int | None = None) -> None:
        """Commit updates as ``version`` (default: the next). A finite ``v`` upserts its cell; any other deletes it.

        Conflicts are resolved per cell by the latest ``updated_at``, then the highest ``update_id``, including against
        earlier merges. Duplicate and out-of-order updates therefore don't affect the result.
        """
        last_version = self.table.last_version()
        if last_version is None:
            raise RuntimeError("load the starting matrices before merging updates")
        version = last_version + 1 if version is None else version
        if version <= last_version:
            return
        stamp = struct("updated_at", "update_id").alias("stamp")
        change = struct(stamp, when(is_finite("v"), col("v")).alias("v"))
        latest_updates = materialize(
            updates.groupBy(*CELL)
            .agg(F.max(change).alias("change"))
            .select(*CELL, "change.*")
        )
        existing = self.table.lookup(latest_updates.select(*CELL)).selectExpr(
            *CELL, "stamp AS stored_stamp", "in_base"
        )
        newer_updates = latest_updates.join(existing, list(CELL), "left").where(
            "stored_stamp IS NULL OR stamp > stored_stamp"
        )
        self.table.commit(version, newer_updates.fillna(False, ["in_base"]))
        release_materialized(latest_updates)

    def cells(self) -> DataFrame:
        """Return ``(operand, i, j, v, origin)``. The origin is 'kept', 'replaced' or 'inserted' relative to version 0."""
        origin_expr = "CASE WHEN stamp IS NULL THEN 'kept' WHEN in_base THEN 'replaced' ELSE 'inserted' END AS origin"
        return (
            self.table.read().where("v IS NOT NULL").selectExpr(*CELL, "v", origin_expr)
        )

    def entries(self, operand: str, row_indices: DataFrame | None = None) -> DataFrame:
        """Return one matrix as Entries, optionally filtered to the rows in column ``i`` of ``row_indices``."""
        records = (
            self.table.read() if row_indices is None else self.table.lookup(row_indices)
        )
        return records.where((col("operand") == operand) & col("v").isNotNull()).select(
            "i", "j", "v"
        )

    def changed(self, operand: str, after: int) -> DataFrame:
        """Return ``(i, j)`` for the cells of one matrix that were upserted or deleted in versions above ``after``."""
        return (
            self.table.history(after).where(col("operand") == operand).select("i", "j")
        )
