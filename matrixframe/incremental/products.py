"""Materialized products that are refreshed incrementally from a ``MatrixEntryStore``.

Affected cells are recomputed rather than adjusted by a delta, so floating-point error doesn't accumulate across
refreshes, and a cell with no remaining terms is deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matrixframe.incremental.cell_store import MatrixEntryStore
from matrixframe.operators.sparse import align_entries, matmul_entries, times_vector
from matrixframe.plans.skew import HotKeys, Lookup, skew_aware_join
from matrixframe.plans.workspace import materialize, scratch_scope, run_concurrently
from matrixframe.sources.keyed_table import REMOVED_COL, VERSION_COL, KeyedTable


class IncrementalMatrixProduct:
    """Maintains the product of two matrices in a store."""

    def __init__(
        self, store: MatrixEntryStore, path: str, left: str = "A", right: str = "B"
    ) -> None:
        schema = "i bigint, j bigint, v double, old_v double"
        self.table = KeyedTable(
            store.table.spark, path, schema, ("i", "j"), store.table.partition
        )
        self._store = store
        self._left = left
        self._right = right

    def refresh(self) -> DataFrame:
        """Refresh to the store's latest version and return the changed cells (see ``moved``)."""
        version = self._store.table.last_version()
        synced_version = self.table.last_version()
        a = self._store.entries(self._left)
        b = self._store.entries(self._right)
        if synced_version is None:
            self.table.commit(
                version, matmul_entries(a, b).selectExpr("*", "NULL AS old_v")
            )
        elif synced_version < version:
            with scratch_scope(self.table.spark):
                self._recompute(
                    a,
                    b,
                    materialize(self._affected_cells(a, b, synced_version)),
                    version,
                )
        return self.moved(after=synced_version)

    def moved(self, after: int | None) -> DataFrame:
        """Return ``(i, j, old_v, new_v)`` for cells changed in versions above ``after``. Missing values are 0."""
        history_by_cell = self.table.history(after).groupBy("i", "j")
        return history_by_cell.agg(
            expr(f"min_by(coalesce(old_v, 0d), {VERSION_COL}) AS old_v"),
            expr(f"max_by(coalesce(v, 0d), {VERSION_COL}) AS new_v"),
        )

    def entries(self) -> DataFrame:
        """Return the product as of the last refresh."""
        return self.table.read().select("i", "j", "v")

    def _affected_cells(
        self, a: DataFrame, b: DataFrame, synced_version: int
    ) -> DataFrame:
        """Find the product cells that depend on a changed entry. One join covers both A (``side`` 0) and B (``side`` 1)."""
        changed_a = self._store.changed(self._left, synced_version)
        changed_b = self._store.changed(self._right, synced_version)
        changes = changed_a.selectExpr("0 AS side", "j AS k", "i AS own").union(
            changed_b.selectExpr("1", "i", "j")
        )
        # Both factors of a term may have been deleted, so B's changed cells are join candidates too.
        b_candidates = (
            b.select("i", "j")
            .union(changed_b)
            .selectExpr("0 AS side", "i AS k", "j AS other")
        )
        changed_keys = Lookup.of(changes.select("side", "k"), ["side", "k"])
        matches = materialize(
            changed_keys.join(
                b_candidates.union(a.selectExpr("1", "j", "i")),
                "left_semi",
                spread_by="other",
            )
        )
        terms = skew_aware_join(
            changes, matches, ["side", "k"], spread_by=("own", "other")
        )
        return terms.selectExpr(
            "if(side = 0, own, other) AS i", "if(side = 0, other, own) AS j"
        ).distinct()

    def _recompute(
        self, a: DataFrame, b: DataFrame, affected_cells: DataFrame, version: int
    ) -> None:
        a_factors, hot_keys, old_entries = run_concurrently(
            self.table.spark,
            lambda: skew_aware_join(
                affected_cells,
                a.selectExpr("i", "j AS k", "v AS a"),
                ["i"],
                spread_by=("j", "k"),
            ),
            # Each entry of B joins to at most one factor per affected cell in its column.
            lambda: HotKeys.measure(affected_cells, ["j"]),
            lambda: self.table.lookup(affected_cells),
        )
        b_factors = hot_keys.replicate(b.selectExpr("i AS k", "j", "v AS b"))
        terms = hot_keys.scatter(a_factors, spread_by="i").join(
            b_factors, ["k", *hot_keys.join_keys]
        )
        changes = align_entries(
            terms.selectExpr("i", "j", "a * b AS v"), old_entries
        ).where("a IS DISTINCT FROM b")
        self.table.commit(
            version,
            changes.selectExpr(
                "i", "j", "a AS v", "b AS old_v", f"a IS NULL AS {REMOVED_COL}"
            ),
        )


class IncrementalVectorProduct:
    """Maintains the product of a stored matrix and a fixed Vector, as ``(i, n_cells, v)`` per non-empty row."""

    def __init__(
        self, store: MatrixEntryStore, vector: DataFrame, path: str, operand: str = "A"
    ) -> None:
        schema = "i bigint, n_cells bigint, v double"
        self.table = KeyedTable(
            store.table.spark, path, schema, ("i",), store.table.partition
        )
        self._store = store
        self._vector = vector
        self._operand = operand

    def refresh(self) -> None:
        """Refresh to the store's latest version, upserting changed rows and deleting rows that are now empty."""
        version = self._store.table.last_version()
        synced_version = self.table.last_version()
        if synced_version is None:
            self.table.commit(
                version, times_vector(self._store.entries(self._operand), self._vector)
            )
        elif synced_version < version:
            with scratch_scope(self.table.spark):
                self._merge_touched(synced_version, version)

    def _merge_touched(self, synced_version: int, version: int) -> None:
        changed_rows = materialize(
            self._store.changed(self._operand, synced_version).select("i").distinct()
        )
        entries = materialize(self._store.entries(self._operand, changed_rows))
        # Filter to the components these rows need, to avoid shuffling the whole vector for each small batch.
        filtered_vector = Lookup.of(
            entries.selectExpr("j AS i").distinct(), ["i"]
        ).join(self._vector, "left_semi", spread_by="v")
        changes = changed_rows.join(times_vector(entries, filtered_vector), "i", "left")
        self.table.commit(
            version, changes.selectExpr("*", f"n_cells IS NULL AS {REMOVED_COL}")
        )
