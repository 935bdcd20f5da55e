"""Upserts into plain Parquet directories, for incremental and streaming jobs."""

import posixpath
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, takewhile, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from matrixframe.plans.workspace import materialize, scratch_scope
from matrixframe.sources import files

REMOVED_COL = "removed"
VERSION_COL = "version"

_BASE = "base"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_PARTITION_COL = "partition_no"

# Partition IDs are taken modulo this value, which bounds the directories per version and the IDs a lookup collects.
_MAX_PARTITIONS = 4_096

# Hash buckets per partition on write. Spark coalesces small buckets and splits oversized ones.
_WRITE_BUCKETS = 32


class _VersionDir(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key and increasing version numbers starting at 0.

    Each version writes only its changed rows to a new directory, which becomes visible once it is marked complete.
    An interrupted write therefore leaves the previous version readable, and a retry is detected by its version.

    ``partition`` is an integer SQL expression over the key columns. A lookup reads only the partitions containing its
    keys. Every ``compact_every`` versions, the modified partitions are compacted into a snapshot to keep reads fast.
    This class never deletes files, but ``obsolete`` lists the directories that a retention job may remove.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: str = "0"
    compact_every: int = 16

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return next((version_dir.version for version_dir in self._newest_first()), None)

    def has(self, version: int) -> bool:
        """Return whether the table has reached ``version``."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def commit(self, version: int, changes: DataFrame) -> bool:
        """Upsert ``changes``, which has one row per key. Rows where ``removed`` is true delete their key.

        Returns False without evaluating ``changes`` if the table has already reached ``version``.
        """
        recent_dirs = list(islice(self._newest_first(), self.compact_every))
        if recent_dirs and recent_dirs[0].version >= version:
            return False
        new_dir = self._write(version, _CHANGES if recent_dirs else _BASE, changes)
        if len(recent_dirs) == self.compact_every and all(
            entry.kind == _CHANGES for entry in recent_dirs[:-1]
        ):
            uncompacted_dirs = [
                new_dir,
                *(entry for entry in recent_dirs if entry.kind == _CHANGES),
            ]
            changed_ids = {
                partition_id
                for entry in uncompacted_dirs
                for partition_id in self._partitions(entry)
            }
            self._write(
                version,
                _SNAPSHOT,
                self._read(self._layers(only=changed_ids)),
                changed_ids,
            )
        return True

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at the latest version, or at version ``as_of``."""
        return self._read(self._layers(as_of))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which must include the key columns used by ``partition``."""
        stored = self._scan_near(keys_df)
        matching = stored.join(
            keys_df,
            [stored[key].eqNullSafe(keys_df[key]) for key in keys_df.columns],
            "left_semi",
        )
        return _drop_tombstones(self._latest(matching))

    def history(self, after: int | None = None) -> DataFrame:
        """Return the change log with ``version`` and ``removed``, optionally only for versions above ``after``."""
        recent_dirs = takewhile(
            lambda version_dir: after is None or version_dir.version > after,
            self._newest_first(),
        )
        change_dirs = (
            version_dir for version_dir in recent_dirs if version_dir.kind != _SNAPSHOT
        )
        return self._scan(
            path
            for version_dir in change_dirs
            for path in self._partitions(version_dir).values()
        )

    def obsolete(self, oldest_needed: int) -> list[str]:
        """List the directories not needed to read version ``oldest_needed`` or later, or the history after it."""
        live_paths = {path for layer in self._layers(oldest_needed) for path in layer}
        obsolete_paths = []
        # Retain the newest directory even if it is empty, since it records the version number.
        for version_dir in islice(self._newest_first(up_to=oldest_needed), 1, None):
            partitions = set(self._partitions(version_dir).values())
            obsolete_paths += (
                sorted(partitions - live_paths)
                if partitions & live_paths
                else [version_dir.path]
            )
        return obsolete_paths

    def _number(self) -> str:
        return f"coalesce(int(pmod({self.partition}, {_MAX_PARTITIONS})), 0) AS {_PARTITION_COL}"

    def _write(
        self,
        version: int,
        kind: str,
        df: DataFrame,
        required_partitions: Iterable[int] = (),
    ) -> _VersionDir:
        fields = StructType.fromDDL(self.schema)
        cast_exprs = [
            f"cast(`{field.name}` AS {field.dataType.simpleString()})"
            for field in fields
        ]
        removed_expr = (
            REMOVED_COL if REMOVED_COL in df.columns else f"false AS {REMOVED_COL}"
        )
        df = df.selectExpr(
            *cast_exprs, f"{version}L AS {VERSION_COL}", removed_expr, self._number()
        )
        with files.attempt(
            self.spark, files.join(self.path, f"{version:012d}.{kind}")
        ) as output_dir:
            self._deal_to_writers(df).write.partitionBy(_PARTITION_COL).parquet(
                output_dir
            )
            for partition_id in required_partitions:
                files.mark(
                    self.spark,
                    files.join(
                        output_dir, f"{_PARTITION_COL}={partition_id}", "_WHOLE"
                    ),
                )
        return _VersionDir(version, kind, output_dir)

    def _deal_to_writers(self, df: DataFrame) -> DataFrame:
        """Rebalance to limit small files, without one task having to sort, write and later read a large partition."""
        if self.partition.isdigit():
            return df
        bucketed = df.withColumn(
            "_slice", pmod(xxhash64(*self.keys), lit(_WRITE_BUCKETS))
        )
        return bucketed.hint("rebalance", _PARTITION_COL, "_slice").drop("_slice")

    def _newest_first(
        self, kind_glob: str = "*", up_to: int | None = None
    ) -> Iterator[_VersionDir]:
        for path in files.iter_completed_attempts(
            self.spark, files.join(self.path, f"[0-9]*.{kind_glob}")
        ):
            version, kind, _ = posixpath.basename(path).split(".")
            if up_to is None or int(version) <= up_to:
                yield _VersionDir(int(version), kind, path)

    def _in_force(self, as_of: int | None) -> Iterator[_VersionDir]:
        """Yield changes back to the latest snapshot, then only snapshots and the base, which cover all older data."""
        for version_dir in self._newest_first(up_to=as_of):
            yield version_dir
            if version_dir.kind == _SNAPSHOT:
                yield from self._newest_first(
                    f"{{{_SNAPSHOT},{_BASE}}}", version_dir.version - 1
                )
                return

    def _partitions(self, version_dir: _VersionDir) -> dict[int, str]:
        paths = files.glob(
            self.spark, files.join(version_dir.path, f"{_PARTITION_COL}=*")
        )
        return {int(path.rpartition("=")[2]): path for path in paths}

    def _layers(
        self, as_of: int | None = None, only: set[int] | None = None
    ) -> list[list[str]]:
        """Group a version's partition directories into layers, where layer n holds each partition's n-th oldest."""
        paths_by_partition = defaultdict(list)
        compacted_ids = set()
        for version_dir in self._in_force(as_of):
            partitions = self._partitions(version_dir)
            for partition_id in partitions.keys() - compacted_ids:
                paths_by_partition[partition_id].insert(0, partitions[partition_id])
            if version_dir.kind == _SNAPSHOT:
                compacted_ids |= partitions.keys()
                if (self.partition.isdigit() and compacted_ids) or (
                    only is not None and only <= compacted_ids
                ):
                    break
        selected = (
            paths
            for partition_id, paths in paths_by_partition.items()
            if only is None or partition_id in only
        )
        return [list(filter(None, layer)) for layer in zip_longest(*selected)]

    def _read(self, layers: list[list[str]]) -> DataFrame:
        base = self._scan(layers[0] if layers else ())
        if len(layers) <= 1:
            return _drop_tombstones(base)
        changes = self._scan(path for layer in layers[1:] for path in layer)
        unchanged = base.join(
            changes,
            [base[key].eqNullSafe(changes[key]) for key in self.keys],
            "left_anti",
        )
        return _drop_tombstones(
            unchanged.unionByName(
                changes if len(layers) == 2 else self._latest(changes)
            )
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(
            f"{self.schema}, {VERSION_COL} bigint, {REMOVED_COL} boolean"
        ).parquet(*paths)

    def _scan_near(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        layers = self._layers(as_of)
        if layers and len(layers[0]) > 1:
            layers = self._layers(
                as_of,
                {
                    row[0]
                    for row in keys_df.selectExpr(self._number()).distinct().collect()
                },
            )
        return self._scan(path for layer in layers for path in layer)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, VERSION_COL).alias(name)
            for name in df.columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*latest_values)


class RecordSet(KeyedTable):
    """An append-only set of distinct records. All columns are ``keys``, and comparisons are null-safe."""

    def add(self, version: int, records: DataFrame) -> DataFrame:
        """Commit the unseen records as ``version`` and return them. Retrying the last call returns the same records."""
        records = records.select(*self.keys)
        latest_version = self.last_version()
        if latest_version is None:
            self.commit(version, records.distinct())
        elif latest_version < version:
            with scratch_scope(self.spark):
                self.commit(version, self._unknown(materialize(records)))
        return _drop_tombstones(self.history(after=version - 1))

    def near(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return all records in the partitions that ``keys_df`` maps to. The result may include other records."""
        return _drop_tombstones(self._scan_near(keys_df, as_of))

    def _unknown(self, records: DataFrame) -> DataFrame:
        # Prefilter by hash so a small batch does not shuffle the stored records. The groupBy then compares exactly.
        key_hash = xxhash64(*self.keys)
        batch_hashes = records.select(key_hash.alias("_digest")).distinct()
        existing = self.near(records).join(
            batch_hashes, key_hash == col("_digest"), "left_semi"
        )
        combined = records.selectExpr("*", "false AS _known").union(
            existing.selectExpr("*", "true")
        )
        return (
            combined.groupBy(*self.keys)
            .agg(expr("any(_known) AS _known"))
            .where("NOT _known")
        )

    def _deal_to_writers(self, df: DataFrame) -> DataFrame:
        """Skip rebalancing, since grouping by all columns has already distributed the rows evenly."""
        return df


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {REMOVED_COL}").drop(VERSION_COL, REMOVED_COL)
