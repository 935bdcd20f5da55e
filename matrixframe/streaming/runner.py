"""Exactly-once sinks, and helpers to start and drain the streaming queries of a job."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matrixframe.session import session_settings
from matrixframe.sources import files

# Applied only to settings that the session has not configured.
_STREAM_DEFAULTS = {
    # State grows with the number of keys, so it must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No sink here waits for a watermark, so a no-data micro-batch would have nothing to emit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_LOST_RECORDS = "_LOST_RECORDS"


class LateDataError(RuntimeError):
    """Raised when records arrived after their state was evicted and are missing from the result."""


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries that run together. ``result()`` reads their output so far.

    Jobs with watermarks set ``folder``, where a marker file records any data loss so that later runs also report it.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    folder: str | None = None

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start all queries with a trigger such as ``processingTime="1 minute"``."""
        queries = []
        with session_settings(
            self.spark, _get_missing_defaults(self.spark)
        ), ExitStack() as on_failure:
            for writer in self.writers:
                queries.append(writer.trigger(**trigger).start())
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def catch_up(self) -> DataFrame:
        """Process all currently available input, stop the queries and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
            if self.folder and any(map(dropped_as_late, queries)):
                files.mark(self.spark, files.join(self.folder, _LOST_RECORDS))
        if self.folder and files.exists(
            self.spark, files.join(self.folder, _LOST_RECORDS)
        ):
            raise LateDataError(
                f"records came later than the allowed disorder; rebuild {self.folder} without one"
            )
        return self.result()


def _get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STREAM_DEFAULTS)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") != "true":
        # Every partition commits its state in each batch, so use just one per core on a fixed-size cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def dropped_as_late(query: StreamingQuery) -> int:
    """Count the records dropped by a watermark in the query's recent batches."""
    return sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one record per key within each Arrow batch, as a map-side step before ``dropDuplicates``.

    Streaming ``dropDuplicates`` does no partial aggregation, so every copy of a record would be shuffled to one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(keep_first_per_key, stream.schema)


def _create_checkpointed_writer(
    stream: DataFrame, folder: str, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", files.join(folder, "checkpoints", name)
    )


def append_to_table(stream: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Append a stream to the Parquet table ``<folder>/<name>``."""
    return (
        _create_checkpointed_writer(stream, folder, name)
        .format("parquet")
        .option("path", files.join(folder, name))
    )


def read_appended_rows(stream: DataFrame, folder: str, name: str) -> DataFrame:
    """Read the rows committed by ``append_to_table``."""
    return stream.sparkSession.read.schema(stream.schema).parquet(
        files.join(folder, name)
    )


class BatchAppendTable:
    """A plain Parquet table with idempotent appends, where each batch is written to its own ``batch`` partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        # Create the directory up front so that the table is readable before the first batch.
        files.mark(spark, files.join(path, "_CREATED"))

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` unless this batch has already been committed."""
        path = files.join(self._path, f"batch={batch_id}")
        if not files.exists(self._spark, path):
            # Parquet readers ignore names that start with an underscore, which hides the staging directory.
            with files.new_folder(
                self._spark, path, files.join(self._path, "_draft")
            ) as staging_dir:
                df.hint("rebalance").write.parquet(staging_dir)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._spark.read.schema(self._schema).parquet(self._path).drop("batch")


def commit_batches(
    stream: DataFrame,
    folder: str,
    name: str,
    commit_batch: Callable[[int, DataFrame], bool],
    mode: str = "update",
) -> DataStreamWriter:
    """Call ``commit_batch`` with each micro-batch's ID and data. It returns False for an already committed batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not commit_batch(batch_id, batch_df):
            # A replayed batch must still be evaluated, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()

    return (
        _create_checkpointed_writer(stream, folder, name)
        .outputMode(mode)
        .foreachBatch(write_batch)
    )
