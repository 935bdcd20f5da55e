"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from matrixframe.session import get_child_session, bind_to_session
from matrixframe.sources import files

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Only the directories tracked here, which this process named and wrote itself, are ever deleted.
_managed_dirs: set[str] = set()
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[set[str]] = ContextVar("scratch_scope")

# The (reader, writer) sessions for materialized steps, set when the two differ.
_step_sessions: ContextVar[tuple[SparkSession, SparkSession]] = ContextVar(
    "step_sessions"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matrixframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, without creating it."""
    path = files.join(
        get_checkpoint_dir(spark), "matrixframe", f"{label}-{uuid.uuid4().hex}"
    )
    _managed_dirs.add(path)
    _scratch_scope.get(set()).add(path)
    return path


def resolve_output_path(
    spark: SparkSession, output_path: str | None, label: str
) -> str:
    """Return ``output_path`` if given, otherwise a path inside a new scratch directory."""
    return output_path or files.join(new_scratch_path(spark, label), "output")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the checkpoint directory and return a scan of that table.

    This truncates the lineage, lets later steps prune columns, and gives Spark accurate sizes for join planning.
    """
    return materialize_with_metrics(frame)[0]


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregates in the same pass."""
    reader_session, writer_session = _step_sessions.get(
        (frame.sparkSession, frame.sparkSession)
    )
    path = new_scratch_path(reader_session, "step")
    stats = write_observed(bind_to_session(frame, writer_session), path, **metrics)
    materialized_df = reader_session.read.schema(frame.schema).parquet(path)
    _materialized_dirs[materialized_df] = path
    return materialized_df, stats


def write_observed(frame: DataFrame, path: str, /, **metrics: Column) -> dict[str, Any]:
    """Write a Parquet table and return the named aggregates observed during the write."""
    observation = Observation()
    if metrics:
        frame = frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    # By default the writer buffers 100 records before checking the page size, and one matrix row can be megabytes.
    frame.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return observation.get if metrics else {}


@contextmanager
def step_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    """Yield a child session with ``settings`` applied, and use it for all steps materialized in this context."""
    reader_session, writer_session = _step_sessions.get((spark, spark))
    token = _step_sessions.set(
        (reader_session, child_session := get_child_session(writer_session, settings))
    )
    try:
        yield child_session
    finally:
        _step_sessions.reset(token)


def materialize_and_release(frame: DataFrame, *dfs_to_release: DataFrame) -> DataFrame:
    """Materialize a DataFrame, then immediately delete its shuffle files and release ``dfs_to_release``.

    Use this for expensive steps in long jobs. Spark otherwise keeps shuffle files until the next garbage collection,
    so the disk would have to hold the files of all steps at once.
    """
    with step_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        materialized_df = materialize(frame)
    release_materialized(*dfs_to_release)
    return materialized_df


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, stats = materialize_with_metrics(frame, size=count("*"))
    return materialized_df, stats["size"]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that the cluster does not idle while one waits on a straggler task."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        path = _materialized_dirs.pop(df, None)
        if path in _managed_dirs:
            _delete_managed_dir(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit. Write or collect results before it exits."""
    created_dirs: set[str] = set()
    token = _scratch_scope.set(created_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in created_dirs & _managed_dirs:
            _delete_managed_dir(spark, path)


@contextmanager
def settle_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Open a ``scratch_scope`` and yield a variant of ``materialize_and_release`` whose tables outlive the scope."""
    outer_scope_dirs = _scratch_scope.get(set())

    def materialize_in_outer_scope(
        frame: DataFrame, *dfs_to_release: DataFrame
    ) -> DataFrame:
        materialized_df = materialize_and_release(frame, *dfs_to_release)
        _scratch_scope.get().remove(_materialized_dirs[materialized_df])
        outer_scope_dirs.add(_materialized_dirs[materialized_df])
        return materialized_df

    with scratch_scope(spark):
        yield materialize_in_outer_scope


def _delete_managed_dir(spark: SparkSession, own_folder: str) -> None:
    _managed_dirs.remove(own_folder)
    file_system, path = files.resolve_hadoop_path(spark, own_folder)
    file_system.delete(path, True)
