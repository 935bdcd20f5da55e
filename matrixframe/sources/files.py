"""File and directory utilities for any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Use a separate completion marker because Spark's _SUCCESS file can be disabled cluster-wide.
_COMPLETE = "_COMPLETE"


def join(base_path: str, *names: str) -> str:
    """Join ``names`` onto a directory path or URL."""
    return posixpath.join(base_path, *names)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def depth(spark: SparkSession, pattern: str) -> int:
    """Return the depth from the root of a path, or of the last directory before a glob pattern's first wildcard."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, re.sub(r"[^/]*[*?[{].*", "", pattern) or "."
    )
    return file_system.makeQualified(hadoop_path).depth()


def glob(spark: SparkSession, pattern: str, reverse: bool = False) -> Iterator[str]:
    """Iterate over the paths that match a glob pattern, sorted by name. Each path is fetched from the JVM lazily."""
    statuses = _glob_status(spark, pattern)
    return (
        status.getPath().toString()
        for status in (reversed(statuses) if reverse else statuses)
    )


def glob_first_and_last(spark: SparkSession, pattern: str) -> list[str]:
    """Return the first and last matching paths from a single listing, or an empty list if nothing matches."""
    statuses = _glob_status(spark, pattern)
    return [statuses[index].getPath().toString() for index in (0, -1) if statuses]


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return any(glob(spark, pattern))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, marker_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(marker_path)


@contextmanager
def attempt(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique directory path ``<prefix>.<random>``, and write a completion marker if the block succeeds."""
    attempt_dir = f"{prefix}.{uuid.uuid4().hex}"
    yield attempt_dir
    mark(spark, join(attempt_dir, _COMPLETE))


def iter_completed_attempts(spark: SparkSession, prefix_pattern: str) -> Iterator[str]:
    """Iterate over completed ``attempt`` directories in descending name order, checking their markers lazily."""
    attempt_dirs = glob(spark, f"{prefix_pattern}.*", reverse=True)
    return (
        attempt_dir
        for attempt_dir in attempt_dirs
        if exists(spark, join(attempt_dir, _COMPLETE))
    )


@contextmanager
def new_folder(
    spark: SparkSession, path: str, draft_prefix: str | None = None
) -> Iterator[str]:
    """Yield a staging directory that is renamed to ``path`` only if the block succeeds.

    Raises FileExistsError if ``path`` already exists. A failed run does not create ``path``, so it is safe to retry.
    The staging directory's name starts with ``draft_prefix``, which defaults to ``path``.
    """
    file_system, target_path = resolve_hadoop_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(f"output folder exists already: {path}")
    staging_dir = f"{draft_prefix or path.rstrip('/')}.partial-{uuid.uuid4().hex}"
    yield staging_dir
    if file_system.exists(target_path) or not file_system.rename(
        resolve_hadoop_path(spark, staging_dir)[1], target_path
    ):
        raise OSError(f"could not publish {staging_dir} as {path}")
