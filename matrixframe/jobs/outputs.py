"""Job results, and the persisted intermediate output of two-stage jobs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matrixframe.sources import files
from matrixframe.sources.lines import batched_file_listing

RESULT_DIR = "result"
REPORT_DIR = "report"
QUARANTINE_DIR = "quarantine"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's result ``rows``, plus one row in ``failures`` for each failed input."""

    rows: DataFrame
    failures: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        """Whether every input succeeded."""
        return self.failures is None or self.failures.isEmpty()


def read_published_table(
    written_df: DataFrame, output_path: str, table_name: str
) -> DataFrame:
    """Read a table back from a published output directory, using the schema of ``written_df``."""
    return written_df.sparkSession.read.schema(written_df.schema).parquet(
        files.join(output_path, table_name)
    )


def get_or_build_intermediate(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    build: Callable[[str], None],
) -> str:
    """Return the directory of a complete intermediate result, calling ``build`` unless an earlier run wrote one.

    The directory is under ``<output_path>.intermediate``. A result is never reused if it is incomplete or its input
    files have changed since it was written.
    """
    prefix = files.join(
        f"{output_path.rstrip('/')}.intermediate",
        _fingerprint_inputs(spark, input_paths),
    )
    completed_dir = next(files.iter_completed_attempts(spark, prefix), None)
    if completed_dir:
        _log.info("going on from the first stage in %s", completed_dir)
        return completed_dir
    with files.attempt(spark, prefix) as attempt_dir:
        build(attempt_dir)
    return attempt_dir


def _fingerprint_inputs(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the input files' paths, sizes and modification times, without reading their contents."""
    with batched_file_listing(spark):
        listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return listing.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
