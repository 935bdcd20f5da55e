"""Readers and helpers for text lines that track each line's position in its file.

A **Lines** DataFrame has the columns ``job_id``, ``file_name``, ``block``, ``place`` and ``line``. A job is one
independent input. Within a file, lines are ordered by ``(block, place)``. Each block fits in a single task, so even
very large files can be indexed in parallel.
"""

import logging
import posixpath
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from matrixframe.plans.ordering import with_row_number, with_running_total
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize
from matrixframe.session import session_settings
from matrixframe.sources import files

JOB_KEYS = ("job_id",)
FILE_KEYS = ("job_id", "file_name")

# Session config key for the line ending of input files, and its allowed values.
LINE_END_SETTING = "spark.matrixframe.lineEnd"
_LINE_ENDS = {"lf": "\n", "crlf": "\r\n"}

# Set to "false" to skip the inspection pass for input known to be clean. Byte-order marks (BOMs) are then dropped.
INSPECT_SETTING = "spark.matrixframe.inspectFiles"

BYTE_ORDER_MARK = "\ufeff"

# File extensions that Spark treats as compressed text.
_COMPRESSED_FILE_PATTERN = "(?i)[.](bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_LINES_PER_BLOCK = 8_192

_log = logging.getLogger(__name__)


def read_lines(
    spark: SparkSession,
    *paths: str,
    join_parts: bool = True,
    own_name: str | None = None,
) -> DataFrame:
    """Read UTF-8 text files as a Lines DataFrame.

    Each path is a file or directory, and belongs to job 0 unless it has ``job_id=<n>`` subdirectories. File names are
    relative to the job's path. A ``file_name=<name>`` directory is treated as one file, and with ``join_parts`` so is
    any directory of Spark ``part-*`` files. A single-file job uses ``own_name``, which defaults to its base name.

    Lines are returned verbatim, including any BOM and carriage returns. An initial inspection pass detects the files
    that contain these and logs a warning.
    """
    with batched_file_listing(spark):
        lines = reduce(
            DataFrame.union,
            (_read_path(spark, path, join_parts, own_name) for path in paths),
        )
    if spark.conf.get(INSPECT_SETTING, "true") == "true":
        lines = _inspect_and_restore_bom(lines)
    return lines.drop("file_size")


def batched_file_listing(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to one task per core, instead of Spark's default of one task per directory."""
    num_tasks = spark.sparkContext.defaultParallelism
    return session_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def _read_path(
    spark: SparkSession, path: str, join_parts: bool, own_name: str | None
) -> DataFrame:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no such input: {path}")
    job_dir = _find_first_subdir(spark, path, "job_id=")
    file_name_dir = _find_first_subdir(spark, job_dir or path, "file_name=")
    schema = ["value string"]
    if job_dir:
        schema.append("job_id bigint")
    if file_name_dir:
        schema.append("file_name string")
        file_name = expr("coalesce(file_name, '')")
    else:
        file_name = _relative_file_name(
            files.depth(spark, job_dir or path), join_parts, own_name
        )
    reader = spark.read.schema(", ".join(schema))
    text_df = reader.text(
        path,
        lineSep=get_line_ending(spark),
        recursiveFileLookup=not (job_dir or file_name_dir),
    )
    return text_df.select(
        expr("job_id" if job_dir else "0L").alias("job_id"),
        file_name.alias("file_name"),
        expr(
            "struct(_metadata.file_path AS path, _metadata.file_block_start AS start) AS block"
        ),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
        "_metadata.file_size",
    )


def _find_irregular_files(lines: DataFrame) -> DataFrame:
    """Find files with a BOM or CRLF. Spark strips BOMs, so they are inferred from an uncompressed file's size."""
    lines_by_file = (
        with_line_bytes(lines)
        .selectExpr("*", "block.path")
        .groupBy("path", "file_size")
    )
    return lines_by_file.agg(
        expr(
            f"sum(line_bytes) < file_size AND path NOT RLIKE '{_COMPRESSED_FILE_PATTERN}' AS has_mark"
        ),
        expr(r"any(endswith(line, '\r')) AS has_returns"),
    ).where("has_mark OR has_returns")


def _inspect_and_restore_bom(lines: DataFrame) -> DataFrame:
    """Warn about files with a BOM or carriage returns, and restore each stripped BOM to its file's first line."""
    summary_exprs = "count_if(has_returns)", "count_if(has_mark) AS marks", "min(path)"
    summary = _find_irregular_files(lines).selectExpr(*summary_exprs).first()
    if any(summary):
        _log.warning(
            "%d input file(s) have lines that end in a carriage return and %d begin with a byte-order mark, such as "
            "%s. These spoil numbers; the job repair-lines writes plain copies.",
            *summary,
        )
    if not summary.marks:
        return lines

    lines = materialize(lines)
    bom_blocks = (
        _find_irregular_files(lines)
        .where("has_mark")
        .selectExpr("struct(path, 0L AS start) AS block")
    )
    first_lines = (
        lines.groupBy("block")
        .agg(F.min("place").alias("place"))
        .join(bom_blocks, "block")
    )
    first_lines = Lookup.of(
        first_lines.withColumn("mark", lit(BYTE_ORDER_MARK)), ["block", "place"]
    )
    restored = first_lines.join(lines, "left", spread_by="place").withColumn(
        "line", concat_ws("", "mark", "line")
    )
    return restored.select(*lines.columns)


def _find_first_subdir(spark: SparkSession, parent_dir: str, prefix: str) -> str | None:
    """Return the first subdirectory named ``prefix*``. Raise if it has non-matching siblings, which Spark skips."""
    # Names sharing a prefix sort contiguously, so checking the first and last entries is enough.
    boundary_paths = files.glob_first_and_last(spark, files.join(parent_dir, "[!_.]*"))
    unmatched_paths = [
        path
        for path in boundary_paths
        if not posixpath.basename(path).startswith(prefix)
    ]
    if not unmatched_paths:
        return next(iter(boundary_paths), None)
    if files.exists(spark, files.join(parent_dir, f"{prefix}*")):
        raise ValueError(f"{unmatched_paths[0]} lies outside the {prefix}* folders")
    return None


def get_line_ending(spark: SparkSession) -> str:
    """Return the line ending configured for input files in this session."""
    name = spark.conf.get(LINE_END_SETTING, "lf")
    if name not in _LINE_ENDS:
        raise ValueError(
            f"{LINE_END_SETTING} must be one of {', '.join(_LINE_ENDS)}, got {name}"
        )
    return _LINE_ENDS[name]


def _relative_file_name(depth: int, join_parts: bool, own_name: str | None) -> Column:
    """Return the file path with its first ``depth`` directories removed."""
    path = (
        regexp_replace("_metadata.file_path", "/part-[^/]*$", "")
        if join_parts
        else col("_metadata.file_path")
    )
    rel_path = regexp_extract(
        path, f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/(.*)", 1
    )
    fallback = (
        substring_index(path, "/", -1) if own_name is None else lit(quote(own_name))
    )
    return url_decode(
        replace(
            when(rel_path == "", fallback).otherwise(rel_path), lit("+"), lit("%2B")
        )
    )


def from_line_table(df: DataFrame) -> DataFrame:
    """Convert a table with one row per text line (``job_id``, ``line_no``, ``line``) to a Lines DataFrame."""
    name_expr = "file_name" if "file_name" in df.columns else "'' AS file_name"
    return df.selectExpr(
        "job_id",
        name_expr,
        f"line_no div {_LINES_PER_BLOCK} AS block",
        "line_no AS place",
        "line",
    )


def with_line_index(
    lines: DataFrame, output_col: str, group_cols: Sequence[str] = FILE_KEYS
) -> DataFrame:
    """Add a zero-based line index per file (``FILE_KEYS``), or per job (``JOB_KEYS``) in file name order.

    Materialize Lines read from text files first: they are scanned more than once and must split into the same blocks.
    """
    block_cols = [
        *(column for column in FILE_KEYS if column not in group_cols),
        "block",
    ]
    return with_row_number(
        lines, output_col, group=group_cols, block=block_cols, order="place"
    )


def with_line_bytes(lines: DataFrame) -> DataFrame:
    """Add ``line_bytes``, the UTF-8 size of the line including its line ending."""
    return lines.selectExpr(
        "*",
        f"octet_length(line) + {len(get_line_ending(lines.sparkSession))}L AS line_bytes",
    )


def with_byte_offset(lines: DataFrame) -> DataFrame:
    """Add ``byte_offset``, the sum of ``line_bytes`` over the file's preceding lines. Materialize the input first."""
    return with_running_total(
        lines,
        "byte_offset",
        "line_bytes",
        group=FILE_KEYS,
        block=["block"],
        order="place",
    )
