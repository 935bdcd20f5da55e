"""Schemas and readers for the Parquet tables in a data directory, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.sources import files

BATCH_BYTES_SETTING = "spark.matrixframe.maxBytesPerTrigger"
_BATCH_BYTES_PER_CORE = 128 << 20

_FILE_LINES_SCHEMA = "job_id bigint, file_name string, line_no bigint, line string"

# Timestamps are UTC and stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "vector_lines": "job_id bigint, line_no bigint, line string",
    "packed_lines": _FILE_LINES_SCHEMA,
    "matrix_lines": _FILE_LINES_SCHEMA,
    "indexed_lines": _FILE_LINES_SCHEMA,
    "expected_lines": _FILE_LINES_SCHEMA,
    "grid_lines": _FILE_LINES_SCHEMA,
    "keyed_lines": _FILE_LINES_SCHEMA,
    "flag_lines": "file_id bigint, line_no bigint, line string",
    "matrix_rows": "i bigint, matrix_name string, vec array<double>",
    "weight_rows": "matrix_name string, row_no bigint, vec array<double>",
    "vector_cells": "i bigint, vector_name string, v double",
    "matrix_cells": "operand string, i bigint, j bigint, v double",
    "cell_updates": "update_id bigint, operand string, i bigint, j bigint, v double, updated_at timestamp_ntz",
    "impression_log": (
        "log_seq bigint, impression_id bigint, referrer string, ad_id string, "
        "shown_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "click_log": "impression_id bigint, clicked_at timestamp_ntz, logged_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<float>",
    "lineitem": "l_suppkey bigint, l_partkey bigint, l_quantity double, l_discount double",
    "part": "p_partkey bigint, p_size int, p_retailprice double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read a table as a stream that also picks up new files, with source options such as ``maxFilesPerTrigger``.

    Without that option, the micro-batch size defaults to ``BATCH_BYTES_SETTING``, or else one input split per core.
    """
    if "maxFilesPerTrigger" not in options:
        default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options.setdefault(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        )
    if not files.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"no such table: {table_path(data_dir, name)}")
    # The file source rejects a literal path to a single file, but accepts a glob that matches only that file.
    pattern = files.join(data_dir, f"{{{name}}}.parquet")
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
