"""Parsers and readers for the five tab-separated line formats.

Each ``parse_*`` function adds typed columns to a batch or streaming DataFrame that has a ``line`` column, and never
fails on malformed input. Each ``read_*`` function reads files of one format and fails on the first malformed line.
Jobs use the parsers instead, so that they can quarantine malformed lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    split,
    substring_index,
    transform,
    when,
)

from matrixframe.functions.numeric import all_finite
from matrixframe.functions.text import (
    FINITE_NUMBER,
    STRICT_NUMBER,
    TAB,
    number_or_nan,
    split_fields,
    strip_comment,
)
from matrixframe.operators.vectors import split_halves
from matrixframe.plans.workspace import materialize
from matrixframe.sources.lines import (
    FILE_KEYS,
    JOB_KEYS,
    read_lines,
    with_byte_offset,
    with_line_bytes,
    with_line_index,
)

# File names of the left and right operands of a matrix product.
LEFT_FILE = "ma.csv"
RIGHT_FILE = "mb.csv"

_NUMBER_PAIR_PATTERN = rf"{STRICT_NUMBER}\t{STRICT_NUMBER}(?:\t|\z)"
_VECTOR_LINE_PATTERN = rf"\A{_NUMBER_PAIR_PATTERN}"
_PACKED_LINE_PATTERN = rf"\A(?:{_NUMBER_PAIR_PATTERN})*+[^\t]*+\t*+\z"
_INDEXED_LINE_PATTERN = rf"\A[0-9]{{1,18}}+(?:\t{FINITE_NUMBER})++\t*+\z"


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Parse ``x<TAB>y`` lines, ignoring extra fields. Adds ``is_good``, plus ``x`` and ``y`` (null if malformed)."""
    validated = lines.withColumns(
        {
            "is_good": col("line").rlike(_VECTOR_LINE_PATTERN),
            "_fields": split("line", TAB, 3),
        }
    )
    return validated.selectExpr(
        "* EXCEPT (_fields)",
        "if(is_good, double(_fields[0]), NULL) AS x",
        "if(is_good, double(_fields[1]), NULL) AS y",
    )


def parse_packed_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that hold a row followed by a column of the same length. An unpaired trailing field is ignored.

    Adds ``is_good`` and the halves ``a`` and ``b``: null for malformed lines, empty for blank and single-field lines.
    """
    validated = lines.withColumn("is_good", col("line").rlike(_PACKED_LINE_PATTERN))
    halves = split_halves(
        validated.withColumn("_fields", when(col("is_good"), split_fields("line"))),
        "_fields",
    )
    return halves.selectExpr(
        "* EXCEPT (_fields, a, b)",
        "cast(a AS array<double>)",
        "cast(b AS array<double>)",
    )


def parse_grid_lines(lines: DataFrame, padding: str = " ") -> DataFrame:
    """Parse each line as a matrix row, reading non-numeric fields as NaN.

    Replaces ``line`` with ``width`` and ``vec``. Both are null for a line with only ``padding`` before its first ``#``.
    """
    tokenized = lines.withColumn(
        "_fields", split(nullif(strip_comment("line", padding), lit("")), TAB)
    )
    parsed = tokenized.withColumns(
        {"width": array_size("_fields"), "vec": transform("_fields", number_or_nan)}
    )
    return parsed.drop("line", "_fields")


def parse_indexed_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of a row index followed by finite numbers. Adds ``is_good``, plus ``i`` and ``vec`` if valid."""
    tokenized = lines.withColumn(
        "_fields", when(col("line").rlike(_INDEXED_LINE_PATTERN), split_fields("line"))
    )
    parsed = tokenized.selectExpr(
        "* EXCEPT (_fields)",
        "bigint(_fields[0]) AS i",
        "cast(slice(_fields, 2, array_size(_fields)) AS array<double>) AS vec",
    )
    return parsed.withColumn("is_good", coalesce(all_finite("vec"), lit(False)))


def parse_flag_lines(lines: DataFrame) -> DataFrame:
    """Parse lines whose last character is a flag. Drops empty lines and adds ``flag`` and ``flag_key``.

    The key is the rest of the line with at most one trailing tab removed; nothing else is trimmed.
    """
    return lines.where("line <> ''").selectExpr(
        "*",
        "right(line, 1) AS flag",
        r"left(line, length(line) - if(substring(line, -2, 1) = '\t', 2, 1)) AS flag_key",
    )


def with_operand(lines: DataFrame, left_name: str = LEFT_FILE) -> DataFrame:
    """Add ``operand``: 'A' for files whose base name is exactly ``left_name``, and 'B' for all others."""
    return lines.withColumn(
        "operand",
        when(substring_index("file_name", "/", -1) == left_name, "A").otherwise("B"),
    )


def _fail_on_bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(
        "assert_true(is_good, concat('bad line in ', file_name, ': ', line)) IS NULL"
    )


def read_vector_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read vector files as ``(job_id, x, y)``."""
    return _fail_on_bad_lines(parse_vector_lines(read_lines(spark, path))).select(
        "job_id", "x", "y"
    )


def read_packed_pairs(
    spark: SparkSession, path: str, join_parts: bool = False
) -> DataFrame:
    """Read packed files as ``(job_id, file_name, byte_offset, pos, a, b)``.

    ``pos`` is numbered continuously across a job's files in name order, while ``byte_offset`` resets for each file.
    ``part-*`` files are treated as separate files unless ``join_parts`` is set.
    """
    parsed = _fail_on_bad_lines(
        parse_packed_lines(read_lines(spark, path, join_parts=join_parts))
    )
    pairs = materialize(with_line_bytes(parsed).drop("line"))
    indexed_pairs = with_byte_offset(with_line_index(pairs, "pos", JOB_KEYS))
    return indexed_pairs.select("job_id", "file_name", "byte_offset", "pos", "a", "b")


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read plain matrix files as ``(job_id, file_name, i, vec)``, where ``i`` is the row's index within its file."""
    rows = materialize(parse_grid_lines(read_lines(spark, path))).where(
        "width IS NOT NULL"
    )
    ragged_file = (
        rows.groupBy(*FILE_KEYS)
        .agg(expr("min(width) < max(width) AS ragged"))
        .where("ragged")
        .first()
    )
    if ragged_file:
        raise ValueError(
            f"the rows of {ragged_file.file_name} (job {ragged_file.job_id}) differ in width"
        )
    return with_line_index(rows, "i").select(*FILE_KEYS, "i", "vec")


def read_indexed_matrix(spark: SparkSession, *paths: str) -> DataFrame:
    """Read row-indexed matrix files as ``(job_id, file_name, i, vec)``, without a shuffle."""
    return _fail_on_bad_lines(parse_indexed_lines(read_lines(spark, *paths))).select(
        *FILE_KEYS, "i", "vec"
    )


def read_operands(
    spark: SparkSession, *paths: str, left_name: str = LEFT_FILE
) -> DataFrame:
    """Read the row-indexed files of both operands as ``(job_id, operand, i, vec)``."""
    return with_operand(read_indexed_matrix(spark, *paths), left_name).select(
        "job_id", "operand", "i", "vec"
    )


def read_flags(spark: SparkSession, path: str) -> DataFrame:
    """Read all flag files under a path as ``(flag_key, flag)``."""
    return parse_flag_lines(read_lines(spark, path)).select("flag_key", "flag")
