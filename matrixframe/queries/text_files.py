"""Queries that parse text files stored as tables of lines, and queries that write text files."""

import math

from pyspark.sql import DataFrame, SparkSession

from matrixframe.jobs import (
    exports,
    matrix_files,
    packed_files,
    random_files,
    vector_files,
)
from matrixframe.operators.layouts import to_entries
from matrixframe.operators.rates import last_by_key
from matrixframe.plans.sizing import repartition_small_scan
from matrixframe.plans.workspace import resolve_output_path
from matrixframe.queries import inputs
from matrixframe.sources.formats import parse_flag_lines
from matrixframe.sources.lines import from_line_table
from matrixframe.sources.tables import read_table


def _load_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a line table, repartitioning small scans: text compresses so well that a few MB can keep all cores busy."""
    return from_line_table(
        repartition_small_scan(read_table(spark, data_dir, table_name))
    )


def vector_lines_load(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load valid and invalid vector lines into separate tables, and return every line with its values and product."""
    output = resolve_output_path(spark, output_path, "vector-table")
    lines_df = read_table(spark, data_dir, "vector_lines")
    return vector_files.load_vector_lines(lines_df, output).rows


VECTOR_LINES_LOAD_SQL = (
    f"WITH {inputs.VECTOR_LINES_SQL} SELECT *, x * y AS product FROM components"
)


def packed_product_cells(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the product entries, with their indices, of each packed input that forms a complete square product."""
    output = resolve_output_path(spark, output_path, "packed-cells")
    lines_df = _load_lines(spark, data_dir, "packed_lines")
    return packed_files.packed_lines_to_entries(lines_df, output).rows


PACKED_PRODUCT_CELLS_SQL = f"""
WITH {inputs.PACKED_LINES_SQL}
SELECT job_id, pos // h AS i, pos % h AS j, v FROM packed
WHERE job_id IN (
    SELECT job_id FROM packed GROUP BY job_id
    HAVING bool_and(is_good) AND min(h) = max(h) AND count(*) = min(h) * min(h))
"""


def unpacked_operands(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Unpack both operands of each complete packed input into plain matrix files, and return their entries."""
    output = resolve_output_path(spark, output_path, "unpacked-operands")
    lines_df = _load_lines(spark, data_dir, "packed_lines")
    return to_entries(packed_files.unpack_lines(lines_df, output).rows)


UNPACKED_OPERANDS_SQL = f"""
WITH {inputs.PACKED_LINES_SQL},
complete AS (
    SELECT *, unnest(range(h)) AS k FROM packed WHERE job_id IN (SELECT job_id FROM ({PACKED_PRODUCT_CELLS_SQL}))),
cells AS (
    SELECT job_id, h, 'ma.csv' AS file_name, pos // h AS i, k AS j, numbers[k + 1] AS v FROM complete
    UNION SELECT job_id, h, 'mb.csv', k, pos % h, numbers[h + k + 1] FROM complete)
SELECT * EXCLUDE (h) FROM cells QUALIFY count(*) OVER (PARTITION BY job_id) = 2 * h * h
"""


def operand_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shapes of each job's two matrix files, whether they can be multiplied, and the reason if not."""
    return matrix_files.build_shape_report(
        from_line_table(read_table(spark, data_dir, "matrix_lines"))
    )


OPERAND_SHAPE_REPORT_SQL = f"WITH {inputs.MATRIX_LINES_SQL} SELECT * FROM shapes"


def matrix_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise each square, finite left operand to the eighth power by repeated squaring."""
    return matrix_files.compute_left_operand_powers(
        _load_lines(spark, data_dir, "matrix_lines"), exponent=8
    )


_SQUARE_SQL = (
    "SELECT p.job_id, p.i, q.j, sum(p.v * q.v) AS v FROM {0} p JOIN {0} q ON p.job_id = q.job_id AND p.j = q.i "
    "GROUP BY ALL"
)
MATRIX_POWER_SQL = f"""
WITH {inputs.MATRIX_LINES_SQL},
square AS (
    SELECT job_id, i, j, v FROM grid JOIN file_shapes USING (job_id, file_name)
    WHERE file_name = 'ma.csv' AND NOT ragged AND n_rows = n_cols
    QUALIFY bool_and(isfinite(v)) OVER (PARTITION BY job_id)),
second AS ({_SQUARE_SQL.format("square")}),
fourth AS ({_SQUARE_SQL.format("second")})
{_SQUARE_SQL.format("fourth")}
"""


def last_flag_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's latest flag, ordered by file and line number, and its line count."""
    flags_df = parse_flag_lines(read_table(spark, data_dir, "flag_lines"))
    return last_by_key(flags_df, ["flag_key"], ["flag"], ["file_id", "line_no"]).toDF(
        "flag_key", "last_flag", "n_lines"
    )


LAST_FLAG_BY_KEY_SQL = f"""
WITH {inputs.FLAG_LINES_SQL}
SELECT flag_key, last(flag ORDER BY file_id, line_no) AS last_flag, count(*) AS n_lines FROM flags GROUP BY flag_key
"""


def matrix_text_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export X as row-indexed text in row order, and read its entries back with their line numbers."""
    output = resolve_output_path(spark, output_path, "matrix-export")
    export = exports.export_matrix(
        inputs.load_dense_matrix(spark, data_dir, "X"), output
    )
    return to_entries(export.rows)


MATRIX_TEXT_EXPORT_SQL = f"""
WITH {inputs.DENSE_MATRICES_SQL} SELECT dense_rank() OVER (ORDER BY i) - 1 AS line_no, i, j, v FROM x
"""


def keyed_sorted_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export A's records as text sorted by ascending column index, and read them back with their line positions."""
    output = resolve_output_path(spark, output_path, "sorted-export")
    records_df = read_table(spark, data_dir, "matrix_cells").where(
        "operand = 'A' AND v IS NOT NULL"
    )
    keyed_df = records_df.selectExpr("j AS sort_key", "v")
    return exports.export_sorted(keyed_df, "sort_key", "v", output).rows


def random_vector_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write two random vectors as text, each with one component per row of ``vector_lines``."""
    output = resolve_output_path(spark, output_path, "random-vectors")
    length = read_table(spark, data_dir, "vector_lines").count()
    return random_files.random_vectors(spark, output, length).rows


def random_matrix_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write two random square matrices as text, each with about as many entries as ``matrix_cells`` has rows."""
    output = resolve_output_path(spark, output_path, "random-matrices")
    size = math.isqrt(read_table(spark, data_dir, "matrix_cells").count())
    return random_files.random_matrices(spark, output, size).rows
