"""Sorted text exports. Each reads its output back and returns the records with their line positions."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.functions.text import split_fields
from matrixframe.jobs.outputs import RESULT_DIR, JobResult
from matrixframe.plans.ordering import sort_by_key
from matrixframe.plans.workspace import materialize
from matrixframe.sources import files
from matrixframe.sources.lines import read_lines, with_line_index
from matrixframe.sources.sinks import write_keyed, write_matrix


def export_matrix(rows: DataFrame, output_path: str) -> JobResult:
    """Write Rows as row-indexed text, sorted by row index. The result has columns ``(line_no, i, vec)``."""
    spark = rows.sparkSession
    with files.new_folder(spark, output_path) as staging_dir:
        write_matrix(rows, files.join(staging_dir, RESULT_DIR), indexed=True)
    column_exprs = {
        "i": "bigint(fields[0])",
        "vec": "cast(slice(fields, 2, size(fields)) AS array<double>)",
    }
    return _read_exported_result(spark, output_path, "line_no", column_exprs)


def export_sorted(
    records: DataFrame, key_col: str, value_col: str, output_path: str
) -> JobResult:
    """Write numeric ``key<TAB>value`` lines in ascending key order, keeping duplicates. The result includes ``pos``.

    The sort is stable, and a hot key is split across as many files as needed.
    """
    spark = records.sparkSession
    dtypes = dict(records.dtypes)
    with files.new_folder(spark, output_path) as staging_dir:
        write_keyed(
            sort_by_key(records.select(key_col, value_col), key_col),
            files.join(staging_dir, RESULT_DIR),
            [key_col],
            value_col,
            order=(),
        )
    column_exprs = {
        name: f"try_cast(fields[{index}] AS {dtypes[name]})"
        for index, name in enumerate([key_col, value_col])
    }
    return _read_exported_result(spark, output_path, "pos", column_exprs)


def _read_exported_result(
    spark: SparkSession,
    output_path: str,
    position_col: str,
    column_exprs: dict[str, str],
) -> JobResult:
    lines = read_lines(spark, files.join(output_path, RESULT_DIR)).withColumn(
        "fields", split_fields("line")
    )
    parsed = lines.selectExpr(
        "* EXCEPT (line, fields)",
        *(f"{sql} AS `{name}`" for name, sql in column_exprs.items()),
    )
    return JobResult(
        with_line_index(materialize(parsed), position_col).select(
            position_col, *column_exprs
        )
    )
