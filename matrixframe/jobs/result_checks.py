"""Jobs that validate written results against expected results.

Both sides are parsed leniently: ``#`` starts a comment, spaces and carriage returns around a line are ignored, blank
lines are skipped, and non-numeric fields become NaN. Finite values match within ``atol + rtol * |expected|``;
NaN matches only NaN, and an infinity matches only itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, expr, when

from matrixframe.functions.numeric import is_close, is_finite
from matrixframe.jobs.outputs import (
    REPORT_DIR,
    RESULT_DIR,
    JobResult,
    read_published_table,
)
from matrixframe.operators.verify import ATOL, RTOL
from matrixframe.plans.ordering import with_offset, with_running_total
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize, run_concurrently
from matrixframe.sources import files
from matrixframe.sources.formats import parse_grid_lines
from matrixframe.sources.lines import FILE_KEYS, JOB_KEYS, read_lines, with_line_index
from matrixframe.sources.sinks import write_table

# Default file name of an expected result. A path to a single file is read under this name, whatever its actual name.
EXPECTED_FILE = "test_out.csv"


def _read_grids(spark: SparkSession, path: str) -> DataFrame:
    return materialize(
        parse_grid_lines(read_lines(spark, path, own_name=EXPECTED_FILE), padding=" \r")
    )


def compare_matrix_files(
    spark: SparkSession,
    actual_path: str,
    expected_path: str,
    output_path: str,
    rtol: float = RTOL,
    atol: float = ATOL,
) -> JobResult:
    """Compare each matrix file with the expected file of the same name, and write the cells that differ.

    Cells are joined on row and column index, and rows may differ in width. The result lists each differing or
    one-sided cell with its file, position and values. The returned rows, also saved as the report, summarize each
    file. ``passed`` is true if there is at least one cell, and every cell is present on both sides and matches.
    """

    def read_rows_and_file_keys(
        path: str, value_col: str
    ) -> tuple[DataFrame, DataFrame]:
        grids = _read_grids(spark, path)
        rows = with_line_index(grids.where("width IS NOT NULL"), "i")
        return rows.select(*FILE_KEYS, "i", col("vec").alias(value_col)), grids.select(
            *FILE_KEYS
        )

    with files.new_folder(spark, output_path) as staging_dir:
        (actual, actual_files), (expected, expected_files) = run_concurrently(
            spark,
            lambda: read_rows_and_file_keys(actual_path, "actual"),
            lambda: read_rows_and_file_keys(expected_path, "expected"),
        )
        joined = actual.join(expected, [*FILE_KEYS, "i"], "full")
        joined = materialize(
            joined.withColumns(
                {side: coalesce(side, array()) for side in ("actual", "expected")}
            )
        )
        cells = joined.selectExpr(
            *FILE_KEYS, "i", "posexplode(arrays_zip(actual, expected)) AS (j, cell)"
        )
        cells = cells.selectExpr(*FILE_KEYS, "i", "bigint(j) AS j", "cell.*")
        actual_col = col("actual")
        expected_col = col("expected")
        matches = is_close(actual_col, expected_col, rtol, atol)
        write_table(
            cells.where(~matches.eqNullSafe(True)), files.join(staging_dir, RESULT_DIR)
        )

        abs_error = when(
            is_finite(actual_col) & is_finite(expected_col),
            F.abs(actual_col - expected_col),
        ).otherwise(0.0)
        by_file = cells.unionByName(
            actual_files.union(expected_files), allowMissingColumns=True
        ).groupBy(*FILE_KEYS)
        report = by_file.agg(
            count(matches).alias("n_pairs"),
            (count(expected_col) - count(matches)).alias("only_expected"),
            (count(actual_col) - count(matches)).alias("only_actual"),
            count_if(~matches).alias("mismatches"),
            F.max(abs_error).alias("max_abs_error"),
        )
        passed = expr("n_pairs > 0 AND mismatches + only_expected + only_actual = 0")
        report = write_table(
            report.withColumn("passed", passed), files.join(staging_dir, REPORT_DIR)
        )
    return _to_job_result(read_published_table(report, output_path, REPORT_DIR))


def check_keyed_output(
    spark: SparkSession,
    actual_path: str,
    expected_path: str,
    output_path: str,
    rtol: float = RTOL,
    atol: float = ATOL,
) -> JobResult:
    """Check the ``key<TAB>value`` lines of a packed product or a dot product against the expected matrix file.

    The values, sorted by numeric key, file and line, must match the expected cells in row-major order. A line is
    malformed unless it has exactly two fields and a finite key. The result has one row per input. ``passed`` is true
    if both sides have the same nonzero number of values, no line is malformed and no value differs.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        actual_lines, expected_lines = run_concurrently(
            spark,
            lambda: _read_grids(spark, actual_path),
            lambda: _read_grids(spark, expected_path),
        )
        is_valid = (col("width") == 2) & is_finite(col("vec")[0])
        actual = _number_values_by_key(actual_lines.where(is_valid))
        expected = _number_expected_values(expected_lines)
        joined = actual.join(expected, [*JOB_KEYS, "number"], "full")
        malformed_flags = actual_lines.select("job_id", (~is_valid).alias("bad")).union(
            expected_lines.selectExpr("job_id", "false")
        )
        is_mismatch = ~is_close(col("actual"), col("expected"), rtol, atol)
        report = joined.unionByName(malformed_flags, allowMissingColumns=True).groupBy(
            *JOB_KEYS
        )
        report = report.agg(
            count("expected").alias("n_expected"),
            count("actual").alias("n_actual"),
            count_if("bad").alias("bad_lines"),
            count_if(is_mismatch).alias("mismatches"),
            F.min(when(is_mismatch, col("number"))).alias("first_mismatch"),
        )
        passed = expr(
            "n_expected > 0 AND n_expected = n_actual AND bad_lines + mismatches = 0"
        )
        report = write_table(
            report.withColumn("passed", passed), files.join(staging_dir, RESULT_DIR)
        )
    return _to_job_result(read_published_table(report, output_path, RESULT_DIR))


def _number_values_by_key(lines: DataFrame) -> DataFrame:
    """Index each value within its job as ``number``. Uses one global sort, so no job has to fit in a single task."""
    sort_cols = ["job_id", "key", "file_name", "block", "place"]
    values = lines.selectExpr(
        *FILE_KEYS,
        "block",
        "place",
        "vec[0] + 0d AS key",
        "vec[1] AS actual",
        "1 AS one"
    )
    indexed = with_offset(values, "overall", "one", sort_cols)
    job_offsets = Lookup.of(
        indexed.groupBy(*JOB_KEYS).agg(F.min("overall").alias("first")), JOB_KEYS
    )
    return job_offsets.join(indexed, spread_by="overall").selectExpr(
        "job_id", "overall - first AS number", "actual"
    )


def _number_expected_values(grids: DataFrame) -> DataFrame:
    rows = grids.where((col("file_name") == EXPECTED_FILE) & col("width").isNotNull())
    rows_with_offsets = with_running_total(
        rows, "first", "width", group=JOB_KEYS, block=["block"], order="place"
    )
    cells = rows_with_offsets.selectExpr(
        "job_id", "first", "posexplode(vec) AS (j, expected)"
    )
    return cells.selectExpr("job_id", "first + j AS number", "expected")


def _to_job_result(report: DataFrame) -> JobResult:
    return JobResult(report, report.where("NOT passed"))
