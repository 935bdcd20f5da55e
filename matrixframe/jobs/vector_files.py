"""Jobs on text files that hold two vectors as columns, one ``x<TAB>y`` component per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from matrixframe.jobs.outputs import (
    QUARANTINE_DIR,
    REPORT_DIR,
    RESULT_DIR,
    JobResult,
    read_published_table,
)
from matrixframe.operators.vectors import dot_of_good_lines, elementwise_product
from matrixframe.plans.workspace import materialize
from matrixframe.sources import files
from matrixframe.sources.formats import parse_grid_lines, parse_vector_lines
from matrixframe.sources.lines import FILE_KEYS, JOB_KEYS, read_lines, with_line_index
from matrixframe.sources.sinks import write_keyed, write_table

# The constant key under which a dot product is written.
DOT_KEY = 1.0


def dot_product(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write the line ``1.0<TAB>dot`` for each input. An input with any malformed line fails and produces no result.

    The returned rows, also saved as the report, are ``(job_id, status, n_lines, bad_lines, dot)``.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        report = dot_of_good_lines(
            parse_vector_lines(read_lines(spark, input_path)), JOB_KEYS
        ).selectExpr(
            "job_id",
            "if(bad_lines = 0, 'ok', 'failed') AS status",
            "good_lines + bad_lines AS n_lines",
            "bad_lines",
            "if(bad_lines = 0, dot, NULL) AS dot",
        )
        valid_jobs = write_table(report, files.join(staging_dir, REPORT_DIR)).where(
            "status = 'ok'"
        )
        keyed = valid_jobs.withColumn("key", lit(DOT_KEY))
        write_keyed(
            keyed,
            files.join(staging_dir, RESULT_DIR),
            keys=["key"],
            value="dot",
            partition_by=JOB_KEYS,
        )
    return _publish_report(report, output_path)


def expected_dot(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write the dot product of each input's first two columns, parsed as a matrix with comments and blank lines.

    Non-numeric fields become NaN. An input fails if it has no rows, ragged rows or a single column. The returned
    rows, also saved as the report, are ``(job_id, status, n_rows, dot)``.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        totals = (
            parse_grid_lines(read_lines(spark, input_path))
            .groupBy(*JOB_KEYS)
            .agg(
                expr("count(width) AS n_rows"),
                expr("min(width) = max(width) AND min(width) >= 2 AS sound"),
                expr("sum(get(vec, 0) * get(vec, 1)) AS dot"),
            )
        )
        report = totals.selectExpr(
            "job_id",
            "if(sound, 'ok', 'failed') AS status",
            "n_rows",
            "if(sound, dot, NULL) AS dot",
        )
        valid_jobs = write_table(report, files.join(staging_dir, REPORT_DIR)).where(
            "status = 'ok'"
        )
        write_keyed(
            valid_jobs,
            files.join(staging_dir, RESULT_DIR),
            keys=[],
            value="dot",
            order=["dot"],
            partition_by=JOB_KEYS,
        )
    return _publish_report(report, output_path)


def _publish_report(report: DataFrame, output_path: str) -> JobResult:
    rows = read_published_table(report, output_path, REPORT_DIR)
    return JobResult(rows, rows.where("status <> 'ok'"))


def load_vector_files(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Load vector text files into a typed table, and quarantine malformed lines with their file and line number."""
    indexed_lines = with_line_index(
        materialize(read_lines(spark, input_path)), "line_no"
    )
    return load_vector_lines(
        indexed_lines.select(*FILE_KEYS, "line_no", "line"), output_path
    )


def load_vector_lines(lines: DataFrame, output_path: str) -> JobResult:
    """Write valid lines as a table with ``x``, ``y`` and ``product``, and quarantine malformed lines.

    Columns other than ``line`` identify the line's source position and are kept in both tables. Returns the union
    of the two tables, with an ``is_good`` flag.
    """
    position_cols = [name for name in lines.columns if name != "line"]
    with files.new_folder(lines.sparkSession, output_path) as staging_dir:
        parsed = elementwise_product(parse_vector_lines(lines))
        valid = write_table(
            parsed.where("is_good").select(*position_cols, "x", "y", "product"),
            files.join(staging_dir, RESULT_DIR),
        )
        malformed = write_table(
            parsed.where("NOT is_good").select(*position_cols, "line"),
            files.join(staging_dir, QUARANTINE_DIR),
        )
    valid = read_published_table(valid, output_path, RESULT_DIR).selectExpr(
        *position_cols, "true AS is_good", "x", "y", "product"
    )
    malformed = read_published_table(malformed, output_path, QUARANTINE_DIR).selectExpr(
        *position_cols, "false AS is_good"
    )
    return JobResult(valid.unionByName(malformed, allowMissingColumns=True))
