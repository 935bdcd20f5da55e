"""Jobs on row-indexed matrix files: each line holds a row index followed by its values, and lines may be in any order.

The file named ``ma.csv`` holds the left operand, and all other files hold the right. Malformed lines are quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from matrixframe.jobs.outputs import (
    QUARANTINE_DIR,
    RESULT_DIR,
    JobResult,
    get_or_build_intermediate,
)
from matrixframe.operators.dense import Tiling, preaggregate_duplicate_rows
from matrixframe.operators.layouts import to_entries
from matrixframe.operators.reshape import with_slots
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    write_observed,
)
from matrixframe.sources import files
from matrixframe.sources.formats import parse_indexed_lines, with_operand
from matrixframe.sources.lines import FILE_KEYS, JOB_KEYS, read_lines, with_line_index
from matrixframe.sources.sinks import write_matrix

_ENTRIES_SCHEMA = (
    "job_id bigint, operand string, slot bigint, i bigint, j bigint, v double"
)

_LINES_DIR = "lines"
_LINES_SCHEMA = (
    "job_id bigint, file_name string, block struct<path: string, start: bigint>, place bigint, line string, "
    "i bigint, vec array<double>, is_good boolean, operand string"
)


def tag_operands(
    spark: SparkSession, left_path: str, right_path: str, output_path: str
) -> JobResult:
    """Load both operands into one table of entries ``(job_id, operand, slot, i, j, v)``, keeping duplicates.

    ``slot`` is the row index, offset by the row's width for the right operand.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        parsed = materialize(_parse_indexed_files(spark, [left_path, right_path]))
        run_concurrently(
            spark,
            lambda: _write_entries(parsed, staging_dir),
            lambda: _write_bad_lines(parsed, staging_dir),
        )
    return JobResult(
        spark.read.schema(_ENTRIES_SCHEMA).parquet(files.join(output_path, RESULT_DIR))
    )


def indexed_product(
    spark: SparkSession, left_path: str, right_path: str, output_path: str
) -> JobResult:
    """Multiply row-indexed operands in two stages, and write the product as row-indexed text.

    The first stage checkpoints the tagged entries and the parsed rows, and the second multiplies those rows.
    A restarted job resumes from the checkpoint. Lines with the same index are summed, and rows may be missing or short.
    The result has columns ``(job_id, i, j, v)``.
    """
    paths = [left_path, right_path]

    def read_parsed_lines(checkpoint_dir: str) -> DataFrame:
        return spark.read.schema(_LINES_SCHEMA).parquet(
            files.join(checkpoint_dir, _LINES_DIR)
        )

    def write_checkpoint(checkpoint_dir: str) -> None:
        write_observed(
            _parse_indexed_files(spark, paths), files.join(checkpoint_dir, _LINES_DIR)
        )
        _write_entries(read_parsed_lines(checkpoint_dir), checkpoint_dir)

    with files.new_folder(spark, output_path) as staging_dir:
        parsed = read_parsed_lines(
            get_or_build_intermediate(spark, paths, output_path, write_checkpoint)
        )
        product, _ = run_concurrently(
            spark,
            lambda: _write_product(parsed, staging_dir),
            lambda: _write_bad_lines(parsed, staging_dir),
        )
    return JobResult(to_entries(product))


def _parse_indexed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    parsed = parse_indexed_lines(read_lines(spark, *dict.fromkeys(paths)))
    return with_operand(parsed).withColumn("line", expr("if(is_good, NULL, line)"))


def _write_entries(parsed: DataFrame, output_dir: str) -> None:
    valid_rows = with_slots(parsed.where("is_good")).select(
        "job_id", "operand", "slot", "i", "vec"
    )
    to_entries(valid_rows).write.parquet(files.join(output_dir, RESULT_DIR))


def _write_bad_lines(parsed: DataFrame, output_dir: str) -> None:
    bad_lines = (
        with_line_index(parsed, "line_no")
        .where("NOT is_good")
        .select(*FILE_KEYS, "line_no", "line")
    )
    bad_lines.write.parquet(files.join(output_dir, QUARANTINE_DIR))


def _write_product(parsed: DataFrame, output_dir: str) -> DataFrame:
    valid_rows = parsed.where("is_good")
    dimensions = valid_rows.groupBy(*JOB_KEYS).agg(
        expr("count_if(operand = 'A') AS a_rows"),
        expr("max(bigint(size(vec))) FILTER (WHERE operand = 'A') AS a_cols"),
        expr("max(bigint(size(vec))) FILTER (WHERE operand = 'B') AS b_cols"),
    )
    shapes, metrics = materialize_with_metrics(
        dimensions.dropna(), size=count("*"), **Tiling.measures()
    )
    tiling = Tiling.for_shapes(
        Lookup(shapes, JOB_KEYS, metrics["size"]), totals=metrics
    )
    a, b = (
        preaggregate_duplicate_rows(
            valid_rows.where(col("operand") == operand), JOB_KEYS
        )
        for operand in "AB"
    )
    product = materialize(tiling.multiply(tiling.split(a), tiling.split(b)))
    write_matrix(
        tiling.to_rows(product),
        files.join(output_dir, RESULT_DIR),
        indexed=True,
        partition_by=JOB_KEYS,
    )
    return product
