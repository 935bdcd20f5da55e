"""Jobs on plain matrix files: one row per line, no index, ``#`` comments allowed.

The operands of a product are the files ``ma.csv`` and ``mb.csv`` of an input. Inputs with incompatible shapes are
reported and produce no result.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, every, expr, sqrt, when

from matrixframe.functions.numeric import all_finite, array_sum, is_finite
from matrixframe.functions.text import TAB, format_numbers
from matrixframe.jobs.outputs import (
    REPORT_DIR,
    RESULT_DIR,
    JobResult,
    read_published_table,
)
from matrixframe.jobs.packed_files import packed_product
from matrixframe.operators.dense import Tiling, get_operand_shapes
from matrixframe.operators.layouts import to_entries
from matrixframe.operators.packed import cross_join_in_order, with_cell_indices
from matrixframe.operators.reshape import transpose
from matrixframe.operators.verify import compare_entries
from matrixframe.plans.ordering import with_running_total
from matrixframe.plans.skew import Lookup, skew_aware_join
from matrixframe.plans.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)
from matrixframe.solvers.linear_systems import solve_systems
from matrixframe.sources import files
from matrixframe.sources.formats import LEFT_FILE, RIGHT_FILE, parse_grid_lines
from matrixframe.sources.lines import FILE_KEYS, JOB_KEYS, read_lines, with_line_index
from matrixframe.sources.sinks import write_lines, write_matrix, write_table

_VALID_SHAPE_CONDITION = "verdict = 'ok'"
_MISMATCH_CONDITION = "NOT matches OR actual IS NULL OR expected IS NULL"
_BYTES_PER_BLOCK = 1 << 22


class ProductMismatchError(RuntimeError):
    """Raised when the product of the packed lines differs from the direct product."""


def build_shape_report(lines: DataFrame) -> DataFrame:
    """Return ``(job_id, a_rows, a_cols, b_rows, b_cols, verdict)`` for each input, without parsing numeric values."""
    return _get_job_shapes(parse_grid_lines(lines))


def _get_job_shapes(grid: DataFrame) -> DataFrame:
    operand_expr = f"CASE file_name WHEN '{LEFT_FILE}' THEN 'A' WHEN '{RIGHT_FILE}' THEN 'B' END AS operand"
    return get_operand_shapes(grid.selectExpr("*", operand_expr), JOB_KEYS)


def _to_indexed_rows(grid: DataFrame) -> DataFrame:
    return with_line_index(grid.where("width IS NOT NULL"), "i").select(
        *FILE_KEYS, "i", "vec"
    )


@dataclass(frozen=True)
class _Operands:
    """Indexed rows of all files, the shapes and tiling of valid inputs, and the shapes of invalid ones (``unfit``)."""

    rows: DataFrame
    shapes: Lookup
    tiling: Tiling
    unfit: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_path: str, draft: str) -> "_Operands":
        grid = materialize(parse_grid_lines(read_lines(spark, input_path)))

        def validate_shapes() -> tuple[Lookup, Tiling, DataFrame]:
            shapes, metrics = materialize_with_metrics(
                _get_job_shapes(grid),
                size=count("*"),
                **Tiling.measures(_VALID_SHAPE_CONDITION),
            )
            valid_shapes = Lookup(
                shapes.where(_VALID_SHAPE_CONDITION), JOB_KEYS, metrics["size"]
            )
            invalid_shapes = write_table(
                shapes.where(f"NOT {_VALID_SHAPE_CONDITION}"),
                files.join(draft, REPORT_DIR),
            )
            return (
                valid_shapes,
                Tiling.for_shapes(valid_shapes, totals=metrics),
                invalid_shapes,
            )

        rows, shape_info = run_concurrently(
            spark, lambda: _to_indexed_rows(grid), validate_shapes
        )
        return cls(rows, *shape_info)

    @property
    def a(self) -> DataFrame:
        return self.rows.where(col("file_name") == LEFT_FILE).drop("file_name")

    @property
    def b(self) -> DataFrame:
        return self.rows.where(col("file_name") == RIGHT_FILE).drop("file_name")

    def only_fitting(self) -> "_Operands":
        """Return a copy with the rows filtered to valid inputs and materialized, for jobs that read them repeatedly."""
        return replace(
            self,
            rows=materialize(self.shapes.join(self.rows, "left_semi", spread_by="i")),
        )

    def multiply(self) -> DataFrame:
        return self.tiling.multiply(
            self.tiling.split(self.a), self.tiling.split(self.b)
        )

    def write_packed(self, columns: DataFrame, path: str) -> None:
        # Format numbers before the cross join, so each is formatted once rather than once per output line.
        rows = self.a.select("job_id", "i", format_numbers("vec").alias("a"))
        columns = columns.select(
            "job_id", col("i").alias("j"), format_numbers("vec").alias("b")
        )
        write_lines(
            cross_join_in_order(rows, columns, self.shapes),
            path,
            concat_ws(TAB, "a", "b"),
            partition_by=JOB_KEYS,
        )


def dense_product(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Multiply each input's operands and write the product as a text grid. Returns rows of ``(job_id, i, j, v)``."""
    with files.new_folder(spark, output_path) as staging_dir:
        operands = _Operands.read(spark, input_path, staging_dir)
        product = materialize(operands.multiply())
        write_matrix(
            operands.tiling.to_rows(product),
            files.join(staging_dir, RESULT_DIR),
            partition_by=JOB_KEYS,
        )
    return JobResult(
        to_entries(product),
        read_published_table(operands.unfit, output_path, REPORT_DIR),
    )


def pack_operands(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write each input's packed file, which pairs every row of ``ma.csv`` with every column of ``mb.csv``.

    Returns one row per packed line: ``(job_id, pos, i, j, n_fields, left_sum, right_sum)``.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        operands = _Operands.read(spark, input_path, staging_dir).only_fitting()
        columns = materialize(transpose(operands.b, JOB_KEYS))
        operands.write_packed(columns, files.join(staging_dir, RESULT_DIR))

    left_sums = (
        operands.shapes.join(operands.a, spread_by="i")
        .withColumn("left_sum", array_sum("vec"))
        .drop("vec")
    )
    right_sums = columns.select(
        "job_id", col("i").alias("j"), array_sum("vec").alias("right_sum")
    )
    line_stats = skew_aware_join(
        left_sums, right_sums, JOB_KEYS, spread_by=("i", "j")
    ).selectExpr(
        "job_id",
        "i * b_cols + j AS pos",
        "i",
        "j",
        "int(2 * a_cols) AS n_fields",
        "left_sum",
        "right_sum",
    )
    return JobResult(
        line_stats, read_published_table(operands.unfit, output_path, REPORT_DIR)
    )


def cross_check_product(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Pack the operands, multiply the packed files, and check every cell against the direct product.

    The output also contains the ``packed`` files and their ``product``. The result is ``(job_id, n_cells, nan_cells,
    norm, mismatches)``. Raises ProductMismatchError if a cell differs or is missing from either product.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        operands = _Operands.read(spark, input_path, staging_dir).only_fitting()
        operands.write_packed(
            transpose(operands.b, JOB_KEYS), files.join(staging_dir, "packed")
        )
        packed_values = packed_product(
            spark,
            files.join(staging_dir, "packed"),
            files.join(staging_dir, "product"),
            join_parts=True,
        ).rows

        blocks = packed_values.selectExpr(
            "*", f"byte_offset div {_BYTES_PER_BLOCK} AS block", "1 AS lines"
        )
        indexed = with_running_total(
            blocks, "pos", "lines", group=JOB_KEYS, block=["block"], order="byte_offset"
        )
        actual = with_cell_indices(
            operands.shapes.join(indexed, spread_by="pos"), col("b_cols")
        )
        summary = write_table(
            _compare_products(actual, to_entries(operands.multiply())),
            files.join(staging_dir, RESULT_DIR),
        )
        failed_job = summary.where("mismatches > 0").first()
        if failed_job:
            raise ProductMismatchError(
                f"{failed_job.mismatches} cells of job {failed_job.job_id} differ; see {staging_dir}"
            )
    return JobResult(
        read_published_table(summary, output_path, RESULT_DIR),
        read_published_table(operands.unfit, output_path, REPORT_DIR),
    )


def _compare_products(actual: DataFrame, expected: DataFrame) -> DataFrame:
    squares = when(is_finite("actual"), expr("actual * actual")).otherwise(0.0)
    by_job = compare_entries(actual, expected, by=JOB_KEYS).groupBy(*JOB_KEYS)
    return by_job.agg(
        expr("count(actual) AS n_cells"),
        expr("count_if(isnan(actual)) AS nan_cells"),
        sqrt(F.sum(squares)).alias("norm"),
        expr(f"count_if({_MISMATCH_CONDITION}) AS mismatches"),
    )


def dense_solve(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Solve ``A @ Z = B`` for each input's ``ma.csv`` (A) and ``mb.csv`` (B), and write Z as a text grid.

    An input is reported and produces no result if A is not square, B has an incompatible shape, a field is not a
    finite number, or A is singular or nearly singular. Returns rows of ``(job_id, i, j, v)``.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        grid = materialize(parse_grid_lines(read_lines(spark, input_path)))
        is_operand = col("file_name").isin(LEFT_FILE, RIGHT_FILE)
        non_finite_jobs = (
            grid.where(is_operand & ~all_finite("vec"))
            .selectExpr("job_id", "true AS spoiled")
            .distinct()
        )
        verdict_expr = f"""CASE WHEN NOT {_VALID_SHAPE_CONDITION} THEN verdict WHEN a_rows <> a_cols THEN 'not square'
                           WHEN spoiled THEN 'not finite' ELSE verdict END"""
        shapes = Lookup.of(
            _get_job_shapes(grid)
            .join(non_finite_jobs, list(JOB_KEYS), "left")
            .withColumn("verdict", expr(verdict_expr)),
            JOB_KEYS,
        )

        rows = _to_indexed_rows(grid.where(is_operand))
        a, b = (
            rows.where(col("file_name") == name).drop("file_name")
            for name in (LEFT_FILE, RIGHT_FILE)
        )
        solution, singular_jobs = solve_systems(
            a, b, shapes.where(_VALID_SHAPE_CONDITION)
        )
        invalid_jobs = shapes.table.where(f"NOT {_VALID_SHAPE_CONDITION}").select(
            "job_id", "verdict"
        )
        failures = write_table(
            invalid_jobs.union(singular_jobs.selectExpr("job_id", "'singular'")),
            files.join(staging_dir, REPORT_DIR),
        )
        write_matrix(
            solution, files.join(staging_dir, RESULT_DIR), partition_by=JOB_KEYS
        )
    return JobResult(
        to_entries(solution), read_published_table(failures, output_path, REPORT_DIR)
    )


def load_matrix_files(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Load every matrix file into a table ``(job_id, file_name, i, vec)``. Ragged files are reported and skipped."""
    with files.new_folder(spark, output_path) as staging_dir:
        grid = materialize(parse_grid_lines(read_lines(spark, input_path)))
        widths = grid.groupBy(*FILE_KEYS).agg(
            F.min("width").alias("min_width"), F.max("width").alias("max_width")
        )
        ragged_files = Lookup.of(widths.where("min_width < max_width"), FILE_KEYS)
        write_table(ragged_files.table, files.join(staging_dir, REPORT_DIR))
        rows = write_table(
            _to_indexed_rows(ragged_files.join(grid, "left_anti", spread_by="place")),
            files.join(staging_dir, RESULT_DIR),
        )
    return JobResult(
        read_published_table(rows, output_path, RESULT_DIR),
        read_published_table(ragged_files.table, output_path, REPORT_DIR),
    )


def compute_left_operand_powers(lines: DataFrame, exponent: int) -> DataFrame:
    """Raise each square, all-finite ``ma.csv`` in ``lines`` to ``exponent`` and return ``(job_id, i, j, v)``."""
    grid = materialize(
        parse_grid_lines(lines.where(col("file_name") == LEFT_FILE))
    ).where("width IS NOT NULL")
    checks = grid.groupBy(*JOB_KEYS).agg(
        expr("count(*) AS n"),
        expr("min(width) = count(*) AND max(width) = count(*) AS square"),
        every(all_finite("vec")).alias("finite"),
    )
    dimensions = checks.where("square AND finite").selectExpr(
        "job_id", "n AS a_rows", "n AS a_cols", "n AS b_cols"
    )
    shapes = Lookup.of(dimensions, JOB_KEYS)
    tiling = Tiling.for_shapes(shapes)
    rows = _to_indexed_rows(shapes.join(grid, "left_semi", spread_by="place"))
    return to_entries(tiling.power(tiling.split(rows), exponent))
