"""Jobs on packed text files, in which each line holds a row of one matrix followed by a column of another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from matrixframe.jobs.outputs import (
    QUARANTINE_DIR,
    REPORT_DIR,
    RESULT_DIR,
    JobResult,
    read_published_table,
)
from matrixframe.operators.packed import matmul_packed, with_cell_indices
from matrixframe.operators.reshape import transpose
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize
from matrixframe.sources import files
from matrixframe.sources.formats import LEFT_FILE, RIGHT_FILE, parse_packed_lines
from matrixframe.sources.lines import (
    FILE_KEYS,
    JOB_KEYS,
    read_lines,
    with_byte_offset,
    with_line_bytes,
    with_line_index,
)
from matrixframe.sources.sinks import write_keyed, write_matrix, write_table

_VERDICT_EXPR = """CASE WHEN NOT every(is_good) THEN 'bad lines'
                   WHEN min(half) < max(half) THEN 'ragged'
                   WHEN count(*) <> max(half) * max(half) THEN 'not square'
                   ELSE 'ok' END AS verdict"""


def _parse_packed_input(lines: DataFrame) -> DataFrame:
    parsed = with_line_bytes(parse_packed_lines(lines))
    return parsed.selectExpr("* EXCEPT (line)", "bigint(array_size(a)) AS half")


def _compute_line_products(lines: DataFrame) -> DataFrame:
    """Reduce each line to its dot product ``v`` in the scan stage, to avoid shuffling text or vectors."""
    return materialize(matmul_packed(_parse_packed_input(lines)))


def _validate_and_index_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of valid inputs with indices ``i`` and ``j``, and the failure reason for each invalid input.

    A valid input forms a complete square product: ``h * h`` well-formed lines, each with two vectors of length ``h``.
    """
    verdicts = Lookup.of(parsed.groupBy(*JOB_KEYS).agg(expr(_VERDICT_EXPR)), JOB_KEYS)
    valid_lines = verdicts.where("verdict = 'ok'").join(
        parsed, "left_semi", spread_by="place"
    )
    return with_cell_indices(
        with_line_index(valid_lines, "pos", JOB_KEYS), col("half")
    ), verdicts.table.where("verdict <> 'ok'")


def packed_product(
    spark: SparkSession, input_path: str, output_path: str, join_parts: bool = False
) -> JobResult:
    """Write one ``offset<TAB>v`` line per packed line, sorted by byte offset. Any malformed line fails its input.

    Offsets restart in each file, unless ``join_parts`` is set to treat a directory's ``part-*`` files (such as those
    that ``pack`` writes) as a single file. Returns rows of ``(job_id, file_name, byte_offset, v)``.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        products = _compute_line_products(
            read_lines(spark, input_path, join_parts=join_parts)
        )
        failed_jobs = Lookup.of(
            products.where("NOT is_good")
            .groupBy(*JOB_KEYS)
            .agg(count("*").alias("bad_lines")),
            JOB_KEYS,
        )
        write_table(failed_jobs.table, files.join(staging_dir, REPORT_DIR))

        with_offsets = with_byte_offset(
            failed_jobs.join(products, "left_anti", spread_by="place")
        )
        cells = materialize(with_offsets.select(*FILE_KEYS, "byte_offset", "v"))
        sort_cols = ["byte_offset", "file_name"]
        write_keyed(
            cells,
            files.join(staging_dir, RESULT_DIR),
            keys=["byte_offset"],
            value="v",
            order=sort_cols,
            partition_by=JOB_KEYS,
        )
    return JobResult(
        cells, read_published_table(failed_jobs.table, output_path, REPORT_DIR)
    )


def packed_cells(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Multiply packed text files into a table of cells with row and column indices, and report invalid inputs."""
    return packed_lines_to_entries(read_lines(spark, input_path), output_path)


def packed_lines_to_entries(lines: DataFrame, output_path: str) -> JobResult:
    """Write ``(job_id, i, j, v)`` for the inputs whose lines form a complete square product, and report the others."""
    with files.new_folder(lines.sparkSession, output_path) as staging_dir:
        indexed_lines, invalid_jobs = _validate_and_index_lines(
            _compute_line_products(lines)
        )
        write_table(invalid_jobs, files.join(staging_dir, REPORT_DIR))
        cells = write_table(
            indexed_lines.select("job_id", "i", "j", "v"),
            files.join(staging_dir, RESULT_DIR),
        )
    return JobResult(
        read_published_table(cells, output_path, RESULT_DIR),
        read_published_table(invalid_jobs, output_path, REPORT_DIR),
    )


def unpack_operands(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Recover ``ma.csv`` and ``mb.csv`` from packed text files, which are n times as large for n-by-n operands."""
    return unpack_lines(read_lines(spark, input_path), output_path)


def unpack_lines(lines: DataFrame, output_path: str) -> JobResult:
    """Write both operands as plain matrix files for each input whose lines form a complete square product.

    Inputs with conflicting duplicates of a row or column are also reported. Returns the matrices in the Rows layout.
    """
    with files.new_folder(lines.sparkSession, output_path) as staging_dir:
        indexed_lines, invalid_jobs = _validate_and_index_lines(
            materialize(_parse_packed_input(lines))
        )
        vectors = materialize(_deduplicate_operand_vectors(indexed_lines))
        conflicts = vectors.where("NOT agree").selectExpr(
            "job_id", "'inconsistent' AS verdict"
        )
        inconsistent_jobs = Lookup.of(conflicts.distinct(), JOB_KEYS)
        failures = write_table(
            invalid_jobs.union(inconsistent_jobs.table),
            files.join(staging_dir, REPORT_DIR),
        )

        valid_vectors = inconsistent_jobs.join(
            vectors, "left_anti", spread_by="i"
        ).drop("agree")
        is_left = col("file_name") == LEFT_FILE
        rows = materialize(
            valid_vectors.where(is_left).union(
                transpose(valid_vectors.where(~is_left), FILE_KEYS)
            )
        )
        write_matrix(rows, files.join(staging_dir, RESULT_DIR), partition_by=FILE_KEYS)
    return JobResult(rows, read_published_table(failures, output_path, REPORT_DIR))


def _deduplicate_operand_vectors(indexed_lines: DataFrame) -> DataFrame:
    """Deduplicate the rows of A and columns of B. ``agree`` is true when all copies of a vector are equal."""
    unpivot_expr = (
        f"stack(2, '{LEFT_FILE}', i, a, '{RIGHT_FILE}', j, b) AS (file_name, i, vec)"
    )
    by_vector = indexed_lines.selectExpr("job_id", unpivot_expr).groupBy(
        *FILE_KEYS, "i"
    )
    return by_vector.agg(expr("min(vec) AS vec"), expr("min(vec) = max(vec) AS agree"))


def load_packed_files(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Load packed text files into a table ``(job_id, pos, a, b)``, and quarantine malformed lines.

    ``pos`` indexes all lines of an input, including malformed ones, across its files in name order.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        parsed = parse_packed_lines(read_lines(spark, input_path))
        indexed_lines = with_line_index(
            materialize(parsed.withColumn("line", expr("if(is_good, NULL, line)"))),
            "pos",
            JOB_KEYS,
        )
        pairs = write_table(
            indexed_lines.where("is_good").select("job_id", "pos", "a", "b"),
            files.join(staging_dir, RESULT_DIR),
        )
        write_table(
            indexed_lines.where("NOT is_good").select(*FILE_KEYS, "pos", "line"),
            files.join(staging_dir, QUARANTINE_DIR),
        )
    return JobResult(read_published_table(pairs, output_path, RESULT_DIR))
