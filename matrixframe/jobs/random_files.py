"""Jobs that generate reproducible random data. Their ``result`` directory is valid input for the product jobs."""

from pyspark.sql import SparkSession

from matrixframe.jobs.outputs import RESULT_DIR, JobResult
from matrixframe.operators.generate import random_matrix, random_vector_pairs
from matrixframe.operators.layouts import to_entries
from matrixframe.operators.reshape import union_operands
from matrixframe.sources import files
from matrixframe.sources.formats import LEFT_FILE, RIGHT_FILE
from matrixframe.sources.sinks import write_matrix


def random_vectors(
    spark: SparkSession, output_path: str, length: int = 5000, seed: int = 0
) -> JobResult:
    """Write two vectors, uniform in [-5, 5), as ``x<TAB>y`` lines in index order. Returns rows of ``(i, x, y)``."""
    pairs = random_vector_pairs(spark, length, seed=seed)
    with files.new_folder(spark, output_path) as staging_dir:
        write_matrix(
            pairs.selectExpr("i", "array(x, y) AS vec"),
            files.join(staging_dir, RESULT_DIR),
            presorted=True,
        )
    return JobResult(pairs)


def random_matrices(
    spark: SparkSession, output_path: str, size: int = 10, seed: int = 0
) -> JobResult:
    """Write two square matrices, uniform in [-5, 5), as ``ma.csv`` and ``mb.csv``. Returns one row per cell."""
    a, b = (
        random_matrix(spark, size, size, seed=seed, name=name) for name in ("A", "B")
    )
    with files.new_folder(spark, output_path) as staging_dir:
        write_matrix(a, files.join(staging_dir, RESULT_DIR, LEFT_FILE), presorted=True)
        write_matrix(b, files.join(staging_dir, RESULT_DIR, RIGHT_FILE), presorted=True)
    return JobResult(to_entries(union_operands(a, b).select("operand", "i", "vec")))
