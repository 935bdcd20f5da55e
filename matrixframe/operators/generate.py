"""Generate uniform random vectors and matrices.

Each value is a hash of the seed and its position, so results are reproducible regardless of partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, transform

from matrixframe.functions.numeric import hashed_uniform
from matrixframe.plans.sizing import estimate_task_count

# The default range of generated values.
DEFAULT_LOW = -5.0
DEFAULT_HIGH = 5.0

# The minimum and maximum number of values per task.
_NUMBERS_PER_TASK = (10_000, 8_000_000)


def _generate_row_indices(spark: SparkSession, n_rows: int, n_cols: int) -> DataFrame:
    """Generate range-partitioned row indices, so rows can be written in order without a sort."""
    if min(n_rows, n_cols) < 0:
        raise ValueError(f"sizes must not be negative, got {n_rows} by {n_cols}")
    return spark.range(
        0,
        n_rows,
        numPartitions=estimate_task_count(spark, n_rows * n_cols, *_NUMBERS_PER_TASK),
    ).toDF("i")


def random_vector_pairs(
    spark: SparkSession,
    n: int = 5000,
    low: float = DEFAULT_LOW,
    high: float = DEFAULT_HIGH,
    seed: int = 0,
) -> DataFrame:
    """Generate two independent vectors of length ``n``, uniform in ``[low, high)``, as ``(i, x, y)``."""
    random_columns = (
        hashed_uniform(seed, lit(name), "i", low=low, high=high).alias(name)
        for name in ("x", "y")
    )
    return _generate_row_indices(spark, n, 2).select("i", *random_columns)


def random_matrix(
    spark: SparkSession,
    n_rows: int = 10,
    n_cols: int = 10,
    low: float = DEFAULT_LOW,
    high: float = DEFAULT_HIGH,
    seed: int = 0,
    name: str = "A",
) -> DataFrame:
    """Generate Rows uniform in ``[low, high)``. Matrices with the same seed but different ``name`` are independent."""
    column_indices = expr(f"slice(sequence(0, {n_cols}), 1, {n_cols})")
    vec = transform(
        column_indices,
        lambda j: hashed_uniform(seed, lit(name), "i", j, low=low, high=high),
    )
    return _generate_row_indices(spark, n_rows, n_cols).select("i", vec.alias("vec"))
