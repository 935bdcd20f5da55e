"""Queries that compute matrix statistics, estimate product sizes and validate results."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.operators.cleaning import filter_finite_entries
from matrixframe.operators.estimates import estimate_product_size
from matrixframe.operators.sparse import compute_norms
from matrixframe.operators.verify import compare
from matrixframe.plans.workspace import resolve_output_path
from matrixframe.queries.inputs import SPARSE_MATRICES_SQL, load_sparse_matrix
from matrixframe.sources.tables import read_table


def matrix_compare(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Compare the copy A2 against A and return a summary. Mismatched cells are written out with both values."""
    resolved_path = resolve_output_path(spark, output_path, "mismatches")
    cells_df = read_table(spark, data_dir, "matrix_cells").where("v IS NOT NULL")
    actual_df = cells_df.where("operand = 'A2'")
    expected_df = cells_df.where("operand = 'A'")
    return compare(actual_df, expected_df, mismatches_path=resolved_path)


MATRIX_COMPARE_SQL = """
WITH sides AS (
    SELECT sum(v) FILTER (operand = 'A2') AS actual, sum(v) FILTER (operand = 'A') AS expected
    FROM matrix_cells WHERE v IS NOT NULL AND operand IN ('A', 'A2') GROUP BY i, j),
pairs AS (
    SELECT *, coalesce(actual, 0) AS p, coalesce(expected, 0) AS q, isfinite(p) AND isfinite(q) AS finite FROM sides)
SELECT count(*) AS n_cells,
       count(*) FILTER (actual IS NULL) AS only_expected,
       count(*) FILTER (expected IS NULL) AS only_actual,
       count(*) FILTER (CASE WHEN finite THEN abs(p - q) > 1e-8 + 1e-5 * abs(q) ELSE p <> q END) AS mismatches,
       coalesce(max(abs(p - q)) FILTER (finite), 0) AS max_abs_error
FROM pairs
"""


def matrix_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape, stored and nonzero cell counts, trace and norms of each sparse matrix."""
    return compute_norms(
        filter_finite_entries(read_table(spark, data_dir, "matrix_cells")),
        by=["operand"],
    )


MATRIX_NORMS_SQL = f"""
WITH {SPARSE_MATRICES_SQL}
SELECT operand, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, count(*) AS stored_cells,
       count(*) FILTER (v <> 0) AS nonzero_cells, coalesce(sum(v) FILTER (i = j), 0) AS trace,
       sqrt(sum(v * v)) AS frobenius, max(column_sum) AS one_norm, max(row_sum) AS inf_norm
FROM (
    SELECT *, sum(abs(v)) OVER (PARTITION BY operand, j) AS column_sum,
              sum(abs(v)) OVER (PARTITION BY operand, i) AS row_sum
    FROM cells)
GROUP BY operand
"""


def product_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost, most expensive inner index and output cell count of A times B without computing it."""
    return estimate_product_size(
        load_sparse_matrix(spark, data_dir, "A"),
        load_sparse_matrix(spark, data_dir, "B"),
    )
