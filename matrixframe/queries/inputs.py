"""Loaders for the matrices, vectors and logs in a data directory, with their reference SQL."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matrixframe.operators.cleaning import filter_finite_entries, filter_finite_rows
from matrixframe.operators.layouts import to_entries
from matrixframe.sources.tables import read_table

ROW_WIDTH = 32
WEIGHT_COLUMNS = 10
EMBEDDING_WIDTH = 64


def load_sparse_matrix(spark: SparkSession, data_dir: str, operand: str) -> DataFrame:
    """Load the finite records of one operand from ``matrix_cells`` as Entries. Records of the same cell are additive."""
    records_df = read_table(spark, data_dir, "matrix_cells").where(
        col("operand") == operand
    )
    return filter_finite_entries(records_df).drop("operand")


SPARSE_MATRICES_SQL = """
cells AS (SELECT operand, i, j, sum(v) AS v FROM matrix_cells WHERE isfinite(v) GROUP BY ALL),
a AS (SELECT i, j, v FROM cells WHERE operand = 'A'),
b AS (SELECT i, j, v FROM cells WHERE operand = 'B')"""


def load_dense_records(
    spark: SparkSession, data_dir: str, matrix_name: str
) -> DataFrame:
    """Load one matrix's Rows from ``matrix_rows``, keeping those of exactly 32 finite values, including duplicates."""
    rows_df = read_table(spark, data_dir, "matrix_rows").where(
        col("matrix_name") == matrix_name
    )
    return filter_finite_rows(rows_df, ROW_WIDTH).drop("matrix_name")


def load_dense_matrix(
    spark: SparkSession, data_dir: str, matrix_name: str
) -> DataFrame:
    """Return the result of ``load_dense_records``, deduplicated by row index."""
    return load_dense_records(spark, data_dir, matrix_name).dropDuplicates(["i"])


DENSE_MATRICES_SQL = """
kept AS (
    SELECT DISTINCT matrix_name, i, vec FROM matrix_rows
    WHERE len(vec) = 32 AND len([e FOR e IN vec IF isfinite(e)]) = 32),
x_rows AS (SELECT i, vec FROM kept WHERE matrix_name = 'X'),
y_rows AS (SELECT i, vec FROM kept WHERE matrix_name = 'Y'),
x AS (SELECT i, unnest(range(32)) AS j, unnest(vec) AS v FROM x_rows),
y AS (SELECT i, unnest(range(32)) AS j, unnest(vec) AS v FROM y_rows)"""


def load_vector_records(
    spark: SparkSession, data_dir: str, vector_name: str
) -> DataFrame:
    """Load the finite components of one vector from ``vector_cells``, including duplicates."""
    components_df = read_table(spark, data_dir, "vector_cells").where(
        col("vector_name") == vector_name
    )
    return filter_finite_entries(components_df).drop("vector_name")


def load_vector(spark: SparkSession, data_dir: str, vector_name: str) -> DataFrame:
    """Return the result of ``load_vector_records``, deduplicated by component index."""
    return load_vector_records(spark, data_dir, vector_name).dropDuplicates(["i"])


VECTORS_SQL = """
x_vector AS (SELECT DISTINCT i, v FROM vector_cells WHERE vector_name = 'x' AND isfinite(v)),
y_vector AS (SELECT DISTINCT i, v FROM vector_cells WHERE vector_name = 'y' AND isfinite(v))"""


def load_weight_matrix(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Load the 32 by 10 weight matrix 'W' from ``weight_rows``, filling missing or non-finite values with 0."""
    rows_df = (
        read_table(spark, data_dir, "weight_rows")
        .where("matrix_name = 'W'")
        .selectExpr("row_no AS i", "vec")
    )
    cells = (
        filter_finite_entries(to_entries(rows_df))
        .where(f"i >= 0 AND i < {ROW_WIDTH} AND j < {WEIGHT_COLUMNS}")
        .toArrow()
    )
    weights = np.zeros((ROW_WIDTH, WEIGHT_COLUMNS))
    weights[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["v"].to_numpy()
    return weights


WEIGHTS_SQL = """
w AS (
    SELECT i, j, coalesce(CASE WHEN isfinite(vec[j + 1]) THEN vec[j + 1] END, 0) AS v
    FROM (SELECT n // 10 AS i, n % 10 AS j FROM range(320) AS places(n))
    LEFT JOIN weight_rows ON matrix_name = 'W' AND row_no = i)"""


def load_embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embeddings of exactly 64 finite values as Rows of doubles indexed by ``vec_id``."""
    rows_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS i", "embedding AS vec"
    )
    return filter_finite_rows(rows_df, EMBEDDING_WIDTH).selectExpr(
        "i", "cast(vec AS array<double>)"
    )


EMBEDDINGS_SQL = """
e AS (
    SELECT vec_id, embedding::DOUBLE[] AS vec FROM embeddings
    WHERE len(embedding) = 64 AND len([n FOR n IN embedding IF isfinite(n)]) = 64)"""


def load_ad_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the impression log and the click log."""
    return read_table(spark, data_dir, "impression_log"), read_table(
        spark, data_dir, "click_log"
    )


IMPRESSIONS_SQL = """
shown AS (
    SELECT *, EXISTS (FROM click_log c WHERE c.impression_id = l.impression_id)::INT AS clicked
    FROM impression_log l WHERE impression_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY log_seq DESC) = 1),
rates AS (
    SELECT referrer, ad_id, count(*) AS impressions, sum(clicked)::BIGINT AS clicked, avg(clicked) AS rate
    FROM shown GROUP BY referrer, ad_id)"""

_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_STRICT_NUMBER_PATTERN = f"' *[+-]?({_DECIMAL_PATTERN}|NaN|Infinity) *'"

VECTOR_LINES_SQL = f"""
vector_fields AS (
    SELECT job_id, line_no, split_part(line, chr(9), 1) AS p, split_part(line, chr(9), 2) AS q,
           regexp_full_match(p, {_STRICT_NUMBER_PATTERN}) AND regexp_full_match(q, {_STRICT_NUMBER_PATTERN}) AS is_good
    FROM vector_lines),
components AS (
    SELECT job_id, line_no, is_good,
           CASE WHEN is_good THEN trim(p)::DOUBLE END AS x, CASE WHEN is_good THEN trim(q)::DOUBLE END AS y
    FROM vector_fields)"""

PACKED_LINES_SQL = f"""
packed_fields AS (
    SELECT job_id, file_name, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS fields, len(fields) // 2 AS h,
           row_number() OVER (PARTITION BY job_id ORDER BY file_name, line_no) - 1 AS pos,
           (sum(strlen(line) + 1) OVER (PARTITION BY job_id, file_name ORDER BY line_no) - strlen(line) - 1)::BIGINT
               AS byte_offset
    FROM packed_lines),
packed_numbers AS (
    SELECT *, [TRY_CAST(trim(f) AS DOUBLE) FOR f IN fields[:2 * h] IF regexp_full_match(f, {_STRICT_NUMBER_PATTERN})] AS numbers
    FROM packed_fields),
packed AS (
    SELECT *, len(numbers) = 2 * h AS is_good,
           coalesce(list_sum([numbers[k + 1] * numbers[h + k + 1] FOR k IN range(h)]), 0) AS v
    FROM packed_numbers)"""

GRID_ROW_SQL = f"""[
    CASE WHEN regexp_full_match(f, ' *[+-]?({_DECIMAL_PATTERN}|(?i:inf|infinity)) *') THEN trim(f) ELSE 'NaN' END::DOUBLE
    FOR f IN string_split(nullif(trim(split_part(line, '#', 1), ' '), ''), chr(9))]"""

MATRIX_LINES_SQL = f"""
grid_rows AS (
    SELECT job_id, file_name, row_number() OVER (PARTITION BY job_id, file_name ORDER BY line_no) - 1 AS i, vec
    FROM (SELECT *, {GRID_ROW_SQL} AS vec FROM matrix_lines) WHERE vec IS NOT NULL),
grid AS (SELECT job_id, file_name, i, unnest(range(len(vec))) AS j, unnest(vec) AS v FROM grid_rows),
file_shapes AS (
    SELECT job_id, file_name, count(*) AS n_rows, max(len(vec)) AS n_cols, count(DISTINCT len(vec)) > 1 AS ragged
    FROM grid_rows GROUP BY ALL),
shapes AS (
    SELECT jobs.job_id, coalesce(a.n_rows, 0) AS a_rows, coalesce(a.n_cols, 0) AS a_cols,
           coalesce(b.n_rows, 0) AS b_rows, coalesce(b.n_cols, 0) AS b_cols,
           CASE WHEN a_rows = 0 OR b_rows = 0 THEN 'missing' WHEN a.ragged OR b.ragged THEN 'ragged'
                WHEN a_cols <> b_rows THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT job_id FROM matrix_lines) jobs
    LEFT JOIN file_shapes a ON a.job_id = jobs.job_id AND a.file_name = 'ma.csv'
    LEFT JOIN file_shapes b ON b.job_id = jobs.job_id AND b.file_name = 'mb.csv')"""

FLAG_LINES_SQL = """
flags AS (
    SELECT file_id, line_no, regexp_replace(line[:-2], chr(9) || '$', '') AS flag_key, line[-1] AS flag
    FROM flag_lines WHERE line <> '')"""

UPDATED_CELLS_SQL = f"""{SPARSE_MATRICES_SQL},
winners AS (
    SELECT * FROM cell_updates
    QUALIFY row_number() OVER (PARTITION BY operand, i, j ORDER BY updated_at DESC, update_id DESC) = 1),
updated AS (
    SELECT operand, i, j, coalesce(winners.v, cells.v) AS v,
           CASE WHEN update_id IS NULL THEN 'kept' WHEN cells.v IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
    FROM cells FULL JOIN winners USING (operand, i, j)
    WHERE update_id IS NULL OR isfinite(winners.v))"""
