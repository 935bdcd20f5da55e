"""Queries for nearest-neighbor search, column similarity and triangle counting."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.operators.approximate_neighbors import approximate_nearest_rows
from matrixframe.operators.cleaning import filter_finite_rows
from matrixframe.operators.neighbors import nearest_rows, top_inner_products
from matrixframe.operators.similarity import similar_columns
from matrixframe.operators.triangles import count_triangles
from matrixframe.queries import inputs
from matrixframe.sources.tables import read_table


def probe_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of X by inner product for each probe (query) vector."""
    probes_df = (
        read_table(spark, data_dir, "weight_rows")
        .where("matrix_name = 'P'")
        .selectExpr("row_no AS i", "vec")
    )
    top_k_df = top_inner_products(
        filter_finite_rows(probes_df, inputs.ROW_WIDTH),
        inputs.load_dense_records(spark, data_dir, "X"),
        k=10,
    )
    return top_k_df.toDF("probe", "place", "i", "dot")


PROBE_TOP_ROWS_SQL = f"""
WITH {inputs.DENSE_MATRICES_SQL},
probes AS (
    SELECT row_no AS probe, vec FROM weight_rows
    WHERE matrix_name = 'P' AND len(vec) = 32 AND len([e FOR e IN vec IF isfinite(e)]) = 32)
SELECT probe, (row_number() OVER (PARTITION BY probe ORDER BY dot DESC, i))::INT AS place, i, dot
FROM (SELECT probe, i, list_inner_product(probes.vec, x_rows.vec) AS dot FROM probes, x_rows)
QUALIFY place <= 10
"""


def nearest_rows_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbors of each embedding by cosine similarity."""
    return nearest_rows(inputs.load_embedding_matrix(spark, data_dir), k=5).toDF(
        "vec_id", "place", "neighbor_id", "cosine"
    )


NEAREST_ROWS_EXACT_SQL = f"""
WITH {inputs.EMBEDDINGS_SQL},
nonzero AS (SELECT * FROM e WHERE list_max(vec) > 0 OR list_min(vec) < 0)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbor_id))::INT AS place,
       neighbor_id, cosine
FROM (
    SELECT p.vec_id, q.vec_id AS neighbor_id, list_cosine_similarity(p.vec, q.vec) AS cosine
    FROM nonzero p JOIN nonzero q ON p.vec_id <> q.vec_id)
QUALIFY place <= 5
"""


def nearest_rows_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbors per row of X by cosine similarity, without comparing all pairs."""
    neighbors_df = approximate_nearest_rows(
        inputs.load_dense_matrix(spark, data_dir, "X"), k=10
    )
    return neighbors_df.withColumnRenamed("score", "cosine")


def column_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of columns of A with a cosine similarity of at least 0.5."""
    return similar_columns(
        inputs.load_sparse_matrix(spark, data_dir, "A"), threshold=0.5
    )


COLUMN_COSINE_PAIRS_SQL = f"""
WITH {inputs.SPARSE_MATRICES_SQL},
unit AS (SELECT i, j, v / sqrt(sum(v * v) OVER (PARTITION BY j)) AS v FROM a WHERE v <> 0)
SELECT p.j AS j1, q.j AS j2, count(*) AS shared_rows, sum(p.v * q.v) AS cosine
FROM unit p JOIN unit q ON p.i = q.i AND p.j < q.j GROUP BY ALL HAVING cosine >= 0.5
"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's degree and triangle count, treating A's sparsity pattern as an undirected graph."""
    return count_triangles(inputs.load_sparse_matrix(spark, data_dir, "A"))


TRIANGLE_COUNTS_SQL = f"""
WITH {inputs.SPARSE_MATRICES_SQL},
links AS (SELECT i, j FROM a WHERE v <> 0 AND i <> j UNION SELECT j, i FROM a WHERE v <> 0 AND i <> j),
corners AS (
    SELECT unnest([p.i, p.j, q.j]) AS i
    FROM links p JOIN links q ON q.i = p.j JOIN links r ON r.i = p.i AND r.j = q.j
    WHERE p.i < p.j AND q.i < q.j)
SELECT i, degree, coalesce(triangles, 0) AS triangles
FROM (SELECT i, count(*) AS degree FROM links GROUP BY i)
LEFT JOIN (SELECT i, count(*) AS triangles FROM corners GROUP BY i) USING (i)
"""
