"""Queries that multiply vectors, dense matrices and sparse matrices."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.functions.numeric import is_finite
from matrixframe.operators import sparse, tall, vectors
from matrixframe.operators.cleaning import filter_finite_entries
from matrixframe.operators.estimates import estimate_transposed_product
from matrixframe.operators.layouts import to_entries
from matrixframe.queries import inputs
from matrixframe.queries.inputs import (
    DENSE_MATRICES_SQL,
    EMBEDDING_WIDTH,
    ROW_WIDTH,
    SPARSE_MATRICES_SQL,
    WEIGHT_COLUMNS,
    load_dense_matrix,
    load_sparse_matrix,
)
from matrixframe.sources.tables import read_table


def quantity_discount_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of quantity and discount over the line items where both are finite."""
    line_items_df = read_table(spark, data_dir, "lineitem").where(
        is_finite("l_quantity") & is_finite("l_discount")
    )
    return vectors.dot(line_items_df, "l_quantity", "l_discount")


QUANTITY_DISCOUNT_DOT_SQL = """
SELECT coalesce(sum(l_quantity * l_discount), 0) AS dot FROM lineitem
WHERE isfinite(l_quantity) AND isfinite(l_discount)
"""


def vector_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product, L2 norms and cosine similarity of the distributed vectors x and y."""
    x = inputs.load_vector_records(spark, data_dir, "x")
    y = inputs.load_vector_records(spark, data_dir, "y")
    return vectors.vector_similarity(x, y)


VECTOR_DOT_SQL = f"""
WITH {inputs.VECTORS_SQL},
totals AS (
    SELECT count(*) AS n_pairs, coalesce(sum(x.v * y.v), 0) AS dot,
           (SELECT sqrt(coalesce(sum(v * v), 0)) FROM x_vector) AS x_norm,
           (SELECT sqrt(coalesce(sum(v * v), 0)) FROM y_vector) AS y_norm
    FROM x_vector x JOIN y_vector y USING (i))
SELECT *, dot / nullif(x_norm * y_norm, 0) AS cosine FROM totals
"""


def row_dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-wise dot product and cosine similarity of X and Y."""
    return vectors.row_similarity(
        load_dense_matrix(spark, data_dir, "X"),
        load_dense_matrix(spark, data_dir, "Y"),
        ROW_WIDTH,
    )


ROW_DOT_PRODUCTS_SQL = f"""
WITH {DENSE_MATRICES_SQL}
SELECT i, sum(x.v * y.v) AS dot, dot / nullif(sqrt(sum(x.v * x.v)) * sqrt(sum(y.v * y.v)), 0) AS cosine
FROM x JOIN y USING (i, j) GROUP BY i
"""


def dense_times_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of ``X @ W``, where W is the small weight matrix."""
    return to_entries(_multiply_by_weights(spark, data_dir))


def _multiply_by_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``X @ W`` in Rows layout. Deduplication runs last, so the shuffled rows are a third as wide."""
    records_df = inputs.load_dense_records(spark, data_dir, "X")
    weights = inputs.load_weight_matrix(spark, data_dir)
    return tall.multiply_by_local_matrix(records_df, weights).dropDuplicates(["i"])


DENSE_TIMES_WEIGHTS_SQL = f"""
WITH {DENSE_MATRICES_SQL}, {inputs.WEIGHTS_SQL}
SELECT x.i, w.j, sum(x.v * w.v) AS v FROM x JOIN w ON x.j = w.i GROUP BY ALL
"""


def transposed_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of ``X.T @ Y``, a small result with a very large inner dimension."""
    x = load_dense_matrix(spark, data_dir, "X")
    y = load_dense_matrix(spark, data_dir, "Y")
    return tall.transposed_product(x, y, ROW_WIDTH, ROW_WIDTH)


TRANSPOSED_DENSE_PRODUCT_SQL = f"""
WITH {DENSE_MATRICES_SQL}
SELECT i, j, sum(v) AS v FROM (
    SELECT x.j AS i, y.j AS j, x.v * y.v AS v FROM x JOIN y ON x.i = y.i
    UNION ALL SELECT n // 32, n % 32, 0 FROM range(1024) AS places(n))
GROUP BY ALL
"""


def approximate_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``X.T @ Y`` from sampled rows, to within 5% of the product of their Frobenius norms.

    The sample size is chosen so that the expected error is a quarter of that bound.
    """
    x = inputs.load_dense_records(spark, data_dir, "X")
    y = inputs.load_dense_records(spark, data_dir, "Y")
    return estimate_transposed_product(x, y, ROW_WIDTH, ROW_WIDTH, samples=6_400)


def embedding_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of the embeddings: the inner product of each pair of dimensions."""
    return tall.gram_matrix(
        inputs.load_embedding_matrix(spark, data_dir), EMBEDDING_WIDTH
    )


EMBEDDING_GRAM_MATRIX_SQL = f"""
WITH {inputs.EMBEDDINGS_SQL},
elements AS (SELECT vec_id, unnest(range(64)) AS k, unnest(vec) AS v FROM e)
SELECT i, j, sum(v) AS v FROM (
    SELECT p.k AS i, q.k AS j, p.v * q.v AS v FROM elements p JOIN elements q USING (vec_id)
    UNION ALL SELECT n // 64, n % 64, 0 FROM range(4096) AS places(n))
GROUP BY ALL
"""


def random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve the embedding dimension with a fixed random projection that approximately preserves distances."""
    projected_df = tall.project_randomly(
        inputs.load_embedding_matrix(spark, data_dir),
        EMBEDDING_WIDTH,
        EMBEDDING_WIDTH // 2,
    )
    return to_entries(projected_df).withColumnRenamed("i", "vec_id")


def cellwise_sum_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum and product of A and B over the union of their stored entries."""
    return sparse.sum_and_product(
        load_sparse_matrix(spark, data_dir, "A"),
        load_sparse_matrix(spark, data_dir, "B"),
    )


CELLWISE_SUM_AND_PRODUCT_SQL = f"""
WITH {SPARSE_MATRICES_SQL}
SELECT i, j, coalesce(a.v, 0) + coalesce(b.v, 0) AS total, coalesce(a.v, 0) * coalesce(b.v, 0) AS product
FROM a FULL JOIN b USING (i, j)
"""


def sparse_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the sparse product ``A @ B``."""
    return sparse.matmul_entries(
        load_sparse_matrix(spark, data_dir, "A"),
        load_sparse_matrix(spark, data_dir, "B"),
    )


SPARSE_PRODUCT_SQL = f"""
WITH {SPARSE_MATRICES_SQL} SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY ALL
"""


def product_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest entries in each row of ``A @ B``."""
    return sparse.top_entries_per_row(sparse_product(spark, data_dir), k=5)


PRODUCT_TOP_CELLS_SQL = f"""
SELECT i, (row_number() OVER (PARTITION BY i ORDER BY v DESC, j))::INT AS place, j, v
FROM ({SPARSE_PRODUCT_SQL}) QUALIFY place <= 5
"""


def sparse_times_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply A by the distributed vector x, returning a value for each row of A with a stored entry."""
    product_df = sparse.times_vector(
        load_sparse_matrix(spark, data_dir, "A"),
        inputs.load_vector(spark, data_dir, "x"),
    )
    return product_df.select("i", "v")


SPARSE_TIMES_VECTOR_SQL = f"""
WITH {SPARSE_MATRICES_SQL}, {inputs.VECTORS_SQL}
SELECT a.i, sum(a.v * coalesce(x.v, 0)) AS v FROM a LEFT JOIN x_vector x ON a.j = x.i GROUP BY ALL
"""


def sparse_times_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of ``A @ X`` for each row of A with a stored entry."""
    a = load_sparse_matrix(spark, data_dir, "A")
    x = load_dense_matrix(spark, data_dir, "X")
    return to_entries(sparse.times_rows(a, x, ROW_WIDTH))


SPARSE_TIMES_DENSE_SQL = f"""
WITH {SPARSE_MATRICES_SQL}, {DENSE_MATRICES_SQL}
SELECT i, j, sum(v) AS v FROM (
    SELECT a.i, x.j, a.v * x.v AS v FROM a JOIN x ON a.j = x.i UNION ALL SELECT i, unnest(range(32)), 0 FROM a)
GROUP BY ALL
"""


def chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of ``A @ B @ X @ W``. Multiplying right to left keeps intermediates ten columns wide."""
    product_df = _multiply_by_weights(spark, data_dir)
    for operand in ("B", "A"):
        product_df = sparse.times_rows(
            load_sparse_matrix(spark, data_dir, operand), product_df, WEIGHT_COLUMNS
        )
    return to_entries(product_df)


CHAIN_PRODUCT_SQL = f"""
SELECT i, j, sum(v) AS v FROM (
    SELECT ab.i, xw.j, ab.v * xw.v AS v
    FROM ({SPARSE_PRODUCT_SQL}) ab JOIN ({DENSE_TIMES_WEIGHTS_SQL}) xw ON ab.j = xw.i
    UNION ALL SELECT i, unnest(range(10)), 0 FROM matrix_cells WHERE operand = 'A' AND isfinite(v))
GROUP BY ALL
"""


def masked_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``X @ Y.T`` and the residual ``A - X @ Y.T`` at A's stored entries only."""
    x = load_dense_matrix(spark, data_dir, "X")
    y = load_dense_matrix(spark, data_dir, "Y")
    entries_df = sparse.masked_product(
        load_sparse_matrix(spark, data_dir, "A"), x, y, ROW_WIDTH
    )
    return entries_df.selectExpr("i", "j", "dot", "v - dot AS residual")


MASKED_DENSE_PRODUCT_SQL = f"""
WITH {SPARSE_MATRICES_SQL}, {DENSE_MATRICES_SQL}
SELECT a.i, a.j, list_inner_product(x_rows.vec, y_rows.vec) AS dot, a.v - dot AS residual
FROM a JOIN x_rows ON x_rows.i = a.i JOIN y_rows ON y_rows.i = a.j
"""


def supplier_size_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail value per supplier and size as supplier-by-part quantities times part-by-size prices."""
    line_items_df = read_table(spark, data_dir, "lineitem").where(
        "l_suppkey IS NOT NULL AND l_partkey IS NOT NULL"
    )
    parts_df = read_table(spark, data_dir, "part").where("p_size IS NOT NULL")
    quantities_df = line_items_df.selectExpr(
        "l_suppkey AS i", "l_partkey AS j", "l_quantity AS v"
    )
    prices_df = parts_df.selectExpr(
        "p_partkey AS i", "bigint(p_size) AS j", "p_retailprice AS v"
    )
    return sparse.matmul_entries(
        filter_finite_entries(quantities_df), filter_finite_entries(prices_df)
    )


SUPPLIER_SIZE_PRODUCT_SQL = """
SELECT l_suppkey AS i, p_size::BIGINT AS j, sum(l_quantity * p_retailprice) AS v
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE l_suppkey IS NOT NULL AND p_size IS NOT NULL AND isfinite(l_quantity) AND isfinite(p_retailprice)
GROUP BY ALL
"""
