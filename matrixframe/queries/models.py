"""Queries for matrix factorization, linear solvers and model fitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matrixframe.operators.tall import column_covariances
from matrixframe.plans.workspace import resolve_output_path
from matrixframe.queries import inputs
from matrixframe.queries.inputs import (
    ROW_WIDTH,
    SPARSE_MATRICES_SQL,
    load_dense_matrix,
    load_sparse_matrix,
)
from matrixframe.solvers import (
    clustering,
    decompositions,
    least_squares,
    nonnegative,
    random_walk,
    spectral,
)
from matrixframe.sources import files
from matrixframe.sources.sinks import write_table


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample covariance and correlation for each pair of columns of X."""
    return column_covariances(load_dense_matrix(spark, data_dir, "X"), ROW_WIDTH)


COLUMN_CORRELATIONS_SQL = f"""
WITH {inputs.DENSE_MATRICES_SQL},
measured AS (
    SELECT p.j AS j1, q.j AS j2, covar_samp(p.v, q.v) AS covariance,
           covariance / nullif(stddev_samp(p.v) * stddev_samp(q.v), 0) AS correlation
    FROM x p JOIN x q ON p.i = q.i GROUP BY p.j, q.j)
SELECT * FROM (SELECT n // 32 AS j1, n % 32 AS j2 FROM range(1024) AS places(n))
LEFT JOIN measured USING (j1, j2) WHERE j1 <= j2
"""


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of the target on X with an L2 penalty of 1. The intercept is returned at ``j = -1``."""
    x = load_dense_matrix(spark, data_dir, "X")
    target = inputs.load_vector(spark, data_dir, "target")
    model = least_squares.fit_ridge(x, target, ROW_WIDTH, penalty=1.0)
    coefficients = np.r_[model.intercept, model.weights] if model else np.zeros(0)
    return spark.createDataFrame(
        pa.table({"j": np.arange(len(coefficients)) - 1, "coefficient": coefficients})
    )


def tall_qr(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Factor X = Q R, write Q and return the upper triangle of R. Empty if X's columns are linearly dependent."""
    output = resolve_output_path(spark, output_path, "orthonormal-rows")
    factors = decompositions.tall_qr(load_dense_matrix(spark, data_dir, "X"), ROW_WIDTH)
    r = np.zeros((0, 0))
    if factors:
        write_table(factors.q, output)
        r = factors.r
    i, j = np.triu_indices_from(r)
    return spark.createDataFrame(pa.table({"i": i, "j": j, "v": r[i, j]}))


def principal_components(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit a five-component PCA on X, write each row's scores, and return the loadings and explained variances."""
    output = resolve_output_path(spark, output_path, "component-coordinates")
    pca = decompositions.fit_pca(
        load_dense_matrix(spark, data_dir, "X"), ROW_WIDTH, count=5
    )
    loadings = np.zeros((0, ROW_WIDTH))
    variances = np.zeros(0)
    if pca:
        loadings, variances, scores_df = pca
        write_table(scores_df, output)
    k, j = np.indices(loadings.shape).reshape(2, -1)
    return spark.createDataFrame(
        pa.table(
            {
                "component": np.int32(k + 1),
                "j": j,
                "loading": loadings[k, j],
                "explained_variance": variances[k],
            }
        )
    )


def row_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the rows of X to twelve clusters, with each row's squared distance to its centroid."""
    return clustering.cluster_rows(load_dense_matrix(spark, data_dir, "X"), k=12)


def power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate A's dominant right singular vector and spectral norm with ten power iterations."""
    return spectral.power_iteration(load_sparse_matrix(spark, data_dir, "A"), steps=10)


_POWER_STEP_SQL = """
ax{0} AS MATERIALIZED (SELECT a.i, sum(a.v * x.v) AS v FROM a JOIN x{0} x USING (j) GROUP BY a.i),
x{1} AS MATERIALIZED (
    SELECT j, coalesce(v / nullif(sqrt(sum(v * v) OVER ()), 0), 0) AS v
    FROM (SELECT a.j, sum(a.v * ax.v) AS v FROM a JOIN ax{0} ax USING (i) GROUP BY a.j)),"""
POWER_ITERATION_SQL = f"""
WITH {SPARSE_MATRICES_SQL},
x0 AS (SELECT DISTINCT j, 1::DOUBLE AS v FROM a),
{"".join(_POWER_STEP_SQL.format(step, step + 1) for step in range(10))}
image AS (SELECT sum(a.v * x.v) AS v FROM a JOIN x10 x USING (j) GROUP BY a.i)
SELECT j, v, (SELECT sqrt(sum(v * v)) FROM image) AS norm_estimate FROM x10
"""


def stationary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank over twenty iterations, treating A's entries as weighted edges."""
    return random_walk.compute_pagerank(
        load_sparse_matrix(spark, data_dir, "A"), steps=20
    )


_WALK_STEP_SQL = """,
s{1} AS MATERIALIZED (
    SELECT i, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM s{0} ANTI JOIN moves USING (i))) / count(*) OVER ()
              + 0.85 * coalesce(received, 0) AS score
    FROM nodes LEFT JOIN (
        SELECT j AS i, sum(share * score) AS received FROM moves JOIN s{0} USING (i) GROUP BY j) USING (i))"""
STATIONARY_RANKS_SQL = f"""
WITH {SPARSE_MATRICES_SQL},
nodes AS (SELECT i FROM a UNION SELECT j FROM a),
moves AS (SELECT i, j, abs(v) / sum(abs(v)) OVER (PARTITION BY i) AS share FROM a WHERE v <> 0),
s0 AS (SELECT i, 1 / count(*) OVER () AS score FROM nodes)
{"".join(_WALK_STEP_SQL.format(step, step + 1) for step in range(20))}
SELECT * FROM s20
"""


def sparse_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the z minimizing ``|A z - y|^2 + 100 |z|^2``. Raises if the relative residual does not reach 1e-4."""
    a = load_sparse_matrix(spark, data_dir, "A")
    y = inputs.load_vector(spark, data_dir, "y")
    return least_squares.solve_sparse_ridge(a, y, penalty=100.0, tolerance=1e-4)


def truncated_svd(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return A's five largest singular values to within 1%, and write the left and right singular vectors."""
    output = resolve_output_path(spark, output_path, "truncated-svd")
    svd = spectral.truncated_svd(load_sparse_matrix(spark, data_dir, "A"), rank=5)
    write_table(svd.left, files.join(output, "left-singular-vectors"))
    write_table(svd.right, files.join(output, "right-singular-vectors"))
    positions = np.arange(1, len(svd.values) + 1, dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"place": positions, "singular_value": svd.values})
    )


def nonnegative_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-4 NMF to A's absolute values and return the row ('U') and column ('V') factors."""
    u, v, _ = nonnegative.fit_nmf(load_sparse_matrix(spark, data_dir, "A"), rank=4)
    factors_df = u.selectExpr("'U' AS side", "*").union(v.selectExpr("'V'", "*"))
    return factors_df.selectExpr("side", "i AS idx", "posexplode(vec) AS (factor, v)")
