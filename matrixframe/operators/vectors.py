"""Vector products over DataFrame columns, index-aligned Vectors and per-record arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, raise_error, size, sqrt, when

from matrixframe.functions.numeric import inner_product


def elementwise_product(pairs: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add a ``product`` column holding ``x * y`` in double precision."""
    return pairs.withColumn("product", expr(f"double(`{x}`) * double(`{y}`)"))


def dot(
    pairs: DataFrame, x: str = "x", y: str = "y", by: Sequence[str] = ()
) -> DataFrame:
    """Return the sum of ``x * y`` as ``dot``, or 0 for empty input. Nulls fail the job instead of being skipped."""
    checked_product = coalesce("product", raise_error(f"null in {x} or {y}"))
    return (
        elementwise_product(pairs, x, y)
        .groupBy(*by)
        .agg(coalesce(F.sum(checked_product), lit(0.0)).alias("dot"))
    )


def dot_of_good_lines(parsed_lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``good_lines`` and ``bad_lines`` among parsed vector lines, and compute ``dot`` over the valid ones."""
    return (
        elementwise_product(parsed_lines)
        .groupBy(*by)
        .agg(
            expr("count_if(is_good) AS good_lines"),
            expr("count_if(NOT is_good) AS bad_lines"),
            expr("coalesce(sum(product), 0d) AS dot"),
        )
    )


def vector_similarity(x: DataFrame, y: DataFrame) -> DataFrame:
    """Compare two Vectors, returning one row of ``(n_pairs, dot, x_norm, y_norm, cosine)``.

    ``n_pairs`` counts the shared indices. Duplicate components count once. The cosine is null if either norm is 0.
    """
    unioned = x.selectExpr("i", "v AS x", "NULL AS y").union(
        y.selectExpr("i", "NULL", "v")
    )
    aligned = unioned.groupBy("i").agg(F.max("x").alias("x"), F.max("y").alias("y"))
    totals = aligned.selectExpr(
        "count(x * y) AS n_pairs",
        "coalesce(sum(x * y), 0d) AS dot",
        "sqrt(coalesce(sum(x * x), 0d)) AS x_norm",
        "sqrt(coalesce(sum(y * y), 0d)) AS y_norm",
    )
    return totals.selectExpr("*", "try_divide(dot, x_norm * y_norm) AS cosine")


def split_halves(df: DataFrame, array_col: str) -> DataFrame:
    """Add ``a`` and ``b``, the two halves of an array column. The last element of an odd-length array is ignored."""
    half_size = f"int(array_size(`{array_col}`) div 2)"
    return df.selectExpr(
        "*",
        f"slice(`{array_col}`, 1, {half_size}) AS a",
        f"slice(`{array_col}`, {half_size} + 1, {half_size}) AS b",
    )


def row_dot(df: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Add ``dot``, the inner product of two array columns. Arrays of different lengths fail the job."""
    length_check = when(
        size(a) != size(b), raise_error(f"{a} and {b} differ in length")
    )
    return df.withColumn("dot", length_check.otherwise(inner_product(a, b)))


def row_similarity(left: DataFrame, right: DataFrame, width: int) -> DataFrame:
    """Return ``(i, dot, cosine)`` for each row index in both inputs. The cosine is null if either row is all zeros."""
    pairs = left.selectExpr("i", "vec AS a").join(
        right.selectExpr("i", "vec AS b"), "i"
    )
    norm_product = sqrt(inner_product("a", "a", width)) * sqrt(
        inner_product("b", "b", width)
    )
    products = pairs.select(
        "i", inner_product("a", "b", width).alias("dot"), norm_product.alias("lengths")
    )
    return products.selectExpr("i", "dot", "try_divide(dot, lengths) AS cosine")


def columns(rows: DataFrame, **indices: int) -> DataFrame:
    """Extract matrix columns from Rows as named DataFrame columns, such as ``columns(rows, x=0, y=1)``."""
    return rows.selectExpr(
        "i", *(f"vec[{j}] AS `{name}`" for name, j in indices.items())
    )


def column(rows: DataFrame, j: int) -> DataFrame:
    """Return column ``j`` of Rows as a Vector."""
    return columns(rows, v=j)
