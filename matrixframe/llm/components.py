"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matrixframe.plans.skew import salted_join
from matrixframe.plans.workspace import materialize_and_release


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(vertex, root)`` for a two-column integer edge list, where ``root`` is the component's smallest vertex.

    Roots have no row of their own. The number of iterations grows logarithmically with component size, and each
    step is materialized.
    """
    edges = materialize_and_release(_canonicalize_edges(pairs))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "vertex"))
        large_star = _with_min_neighbor(symmetric_edges.where("root > vertex"), edges)
        edges = materialize_and_release(
            _canonicalize_edges(
                large_star.selectExpr("root", "coalesce(least, vertex)")
            ),
            edges,
        )
        small_star = _with_min_neighbor(edges, edges)
        edges = materialize_and_release(
            _canonicalize_edges(
                small_star.selectExpr("if(root = least, vertex, root)", "least")
            ),
            edges,
        )
    return edges


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    return (
        pairs.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS vertex", "least(a, b) AS root")
        .distinct()
    )


def _with_min_neighbor(df: DataFrame, edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("vertex").agg(F.min("root").alias("least"))
    return salted_join(df, min_neighbors, ["vertex"], "left", spread_by="root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex that points to a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, vertex, true, root, false) AS (vertex, points)"
    )
    return (
        endpoints.groupBy("vertex")
        .agg(expr("max(points) AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )
