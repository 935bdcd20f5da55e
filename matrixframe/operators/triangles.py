"""Triangle counting on the graph defined by a matrix's sparsity pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count

from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.plans.skew import HotKeys
from matrixframe.plans.workspace import materialize


def count_triangles(entries: DataFrame) -> DataFrame:
    """Return ``(i, degree, triangles)`` per non-isolated vertex. Nonzero off-diagonal entries are undirected edges.

    Each edge is oriented toward its higher-degree endpoint. With ``m`` edges, this bounds every out-degree by
    ``sqrt(2 * m)``, even for hub vertices. Each triangle is found exactly once by intersecting two adjacency lists.
    """
    off_diagonal = sum_duplicate_entries(entries).where("v <> 0 AND i <> j")
    edges = materialize(
        off_diagonal.selectExpr(
            "least(i, j) AS i", "greatest(i, j) AS other"
        ).distinct()
    )
    endpoints = edges.selectExpr("explode(array(i, other)) AS i")
    hot_keys = HotKeys.measure(endpoints, ["i"])
    degrees = materialize(endpoints.groupBy("i").agg(count("*").alias("degree")))

    with_one_degree = hot_keys.join(edges, degrees, spread_by="other").selectExpr(
        "other AS i", "struct(degree, i) AS other"
    )
    with_both_degrees = hot_keys.join(
        with_one_degree, degrees, spread_by="other"
    ).selectExpr("struct(degree, i) AS own", "other")
    directed_edges = with_both_degrees.selectExpr(
        "least(own, other).i AS i", "greatest(own, other).i AS target"
    )
    adjacency = materialize(
        directed_edges.groupBy("i").agg(collect_list("target").alias("targets"))
    )

    candidate_edges = adjacency.where("size(targets) > 1").selectExpr(
        "i AS source", "targets AS seen", "explode(targets) AS i"
    )
    with_neighbors = hot_keys.join(candidate_edges, adjacency, spread_by="source")
    triangles = with_neighbors.selectExpr(
        "source", "i", "explode(array_intersect(seen, targets)) AS third"
    )
    triangle_vertices = triangles.selectExpr(
        "explode(array(source, i, third)) AS i", "0L AS degree", "1L AS triangles"
    )
    by_vertex = triangle_vertices.union(
        degrees.selectExpr("i", "degree", "0L")
    ).groupBy("i")
    return by_vertex.agg(
        F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles")
    )
