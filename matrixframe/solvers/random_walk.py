"""PageRank over a sparse matrix interpreted as a weighted adjacency matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.plans.skew import salted_join
from matrixframe.plans.workspace import materialize, materialize_with_metrics
from matrixframe.solvers.pinned import IterationState, pinned


def compute_pagerank(
    entries: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return ``(i, score)`` for every node after ``steps`` iterations from uniform scores. The scores sum to 1.

    Every row or column index of a stored entry is a node. Node ``i`` distributes a fraction ``damping`` of its score
    to nodes ``j`` in proportion to ``|A[i,j]|``. The remainder, and the entire score of a dangling node (one with an
    all-zero row), is distributed uniformly.
    """
    edges = materialize(sum_duplicate_entries(entries))
    endpoints = edges.selectExpr("stack(2, i, abs(v), j, 0d) AS (i, weight)")
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("i").agg(F.sum("weight").alias("weight")), size=count("*")
    )
    uniform_score = 1 / max(metrics["size"], 1)
    scores = nodes.select("i", lit(uniform_score).alias("v"))

    weighted_edges = salted_join(edges.where("v <> 0"), nodes, ["i"], spread_by="j")
    # Add explicit zeros on the diagonal so that nodes with no incoming edges appear in every product.
    transitions = weighted_edges.selectExpr(
        "j AS i", "i AS j", "abs(v) / weight AS v"
    ).union(nodes.selectExpr("i", "i", "0d"))
    with pinned(transitions) as transition_matrix:
        state = IterationState()
        for _ in range(steps):
            contributions, metrics = state.advance(
                transition_matrix.times_vector(scores),
                passed=expr("coalesce(sum(v), 0d)"),
            )
            teleport_score = (1 - damping * metrics["passed"]) * uniform_score
            scores = contributions.selectExpr(
                "i", f"v * {damping!r}d + {teleport_score!r}d AS v"
            )
    return scores.withColumnRenamed("v", "score")
