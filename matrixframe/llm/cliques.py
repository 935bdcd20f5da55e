"""Find large cliques of near-duplicates from set sizes alone, so they can skip the pairwise matrix multiplication.

Two rows that contain ``s`` and ``t`` of the same ``c`` columns overlap in at least ``s + t - c`` columns. All rows
close enough to one *centroid* are therefore pairwise similar, and counting them gives their link counts in linear
time. The choice of centroids affects only performance: every row is verified against its centroid, and rows that
fail go through the regular multiplication.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
)

from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import release_materialized, materialize_and_release


def find_cliques(matrix: DataFrame, threshold: Fraction, min_rows: int) -> DataFrame:
    """Return each clique member's ``vertex``, its ``leader``, and its number of ``links`` to other members' copies.

    ``matrix`` must be materialized and have one row per ``vertex``, with its ``n_shingles``, ``copies`` and shared
    ``columns`` (rarest first), and its prefix length in ``prefix``. More than ``min_rows`` rows with the same
    ``anchor`` form a candidate group (``crowd``), which yields one centroid (``centre``). Any two members of a clique
    have a Jaccard similarity of at least ``threshold``.
    """
    group_sizes = matrix.groupBy("anchor").agg(count("*").alias("crowd_size"))
    large_groups = Lookup.of(
        group_sizes.where(col("crowd_size") > min_rows), ["anchor"]
    )
    if not large_groups.size:
        release_materialized(large_groups.table)
        return (
            matrix.sparkSession.range(0)
            .selectExpr("id AS vertex", "id AS leader", "id AS links")
            .limit(0)
        )

    centroids = _find_majority_columns(large_groups.join(matrix, spread_by="vertex"))
    by_column = centroids.table.select(
        "crowd", "crowd_size", explode("centre").alias("column")
    ).groupBy("column")
    largest_groups = Lookup.of(
        by_column.agg(expr("max(struct(crowd_size, crowd)).crowd AS crowd")), ["column"]
    )
    # An edit may change a row's anchor, so join on the last prefix column instead. Columns introduced by edits are
    # rare and sort first, so that column still belongs to the centroid.
    candidates = largest_groups.join(
        matrix.withColumn("column", expr("element_at(columns, prefix)")),
        spread_by="vertex",
    )
    min_overlap = 2 * size(array_intersect("columns", "centre")).cast("bigint") - size(
        "centre"
    )
    meets_threshold = (
        min_overlap * threshold.denominator
        >= (2 * col("n_shingles") - min_overlap) * threshold.numerator
    )
    members = (
        centroids.join(candidates, spread_by="vertex")
        .where(meets_threshold)
        .select("vertex", "crowd", "copies")
    )
    members = materialize_and_release(
        members, large_groups.table, centroids.table, largest_groups.table
    )

    totals = members.groupBy("crowd").agg(
        F.min("vertex").alias("leader"), F.sum("copies").alias("total")
    )
    totals = Lookup.of(totals, ["crowd"])
    link_counts = totals.join(members, spread_by="vertex").selectExpr(
        "vertex", "leader", "total - copies AS links"
    )
    return materialize_and_release(link_counts, members, totals.table)


def _find_majority_columns(group_rows: DataFrame) -> Lookup:
    """Return each group's centroid: the columns present in more than half of its rows.

    A centroid always has fewer than twice the group's mean number of columns per row.
    """
    entries = group_rows.selectExpr(
        "anchor AS crowd", "crowd_size", "explode(columns) AS column"
    )
    majority_columns = (
        entries.groupBy("crowd", "crowd_size", "column")
        .count()
        .where("2 * count > crowd_size")
    )
    return Lookup.of(
        majority_columns.groupBy("crowd", "crowd_size").agg(
            collect_list("column").alias("centre")
        ),
        ["crowd"],
    )
