"""Cosine similarity between sparse matrix columns. Results are ``(j1, j2, shared_rows, cosine)`` with ``j1 < j2``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.plans.skew import (
    HotKeys,
    Lookup,
    PairGrid,
    skew_aware_join,
    salted_join,
)
from matrixframe.plans.workspace import (
    release_materialized,
    materialize,
    materialize_and_release,
)

# Relax the pruning bounds by this factor so that floating-point error cannot drop a qualifying pair.
_ROUNDING_TOLERANCE_FACTOR = 1 - 1e-9


def column_cosines(entries: DataFrame) -> DataFrame:
    """Compute the cosine similarity of every pair of columns that share a row in deduplicated Entries.

    This is a sparse product of the normalized columns, so the output is quadratic in row length. For a matrix with
    long rows, use ``similar_columns``.
    """
    entries = materialize(entries.where("v <> 0"))
    norms = Lookup.of(
        entries.groupBy("j").agg(expr("sqrt(sum(v * v)) AS length")), ["j"]
    )
    with_norms = norms.join(entries, spread_by="i")
    left, right = (
        with_norms.selectExpr("i", f"j AS j{side}", f"v / length AS v{side}")
        for side in (1, 2)
    )
    terms = (
        PairGrid.measure(entries, entries, ["i"])
        .join(left, right, spread_by=("j1", "j2"))
        .where("j1 < j2")
    )
    return _aggregate_cosines(terms)


def similar_columns(entries: DataFrame, threshold: float) -> DataFrame:
    """Return exactly the column pairs whose cosine similarity is at least ``threshold``, which must be positive.

    Prefix filtering avoids a full self-join on long rows. Rows are bucketed into tiers by increasing length, and an
    entry's suffix norm (``tail``) is the norm of its normalized column over its own and all later tiers. At the first
    row that two columns share, the product of their suffix norms is an upper bound on their cosine, so only entries
    with large suffix norms generate candidate pairs. Each candidate is then scored exactly by scanning the column
    with fewer entries.
    """
    if threshold <= 0:
        raise ValueError(f"threshold must be positive, got {threshold}")
    nonzero_entries = materialize(sum_duplicate_entries(entries).where("v <> 0"))
    normalized = _normalize_with_suffix_norms(nonzero_entries)
    release_materialized(nonzero_entries)

    bound = threshold * _ROUNDING_TOLERANCE_FACTOR
    short_prefix = normalized.where(col("tail") >= math.sqrt(bound)).selectExpr(
        "i", "struct(size, j) AS c1", "tail AS t1"
    )
    long_prefix = normalized.where(col("tail") >= bound).selectExpr(
        "i", "struct(size, j) AS c2", "tail AS t2"
    )
    prefix_matches = skew_aware_join(
        short_prefix, long_prefix, ["i"], spread_by=("c1", "c2")
    ).where(f"c1 <> c2 AND t1 * t2 >= {bound!r}d")
    candidates = materialize(
        prefix_matches.selectExpr(
            "least(c1, c2).j AS short", "greatest(c1, c2).j AS long"
        ).distinct()
    )

    short_col_entries = normalized.selectExpr("j AS short", "i", "v AS v1")
    candidate_entries = materialize_and_release(
        skew_aware_join(
            candidates, short_col_entries, ["short"], spread_by=("long", "i")
        ),
        candidates,
    )
    terms = salted_join(
        candidate_entries,
        normalized.selectExpr("j AS long", "i", "v AS v2"),
        ["long", "i"],
        spread_by="short",
    )
    canonical_terms = terms.selectExpr(
        "least(short, long) AS j1", "greatest(short, long) AS j2", "v1", "v2"
    )
    return _aggregate_cosines(canonical_terms).where(col("cosine") >= threshold)


def _normalize_with_suffix_norms(entries: DataFrame) -> DataFrame:
    """Return ``(i, j, size, v, tail)`` with columns scaled to unit norm. ``size`` is the column's entry count."""
    tiers = entries.groupBy("i").agg(expr("int(2 * log2(count(*))) AS tier"))
    with_tiers = HotKeys.measure(entries, ["i"]).join(entries, tiers, spread_by="j")
    tier_stats = with_tiers.groupBy("j", "tier").agg(
        expr("count(*) AS size"), expr("sum(v * v) AS mass")
    )
    # There are two tiers per doubling of the row length, so each column's collected list stays small.
    column_stats = tier_stats.groupBy("j").agg(
        expr("sum(size) AS size"),
        expr("sum(mass) AS total"),
        expr("collect_list(struct(tier, mass)) AS masses"),
    )
    suffix_sum_expr = "aggregate(masses, 0d, (mass, part) -> mass + if(part.tier >= tier, part.mass, 0d))"
    joined = HotKeys.measure(entries, ["j"]).join(
        with_tiers, column_stats.where("total > 0"), spread_by="i"
    )
    normalized = joined.selectExpr(
        "i",
        "j",
        "size",
        "v / sqrt(total) AS v",
        f"sqrt({suffix_sum_expr} / total) AS tail",
    )
    return materialize(normalized)


def _aggregate_cosines(terms: DataFrame) -> DataFrame:
    return terms.groupBy("j1", "j2").agg(
        expr("count(*) AS shared_rows"), expr("sum(v1 * v2) AS cosine")
    )
