"""Products and norms of sparse Entries. Skewed rows and columns are split across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from matrixframe.functions.numeric import inner_product, weighted_vector_sum
from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.plans.ordering import top_k_per_group
from matrixframe.plans.skew import HotKeys, PairGrid, salted_join
from matrixframe.plans.workspace import materialize

# Above this many product terms per input record, the join fan-out may be caused by duplicate entries. Summing them
# in a separate step is comparatively cheap, and lets the join be sized for its actual workload.
_PREAGGREGATE_THRESHOLD = 50


def matmul_entries(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Multiply two Entries matrices. The result has an entry wherever ``A[i,k]`` and ``B[k,j]`` exist for some k."""
    grid = PairGrid.measure(*_alias_for_inner_index_join(a, b, by), [*by, "k"])
    if grid.expansion > _PREAGGREGATE_THRESHOLD:
        a = materialize(sum_duplicate_entries(a, by))
        b = materialize(sum_duplicate_entries(b, by))
        grid = PairGrid.measure(*_alias_for_inner_index_join(a, b, by), [*by, "k"])
    left, right = grid.place(
        *_alias_for_inner_index_join(a, b, by), spread_by=("i", "j")
    )
    if grid.expansion > 1:
        # Sum duplicate entries before the join. Both sides are already partitioned, so this adds no shuffle.
        left = left.groupBy(*grid.join_keys, "i").agg(F.sum("a").alias("a"))
        right = right.groupBy(*grid.join_keys, "j").agg(F.sum("b").alias("b"))
    return (
        left.join(right, grid.join_keys)
        .groupBy(*by, "i", "j")
        .agg(expr("sum(a * b) AS v"))
    )


def _alias_for_inner_index_join(
    a: DataFrame, b: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    return a.selectExpr(*by, "i", "j AS k", "v AS a"), b.selectExpr(
        *by, "i AS k", "j", "v AS b"
    )


def times_vector(entries: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply Entries by a Vector, returning ``(i, n_cells, v)`` per non-empty row. ``n_cells`` counts its records."""
    terms = salted_join(
        entries, vector.selectExpr("i AS j", "v AS x"), ["j"], "left", spread_by="i"
    )
    return terms.groupBy("i").agg(
        expr("count(*) AS n_cells"), expr("coalesce(sum(v * x), 0d) AS v")
    )


def times_rows(entries: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Multiply Entries by tall Rows, returning Rows for each non-empty row. Missing ``rows`` are treated as 0."""
    terms = salted_join(
        entries, rows.selectExpr("i AS j", "vec"), ["j"], "left", spread_by="i"
    )
    return terms.groupBy("i").agg(weighted_vector_sum("v", "vec", width).alias("vec"))


def masked_product(
    mask: DataFrame, left: DataFrame, right: DataFrame, width: int
) -> DataFrame:
    """Return ``(i, j, v, dot)`` for each entry of ``mask``, where ``dot`` is left row ``i`` times right row ``j``.

    Entries are dropped if either row is missing.
    """
    entries = sum_duplicate_entries(mask)
    entries = HotKeys.measure(mask, ["j"]).join(
        entries, right.selectExpr("i AS j", "vec AS b"), spread_by="i"
    )
    entries = HotKeys.measure(mask, ["i"]).join(
        entries, left.selectExpr("i", "vec AS a"), spread_by="j"
    )
    return entries.select("i", "j", "v", inner_product("a", "b", width).alias("dot"))


def align_entries(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(i, j, a, b)`` for each entry in either matrix, with null on the missing side. Uses a single shuffle."""
    keys = [*by, "i", "j"]
    unioned = a.selectExpr(*keys, "v AS a", "NULL AS b").union(
        b.selectExpr(*keys, "NULL", "v")
    )
    return unioned.groupBy(*keys).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def sum_and_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the elementwise sum and product as ``(i, j, total, product)`` for each entry in either matrix."""
    return align_entries(a, b).selectExpr(
        "i", "j", "coalesce(a + b, a, b) AS total", "coalesce(a * b, 0d) AS product"
    )


def top_entries_per_row(entries: DataFrame, k: int) -> DataFrame:
    """Return ``(i, place, j, v)`` for the top ``k`` of each row in deduplicated Entries. Ties favor smaller ``j``."""
    return top_k_per_group(entries, ["i"], [desc("v"), "j"], k).select(
        "i", "place", "j", "v"
    )


def compute_norms(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each matrix's shape, stored and nonzero counts, trace, Frobenius norm, 1-norm and infinity norm."""
    unpivoted = sum_duplicate_entries(entries, by).selectExpr(
        "*", "stack(2, true, i, false, j) AS (is_row, idx)"
    )
    axis_stats = unpivoted.groupBy(*by, "is_row", "idx").agg(
        expr("count(*) AS stored"),
        expr("count_if(v <> 0) AS nonzero"),
        expr("sum(if(i = j, v, 0d)) AS diagonal"),
        expr("sum(v * v) AS squares"),
        expr("sum(abs(v)) AS magnitude"),
    )
    return axis_stats.groupBy(*by).agg(
        expr("max(idx) FILTER (WHERE is_row) + 1 AS n_rows"),
        expr("max(idx) FILTER (WHERE NOT is_row) + 1 AS n_cols"),
        expr("sum(stored) FILTER (WHERE is_row) AS stored_cells"),
        expr("sum(nonzero) FILTER (WHERE is_row) AS nonzero_cells"),
        expr("sum(diagonal) FILTER (WHERE is_row) AS trace"),
        expr("sqrt(sum(squares) FILTER (WHERE is_row)) AS frobenius"),
        expr("max(magnitude) FILTER (WHERE NOT is_row) AS one_norm"),
        expr("max(magnitude) FILTER (WHERE is_row) AS inf_norm"),
    )
