"""Transpose, repeat and stack matrices. Rows are aligned and shifted by index, and index gaps are preserved."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from matrixframe.operators.layouts import to_entries, to_rows


def transpose(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Transpose Entries or Rows. Transposing Entries requires no shuffle.

    For Rows, each column becomes a single record, so use ``transpose_in_strips`` for tall matrices.
    """
    if "vec" in matrix.columns:
        return to_rows(transpose(to_entries(matrix), by), by=by)
    return matrix.select(*by, col("j").alias("i"), col("i").alias("j"), "v")


def transpose_in_strips(rows: DataFrame, strip: int = 2_048) -> DataFrame:
    """Transpose tall Rows into ``(i, j0, cols, vals)`` records, each holding one chunk of an output row.

    A chunk covers ``strip`` column indices starting at ``j0``, so no task has to hold an entire row in memory.
    """
    strips = rows.groupBy(expr(f"i - pmod(i, {strip}) AS j0")).agg(
        expr("sort_array(collect_list(struct(i, vec))) AS members")
    )
    transpose_expr = "transform(members[0].vec, (unused, k) -> transform(members, member -> member.vec[k]))"
    transposed = strips.selectExpr(
        "j0", "members.i AS cols", f"{transpose_expr} AS flipped"
    )
    return transposed.selectExpr(
        "j0", "cols", "posexplode(flipped) AS (i, vals)"
    ).selectExpr("bigint(i) AS i", "j0", "cols", "vals")


def _replicate_rows(rows: DataFrame, count: int) -> DataFrame:
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    return rows.selectExpr("*", f"explode(sequence(0L, {count - 1}L)) AS _copy")


def _get_height(rows: DataFrame, n_rows: int | None) -> Column:
    return (
        lit(n_rows)
        if n_rows is not None
        else rows.selectExpr("coalesce(max(i) + 1, 0)").scalar()
    )


def repeat_rows(rows: DataFrame, count: int) -> DataFrame:
    """Repeat each row consecutively: row ``s`` becomes rows ``count * s`` to ``count * s + count - 1``."""
    return (
        _replicate_rows(rows, count)
        .withColumn("i", expr(f"i * {count} + _copy"))
        .drop("_copy")
    )


def tile_rows(rows: DataFrame, count: int, n_rows: int | None = None) -> DataFrame:
    """Stack ``count`` copies of the matrix vertically. Its height ``n_rows`` defaults to the maximum index plus 1."""
    return (
        _replicate_rows(rows, count)
        .withColumn("i", col("_copy") * _get_height(rows, n_rows) + col("i"))
        .drop("_copy")
    )


def vstack(top: DataFrame, bottom: DataFrame, top_rows: int | None = None) -> DataFrame:
    """Append ``bottom`` below ``top``, whose height ``top_rows`` defaults to its maximum index plus 1."""
    return top.unionByName(
        bottom.withColumn("i", col("i") + _get_height(top, top_rows))
    )


def hstack(left: DataFrame, right: DataFrame, strict: bool = True) -> DataFrame:
    """Concatenate Rows horizontally. An unmatched index fails the job if ``strict``, and is dropped otherwise."""
    joined = left.selectExpr("i", "vec AS a").join(
        right.selectExpr("i", "vec AS b"), "i", "full" if strict else "inner"
    )
    error_expr = "raise_error(concat('row ', i, ' is in only one of the matrices'))"
    return joined.selectExpr(
        "i",
        (
            f"coalesce(concat(a, b), {error_expr}) AS vec"
            if strict
            else "concat(a, b) AS vec"
        ),
    )


def unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(i, only_in)`` for indices present in only one matrix, where ``only_in`` is 'left' or 'right'."""
    tagged = left.selectExpr("i", "true AS is_left").union(
        right.selectExpr("i", "false")
    )
    membership = tagged.groupBy("i").agg(
        expr("any(is_left) AS in_left"), expr("any(NOT is_left) AS in_right")
    )
    return membership.where("in_left <> in_right").selectExpr(
        "i", "if(in_left, 'left', 'right') AS only_in"
    )


def with_slots(operands: DataFrame, offset: int | None = None) -> DataFrame:
    """Add ``slot`` to Rows tagged with ``operand``: the index for 'A', and the index plus ``offset`` for 'B'.

    The offset defaults to the row's width, which places B immediately after A when both are square.
    """
    offset_expr = "size(vec)" if offset is None else offset
    return operands.selectExpr("*", f"if(operand = 'A', i, i + {offset_expr}) AS slot")


def union_operands(a: DataFrame, b: DataFrame, offset: int | None = None) -> DataFrame:
    """Union the Rows of both operands, tagged with ``operand`` and ``slot``, without deduplicating."""
    return with_slots(
        a.withColumn("operand", lit("A")).unionByName(
            b.withColumn("operand", lit("B"))
        ),
        offset,
    )
