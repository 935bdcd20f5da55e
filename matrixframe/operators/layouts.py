"""Conversions between Rows, Segments, Entries and sparse rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize

# Converts `cells`, an array of (j, v) sorted by j, to a zero-filled dense array starting at column j0.
_FILL_GAPS_EXPR = """
if(cells[size(cells) - 1].j - j0 + 1 = size(cells),
   cells.v,
   flatten(transform(cells, (cell, n) ->
       array_append(array_repeat(0d, int(cell.j - if(n = 0, j0, cells[n - 1].j + 1))), cell.v))))
"""
_SORTED_CELLS_EXPR = "sort_array(collect_list(struct(j, v))) AS cells"


def to_entries(rows: DataFrame) -> DataFrame:
    """Explode Rows or Segments into one record per element, keeping other columns. A null ``vec`` yields no records."""
    passthrough_cols = [
        f"`{name}`" for name in rows.columns if name not in ("j0", "vec")
    ]
    offset_expr = "j0" if "j0" in rows.columns else "0L"
    return rows.selectExpr("*", "posexplode(vec) AS (_k, v)").selectExpr(
        *passthrough_cols, f"{offset_expr} + _k AS j", "v"
    )


def to_segments(entries: DataFrame, length: int, by: Sequence[str] = ()) -> DataFrame:
    """Group deduplicated Entries into Segments starting at multiples of ``length`` and ending at their last entry."""
    return _collect_segments(entries.selectExpr("*", f"j - j % {length} AS j0"), by)


def to_rows(
    entries: DataFrame, width: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Group Entries into Rows, zero-filling gaps and padding to ``width``. Rows with no entries are omitted.

    Each row must fit in memory. For longer rows, use ``to_segments`` or ``to_sparse_chunks``.
    """
    rows = _collect_segments(
        sum_duplicate_entries(entries, by).selectExpr("*", "0L AS j0"), by
    ).drop("j0")
    if width is None:
        return rows
    return rows.withColumn(
        "vec", expr(f"concat(vec, array_repeat(0d, {width} - size(vec)))")
    )


def _collect_segments(entries: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = entries.groupBy(*by, "i", "j0").agg(expr(_SORTED_CELLS_EXPR))
    return grouped.select(*by, "i", "j0", expr(_FILL_GAPS_EXPR).alias("vec"))


def split_rows(rows: DataFrame, length: int, by: Sequence[str] = ()) -> DataFrame:
    """Split Rows into Segments of ``length`` elements without a shuffle."""
    offsets_expr = f"sequence(0, greatest(size(vec) - 1, 0), {length})"
    segments_expr = f"transform({offsets_expr}, j0 -> named_struct('j0', bigint(j0), 'vec', slice(vec, j0 + 1, {length})))"
    return rows.select(*by, "i", inline(expr(segments_expr)))


def concat_segments(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Concatenate contiguous Segments into Rows."""
    return segments.groupBy(*by, "i").agg(
        expr("flatten(sort_array(collect_list(struct(j0, vec))).vec) AS vec")
    )


def to_sparse_rows(entries: DataFrame) -> DataFrame:
    """Return exactly one ``(i, cols, vals)`` record per row, with column indices in ascending order.

    The job fails if a row is too long for a single record. Use ``to_sparse_chunks`` for such rows.
    """
    sparse_rows = (
        sum_duplicate_entries(entries).groupBy("i").agg(expr(_SORTED_CELLS_EXPR))
    )
    return sparse_rows.selectExpr("i", "cells.j AS cols", "cells.v AS vals")


def to_sparse_chunks(entries: DataFrame, max_cells: int = 1 << 20) -> DataFrame:
    """Return ``(i, first_slot, row_size, cols, vals)`` per row, splitting rows with over ``max_cells`` entries.

    ``first_slot`` is the offset of a chunk's first entry within its row, and ``row_size`` is the row's entry count.
    """
    deduplicated = materialize(sum_duplicate_entries(entries)).selectExpr(
        "*", f"j - pmod(j, {max_cells}) AS j0"
    )
    row_window = Window.partitionBy("i")
    chunk_stats = deduplicated.groupBy("i", "j0").count()
    chunk_stats = chunk_stats.select(
        "i",
        "j0",
        (F.sum("count").over(row_window.orderBy("j0")) - col("count")).alias(
            "first_slot"
        ),
        F.sum("count").over(row_window).alias("row_size"),
    )
    long_row_lookup = Lookup.of(
        chunk_stats.where(f"row_size > {max_cells}"), ["i", "j0"]
    )
    with_offsets = long_row_lookup.join(deduplicated, "left", spread_by="j")
    chunks = with_offsets.groupBy("i", "first_slot", "row_size").agg(
        expr(_SORTED_CELLS_EXPR)
    )
    return chunks.selectExpr(
        "i",
        "coalesce(first_slot, 0) AS first_slot",
        "coalesce(row_size, size(cells)) AS row_size",
        "cells.j AS cols",
        "cells.v AS vals",
    )
