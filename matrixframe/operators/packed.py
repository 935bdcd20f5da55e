"""Packed format for a matrix product: one record per output cell, holding a row of A and a column of B.

Record ``pos = i * n_cols + j`` maps to cell ``(i, j)``. The data size is proportional to the number of scalar
multiplications, so use this format only to exchange data with systems that require it. ``dense.matmul`` avoids it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from matrixframe.operators.dense import get_validated_shapes
from matrixframe.operators.reshape import transpose
from matrixframe.operators.vectors import row_dot
from matrixframe.plans.sizing import estimate_task_count
from matrixframe.plans.skew import Lookup, PairGrid
from matrixframe.plans.workspace import materialize

_NUMBERS_PER_UNIT = 1 << 18

# Minimum and maximum number of values per task.
_NUMBERS_PER_TASK = (1, 1 << 24)


def matmul_packed(pairs: DataFrame, n_cols: int | Column | None = None) -> DataFrame:
    """Replace arrays ``a`` and ``b`` with their inner product ``v``. If ``n_cols`` is given, add ``i`` and ``j``."""
    products = row_dot(pairs).withColumnRenamed("dot", "v").drop("a", "b")
    return products if n_cols is None else with_cell_indices(products, n_cols)


def with_cell_indices(packed: DataFrame, n_cols: int | Column) -> DataFrame:
    """Add row index ``i`` and column index ``j``, derived from ``pos`` for a product with ``n_cols`` columns."""
    with_n_cols = packed.withColumn("_n_cols", lit(n_cols))
    return with_n_cols.selectExpr(
        "* EXCEPT (_n_cols)", "pos div _n_cols AS i", "pos % _n_cols AS j"
    )


def pair_rows_with_columns(
    a: DataFrame, b: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pack two zero-indexed Rows matrices into ``(pos, i, j, a, b)``. Raises ValueError on incompatible shapes."""
    if not by:
        a, b = (
            materialize(rows.selectExpr("0 AS _product", "i", "vec")) for rows in (a, b)
        )
        return pair_rows_with_columns(a, b, ["_product"]).drop("_product")
    columns = transpose(b, by).selectExpr(*by, "i AS j", "vec AS b")
    return cross_join_in_order(
        a.selectExpr(*by, "i", "vec AS a"), columns, get_validated_shapes(a, b, by)
    )


def cross_join_in_order(
    rows: DataFrame, columns: DataFrame, shapes: Lookup
) -> DataFrame:
    """Cross join rows ``(i, a)`` with columns ``(j, b)``, with partitions ordered by ``shapes.keys`` and ``pos``.

    Sorting the pairs would shuffle the entire exploded output. Instead, compact work units are sorted and then
    exploded within their partitions. A unit holds several rows with all columns or, if there are too many columns,
    one row with a subset of them.
    """
    by = list(shapes.keys)
    rows_per_unit = f"greatest({_NUMBERS_PER_UNIT} div (a_cols * b_cols), 1)"
    columns_per_unit = f"greatest({_NUMBERS_PER_UNIT} div a_cols, 1)"
    row_bands = materialize(
        shapes.join(rows, spread_by="i")
        .groupBy(*by, "a_cols", "b_cols", expr(f"i div {rows_per_unit} AS row_band"))
        .agg(expr("sort_array(collect_list(struct(i, a))) AS rows"))
    )
    column_bands = materialize(
        shapes.join(columns, spread_by="j")
        .groupBy(*by, expr(f"j div {columns_per_unit} AS column_band"))
        .agg(expr("sort_array(collect_list(struct(j, b))) AS columns"))
    )
    grid = PairGrid.measure(row_bands, column_bands, by, pair_cost=_NUMBERS_PER_UNIT)
    work_units = grid.join(
        row_bands, column_bands, spread_by=("row_band", "column_band")
    )
    n_values = shapes.table.selectExpr(
        "coalesce(sum(double(a_rows) * a_cols * b_cols), 0)"
    ).first()[0]
    n_tasks = estimate_task_count(rows.sparkSession, n_values, *_NUMBERS_PER_TASK)
    sort_keys = [*by, "row_band", "column_band"]
    sorted_units = work_units.repartitionByRange(
        n_tasks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    pairs = sorted_units.selectExpr(
        *by, "b_cols", "columns", "inline(rows)"
    ).selectExpr("*", "inline(columns)")
    return pairs.selectExpr(*by, "i * b_cols + j AS pos", "i", "j", "a", "b")
