"""Tiled multiplication of dense matrices of any size.

The ``(i, k, j)`` index space is partitioned into cubic blocks. One shuffle co-locates each block's tiles of A and B,
NumPy multiplies them, and a second shuffle sums the partial products if ``k`` spans several blocks. With tiles of side
``s``, about ``3 / s`` values are shuffled per scalar multiplication, and a task never holds more than three tiles.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from matrixframe.functions.arrow import to_list_array, to_padded_matrix
from matrixframe.operators.layouts import concat_segments, split_rows, to_entries
from matrixframe.operators.reshape import union_operands
from matrixframe.plans.blocks import apply_to_block_pairs, count_heavy_pairs
from matrixframe.plans.sizing import get_shuffle_partition_count
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize

# A block is keyed by its row band of A, its first inner index and its first column of B.
_BLOCK_KEYS = ("band", "k0", "first_col")

_SHAPE_COLUMNS = ("a_rows", "a_cols", "b_cols")

_MIN_SIDE = 128
_MAX_SIDE = 2_048

# A record costs about as much as this many values, even if it holds fewer.
_RECORD_OVERHEAD = 16

# An operand replicated more times than this is repartitioned first, so that all tasks share the replication work.
_MAX_LOCAL_DUPLICATES = 16


def get_operand_shapes(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``a_rows``, ``a_cols``, ``b_rows``, ``b_cols`` and ``verdict`` from per-row ``(operand, width)`` records.

    The verdict is the first that applies: 'missing' if an operand has no rows, 'ragged' if its widths differ,
    'mismatch' if A's width is not B's height, else 'ok'. Operands other than 'A' and 'B' are ignored.
    """
    agg_exprs = []
    for name in ("a", "b"):
        width = f"if(operand = '{name.upper()}', bigint(width), NULL)"
        agg_exprs += [
            f"count({width}) AS {name}_rows",
            f"coalesce(max({width}), 0) AS {name}_cols",
            f"min({width}) < max({width}) AS {name}_ragged",
        ]
    verdict = """CASE WHEN a_rows = 0 OR b_rows = 0 THEN 'missing'
                      WHEN a_ragged OR b_ragged THEN 'ragged'
                      WHEN a_cols <> b_rows THEN 'mismatch'
                      ELSE 'ok' END AS verdict"""
    return (
        rows.groupBy(*by)
        .agg(*map(expr, agg_exprs))
        .selectExpr("* EXCEPT (a_ragged, b_ragged)", verdict)
    )


def get_validated_shapes(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Return the shapes of two Rows operands. Raise ValueError if any pair cannot be multiplied."""
    shapes = Lookup.of(
        get_operand_shapes(
            union_operands(a, b).selectExpr("*", "size(vec) AS width"), by
        ),
        by,
    )
    invalid_shape = shapes.table.where("verdict <> 'ok'").first()
    if invalid_shape:
        raise ValueError(f"cannot multiply: {invalid_shape.asDict()}")
    return shapes


@dataclass(frozen=True)
class Tiling:
    """A plan for partitioning matrix products of known shapes into cubic blocks of size ``side``.

    ``shapes`` holds ``a_rows``, ``a_cols`` and ``b_cols`` per product, and ``largest`` the maximum of each. For a
    single product, ``shapes`` is None and ``largest`` is its shape. ``work`` is the total number of scalar
    multiplications, and ``cells`` is the total size of each product's left operand or result, whichever is larger.
    """

    side: int
    largest: dict[str, int]
    shapes: Lookup | None = None
    work: float = 0
    cells: float = 0

    @classmethod
    def for_shape(
        cls, spark: SparkSession, a_rows: int, a_cols: int, b_cols: int
    ) -> "Tiling":
        """Create the tiling for a single product."""
        work = a_rows * a_cols * b_cols
        cells = a_rows * max(a_cols, b_cols)
        return cls(
            _choose_block_size(spark, work),
            {"a_rows": a_rows, "a_cols": a_cols, "b_cols": b_cols},
            None,
            work,
            cells,
        )

    @staticmethod
    def measures(condition: str = "true") -> dict[str, Column]:
        """Return the aggregate expressions that determine the tiling of the shapes matching ``condition``."""
        cost_exprs = {
            "work": "double(a_rows) * a_cols * b_cols",
            "cells": "double(a_rows) * greatest(a_cols, b_cols)",
        }
        agg_exprs = {
            name: f"sum(if({condition}, {cost_expr}, 0))"
            for name, cost_expr in cost_exprs.items()
        }
        agg_exprs |= {
            name: f"max(if({condition}, {name}, 0))" for name in _SHAPE_COLUMNS
        }
        return {
            name: expr(f"coalesce({agg_expr}, 0)")
            for name, agg_expr in agg_exprs.items()
        }

    @classmethod
    def for_shapes(
        cls,
        shapes: Lookup,
        side: int | None = None,
        totals: Mapping[str, float] | None = None,
    ) -> "Tiling":
        """Create one tiling for all products in ``shapes``. Precomputed ``totals`` of ``measures`` avoid a scan."""
        totals = (
            totals
            or shapes.table.agg(
                *(agg_expr.alias(name) for name, agg_expr in cls.measures().items())
            ).first()
        )
        side = side or _choose_block_size(shapes.table.sparkSession, totals["work"])
        projected_shapes = (
            replace(shapes, table=shapes.table.select(*shapes.keys, *_SHAPE_COLUMNS))
            if shapes.keys
            else None
        )
        return cls(
            side,
            {name: totals[name] for name in _SHAPE_COLUMNS},
            projected_shapes,
            totals["work"],
            totals["cells"],
        )

    @property
    def by(self) -> Sequence[str]:
        """The grouping columns that identify each product."""
        return self.shapes.keys if self.shapes else ()

    def split(self, rows: DataFrame) -> DataFrame:
        """Split Rows into the Segments that ``multiply`` expects."""
        return split_rows(rows, self.side, self.by)

    def to_rows(self, product: DataFrame) -> DataFrame:
        """Concatenate the Segments of a product into Rows."""
        return (
            product.drop("j0")
            if self.largest["b_cols"] <= self.side
            else concat_segments(product, self.by)
        )

    def multiply(self, a: DataFrame, b: DataFrame) -> DataFrame:
        """Multiply Segments aligned to multiples of ``side``, for the products with a known shape.

        Rows may be missing or short: the result has a cell wherever some ``k`` has both ``A[i,k]`` and ``B[k,j]``.
        Segments at the same position are summed. NaN and infinities propagate as in double arithmetic.
        """
        left, right = self._send_to_cubes(a, b)
        schema = left.selectExpr(
            *self.by, "i", "first_col AS j0", "cast(NULL AS array<double>) AS vec"
        ).schema
        # Edge blocks are only partly full, so volume alone underestimates the block count.
        n_blocks = 2 * max(self.work / self.side**3, self.cells / self.side**2)
        heavy_pairs = count_heavy_pairs(n_blocks * 2 * self.side**2, n_blocks)
        partial_products = apply_to_block_pairs(
            left, right, [*self.by, *_BLOCK_KEYS], _multiply_tiles, schema, heavy_pairs
        )
        return (
            partial_products
            if self.largest["a_cols"] <= self.side
            else _sum_partial_segments(partial_products, self.by)
        )

    def power(self, segments: DataFrame, exponent: int) -> DataFrame:
        """Raise a square matrix of Segments to a positive power by repeated squaring."""
        if exponent < 1:
            raise ValueError(f"exponent must be at least 1, got {exponent}")
        if exponent == 1:
            return segments
        if exponent % 2:
            return self.multiply(
                materialize(self.power(segments, exponent - 1)), segments
            )
        half_power = materialize(self.power(segments, exponent // 2))
        return self.multiply(half_power, half_power)

    def _send_to_cubes(self, a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Replicate each Segment of A for every column tile of B, and each Segment of B for every row band of A."""
        side = self.side
        # A band of narrow rows may be taller than `side`. Rows are hash-partitioned into bands, so indices may have gaps.
        row_cost = f"least(greatest(a_cols, b_cols, {_RECORD_OVERHEAD}), {side})"
        n_bands = f"greatest(ceil(a_rows * {row_cost} / {side * side}), 1)"
        left = self._with_shape(a, copied_along="b_cols").selectExpr(
            "*",
            f"pmod(xxhash64(i), {n_bands}) AS band",
            "j0 AS k0",
            f"explode(sequence(0L, greatest(b_cols - 1, 0), {side}L)) AS first_col",
        )
        right = self._with_shape(b, copied_along="a_rows").selectExpr(
            "*",
            f"explode(sequence(0L, {n_bands} - 1)) AS band",
            f"bigint(i - pmod(i, {side})) AS k0",
            "j0 AS first_col",
        )
        group_offset = f"hash({', '.join(self.by)})" if self.by else "0"
        b_tile_index = f"(first_col * ceil(a_cols / {side}) + k0) div {side}"
        block_columns = [
            *self.by,
            *_BLOCK_KEYS,
            f"{group_offset} + {b_tile_index} * {n_bands} + band AS turn",
        ]
        return left.selectExpr(*block_columns, "i", "vec"), right.selectExpr(
            *block_columns, "i - k0 AS k", "vec"
        )

    def _with_shape(self, segments: DataFrame, copied_along: str) -> DataFrame:
        if self.shapes:
            with_shape = self.shapes.join(segments, spread_by="i")
        else:
            with_shape = segments.selectExpr(
                "*", *(f"{size}L AS {name}" for name, size in self.largest.items())
            )
        if self.largest[copied_along] > _MAX_LOCAL_DUPLICATES * self.side:
            return with_shape.repartition(
                get_shuffle_partition_count(segments.sparkSession), *self.by, "i", "j0"
            )
        return with_shape


def _choose_block_size(spark: SparkSession, multiplications: float) -> int:
    """Return the largest tile side that still yields one block per core, clamped to the allowed range."""
    side = np.ceil(np.cbrt(multiplications / spark.sparkContext.defaultParallelism))
    return int(np.clip(side, _MIN_SIDE, _MAX_SIDE))


def _multiply_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
    """Compute the partial product of one block, as Segments."""
    left, a, a_lengths = _sum_rows_by_key(left, ["i"])
    right = right.filter(right["k"].to_numpy() < a.shape[1]).sort_by("k")
    b, b_lengths = to_padded_matrix(right["vec"])
    k = right["k"].to_numpy()

    # A row of A with n cells is multiplied by rows 0 to n-1 of B, so its result is as long as the longest of those.
    max_b_lengths = np.zeros(a.shape[1] + 1, dtype=np.int64)
    np.maximum.at(max_b_lengths, k + 1, b_lengths)
    lengths = np.maximum.accumulate(max_b_lengths)[a_lengths]
    with np.errstate(invalid="ignore", over="ignore"):
        product = a[:, k] @ b
    segment_keys = left.drop_columns([*_BLOCK_KEYS, "turn", "vec"]).append_column(
        "j0", left["first_col"]
    )
    return segment_keys.append_column("vec", to_list_array(product, lengths)).filter(
        lengths > 0
    )


def preaggregate_duplicate_rows(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum Rows with the same index within each Arrow batch, so that a hot key cannot overload its block."""

    def sum_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_rows, sums, lengths = _sum_rows_by_key(pa.table(batch), [*by, "i"])
            yield from unique_rows.drop_columns("vec").append_column(
                "vec", to_list_array(sums, lengths)
            ).to_batches()

    schema = rows.selectExpr(*by, "i", "cast(NULL AS array<double>) AS vec").schema
    return rows.select(*by, "i", "vec").mapInArrow(sum_duplicates, schema)


def _sum_rows_by_key(
    rows: pa.Table, keys: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return one record per key, the per-key vector sums as a padded matrix, and their lengths."""
    matrix, lengths = to_padded_matrix(rows["vec"])
    key_columns = [rows[key].to_numpy() for key in keys]
    order = np.lexsort(key_columns)
    is_duplicate = np.all(
        [column[order[1:]] == column[order[:-1]] for column in key_columns], axis=0
    )
    if not is_duplicate.any():
        return rows, matrix, lengths
    group_starts = np.flatnonzero(np.append(True, ~is_duplicate))
    return (
        rows.take(order[group_starts]),
        np.add.reduceat(matrix[order], group_starts),
        np.maximum.reduceat(lengths[order], group_starts),
    )


def _sum_partial_segments(partial_products: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum partial Segments along the inner dimension. Each collected group is no larger than one row of A."""
    add_expr = "zip_with(total, part, (p, q) -> coalesce(p + q, p, q))"
    sum_expr = f"aggregate(collect_list(vec), cast(array() AS array<double>), (total, part) -> {add_expr}) AS vec"
    return partial_products.groupBy(*by, "i", "j0").agg(expr(sum_expr))


def matmul(
    a: DataFrame, b: DataFrame, by: Sequence[str] = (), side: int | None = None
) -> DataFrame:
    """Multiply two Rows and return Entries. B's rows are indexed from 0; incompatible shapes raise ValueError."""
    tiling = Tiling.for_shapes(get_validated_shapes(a, b, by), side)
    return to_entries(tiling.multiply(tiling.split(a), tiling.split(b)))


def matrix_power(
    rows: DataFrame, exponent: int, by: Sequence[str] = (), side: int | None = None
) -> DataFrame:
    """Raise a square matrix of Rows to a positive power and return Entries. Other shapes raise ValueError."""
    tiling = Tiling.for_shapes(get_validated_shapes(rows, rows, by), side)
    return to_entries(tiling.power(tiling.split(rows), exponent))
