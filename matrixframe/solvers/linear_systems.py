"""Solve dense square linear systems of any size with a tiled QR factorization.

The augmented matrix ``[A | B]`` is split into tiles. For each tile column of A, a binary tree reduction rotates pairs
of row bands to eliminate the lower band's tile in that column. Back substitution then runs bottom-up, band by band.
Rotations need no pivoting and are backward stable, each task holds at most four tiles, and multiple systems are
batched into the same steps.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, every, expr, lit, size

from matrixframe.functions.arrow import to_list_array, to_matrix
from matrixframe.functions.numeric import all_finite, hashed_uniform
from matrixframe.operators.layouts import concat_segments, split_rows
from matrixframe.plans.blocks import apply_to_block_pairs, count_heavy_pairs
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize
from matrixframe.solvers.pinned import IterationState

SIDE = 1_024

# The condition number is estimated as max|A| * max|Z|, where Z is the solution for random right-hand sides (probes).
# The estimate is below this threshold for condition numbers up to 1e8, and far above it for a matrix that is
# nonsingular only because of rounding error.
_SINGULARITY_THRESHOLD = 2e9
_NUM_PROBES = 3

_MAX_ABS_EXPR = "greatest(array_max(vec), -array_min(vec))"


def solve_systems(
    a: DataFrame, b: DataFrame, shapes: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Solve ``A Z = B`` for each system. Return the solution Rows and the keys of the singular, unsolved systems.

    ``shapes`` lists the systems by key, with ``a_rows`` and ``b_cols``. In each system, A must be square, B must have
    the same row count, row indices must start at 0 and all values must be finite. Unlisted systems are ignored.
    """
    by, side = list(shapes.keys), SIDE
    band_counts = Lookup(
        shapes.table.selectExpr(*by, f"ceil(a_rows / {side}) AS bands"), by, shapes.size
    )
    probes = array(
        *(hashed_uniform(probe, "i", low=-1) for probe in range(_NUM_PROBES))
    )
    parts = [
        split_rows(a, side, by).selectExpr(
            *by, "i", f"j0 div {side} AS tile", "false AS given", "vec"
        ),
        a.select(*by, "i", lit(0), lit(True), probes),
        split_rows(b, side, by).selectExpr(
            *by, "i", f"j0 div {side} + 1", "true", "vec"
        ),
    ]
    # Tile column layout: A has tile < bands, the probes have tile = bands, and B has tile > bands.
    tiles = band_counts.join(parts[0].union(parts[1]).union(parts[2]), spread_by="i")
    tiles = tiles.selectExpr(
        *by, "bands", "i", "tile + if(given, bands, 0) AS tile", "vec"
    )
    state = IterationState()
    tiles, metrics = state.advance(
        tiles, bands=expr("coalesce(max(bands), 0)"), numbers=F.sum(size("vec"))
    )
    scales = materialize(
        tiles.where("tile < bands")
        .groupBy(*by)
        .agg(expr(f"max({_MAX_ABS_EXPR}) AS scale"))
    )
    num_tasks = count_heavy_pairs(
        4 * (metrics["numbers"] or 0), (metrics["numbers"] or 0) / side**2
    )

    for pivot in range(metrics["bands"] - 1):
        for level in range(math.ceil(math.log2(metrics["bands"] - pivot))):
            tiles, _ = state.advance(
                _rotate_bands(tiles, by, side, pivot, 1 << level, num_tasks)
            )
    for pivot in reversed(range(metrics["bands"])):
        tiles, _ = state.advance(
            _back_substitute_band(tiles, by, side, pivot, num_tasks)
        )

    growth = expr(f"max({_MAX_ABS_EXPR}) FILTER (WHERE tile = bands) AS growth")
    checks = (
        tiles.groupBy(*by)
        .agg(growth, every(all_finite("vec")).alias("finite"))
        .join(scales, by)
    )
    singular_keys = Lookup.of(
        checks.where(f"NOT finite OR growth * scale > {_SINGULARITY_THRESHOLD}").select(
            *by
        ),
        by,
    )
    solution_tiles = singular_keys.join(
        tiles.where("tile > bands"), "left_anti", spread_by="i"
    )
    return (
        materialize(
            concat_segments(solution_tiles.withColumnRenamed("tile", "j0"), by)
        ),
        singular_keys.table,
    )


def _rotate_bands(
    tiles: DataFrame,
    by: Sequence[str],
    side: int,
    pivot: int,
    stride: int,
    num_tasks: int,
) -> DataFrame:
    """Run one tree reduction level: pair bands ``stride`` apart and eliminate the lower band's pivot-column tile."""
    band_offset = f"(i div {side} - {pivot})"
    pair_index = f"{band_offset} div {2 * stride}"
    is_active = f"{band_offset} >= 0 AND {band_offset} % {stride} = 0 AND {pivot} + ({pair_index} * 2 + 1) * {stride} < bands"
    paired = tiles.where(is_active).withColumn("band", expr(pair_index))
    rotated = _transform_tiles(
        paired.where(f"tile = {pivot}"), paired, by, _rotate_tile, num_tasks
    )
    return tiles.where(f"NOT ({is_active})").union(
        rotated.where(f"tile > {pivot} OR {band_offset} % {2 * stride} = 0")
    )


def _back_substitute_band(
    tiles: DataFrame, by: Sequence[str], side: int, pivot: int, num_tasks: int
) -> DataFrame:
    """Solve for the pivot band's unknowns and subtract their contribution from the right-hand sides above it."""
    is_active = f"bands > {pivot} AND i < {(pivot + 1) * side} AND (tile = {pivot} OR tile >= bands)"
    target_bands = f"explode(if(i div {side} = {pivot}, sequence(0L, {pivot}), array(i div {side})))"
    replicated = tiles.where(is_active).withColumn("band", expr(target_bands))
    factors = replicated.where("tile < bands")
    rhs = replicated.where("tile >= bands")
    solved = _transform_tiles(
        factors, rhs, by, partial(_back_substitute_tile, pivot * side), num_tasks
    )
    return tiles.where(f"NOT ({is_active})").union(solved)


def _transform_tiles(
    factors: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    tile_fn: Callable,
    num_tasks: int,
) -> DataFrame:
    """Apply ``tile_fn(row_indices, band_factor, tile)`` to each target tile and return its updated leading rows."""
    template_df = targets.drop("band")
    keys = [*by, "band", "tile"]
    columns, factors = template_df.columns, factors.drop("tile").join(
        targets.select(*keys).distinct(), [*by, "band"]
    )

    def kernel(factor: pa.Table, target: pa.Table) -> pa.Table:
        factor = factor.sort_by("i")
        target = target.sort_by("i")
        with np.errstate(all="ignore"):
            values = tile_fn(
                target["i"], to_matrix(factor["vec"]), to_matrix(target["vec"])
            )
        return target.select(columns[:-1])[: len(values)].append_column(
            "vec", to_list_array(values)
        )

    operands = (df.withColumn("turn", F.hash(*keys)) for df in (factors, targets))
    schema = template_df.withColumn("vec", lit(None).cast("array<double>")).schema
    return apply_to_block_pairs(*operands, keys, kernel, schema, num_tasks)


def _rotate_tile(
    _rows: pa.ChunkedArray, pivots: np.ndarray, target: np.ndarray
) -> np.ndarray:
    return np.linalg.qr(pivots, mode="complete").Q.T @ target


def _back_substitute_tile(
    first_unknown: int, rows: pa.ChunkedArray, factors: np.ndarray, given: np.ndarray
) -> np.ndarray:
    n_above = pc.sum(pc.less(rows, first_unknown)).as_py()
    q, r = np.linalg.qr(factors[n_above:])
    try:
        unknowns = np.linalg.solve(r, q.T @ given[n_above:])
    except np.linalg.LinAlgError:
        unknowns = np.full_like(given[n_above:], np.nan)
    return given[:n_above] - factors[:n_above] @ unknowns if n_above else unknowns
