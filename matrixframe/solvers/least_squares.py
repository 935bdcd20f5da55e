"""Ridge regression on tall dense matrices and on large sparse ones."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.operators.reshape import hstack
from matrixframe.operators.tall import column_moments
from matrixframe.solvers import NotConvergedError
from matrixframe.solvers.pinned import IterationState, PinnedMatrix, pinned


class LinearFit(NamedTuple):
    """A prediction is ``intercept`` plus the inner product of a row with ``weights``."""

    intercept: float
    weights: np.ndarray


def fit_ridge(
    rows: DataFrame, labels: DataFrame, width: int, penalty: float
) -> LinearFit | None:
    """Minimize the squared errors plus ``penalty`` times the squared weights, over the Rows that have a label.

    The intercept is free and columns are not rescaled. Gives None without labelled rows. One pass is enough.
    """
    labelled = hstack(rows, labels.selectExpr("i", "array(v) AS vec"), strict=False)
    count, mean, scatter = column_moments(labelled, width + 1)
    if not count:
        return None
    weights = np.linalg.solve(
        scatter[:width, :width] + penalty * np.eye(width), scatter[:width, width]
    )
    return LinearFit(float(mean[width] - mean[:width] @ weights), weights)


def solve_sparse_ridge(
    entries: DataFrame,
    target: DataFrame,
    penalty: float,
    tolerance: float,
    max_steps: int = 2_000,
) -> DataFrame:
    """``(j, v)``: the ``z`` that minimizes ``|A z - target|^2 + penalty * |z|^2``, for every stored column.

    This is the conjugate gradient method on the normal equations, scaled by their diagonal so that crowded columns
    don't slow it down. It takes the form of Chronopoulos and Gear, in which one job per step yields all scalars.
    Raises NotConvergedError unless the true residual is at most ``tolerance`` times the right-hand side's length.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, got {penalty}")
    with pinned(sum_duplicate_entries(entries)) as a:
        # Per column: right-hand side b, diagonal d, solution z, residual r, direction p and its image s.
        diagonal = a.column_squares().select("i", (col("v") + penalty).alias("d"))
        start = diagonal.join(
            a.transposed.times_vector(target), "i", "left"
        ).selectExpr(
            "i",
            "d",
            "coalesce(v, 0d) AS b",
            "0d AS z",
            "coalesce(v, 0d) AS r",
            "0d AS p",
            "0d AS s",
        )
        stored = IterationState()
        state, totals = stored.advance(start, squares=expr("coalesce(sum(b * b), 0d)"))
        bound = tolerance**2 * totals["squares"]

        alpha, last_gamma = 1.0, None
        for _ in range(max_steps):
            state, totals = stored.advance(
                _apply_normal_operator(a, state, "r / d", penalty),
                squares=expr("coalesce(sum(r * r), 0d)"),
                gamma=expr("sum(r * r / d)"),
                delta=expr("sum(image * r / d)"),
            )
            # The residual that is carried along drifts a little from the true one, hence the margin.
            if totals["squares"] <= 0.9 * bound:
                break
            beta = totals["gamma"] / last_gamma if last_gamma else 0.0
            alpha, last_gamma = (
                totals["gamma"] / (totals["delta"] - beta * totals["gamma"] / alpha),
                totals["gamma"],
            )
            p, s = f"(r / d + {beta!r}d * p)", f"(image + {beta!r}d * s)"
            state = state.selectExpr(
                "i",
                "d",
                "b",
                f"z + {alpha!r}d * {p} AS z",
                f"r - {alpha!r}d * {s} AS r",
                f"{p} AS p",
                f"{s} AS s",
            )

        residual = (
            _apply_normal_operator(a, state, "z", penalty)
            .selectExpr("coalesce(sum(pow(image - b, 2)), 0d)")
            .first()[0]
        )
    if not residual <= bound:
        raise NotConvergedError(f"the squared residual {residual} exceeds {bound}")
    return state.selectExpr("i AS j", "z AS v")


def _apply_normal_operator(
    a: PinnedMatrix, state: DataFrame, vector: str, penalty: float
) -> DataFrame:
    """Add ``image``: the matrix of the normal equations times the ``vector`` expression."""
    product = a.transposed.times_vector(
        a.times_vector(state.selectExpr("i", f"{vector} AS v"))
    )
    joined = state.join(product.hint("shuffle_hash"), "i")
    return joined.withColumn("image", col("v") + penalty * expr(vector)).drop("v")
