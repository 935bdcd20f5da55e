"""Dominant singular values and vectors of a sparse matrix."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    lit,
    sequence,
    sqrt,
    transform,
    when,
    zip_with,
)

from matrixframe.functions.numeric import hashed_uniform
from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.operators.reshape import hstack
from matrixframe.operators.tall import multiply_by_local_matrix, triangular_factor
from matrixframe.plans.workspace import materialize
from matrixframe.solvers import NotConvergedError
from matrixframe.solvers.pinned import IterationState, PinnedMatrix, pinned

# Extra basis vectors beyond the requested rank, which speed up convergence when singular values are clustered.
_OVERSAMPLING = 11

# Squared singular values below this fraction of the largest are floating-point noise and are treated as 0.
_ZERO_TOLERANCE = 1e-13


def power_iteration(entries: DataFrame, steps: int) -> DataFrame:
    """Run ``steps`` power iterations on ``A^T A`` and return the unit vector ``x`` as ``(j, v, norm_estimate)``.

    ``x`` is initialized to all ones and stays zero if it becomes zero. ``norm_estimate`` is the final norm of ``A x``.
    """
    with pinned(sum_duplicate_entries(entries)) as a:
        state = IterationState()
        x = a.column_squares().selectExpr("i", "1d AS v")
        for _ in range(steps):
            product, metrics = state.advance(
                a.transposed.times_vector(a.times_vector(x)), squares=expr("sum(v * v)")
            )
            x = product.select(
                "i", (col("v") / math.sqrt(metrics["squares"] or 1.0)).alias("v")
            )
        norm = a.times_vector(x).selectExpr("sqrt(sum(v * v))").first()[0]
    return x.select(
        col("i").alias("j"), "v", lit(norm).cast("double").alias("norm_estimate")
    )


@dataclass(frozen=True)
class TruncatedSvd:
    """Singular ``values`` in descending order, and Rows with one orthonormal singular vector column per nonzero value."""

    values: np.ndarray
    left: DataFrame
    right: DataFrame


def truncated_svd(
    entries: DataFrame, rank: int, tolerance: float = 0.01, seed: int = 0
) -> TruncatedSvd:
    """Compute the ``rank`` largest singular values of Entries, to a relative ``tolerance``, and their vectors."""
    with pinned(sum_duplicate_entries(entries)) as a:
        values, right = compute_dominant_subspace(a, rank, tolerance, seed)
        normalized_vec = zip_with("vec", lit(values), lambda x, value: x / value)
        left = a.times_rows(right, len(values)).withColumn("vec", normalized_vec)
        return TruncatedSvd(
            np.pad(values, (0, rank - len(values))), materialize(left), right
        )


def compute_dominant_subspace(
    a: PinnedMatrix, rank: int, tolerance: float, seed: int, max_steps: int = 200
) -> tuple[np.ndarray, DataFrame]:
    """Compute up to ``rank`` nonzero singular values and their right singular vectors by shifted subspace iteration.

    Each step multiplies the basis by ``A^T A``. One QR pass over the horizontally stacked basis and product then
    reduces the remaining work to small local matrices. Stops when the residuals show that every requested value is
    within the tolerance of a true singular value.
    """
    width = rank + _OVERSAMPLING
    basis_state = IterationState()
    stacked_state = IterationState()
    basis, _ = basis_state.advance(_initialize_basis(a, rank, width, seed))
    for step in range(max_steps):
        product = a.transposed.times_rows(a.times_rows(basis, width), width)
        stacked, _ = stacked_state.advance(hstack(basis, product, strict=False))
        r_factor = triangular_factor(stacked, 2 * width)
        r_basis, r_product = np.hsplit(r_factor, 2)
        if not r_product.any():
            return np.zeros(0), basis.selectExpr("i", "slice(vec, 1, 0) AS vec")

        ortho_weights = _compute_orthonormalizing_weights(r_basis)
        eigenvalues, eigenvectors = np.linalg.eigh(
            (r_basis @ ortho_weights).T @ (r_product @ ortho_weights)
        )
        eigenvalues = eigenvalues[::-1]
        ritz_weights = ortho_weights @ eigenvectors[:, ::-1]
        noise_floor = _ZERO_TOLERANCE * eigenvalues[0]
        residuals = np.linalg.norm(
            r_product @ ritz_weights - r_basis @ ritz_weights * eigenvalues, axis=0
        )
        if (
            step > 0
            and (residuals <= 2 * tolerance * eigenvalues + noise_floor)[:rank].all()
        ):
            num_nonzero = np.count_nonzero(eigenvalues[:rank] > noise_floor)
            return np.sqrt(eigenvalues[:num_nonzero]), materialize(
                multiply_by_local_matrix(basis, ritz_weights[:, :num_nonzero])
            )

        # Shifting by half the smallest Ritz value centers the unwanted part of the spectrum on 0, which damps it most.
        shifted = np.vstack([-max(eigenvalues[-1], 0) / 2 * ritz_weights, ritz_weights])
        weights = shifted @ _compute_orthonormalizing_weights(r_factor @ shifted)
        basis, _ = basis_state.advance(multiply_by_local_matrix(stacked, weights))
        width = weights.shape[1]
    raise NotConvergedError(f"singular values did not settle within {max_steps} steps")


def _initialize_basis(a: PinnedMatrix, rank: int, width: int, seed: int) -> DataFrame:
    """Build a random basis weighted by column norm.

    Each of the first ``rank`` basis vectors is also biased toward one of the columns with the largest norms.
    """
    squared_norms = a.column_squares()
    top_columns = squared_norms.orderBy(desc("v"), "i").limit(rank).collect()
    weight = sqrt(col("v") / (max((row.v for row in top_columns), default=0.0) or 1.0))
    basis_index = (
        array_position(
            lit(np.array([row.i for row in top_columns], dtype=np.int64)), col("i")
        )
        - 1
    )
    vec = transform(
        sequence(lit(0), lit(width - 1)),
        lambda k: weight * hashed_uniform(seed, "i", k, low=-1.0)
        + when(k == basis_index, 1e3).otherwise(0.0),
    )
    return squared_norms.select("i", vec.alias("vec"))


def _compute_orthonormalizing_weights(matrix: np.ndarray) -> np.ndarray:
    """Return weights ``W`` such that ``matrix @ W`` is an orthonormal basis of the matrix's column space."""
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    is_nonzero = singular_values > _ZERO_TOLERANCE * singular_values[0]
    return vt[is_nonzero].T / singular_values[is_nonzero]
