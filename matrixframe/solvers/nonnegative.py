"""Non-negative matrix factorization (NMF) of the absolute values of a sparse matrix."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matrixframe.functions.arrow import to_list_array, to_matrix
from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.operators.tall import ROWS_SCHEMA
from matrixframe.solvers import NotConvergedError
from matrixframe.solvers.pinned import IterationState, pinned
from matrixframe.solvers.spectral import compute_dominant_subspace

_COORDINATE_DESCENT_SWEEPS = 30
_INIT_TOLERANCE = 0.1


class NmfFactors(NamedTuple):
    """Factor Rows ``u`` and ``v``, and ``gain``: the matrix's sum of squares minus the residual sum of squares."""

    u: DataFrame
    v: DataFrame
    gain: float


def fit_nmf(
    entries: DataFrame,
    rank: int,
    tolerance: float = 0.005,
    seed: int = 0,
    max_steps: int = 500,
) -> NmfFactors:
    """Fit non-negative U and V so that ``U V^T`` approximates ``|A|`` on all entries, including implicit zeros.

    Uses alternating non-negative least squares, initialized from the singular vectors. Each update needs one sparse
    product and the other factor's small Gram matrix. Converges when the gain is within a relative ``tolerance`` of
    the previous gain, or of the sum of squared singular values, which is the upper bound for this rank. Raises
    NotConvergedError if that does not happen within ``max_steps``.
    """
    with pinned(sum_duplicate_entries(entries).withColumn("v", F.abs("v"))) as matrix:
        u_state = IterationState()
        v_state = IterationState()
        singular_values, singular_vectors = compute_dominant_subspace(
            matrix, rank, _INIT_TOLERANCE, seed
        )
        v, v_gram = _materialize_with_gram(
            v_state,
            _initialize_factors(singular_vectors, len(singular_values), rank),
            rank,
        )
        gain = 0.0
        for _ in range(max_steps):
            u, u_gram = _materialize_with_gram(
                u_state, _solve_nnls_rows(matrix.times_rows(v, rank), v_gram), rank
            )
            v, v_gram = _materialize_with_gram(
                v_state,
                _solve_nnls_rows(matrix.transposed.times_rows(u, rank), u_gram),
                rank,
            )
            # At a least-squares optimum, the gain equals the approximation's sum of squares.
            prev_gain, gain = gain, float((u_gram * v_gram).sum())
            if (
                min(gain - prev_gain, singular_values @ singular_values - gain)
                <= tolerance * gain
            ):
                return NmfFactors(u, v, gain)
    raise NotConvergedError(f"the factors did not settle within {max_steps} steps")


def _initialize_factors(vectors: DataFrame, num_vectors: int, rank: int) -> DataFrame:
    """Take the positive or negative part of each singular vector, whichever has the larger norm; zero-pad to ``rank``."""
    signed_sums = (
        vectors.selectExpr(
            *(f"sum(vec[{k}] * abs(vec[{k}]))" for k in range(num_vectors))
        ).first()
        if num_vectors
        else ()
    )
    part_exprs = [
        f"greatest({1 if signed_sum >= 0 else -1} * vec[{k}], 0d)"
        for k, signed_sum in enumerate(signed_sums)
    ]
    return vectors.selectExpr(
        "i", f"array({', '.join(part_exprs + ['0d'] * (rank - num_vectors))}) AS vec"
    )


def _materialize_with_gram(
    state: IterationState, rows: DataFrame, rank: int
) -> tuple[DataFrame, np.ndarray]:
    gram_exprs = ", ".join(
        f"coalesce(sum(vec[{p}] * vec[{q}]), 0d)"
        for p in range(rank)
        for q in range(rank)
    )
    materialized, metrics = state.advance(rows, gram=expr(f"array({gram_exprs})"))
    return materialized, np.reshape(metrics["gram"], (rank, rank))


def _solve_nnls_rows(targets: DataFrame, gram: np.ndarray) -> DataFrame:
    """For each row ``b``, find the non-negative ``x`` that minimizes ``x^T gram x - 2 b^T x`` by coordinate descent."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rhs = to_matrix(batch["vec"])
            x = np.zeros_like(rhs)
            for k in np.tile(np.flatnonzero(np.diag(gram)), _COORDINATE_DESCENT_SWEEPS):
                x[:, k] = np.maximum(
                    x[:, k] + (rhs[:, k] - x @ gram[k]) / gram[k, k], 0.0
                )
            yield pa.record_batch({"i": batch["i"], "vec": to_list_array(x)})

    return targets.mapInArrow(solve_batches, ROWS_SCHEMA)
