"""Shared training utilities for the small models: bounded sampling of labelled rows and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, so the result is deterministic regardless of partitioning."""
    return rows.orderBy(xxhash64(*rows.columns)).limit(max_rows)


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Minimise a loss with Adam, updating the parameters in place. The learning rate decays linearly to 0."""
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, compute_gradients(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -scores))
