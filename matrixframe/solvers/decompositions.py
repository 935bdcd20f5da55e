"""QR and PCA for tall dense matrices, using one pass for the small factor and one for the tall factor."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from matrixframe.operators.tall import (
    column_moments,
    multiply_by_local_matrix,
    triangular_factor,
)

# Thresholds on the condition number, measured after scaling the columns to unit norm.
_MAX_CONDITION_NUMBER = 1e12
_REFINEMENT_THRESHOLD = 1e5


class QrDecomposition(NamedTuple):
    """QR factors: Rows ``q`` with orthonormal columns, and upper triangular ``r`` with a positive diagonal."""

    q: DataFrame
    r: np.ndarray


def tall_qr(rows: DataFrame, width: int) -> QrDecomposition | None:
    """Compute the QR decomposition of Rows. Return None if the columns are linearly dependent."""
    r = triangular_factor(rows, width)
    condition_number = (
        np.linalg.cond(r / np.linalg.norm(r, axis=0)) if np.diag(r).all() else np.inf
    )
    if condition_number > _MAX_CONDITION_NUMBER:
        return None
    q = multiply_by_local_matrix(rows, np.linalg.inv(r))
    if condition_number <= _REFINEMENT_THRESHOLD:
        return QrDecomposition(q, r)
    # Inverting an ill-conditioned R leaves Q only approximately orthonormal, so reorthogonalize with a second QR.
    correction = triangular_factor(q, width)
    return QrDecomposition(
        multiply_by_local_matrix(q, np.linalg.inv(correction)), correction @ r
    )


class PrincipalComponents(NamedTuple):
    """PCA result: a unit row in ``loadings`` and an entry in ``variances`` per component.

    ``coordinates`` holds the Rows projected onto the components.
    """

    loadings: np.ndarray
    variances: np.ndarray
    coordinates: DataFrame


def fit_pca(rows: DataFrame, width: int, count: int) -> PrincipalComponents | None:
    """Return the top ``count`` principal components of the centered Rows, or None if there are fewer than two rows.

    The sign of each component is chosen so that its largest-magnitude element is positive.
    """
    n, mean, scatter = column_moments(rows, width)
    if n < 2:
        return None
    variances, eigenvectors = np.linalg.eigh(scatter / (n - 1))
    loadings = eigenvectors.T[::-1][:count]
    loadings = (
        loadings
        * np.sign(loadings[np.arange(len(loadings)), np.abs(loadings).argmax(axis=1)])[
            :, None
        ]
    )
    return PrincipalComponents(
        loadings,
        variances[::-1][:count].clip(0),
        multiply_by_local_matrix(rows, loadings.T, center=mean),
    )
