"""Iterative solvers, factorizations and models built on the matrix product operators.

Matrices and large vectors stay distributed. Only aggregates whose size depends on the column count or rank are
collected. Every iteration is checkpointed to the shared directory, so losing an executor costs at most one iteration.
"""


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches its iteration limit before meeting the requested tolerance."""
