"""Column expressions on doubles and on arrays of doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    expr,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Beyond this many terms, an unrolled sum generates a method too large for the JVM's JIT and is slower than a loop.
_MAX_UNROLLED_TERMS = 32

_MANTISSA_BITS = 53


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(vec: Column | str) -> Column:
    """Return true if an array is non-empty and contains only finite numbers, and false or null otherwise."""
    # array_contains returns null, not false, when there is no match and the array has a null element.
    return (
        ~array_contains(vec, math.nan)
        & (array_max(vec) < math.inf)
        & (array_min(vec) > -math.inf)
    )


def inner_product(a: str, b: str, width: int | None = None) -> Column:
    """Compute the inner product of two equal-length array columns, summing left to right from 0.

    For a small known ``width`` the sum is unrolled, which keeps it inside whole-stage code generation.
    """
    if width is not None and width <= _MAX_UNROLLED_TERMS:
        return expr(
            " + ".join(["0d", *(f"`{a}`[{k}] * `{b}`[{k}]" for k in range(width))])
        )
    return expr(
        f"aggregate(zip_with(`{a}`, `{b}`, (p, q) -> p * q), 0d, (total, term) -> total + term)"
    )


def array_sum(vec_col: str) -> Column:
    """Sum the elements of an array column, left to right from 0."""
    return expr(f"aggregate(`{vec_col}`, 0d, (total, term) -> total + term)")


def weighted_vector_sum(weight_col: str, vec_col: str, width: int) -> Column:
    """Return an aggregate that sums ``weight_col * vec_col`` over a group, treating null vectors as 0.

    Each element uses its own built-in ``sum``, which allows partial aggregation before the shuffle.
    """
    return expr(
        "array({})".format(
            ", ".join(
                f"coalesce(sum(`{weight_col}` * `{vec_col}`[{k}]), 0d)"
                for k in range(width)
            )
        )
    )


def is_close(actual: Column, expected: Column, rtol: float, atol: float) -> Column:
    """Return whether two numbers agree within ``atol + rtol * |expected|``. NaN and infinities match only themselves."""
    within_tolerance = F.abs(actual - expected) <= atol + rtol * F.abs(expected)
    return when(is_finite(actual) & is_finite(expected), within_tolerance).otherwise(
        actual == expected
    )


def hashed_uniform(
    seed: int, *keys: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniform sample from ``[low, high)`` that depends only on the seed and the keys.

    Unlike ``rand``, it is deterministic regardless of partitioning and task retries.
    """
    bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *keys), 64 - _MANTISSA_BITS
    )
    sample = bits * ((high - low) / 2**_MANTISSA_BITS) + low
    return least(sample, lit(math.nextafter(high, low)))
