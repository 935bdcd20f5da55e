"""Matrix comparison and product verification."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from matrixframe.functions.numeric import is_close, is_finite, weighted_vector_sum
from matrixframe.operators.sparse import align_entries, times_rows

RTOL = 1e-5
ATOL = 1e-8


def compare_entries(
    actual: DataFrame,
    expected: DataFrame,
    rtol: float = RTOL,
    atol: float = ATOL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(i, j, actual, expected, matches, error)`` for each entry in either matrix.

    Missing values are null and compare as 0. ``error`` is the absolute difference where both values are finite.
    """
    aligned = align_entries(actual, expected, by).withColumnsRenamed(
        {"a": "actual", "b": "expected"}
    )
    actual_value = expr("coalesce(actual, 0d)")
    expected_value = expr("coalesce(expected, 0d)")
    abs_error = when(
        is_finite(actual_value) & is_finite(expected_value),
        F.abs(actual_value - expected_value),
    )
    return aligned.withColumns(
        {
            "matches": is_close(actual_value, expected_value, rtol, atol),
            "error": abs_error,
        }
    )


def compare(
    actual: DataFrame,
    expected: DataFrame,
    rtol: float = RTOL,
    atol: float = ATOL,
    mismatches_path: str | None = None,
) -> DataFrame:
    """Compare two Entries matrices with tolerance ``atol + rtol * |expected|`` and return a one-row summary.

    If ``mismatches_path`` is given, mismatched entries are written there with both values in the same pass.
    """
    compared = compare_entries(actual, expected, rtol, atol)
    metrics = [
        expr("count(*) AS n_cells"),
        expr("count(*) - count(actual) AS only_expected"),
        expr("count(*) - count(expected) AS only_actual"),
        expr("count(if(matches, NULL, 1)) AS mismatches"),
        expr("coalesce(max(error), 0d) AS max_abs_error"),
    ]
    if mismatches_path is None:
        return compared.agg(*metrics)
    observation = Observation()
    compared.observe(observation, *metrics).where("NOT matches").drop(
        "matches"
    ).write.parquet(mismatches_path)
    return compared.sparkSession.createDataFrame(
        pa.Table.from_pylist([observation.get])
    )


def find_suspect_rows(
    a: DataFrame,
    b: DataFrame,
    product: DataFrame,
    tolerance: float,
    probes: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Verify ``product`` against A times B without recomputing it. Returns ``(i, suspect)`` per row of A or product.

    Uses Freivalds' algorithm: for random sign vectors ``r``, ``A * (B * r)`` must equal ``product * r``. A row with an
    entry that is off by more than ``tolerance`` goes undetected with probability at most ``2 ** -probes``.
    """
    if not 1 <= probes <= 64:
        raise ValueError(f"probes must be from 1 to 64, got {probes}")
    signs_expr = ", ".join(f"getbit(bits, {probe}) * 2d - 1" for probe in range(probes))

    def multiply_by_signs(entries: DataFrame) -> DataFrame:
        with_signs = entries.selectExpr(
            "i", "v", f"xxhash64({seed}L, j) AS bits"
        ).selectExpr("*", f"array({signs_expr}) AS r")
        return with_signs.groupBy("i").agg(
            weighted_vector_sum("v", "r", probes).alias("vec")
        )

    expected = times_rows(a, multiply_by_signs(b), probes).selectExpr(
        "i", "vec", "1d AS side"
    )
    unioned = expected.union(multiply_by_signs(product).selectExpr("i", "vec", "-1d"))
    residuals = unioned.groupBy("i").agg(
        weighted_vector_sum("side", "vec", probes).alias("gap")
    )
    return residuals.select(
        "i",
        (expr("greatest(array_max(gap), -array_min(gap))") > tolerance).alias(
            "suspect"
        ),
    )
