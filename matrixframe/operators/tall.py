"""Products and statistics of tall-and-skinny matrices: any number of Rows, provided width x width fits in memory."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matrixframe.functions.arrow import to_list_array, to_matrix
from matrixframe.functions.numeric import hashed_uniform
from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.operators.reshape import hstack
from matrixframe.plans.blocks import tree_aggregate_rows

ROWS_SCHEMA = "i bigint, vec array<double>"

# A task flushes its partial sums once it has buffered more than this many Gram matrices.
_MAX_BUFFERED_GRAMS = 1_000


def sample_rows(
    rows: DataFrame, n_rows: int, sample_size: int, seed: int = 0
) -> pa.Table:
    """Collect up to ``sample_size`` of ``n_rows`` Rows, sampled by index hash so partitioning has no effect."""
    sample_key = hashed_uniform(seed, "i")
    # Without this filter, every partition would send `sample_size` rows to the single task that applies the limit.
    candidates = rows.select("i", "vec").where(
        sample_key * n_rows < 2 * sample_size + 50
    )
    return candidates.orderBy(sample_key, "i").limit(sample_size).toArrow()


def multiply_by_local_matrix(
    rows: DataFrame, weights: np.ndarray, center: np.ndarray | None = None
) -> DataFrame:
    """Multiply Rows by a small broadcast matrix without a shuffle, subtracting ``center`` first if given.

    Terms are summed in a fixed order, so identical rows produce identical results regardless of partitioning.
    """

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = to_matrix(batch["vec"])
            block_columns = np.ascontiguousarray(
                (block if center is None else block - center).T
            )
            product = np.zeros((weights.shape[1], len(block)))
            for block_column, weight_row in zip(block_columns, weights, strict=True):
                product += np.outer(weight_row, block_column)
            yield pa.record_batch({"i": batch["i"], "vec": to_list_array(product.T)})

    return rows.selectExpr("bigint(i) AS i", "vec").mapInArrow(
        multiply_partition, ROWS_SCHEMA
    )


def project_randomly(
    rows: DataFrame, width: int, new_width: int, seed: int = 0
) -> DataFrame:
    """Reduce the dimensionality of Rows with a random projection that preserves squared distances in expectation.

    The projection uses a random orthonormal basis, which causes less distortion than independent random weights.
    """
    if not 1 <= new_width <= width:
        raise ValueError(f"new_width must be from 1 to {width}, got {new_width}")
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((width, new_width))
    )
    return multiply_by_local_matrix(rows, basis * np.sqrt(width / new_width))


def partial_grams(
    rows: DataFrame, by: Sequence[str] = (), split: int | None = None
) -> DataFrame:
    """Compute per-partition partial sums ``(i, j, n_rows, v)`` of each group's Gram matrix. Supports streaming input.

    If ``split`` is given, compute only the off-diagonal block that pairs columns ``[:split]`` with ``[split:]``.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, tuple[int, np.ndarray]] = {}
        for batch in batches:
            block = to_matrix(batch["vec"])
            for key, row_indices in _iter_groups(batch, by):
                group_rows = block[row_indices]
                count, gram = totals.get(key, (0, 0.0))
                totals[key] = (
                    count + len(group_rows),
                    gram + group_rows[:, :split].T @ group_rows[:, split:],
                )
            if len(totals) > _MAX_BUFFERED_GRAMS:
                yield from _drain_gram_batches(totals, by)
        yield from _drain_gram_batches(totals, by)

    schema = rows.selectExpr(
        *by, "0L AS i", "0L AS j", "0L AS n_rows", "0d AS v"
    ).schema
    return rows.select(*by, "vec").mapInArrow(aggregate_partition, schema)


def _iter_groups(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray | slice]]:
    if not by:
        yield (), slice(None)
        return
    indexed = pa.table(batch.select(by)).append_column(
        "row", pa.array(np.arange(batch.num_rows))
    )
    grouped = indexed.group_by(list(by), use_threads=False).aggregate([("row", "list")])
    for *key, row_indices in zip(*grouped.select([*by, "row_list"]).columns):
        yield tuple(key), row_indices.values.to_numpy()


def _drain_gram_batches(
    totals: dict[tuple, tuple[int, np.ndarray]], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    while totals:
        key, (count, gram) = totals.popitem()
        i, j = np.indices(gram.shape).reshape(2, -1)
        key_cols = {name: pa.repeat(value, gram.size) for name, value in zip(by, key)}
        yield pa.record_batch(
            {
                **key_cols,
                "i": i,
                "j": j,
                "n_rows": np.full(gram.size, count),
                "v": gram.ravel(),
            }
        )


def gram_matrix(rows: DataFrame, width: int) -> DataFrame:
    """Return all ``width * width`` Entries of the Gram matrix ``A.T @ A``. Only partial sums are shuffled."""
    return _sum_partial_products(partial_grams(rows), width, width)


def transposed_product(
    left: DataFrame, right: DataFrame, left_width: int, right_width: int
) -> DataFrame:
    """Return all Entries of ``left.T @ right``, using only the row indices present in both."""
    return _sum_partial_products(
        partial_grams(hstack(left, right, strict=False), split=left_width),
        left_width,
        right_width,
    )


def _sum_partial_products(
    partial_sums: DataFrame, height: int, width: int
) -> DataFrame:
    cell_ids = partial_sums.sparkSession.range(height * width, numPartitions=1)
    return sum_duplicate_entries(
        partial_sums.select("i", "j", "v").union(
            cell_ids.selectExpr(f"id div {width}", f"id % {width}", "0d")
        )
    )


class Moments(NamedTuple):
    """The row count, column means and scatter matrix (centered cross products) of a matrix."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


def column_moments(rows: DataFrame, width: int) -> Moments:
    """Compute Moments in one pass. Blocks are centered before multiplying, so large offsets cause no precision loss."""

    def compute_block_moments(block: np.ndarray) -> tuple:
        # Subtract the first row beforehand so that a constant column has a scatter of exactly 0.
        shifted = block - block[0]
        mean = shifted.mean(axis=0)
        centered = shifted - mean
        return len(block), block[0] + mean, centered.T @ centered

    def merge_moments(left: tuple, right: tuple) -> tuple:
        (n1, mean1, scatter1), (n2, mean2, scatter2) = left, right
        delta, weight = mean2 - mean1, n2 / (n1 + n2)
        return (
            n1 + n2,
            mean1 + delta * weight,
            scatter1 + scatter2 + np.outer(delta, delta) * (n1 * weight),
        )

    return Moments(
        *(
            tree_aggregate_rows(rows, compute_block_moments, merge_moments)
            or (0, np.zeros(width), np.zeros((width, width)))
        )
    )


def column_covariances(rows: DataFrame, width: int) -> DataFrame:
    """Return ``(j1, j2, covariance, correlation)`` for all column pairs ``j1 <= j2``, using divisor ``n - 1``.

    Both are null with fewer than two rows, and the correlation is null if either column is constant.
    """
    count, _, scatter = column_moments(rows, width)
    j1, j2 = np.triu_indices(width)
    centered_norms = np.sqrt(np.diag(scatter))
    pairs = pa.table(
        {
            "j1": j1,
            "j2": j2,
            "scatter": scatter[j1, j2],
            "spreads": centered_norms[j1] * centered_norms[j2],
        }
    )
    return rows.sparkSession.createDataFrame(pairs).selectExpr(
        "j1",
        "j2",
        f"try_divide(scatter, {max(count - 1, 0)}) AS covariance",
        "try_divide(scatter, spreads) AS correlation",
    )


def triangular_factor(rows: DataFrame, width: int) -> np.ndarray:
    """Return the square upper triangular factor R of the QR decomposition, with a non-negative diagonal.

    Uses tall-and-skinny QR (TSQR): blocks are factored independently, then their R factors are stacked and factored
    again. This is as numerically stable as a single QR of the whole matrix.
    """
    r_factor = np.zeros((width, width))
    reduced_r = tree_aggregate_rows(
        rows,
        lambda block: np.linalg.qr(block, mode="r"),
        lambda r1, r2: np.linalg.qr(np.vstack([r1, r2]), mode="r"),
    )
    if reduced_r is not None:
        r_factor[: len(reduced_r)] = reduced_r
    return r_factor * np.where(np.diag(r_factor) < 0, -1.0, 1.0)[:, None]
