"""NumPy building blocks for the kernels that run inside tasks."""

import numpy as np
import pyarrow as pa

# The odd integer nearest to 2^64 divided by the golden ratio.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one to 64-bit values that look random (the SplitMix64 finalizer)."""
    bits = values.astype(np.uint64)
    bits += np.uint64(_ROLLING_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2^64, of every ``width`` consecutive symbols. Symbols should look random.

    Each hash is a difference of two prefix sums, so the cost does not depend on the width.
    """
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    sums = np.full(len(symbols) + 1, _ROLLING_HASH_BASE, np.uint64)
    terms = sums[1:]
    np.cumprod(terms, out=terms)
    terms *= symbols
    sums[0] = 0
    np.cumsum(sums, out=sums)
    hashes = sums[width:] - sums[:-width]
    rewind = sums[: len(hashes)]
    rewind.fill(pow(_ROLLING_HASH_BASE, -1, 1 << 64))
    hashes *= np.cumprod(rewind, out=rewind)
    return hashes


def sliding_window_extreme(
    extreme: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and lastly where they end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, the group of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size - 1``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each stretch in which no column changes."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals as maximal ones, in order. Intervals that touch are merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive groups of values as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def from_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values and the sizes of an Arrow list column. A null list is empty."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )
