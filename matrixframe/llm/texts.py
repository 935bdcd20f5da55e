"""Store a batch of texts in one byte array, so tasks can tokenize, hash and slice them without looping over rows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from matrixframe.llm.arrays import (
    sizes_to_offsets,
    merge_intervals,
    sizes_to_group_ids,
    concat_ranges,
    rolling_hashes,
    runs,
    splitmix64,
    to_list_array,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Kernels allocate several arrays as long as their input text, so they process it in slices of about this many bytes.
_SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds several off-heap copies of a batch. This does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a bounded amount of text. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, size in zip(*runs(np.cumsum(sizes) // _SLICE_BYTES)):
            yield batch.slice(start, size)


def to_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Convert intervals sorted by row into a ``SPANS_TYPE`` column."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        np.bincount(row_ids, minlength=n_rows),
    )


class Texts(NamedTuple):
    """Texts packed into one buffer, where text ``i`` starts at ``data[bounds[i]]``.

    Each text is followed by a newline, so no word or line spans two texts.
    """

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column. Nulls become empty texts."""
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        _, bounds, data = (
            terminated.combine_chunks()
            if isinstance(terminated, pa.ChunkedArray)
            else terminated
        ).buffers()
        bounds = np.frombuffer(bounds, np.int64, len(column) + 1)
        return cls(np.frombuffer(data, np.uint8, bounds[-1]), bounds)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text, including its trailing newline."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, eight bytes at a time. Ranges must be non-empty."""
        chunks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            in_range_bytes = chunks[positions] << (
                8 * np.maximum(8 - remaining, 0)
            ).astype(np.uint64)
            return splitmix64(splitmix64(in_range_bytes) + remaining.astype(np.uint64))

        hashes = hash_chunks(starts, ends - starts)
        long_ids = np.flatnonzero(ends - starts > 8)
        n_extra_chunks = (ends[long_ids] - starts[long_ids] - 1) // 8
        positions = np.repeat(starts[long_ids], n_extra_chunks) + 8 * concat_ranges(
            1, n_extra_chunks
        )
        hashes[long_ids] += np.add.reduceat(
            hash_chunks(
                positions, np.repeat(ends[long_ids], n_extra_chunks) - positions
            ),
            sizes_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def pieces(
        self, starts: np.ndarray, ends: np.ndarray, ranges_per_row: np.ndarray
    ) -> pa.BinaryArray:
        """Concatenate sorted, disjoint byte ranges into rows. Row ``i`` takes the next ``ranges_per_row[i]`` ranges."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        selected_bytes = self.data[
            np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
        ]
        offsets = sizes_to_offsets(ends - starts)[sizes_to_offsets(ranges_per_row)]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(selected_bytes)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(ranges_per_row), buffers
        ).cast(pa.binary())

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return each text with the given disjoint byte ranges removed."""
        retained_starts = np.sort(np.concatenate([self.bounds[:-1], ends]))
        retained_ends = np.sort(np.concatenate([starts, self.bounds[1:] - 1]))
        return self.pieces(
            retained_starts, retained_ends, np.bincount(self.owners(retained_starts))
        )


class Words(NamedTuple):
    """Word offsets: word ``w`` is ``texts.data[starts[w]:ends[w]]``, and text ``i`` starts at word ``bounds[i]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)

    def windows(
        self, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and first word index of every n-gram of ``width`` words within a text."""
        counts = np.maximum(self.sizes - width + 1, 0)
        window_starts = concat_ranges(self.bounds[:-1], counts)
        return (
            rolling_hashes(hashes, width)[window_starts],
            sizes_to_group_ids(counts),
            window_starts,
        )

    def covered(
        self, text_ids: np.ndarray, window_starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge windows into maximal intervals. Return their text indices and per-text start and end word offsets."""
        # Pad each text by one position so that intervals from adjacent texts are not merged.
        padded_bounds = self.bounds + np.arange(len(self.bounds))
        starts, ends = merge_intervals(
            window_starts + text_ids, window_starts + text_ids + width
        )
        text_ids = np.searchsorted(padded_bounds, starts, "right") - 1
        return (
            text_ids,
            starts - padded_bounds[text_ids],
            ends - padded_bounds[text_ids],
        )

    def without(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.StringArray:
        """Remove the given maximal word intervals from each text, preserving whitespace between the other words."""
        first_word = self.bounds[text_ids] + starts
        last_word = self.bounds[text_ids] + ends - 1
        is_prefix = starts == 0
        is_suffix = ends == self.sizes[text_ids]
        next_word_start = np.where(
            is_suffix,
            self.texts.bounds[text_ids + 1] - 1,
            self.starts.take(last_word + 1, mode="clip"),
        )
        # Remove the whitespace before each interval and, if it starts the text, the whitespace after it too.
        removal_starts = np.where(
            is_prefix, self.texts.bounds[text_ids], self.ends[first_word - 1]
        )
        return self.texts.without(
            removal_starts, np.where(is_prefix, next_word_start, self.ends[last_word])
        ).view(pa.string())
