"""Text structure statistics shared by the quality rules and the quality classifier."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from matrixframe.llm.arrays import runs, splitmix64
from matrixframe.llm.texts import Texts, Words, slice_batches

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of counts, all 0 for null or empty text.

    * ``n_words`` and ``word_chars``: the number of words and the number of code points in them;
    * ``n_symbols``: characters that are in ``SYMBOLS``;
    * ``n_lines`` and ``n_dup_lines``: lines with at least one word, and how many of those duplicate an earlier line;
    * ``n_repeat_words``: words in five-word windows that occur more than once in the text, first occurrence included.
    """

    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            words = Texts.of(batch["text"]).words()
            counts = compute_structure_counts(words, words.hashes())
            yield pa.StructArray.from_arrays(
                [counts[name] for name in STATISTIC_NAMES], STATISTIC_NAMES
            )

    # Mark the UDF nondeterministic so Spark does not copy it into every filter on its result, each with its own worker.
    return arrow_udf(
        compute_statistics, ", ".join(f"{name} bigint" for name in STATISTIC_NAMES)
    ).asNondeterministic()(text)


def compute_structure_counts(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the ``text_statistics`` counts for a batch from its words and their hashes."""
    texts, n_texts = words.texts, len(words.sizes)
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.bounds]
    )

    line_ends = np.flatnonzero(texts.data == 0x0A)
    has_word = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) > 0
    line_starts = np.append(0, line_ends[:-1] + 1)[has_word]
    line_ends = line_ends[has_word]
    line_row_ids = texts.owners(line_starts)
    _, duplicate_lines = _find_duplicates(
        texts.hashes(line_starts, line_ends), line_row_ids
    )

    window_hashes, row_ids, window_starts = words.windows(hashes, REPEAT_WINDOW)
    repeated_windows, _ = _find_duplicates(window_hashes, row_ids)
    row_ids, starts, ends = words.covered(
        row_ids[repeated_windows], window_starts[repeated_windows], REPEAT_WINDOW
    )
    return {
        "n_words": words.sizes,
        "word_chars": word_bytes - texts.count(texts.data & 0xC0 == 0x80),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_lines": np.bincount(line_row_ids, minlength=n_texts),
        "n_dup_lines": np.bincount(line_row_ids[duplicate_lines], minlength=n_texts),
        "n_repeat_words": np.bincount(row_ids, ends - starts, n_texts).astype(np.int64),
    }


def count_bytes(texts: Texts, byte_values: bytes) -> np.ndarray:
    """Count the bytes in each text that are in ``byte_values``."""
    return texts.count(np.isin(np.arange(256), list(byte_values))[texts.data])


def _find_duplicates(
    hashes: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all items duplicated within their text, and the same without one occurrence per value."""
    keys = hashes ^ splitmix64(np.arange(row_ids.max(initial=0) + 1))[row_ids]
    order = np.argsort(keys)
    starts, sizes = runs(keys[order])
    return order[np.repeat(sizes > 1, sizes)], np.delete(order, starts)
