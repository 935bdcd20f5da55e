"""Substring deduplication: remove passages that occur in an earlier document, using Rabin-Karp word window hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matrixframe.llm.columns import (
    pack_other_columns,
    require_positive,
    row_key,
    extend_schema,
    unpack_with_results,
)
from matrixframe.llm.tally import (
    BYTES_PER_WORD,
    PartitionKeys,
    tally,
    with_distribution_key,
)
from matrixframe.llm.texts import SPANS_TYPE, Texts, to_spans


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Every window is hashed and aggregated across the corpus to get its count and minimum document id. The duplicate
    windows of a text are merged into maximal intervals. Duplicates are detected on the original input, not on the
    remaining text, using a 64-bit hash: among n distinct windows, each has a false positive probability of n / 2^64.

    Returns every row with its remaining ``text``, its original ``n_words``, ``n_removed``, and the half-open
    ``removed_spans`` as word offsets. A text with no duplicates, such as a null or one shorter than the window, is
    unchanged; a fully duplicated text becomes empty. Duplicates within a text, or among rows with the same id, are
    retained.
    """
    return unpack_with_results(
        _remove_duplicate_windows(docs, window),
        docs.columns,
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    )


def drop_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Apply ``remove_repeated_windows`` without adding columns, and drop fully duplicated documents."""
    return unpack_with_results(
        _remove_duplicate_windows(docs, window).where(
            "n_removed = 0 OR n_removed < n_words"
        ),
        docs.columns,
        "text",
    )


def _remove_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    require_positive(window=window)

    def extract_keys(table: pa.Table) -> PartitionKeys:
        words = Texts.of(table["text"]).words()
        hashes, row_ids, window_starts = words.windows(words.hashes(), window)
        doc_ids = pc.struct_field(table["key"], "id").to_numpy()[row_ids]

        def remove_duplicates(_counts: np.ndarray, min_doc_ids: np.ndarray) -> pa.Table:
            is_duplicate = min_doc_ids < doc_ids
            span_row_ids, starts, ends = words.covered(
                row_ids[is_duplicate], window_starts[is_duplicate], window
            )
            return pa.table(
                {
                    "others": table["others"],
                    "text": pc.if_else(
                        table["text"].is_valid(),
                        words.without(span_row_ids, starts, ends),
                        None,
                    ),
                    "n_words": words.sizes,
                    "n_removed": np.bincount(
                        span_row_ids, ends - starts, len(table)
                    ).astype(np.int64),
                    "removed_spans": to_spans(span_row_ids, starts, ends, len(table)),
                }
            )

        return PartitionKeys(hashes, doc_ids, remove_duplicates)

    rows, total_bytes = with_distribution_key(
        docs.select(pack_other_columns(docs), "text", row_key().alias("key"))
    )
    schema = extend_schema(
        rows.select("others", "text"),
        f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}",
    )
    return tally(
        rows,
        extract_keys,
        schema,
        deal_by="lot",
        size=total_bytes,
        bytes_per_key=BYTES_PER_WORD,
    )
