"""Byte-level deduplication: remove long substrings that also start earlier in the corpus, using prefix doubling.

Ranking the suffix at every byte would shuffle the corpus dozens of times, so suffixes are pruned as early as possible:

1. Count a winnowed sample of short n-grams. A substring whose sampled n-gram is unique is itself unique, which leaves
   candidate *passages* that may contain duplicates. Identical passages are ranked once, and only if they share an
   n-gram with a different passage.
2. Assign each passage suffix an initial rank from a 64-bit hash of its prefix. Where the ranks are periodic for
   longer than the threshold, the suffixes inside are already known to be duplicates.
3. Run ``double_prefixes`` until no two suffixes share a rank or the depth reaches the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    octet_length,
    sha2,
    struct,
    unhex,
)

from matrixframe.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    merge_intervals,
    sizes_to_group_ids,
    concat_ranges,
    rolling_hashes,
    runs,
    splitmix64,
    sliding_window_extreme,
)
from matrixframe.llm.columns import (
    pack_other_columns,
    require_positive,
    row_key,
    extend_schema,
    unpack_with_results,
)
from matrixframe.llm.prefix_doubling import double_prefixes
from matrixframe.llm.tally import PartitionKeys, tally, with_distribution_key
from matrixframe.llm.texts import (
    SPANS_TYPE,
    Texts,
    slice_batches,
    configure_arrow_batch_size,
    to_spans,
)
from matrixframe.plans.ordering import with_offset
from matrixframe.plans.skew import with_bounded_salt
from matrixframe.plans.workspace import release_materialized, materialize_and_release

# Co-locate up to this many bytes of overlapping passages so that their keys are pre-aggregated before the shuffle.
_NEIGHBOURHOOD_BYTES = 1 << 16

# Hash bytes in chunks of this size so that each chunk fits in the CPU cache.
_PIECE_BYTES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, threshold: int = 100, first_depth: int = 25
) -> DataFrame:
    """Remove every ``threshold``-byte substring that also occurs at a smaller id or earlier in the same text.

    Texts are processed as UTF-8. Matches may overlap but never cross document boundaries, and are detected on the
    original input, not on the remaining text. Prefix doubling starts at ``first_depth`` bytes, which affects only
    performance.

    Returns every row with ``n_bytes``, ``n_removed``, the maximal half-open ``removed_spans`` and the remaining
    ``kept_bytes``. ``text`` is ``kept_bytes`` decoded, with U+FFFD replacing any partially removed character. Null
    and short texts are unchanged. Duplicate rows count as one document, and rows with the same id but different text
    are ordered deterministically.
    """
    require_positive(threshold=threshold, first_depth=first_depth)
    configure_arrow_batch_size(docs.sparkSession)
    passages = _find_candidate_passages(docs, threshold)
    distinct = passages.groupBy("digest", "size", "anchor").agg(
        expr("min(struct(key, start)) AS place"),
        expr("max(top_count) > count(*) AS shared"),
    )
    distinct = materialize_and_release(
        distinct.select("place.*", "size", "anchor", "shared")
    )
    # A passage's id is its offset in the concatenation of all distinct passages, in corpus order.
    first_occurrences = with_offset(distinct, "passage", "size", ["key", "start"])
    release_materialized(distinct)

    depth = min(first_depth, threshold)
    initial_ranks = _compute_initial_ranks(
        first_occurrences.where("shared"), passages, depth, threshold
    )
    ranks, cyclic = (
        initial_ranks.where(col("cyclic") == value).drop("cyclic")
        for value in (False, True)
    )
    while depth < threshold and not ranks.isEmpty():
        offset = min(depth, threshold - depth)
        ranks = double_prefixes(ranks, offset)
        depth = depth + offset

    repeats = (
        ranks.where("rank < position").union(cyclic).join(first_occurrences, "passage")
    )
    repeats = repeats.selectExpr(
        "key",
        "start + position - passage AS start",
        f"length + {threshold - 1} AS size",
    )
    duplicate_passages = passages.join(
        first_occurrences, ["key", "start"], "anti"
    ).select("key", "start", "size")
    spans = (
        repeats.union(duplicate_passages)
        .groupBy("key")
        .agg(collect_list(struct("start", "size")).alias("cuts"))
    )
    return _remove_byte_spans(
        docs,
        materialize_and_release(
            spans, ranks, initial_ranks, first_occurrences, passages
        ),
    )


def _hash_byte_windows(texts: Texts, width: int) -> np.ndarray:
    """Return the rolling hash of every ``width``-byte window, including windows that cross text boundaries."""
    byte_hashes = splitmix64(np.arange(256))
    hashes = np.empty(max(len(texts.data) - width + 1, 0), np.uint64)
    for offset in range(0, len(hashes), _PIECE_BYTES):
        chunk = texts.data[offset : offset + _PIECE_BYTES + width - 1]
        hashes[offset : offset + _PIECE_BYTES] = rolling_hashes(
            byte_hashes.take(chunk), width
        )
    return hashes


def _find_candidate_passages(docs: DataFrame, threshold: int) -> DataFrame:
    """Find passages that cover every occurrence of every duplicate ``threshold``-byte substring, and little else.

    Identical substrings have the same minimizer (the n-gram with the lowest hash), so the minimizer of a duplicate is
    counted at least twice. Hash collisions only add false positives. Heavily overlapping passages tend to share their
    lowest minimizer, stored as ``anchor``. ``top_count`` is the highest count of any sampled n-gram in a passage.
    """
    ngrams_per_window = threshold // 3 + 1

    def extract_keys(table: pa.Table) -> PartitionKeys:
        texts = Texts.of(table["text"])
        ngram_hashes = _hash_byte_windows(texts, threshold - ngrams_per_window + 1)
        scores = ngram_hashes.view(np.uint32)[1::2] | 1
        min_scores = sliding_window_extreme(np.minimum, scores, ngrams_per_window)
        # Scores are never 0, so a minimum of 0 stops windows that cross a text boundary from selecting an n-gram.
        tail_sizes = np.minimum(texts.sizes + 1, threshold)
        cross_boundary = concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)
        min_scores[cross_boundary[cross_boundary < len(min_scores)]] = 0
        minimizer_idx = np.flatnonzero(
            scores
            == sliding_window_extreme(
                np.maximum, np.pad(min_scores, ngrams_per_window - 1), ngrams_per_window
            )[: len(scores)]
        )

        def extract_passages(counts: np.ndarray, _min_values: np.ndarray) -> pa.Table:
            run_starts, run_lengths = runs(min_scores)
            is_candidate = np.repeat(
                np.isin(min_scores[run_starts], scores[minimizer_idx[counts > 1]]),
                run_lengths,
            )
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            starts, ends = merge_intervals(run_starts, run_ends - 1 + threshold)
            row_ids = texts.owners(starts)
            anchors = [
                min_scores[start : end - threshold + 1].min()
                for start, end in zip(starts, ends)
            ]
            sample_bounds = np.searchsorted(
                minimizer_idx, [starts, ends - threshold + ngrams_per_window]
            )
            return pa.table(
                {
                    "key": table["key"].take(row_ids),
                    "start": starts - texts.bounds[row_ids],
                    "size": ends - starts,
                    "anchor": np.array(anchors, np.int64),
                    "top_count": np.array(
                        [counts[lo:hi].max() for lo, hi in sample_bounds.T], np.int64
                    ),
                    "text": texts.pieces(starts, ends, np.ones_like(starts)),
                }
            )

        # Minimizer hashes are skewed towards small values, so rehash them to spread the keys evenly across reducers.
        return PartitionKeys(
            splitmix64(ngram_hashes[minimizer_idx]), None, extract_passages
        )

    rows, total_bytes = with_distribution_key(
        docs.select(row_key().alias("key"), "text").where(
            octet_length("text") >= threshold
        )
    )
    schema = extend_schema(
        rows.select("key"),
        "start bigint, size bigint, anchor bigint, top_count bigint, text binary",
    )
    passages = tally(
        rows,
        extract_keys,
        schema,
        deal_by="lot",
        size=total_bytes,
        bytes_per_key=(ngrams_per_window + 1) / 2,
    )
    return materialize_and_release(
        passages.withColumn("digest", unhex(sha2("text", 256)))
    )


def _compute_initial_ranks(
    first_occurrences: DataFrame, passages: DataFrame, depth: int, threshold: int
) -> DataFrame:
    """Return run-length encoded ranks for the distinct passages' suffixes that are not yet unique at ``depth``."""

    def extract_keys(table: pa.Table) -> PartitionKeys:
        texts = Texts.of(table["text"])
        passage_offsets = table["passage"].to_numpy()
        n_suffixes = texts.sizes - depth + 1
        positions = concat_ranges(passage_offsets, n_suffixes)

        def encode_runs(counts: np.ndarray, ranks: np.ndarray) -> pa.Table:
            row_ids = sizes_to_group_ids(n_suffixes)
            starts, lengths = runs(row_ids, positions - ranks, counts > 1)
            dup_starts = starts[counts[starts] > 1]
            lengths = lengths[counts[starts] > 1]
            return _compress_periodic_runs(
                passage_offsets[row_ids[dup_starts]],
                positions[dup_starts],
                ranks[dup_starts],
                lengths,
                threshold - depth,
            )

        return PartitionKeys(
            _hash_byte_windows(texts, depth)[
                concat_ranges(texts.bounds[:-1], n_suffixes)
            ],
            positions,
            encode_runs,
        )

    salted = with_bounded_salt(
        first_occurrences,
        "group",
        "anchor",
        col("size"),
        _NEIGHBOURHOOD_BYTES,
        spread_by="passage",
    )
    texts = passages.select("key", "start", "text").dropDuplicates(["key", "start"])
    rows = texts.join(salted, ["key", "start"]).select("group", "passage", "text")
    total_bytes = first_occurrences.agg(expr("coalesce(sum(size), 0)")).first()[0]
    schema = (
        "passage bigint, position bigint, rank bigint, length bigint, cyclic boolean"
    )
    return materialize_and_release(
        tally(
            rows,
            extract_keys,
            schema,
            deal_by="group",
            size=total_bytes,
            bytes_per_key=1,
        )
    )


def _compress_periodic_runs(
    passages: np.ndarray,
    positions: np.ndarray,
    ranks: np.ndarray,
    lengths: np.ndarray,
    lookahead: int,
) -> pa.Table:
    """Collapse the rank runs in the middle of periodic text, such as "no no no no", into one ``cyclic`` run.

    Where identical runs are contiguous, the text is periodic with the run length as its period. From the second
    period on, a suffix whose next ``lookahead`` ranks are also in the periodic region duplicates the suffix one period
    earlier. Runs near both ends are retained because prefix doubling will pair other suffixes with them.
    """
    first_idx, n_periods = runs(
        passages, ranks, lengths, positions - sizes_to_offsets(lengths)[:-1]
    )
    starts = positions[first_idx] + lengths[first_idx]
    ends = positions[first_idx] + n_periods * lengths[first_idx] - lookahead
    keep_mask = (positions < np.repeat(starts + lookahead, n_periods)) | (
        positions + lengths > np.repeat(ends, n_periods)
    )
    cyclic_runs = np.stack(
        [passages[first_idx], starts, positions[first_idx], ends - starts]
    )[:, starts < ends]
    columns = np.hstack(
        [np.stack([passages, positions, ranks, lengths])[:, keep_mask], cyclic_runs]
    )
    is_cyclic = np.arange(columns.shape[1]) >= keep_mask.sum()
    return pa.table(
        [*columns, is_cyclic], ["passage", "position", "rank", "length", "cyclic"]
    )


def _remove_byte_spans(docs: DataFrame, spans_by_doc: DataFrame) -> DataFrame:
    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts, (spans, spans_per_row) = Texts.of(batch["text"]), from_list_array(
                batch["cuts"]
            )
            starts = spans.field("start").to_numpy() + np.repeat(
                texts.bounds[:-1], spans_per_row
            )
            starts, ends = merge_intervals(
                starts, starts + spans.field("size").to_numpy()
            )
            row_ids = texts.owners(starts)
            text_offsets = texts.bounds[row_ids]
            yield pa.record_batch(
                {
                    "others": batch["others"],
                    "has_text": batch["text"].is_valid(),
                    "n_bytes": texts.sizes,
                    "removed_spans": to_spans(
                        row_ids, starts - text_offsets, ends - text_offsets, len(batch)
                    ),
                    "kept_bytes": texts.without(starts, ends),
                }
            )

    rows = (
        docs.select(pack_other_columns(docs), "text", row_key().alias("key"))
        .join(spans_by_doc, "key", "left")
        .drop("key")
    )
    result_fields = f"has_text boolean, n_bytes bigint, removed_spans {SPANS_TYPE}, kept_bytes binary"
    deduplicated = rows.mapInArrow(
        remove_spans, extend_schema(rows.select("others"), result_fields)
    ).selectExpr(
        "*",
        "if(has_text, make_valid_utf8(string(kept_bytes)), NULL) AS text",
        "n_bytes - length(kept_bytes) AS n_removed",
    )
    return unpack_with_results(
        deduplicated,
        docs.columns,
        "text",
        "n_bytes",
        "n_removed",
        "removed_spans",
        "kept_bytes",
    )
