"""Pack sequences into batches with minimal padding, using optimal length buckets and a per-batch token budget."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    to_json,
    xxhash64,
)

from matrixframe.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges
from matrixframe.llm.columns import (
    create_literal_table,
    pack_other_columns,
    require_positive,
    extend_schema,
    unpack_with_results,
)
from matrixframe.llm.texts import Texts, slice_batches, configure_arrow_batch_size
from matrixframe.plans.ordering import with_offset
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import release_materialized, materialize_and_release

# Bounds the size of the length histogram, which has one row per distinct length.
MAX_SEQUENCE_LENGTH = 1 << 20

# For row numbering, each bucket is hash-partitioned into lanes of about this many tokens, each sorted by one task.
LANE_TOKENS = 1 << 17


def split_sequences(
    docs: DataFrame, max_length: int = 2048, tokenizer_file: str | None = None
) -> DataFrame:
    """Split each text into sequences of ``max_length`` tokens. The last may be shorter, so no tokens are dropped.

    Returns one row per sequence with its ``part`` index, ``n_tokens`` and ``text``. Tokens are words by default; if a
    ``tokenizers`` JSON file is given, it is used instead and ``token_ids`` is added. Texts without tokens are omitted.
    """
    require_positive(max_length=max_length)
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_json = tokenizer_file and Path(tokenizer_file).read_text(encoding="utf-8")

    def split_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Texts.of(batch["text"]).words()
            row_ids, parts, sizes = _parts(words.sizes, max_length)
            offsets = sizes_to_offsets(sizes)[:-1]
            texts = words.texts.pieces(
                words.starts[offsets],
                words.ends[offsets + sizes - 1],
                np.ones_like(sizes),
            )
            yield pa.record_batch(
                [batch["others"].take(row_ids), texts.view(pa.string()), parts, sizes],
                column_names,
            )

    def split_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in slice_batches(batches):
            token_ids = [
                tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in batch["text"].to_pylist()
            ]
            row_ids, parts, sizes = _parts(
                np.array([len(row) for row in token_ids]), max_length
            )
            chunks = [
                token_ids[row_id][part * max_length : (part + 1) * max_length]
                for row_id, part in zip(row_ids, parts)
            ]
            texts = pa.array(
                [
                    tokenizer.decode(chunk, skip_special_tokens=False)
                    for chunk in chunks
                ],
                pa.string(),
            )
            columns = [
                batch["others"].take(row_ids),
                texts,
                parts,
                sizes,
                pa.array(chunks, pa.list_(pa.int32())),
            ]
            yield pa.record_batch(columns, column_names)

    result_fields = {"text": "string", "part": "bigint", "n_tokens": "bigint"}
    if tokenizer_json:
        result_fields["token_ids"] = "array<int>"
    column_names = ["others", *result_fields]
    rows = docs.select(pack_other_columns(docs), "text")
    schema = extend_schema(
        rows.select("others"), ", ".join(map(" ".join, result_fields.items()))
    )
    return unpack_with_results(
        rows.mapInArrow(split_tokens if tokenizer_json else split_words, schema),
        docs.columns,
        *result_fields,
    )


def _parts(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = -(-sizes // max_length)
    row_ids = sizes_to_group_ids(counts)
    parts = concat_ranges(0, counts)
    return row_ids, parts, np.minimum(sizes[row_ids] - parts * max_length, max_length)


def pack_batches(
    sequences: DataFrame, n_buckets: int = 16, token_budget: int = 65_536, seed: int = 0
) -> DataFrame:
    """Assign sequences to padded batches of at most ``token_budget`` tokens, using the lengths in ``n_tokens``.

    Up to ``n_buckets`` length buckets are chosen to minimize total padding. Within a bucket, sequences fill batches
    in a deterministic pseudorandom order, and only the last batch may be partially filled.

    Adds ``bucket``, ``padded_length``, ``batch_id`` (consecutive from 0) and the ``slot`` within the batch. Every row
    gets its own slot, including duplicates. Rows with zero or null length are dropped. A sequence that exceeds the
    budget raises ``ValueError``; split it first.
    """
    require_positive(n_buckets=n_buckets, token_budget=token_budget)
    rows = sequences.select(
        pack_other_columns(sequences, "n_tokens"), col("n_tokens").cast("bigint")
    )
    rows = materialize_and_release(
        rows.where("n_tokens > 0").withColumn(
            "lot", xxhash64(lit(seed), *_get_identity_columns(sequences))
        )
    )
    rows = _salt_duplicates(rows)
    length_limit = min(token_budget, MAX_SEQUENCE_LENGTH)
    histogram = sorted(
        rows.groupBy(least("n_tokens", lit(length_limit + 1))).count().collect()
    )
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    if lengths.max(initial=0) > length_limit:
        raise ValueError(f"a sequence has more than {length_limit} tokens")

    padded_lengths = find_optimal_boundaries(lengths, counts, n_buckets)
    buckets = np.searchsorted(padded_lengths, lengths)
    bucket_sizes = np.bincount(buckets, counts).astype(np.int64)
    batch_sizes = token_budget // padded_lengths
    bucket_stats = {
        "padded_length": padded_lengths,
        "capacity": batch_sizes,
        "first_member": sizes_to_offsets(bucket_sizes)[:-1],
        "first_batch": sizes_to_offsets(-(-bucket_sizes // batch_sizes))[:-1],
        "lanes": -(-bucket_sizes * padded_lengths // LANE_TOKENS),
    }
    length_lookup = np.column_stack(
        [lengths, buckets, *(values[buckets] for values in bucket_stats.values())]
    )
    schema = ", ".join(
        ["n_tokens bigint", "bucket int", *(f"{name} bigint" for name in bucket_stats)]
    )
    bucketed = rows.join(
        broadcast(
            create_literal_table(rows.sparkSession, schema, length_lookup.tolist())
        ),
        "n_tokens",
    )
    bucketed = bucketed.withColumn("lane", pmod("lot", "lanes"))

    partition_cols = ["bucket", "lane"]
    offsets = Lookup(
        with_offset(
            bucketed.groupBy(partition_cols).count(), "start", "count", partition_cols
        ),
        partition_cols,
        bucket_stats["lanes"].sum(),
    )
    numbered = bucketed.withColumn(
        "turn", row_number().over(Window.partitionBy(partition_cols).orderBy("lot")) - 1
    )
    numbered = offsets.join(numbered, spread_by="lot").withColumn(
        "number", expr("start + turn - first_member")
    )
    batched = numbered.selectExpr(
        "*",
        "first_batch + number div capacity AS batch_id",
        "number % capacity AS slot",
    )
    return unpack_with_results(
        batched,
        sequences.columns,
        "n_tokens",
        "bucket",
        "padded_length",
        "batch_id",
        "slot",
    )


def _salt_duplicates(rows: DataFrame) -> DataFrame:
    """Salt the hash key (``lot``) of duplicate rows that together exceed ``LANE_TOKENS``, to avoid partition skew.

    Duplicates are numbered in arbitrary order, but the set of numbers, and so the set of salted keys, is deterministic.
    """
    is_skewed = (count("*") > 1) & (F.sum("n_tokens") > LANE_TOKENS)
    hot_keys = Lookup.of(
        rows.groupBy("lot")
        .agg(is_skewed.alias("crowded"))
        .where("crowded")
        .select("lot"),
        ["lot"],
    )
    if not hot_keys.size:
        release_materialized(hot_keys.table)
        return rows
    skewed_rows, other_rows = (
        hot_keys.join(rows, how, spread_by="n_tokens") for how in ("semi", "anti")
    )
    skewed_rows = materialize_and_release(
        skewed_rows.withColumns({"copy": monotonically_increasing_id(), "one": lit(1)})
    )
    numbered = with_offset(skewed_rows, "number", "one", ["lot", "copy"])
    release_materialized(skewed_rows)
    return other_rows.unionByName(
        numbered.withColumn("lot", xxhash64("lot", "number")).select(*rows.columns)
    )


def _get_identity_columns(sequences: DataFrame) -> list[Column | str]:
    """Return hashable columns that identify a sequence: length, document, part and text, or else all columns."""
    if "doc_id" in sequences.columns:
        return [
            "n_tokens",
            *(
                f"others.{name}"
                for name in ("doc_id", "part", "text")
                if name in sequences.columns
            ),
        ]
    return ["n_tokens", to_json("others")]


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return up to ``n_buckets`` padded lengths that minimize padding, given a histogram sorted by ascending length.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the first ``j`` lengths, and each pass allows
    one more bucket. The optimal start of the last bucket is non-decreasing in ``j``, so each pass runs in O(n log n)
    by divide and conquer.
    """
    prefix_sums = sizes_to_offsets(counts)
    cost = prefix_sums * np.append(0, lengths)
    backpointers = []
    for _ in range(1, min(n_buckets, len(lengths))):
        next_cost = np.zeros_like(cost)
        best_start = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                j = (low + high) // 2
                starts = slice(min_start, min(max_start, j - 1) + 1)
                candidate_costs = (
                    cost[starts]
                    + (prefix_sums[j] - prefix_sums[starts]) * lengths[j - 1]
                )
                next_cost[j], best_start[j] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += [
                    (low, j - 1, min_start, best_start[j]),
                    (j + 1, high, best_start[j], max_start),
                ]
        cost = next_cost
        backpointers.append(best_start)

    ends = [len(lengths)]
    for best_start in reversed(backpointers):
        ends.append(best_start[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]
