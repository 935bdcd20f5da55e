"""Mix data sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard samples a
block count per source, and its slots are mapped through that source's permutation to block indices, which serve as
the join key. Blocks are sampled without replacement: none repeats until every block of its source has been used.

Only sizes and indices are shuffled until the text is requested. All randomness is derived from the seed and a
position, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from matrixframe.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    merge_intervals,
    sizes_to_group_ids,
    concat_ranges,
    splitmix64,
)
from matrixframe.llm.columns import (
    WORD_PATTERN,
    null_to_empty,
    pack_other_columns,
    require_positive,
    row_key,
    unpack_with_results,
    words,
)
from matrixframe.llm.texts import Texts, slice_batches, configure_arrow_batch_size
from matrixframe.plans.ordering import with_offset
from matrixframe.plans.workspace import release_materialized, materialize_and_release

SourceWeights = Mapping[str | None, float]

# The plan has one row per source. Inputs with more sources than this are rejected; group the sources first.
MAX_SOURCES = 100_000

# Shards are sampled in buckets, one task per bucket. This bounds the total size of the bucket-by-source count matrix.
_VALUES_PER_BUCKET = 1 << 22

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Mixture:
    """A mixture plan, created by ``mix_sources``.

    ``sources`` holds each source's size and target, and ``documents`` each document's size. ``pieces`` maps document
    word spans (``start``, ``length``) to their output ``shard``, ``slot`` and offset within the block (``place``).
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame
    rows: DataFrame
    columns: Sequence[str]

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and words ``taken``, including repeats."""
        sampled_counts = self.pieces.groupBy("key").agg(F.sum("length").alias("taken"))
        doc_usage = self.documents.join(sampled_counts, "key", "left")
        return doc_usage.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as one block per ``shard`` and ``slot``, with its ``doc_ids`` and ``words``."""
        spans = collect_list(
            struct("shard", "slot", "source", "place", "start", "length")
        ).alias("wanted")
        texts = self.rows.join(self.pieces.groupBy("key").agg(spans), "key")
        texts = texts.select(
            "others.doc_id", words("text").alias("words"), "wanted"
        ).selectExpr("*", "inline(wanted)")
        parts = expr(
            "sort_array(collect_list(struct(place, doc_id, slice(words, start + 1, length) AS words)))"
        )
        blocks = texts.groupBy("shard", "slot", "source").agg(parts.alias("parts"))
        return blocks.selectExpr(
            "shard",
            "slot",
            "source",
            "parts.doc_id AS doc_ids",
            "flatten(parts.words) AS words",
        )

    def as_documents(self) -> DataFrame:
        """Return the mixture with the input's columns, one row per document for each epoch that samples from it.

        The text is reduced to the words sampled in that epoch, preserving their whitespace.
        """
        configure_arrow_batch_size(self.rows.sparkSession)
        spans = collect_list(struct("start", "length")).alias("spans")
        epoch_spans = self.pieces.groupBy("key", "epoch").agg(spans).drop("epoch")
        sampled = self.rows.join(epoch_spans, "key").select("others", "text", "spans")
        return unpack_with_results(
            sampled.mapInArrow(_extract_word_spans, sampled.drop("spans").schema),
            self.columns,
            "text",
        )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights | Callable[[list[str | None]], SourceWeights],
    *,
    source: str = "source",
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_length: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``total_share`` times the corpus word count, allocated across sources by weight.

    ``weights`` maps source names to weights, or is a callable that builds this mapping from the names (sorted by
    code point, nulls last). Each source is capped at ``max_epochs`` times its size, and the excess is redistributed
    to the others. A source's last block is truncated so it contributes exactly its target, rounded to whole words.

    Null is treated as a separate source. Sources without a weight and null or empty texts contribute nothing. Rows
    are deduplicated by id, source and text, keeping an arbitrary row from each group.
    """
    require_positive(total_share=total_share, max_epochs=max_epochs)
    require_positive(block_length=block_length, shard_blocks=shard_blocks)
    spark = docs.sparkSession
    source_col = col(source).cast("string")
    rows = docs.select(
        row_key(source_col, source_col.isNull()).alias("key"),
        pack_other_columns(docs),
        "text",
        source_col.alias("source"),
    )
    word_count = (
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = rows.select(
        "key",
        "others.doc_id",
        "source",
        word_count,
        xxhash64(lit(seed), "key").alias("lot"),
    )
    doc_sizes = materialize_and_release(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("copies"))
    )
    if not doc_sizes.where("copies > 1").isEmpty():
        rows = rows.dropDuplicates(["key"])
    doc_offsets = with_offset(
        doc_sizes.drop("copies"), "offset", "size", ["source", "lot", "key"]
    )
    release_materialized(doc_sizes)

    source_stats = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("origin")
    )
    plan = (
        source_stats.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(plan) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    names = plan["source"].to_pylist()
    source_sizes = plan["source_size"].to_numpy()
    weight_by_source = weights(names) if callable(weights) else weights
    source_weights = np.array([weight_by_source.get(name, 0) for name in names], float)
    targets = allocate_capped_shares(
        total_share * source_sizes.sum(), source_weights, max_epochs * source_sizes
    )
    plan = plan.append_column("target", pa.array(targets)).append_column(
        "source_no", pa.array(np.arange(len(plan)))
    )
    sources = spark.createDataFrame(plan)

    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    documents = doc_offsets.join(source_lookup, expr("source <=> name")).withColumn(
        "offset", expr("offset - origin")
    )
    quotas = np.minimum(np.rint(targets), np.floor(max_epochs * source_sizes)).astype(
        np.int64
    )
    slots = _assign_shard_slots(
        spark, source_sizes, quotas, block_length, shard_blocks, seed
    )
    pieces = (
        _map_documents_to_blocks(documents, block_length)
        .join(slots, ["source_no", "block"])
        .where("place < filled")
    )
    pieces = pieces.selectExpr(
        "shard",
        "slot",
        "source",
        "epoch",
        "key",
        "doc_id",
        "place",
        "start",
        "least(length, filled - place) AS length",
    )
    return Mixture(
        sources.select("source", "source_size", "target"),
        documents,
        pieces,
        rows,
        docs.columns,
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("weights must be finite and not negative")
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        shares[uncapped] = (
            (total - shares[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return shares


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next even power of two, with cycle walking until the result is in range.
    The permutation is never materialized in memory.
    """
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.int64)
    result = indices.copy()
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(
                keys[pending] ^ splitmix64(right * _FEISTEL_ROUNDS + round_index)
            ).view(np.int64)
            left, right = right, left ^ (round_hash & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result


def _sample_source_counts(
    rng: np.random.Generator, remaining: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield multinomial per-source counts for successive groups of ``size`` blocks until no blocks remain.

    Probabilities are proportional to the remaining counts and any excess is resampled, so the totals are exact.
    """
    remaining = remaining.copy()
    while remaining.any():
        counts = np.zeros_like(remaining)
        while shortfall := min(size - counts.sum(), remaining.sum()):
            sampled = np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield counts


def _assign_shard_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    quotas: np.ndarray,
    block_length: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return one row per shard slot with its block's source, epoch, index and number of words used."""
    n_blocks, (full_epochs, remainder) = -(-sizes // block_length), np.divmod(
        quotas, np.maximum(sizes, 1)
    )
    block_quotas = full_epochs * n_blocks + -(-remainder // block_length)
    n_shards = math.ceil(block_quotas.sum() / shard_blocks)
    shards_per_bucket = max(
        math.isqrt(n_shards),
        math.ceil(n_shards * len(block_quotas) / _VALUES_PER_BUCKET),
        1,
    )
    bucket_counts = np.array(
        list(
            _sample_source_counts(
                np.random.default_rng([seed, 0]),
                block_quotas,
                shards_per_bucket * shard_blocks,
            )
        )
    )

    def build_shard(
        shard: int, counts: np.ndarray, source_offsets: np.ndarray
    ) -> pa.RecordBatch:
        source_no = sizes_to_group_ids(counts)
        size = sizes[source_no]
        epoch, position = np.divmod(
            concat_ranges(source_offsets, counts), n_blocks[source_no]
        )
        # A source's trailing partial block stays last in each epoch, so the word offset of every position is known.
        block = position.copy()
        is_full = position < size // block_length
        keys = splitmix64(
            splitmix64(
                splitmix64(np.full_like(epoch, seed)) ^ splitmix64(source_no + 1)
            )
            ^ splitmix64(epoch)
        )
        block[is_full] = permute(
            position[is_full], size[is_full] // block_length, keys[is_full]
        )
        words_used = np.minimum(
            block_length,
            np.minimum(size, quotas[source_no] - epoch * size)
            - position * block_length,
        )
        slot = np.random.default_rng([seed, 2, shard]).permutation(len(block))
        columns = [np.full_like(slot, shard), slot, source_no, epoch, block, words_used]
        return pa.record_batch(
            columns, ["shard", "slot", "source_no", "epoch", "block", "filled"]
        )

    def generate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in (
            bucket for batch in batches for bucket in batch["id"].to_pylist()
        ):
            source_offsets = bucket_counts[:bucket].sum(axis=0)
            rng = np.random.default_rng([seed, 1, bucket])
            for shard, counts in enumerate(
                _sample_source_counts(rng, bucket_counts[bucket], shard_blocks),
                bucket * shards_per_bucket,
            ):
                yield build_shard(shard, counts, source_offsets)
                source_offsets = source_offsets + counts

    schema = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, filled bigint"
    # Spark estimates only one output row per bucket and would broadcast the slots without the merge hint.
    return (
        spark.range(len(bucket_counts), numPartitions=max(len(bucket_counts), 1))
        .mapInArrow(generate_shards, schema)
        .hint("merge")
    )


def _map_documents_to_blocks(documents: DataFrame, block_length: int) -> DataFrame:
    """Split documents into word spans (``start``, ``length``), each with its source block and offset (``place``)."""
    blocks = expr(
        f"explode(sequence(offset div {block_length}, (offset + size - 1) div {block_length}))"
    )
    doc_blocks = documents.where("size > 0").withColumn("block", blocks)
    doc_blocks = doc_blocks.withColumn(
        "lead", col("offset") - col("block") * block_length
    )
    offset_exprs = "greatest(lead, 0) AS place", "greatest(-lead, 0) AS start"
    length_expr = f"least(lead + size, {block_length}) - greatest(lead, 0) AS length"
    return doc_blocks.selectExpr(
        "source_no", "block", "source", "key", "doc_id", *offset_exprs, length_expr
    )


def _extract_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_words, (spans, spans_per_row) = Texts.of(
            batch["text"]
        ).words(), from_list_array(batch["spans"])
        padded_offsets = sizes_to_offsets(doc_words.sizes + 1)
        starts = spans.field("start").to_numpy() + np.repeat(
            padded_offsets[:-1], spans_per_row
        )
        starts, ends = merge_intervals(
            starts, starts + spans.field("length").to_numpy()
        )
        gap_starts = np.sort(np.append(padded_offsets[:-1], ends))
        gap_ends = np.sort(np.append(starts, padded_offsets[1:] - 1))
        gap_starts, gap_ends = (
            gap_starts[gap_starts < gap_ends],
            gap_ends[gap_starts < gap_ends],
        )
        row_ids = np.searchsorted(padded_offsets, gap_starts, "right") - 1
        text = doc_words.without(
            row_ids,
            gap_starts - padded_offsets[row_ids],
            gap_ends - padded_offsets[row_ids],
        )
        yield pa.record_batch({"others": batch["others"], "text": text})
