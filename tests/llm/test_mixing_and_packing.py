"""Tests for source mixing and batch packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matrixframe.llm import packing, queries
from matrixframe.llm.mixing import allocate_capped_shares, mix_sources, permute
from matrixframe.llm.packing import (
    find_optimal_boundaries,
    pack_batches,
    split_sequences,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_noisy_corpus,
    prose,
    get_tokenizer_path,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def test_capped_allocation_redistributes_excess():
    shares = allocate_capped_shares(
        120, np.array([3.0, 1, 2, 0]), np.array([10, 500, 50, 99])
    )
    assert shares.tolist() == [10, 60, 50, 0]
    assert allocate_capped_shares(
        120, np.array([1.0, 1]), np.array([10, 0])
    ).tolist() == [10, 0]


@settings(deadline=None)
@given(st.integers(1, 3_000), st.integers(0, 2**64 - 1))
def test_permute_returns_each_index_once(size, key):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
    ) == list(range(size))


def test_standard_mix_meets_source_targets_and_is_deterministic(spark):
    rows = [*make_noisy_corpus(), (1, None, "hollow")]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    usage = collect_sorted_tuples(queries.build_standard_mix(docs).usage())
    assert usage == collect_sorted_tuples(
        queries.build_standard_mix(docs.union(docs).repartition(5)).usage()
    )
    assert [row[:2] for row in usage] == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(
        0 <= n_sampled <= 2 * n_words for _, n_words, _, _, n_sampled, _ in usage
    )

    sources = ["B", "a", "hollow", "hot", "é", None]
    source_sizes = np.array(
        [sum(row[1] for row in usage if row[5] == source) for source in sources]
    )
    for source, size, target in zip(
        sources,
        source_sizes,
        allocate_capped_shares(
            1.5 * source_sizes.sum(), np.tile([3.0, 1, 2], 2), 2 * source_sizes
        ),
    ):
        assert {row[2:4] for row in usage if row[5] == source} == {(size, target)}
        assert sum(row[4] for row in usage if row[5] == source) == round(target)


@pytest.mark.parametrize("repeated", [0, 60])
def test_mix_blocks_documents_and_usage_are_consistent(spark, repeated):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}.{position}" for position in range(rng.randrange(90))),
            "abc"[doc_id % 3],
        )
        for doc_id in range(150)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows + rows[:repeated])
    mix = mix_sources(
        docs,
        {"a": 4, "b": 1},
        total_share=0.9,
        max_epochs=3,
        block_length=16,
        shard_blocks=40,
    )
    blocks = mix.blocks().collect()

    assert sorted(block.shard * 40 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 4
    shares = [
        np.mean([block.source == "a" for block in blocks if block.shard == shard])
        for shard in range(len(blocks) // 40)
    ]
    assert (
        shares == pytest.approx([0.8] * len(shares), abs=0.2) and len(set(shares)) > 1
    )

    word_counts = Counter(word for block in blocks for word in block.words)
    source_epochs = {
        (source, word_counts[word]) for _, text, source in rows for word in text.split()
    }
    assert source_epochs == {("a", 2), ("a", 3), ("b", 0), ("b", 1), ("c", 0)}
    assert (
        Counter(
            word for row in mix.as_documents().collect() for word in row.text.split()
        )
        == word_counts
    )
    sampled_counts = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert {
        row.doc_id: row.taken for row in mix.usage().where("taken > 0").collect()
    } == sampled_counts


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            count * min(end for end in boundaries if end >= length)
            for length, count in histogram.items()
        )

    lengths = sorted(histogram)
    optimal_boundaries = find_optimal_boundaries(
        np.array(lengths, int),
        np.array([histogram[n] for n in lengths], int),
        n_buckets,
    )
    candidates = combinations(lengths[:-1], min(n_buckets - 1, len(lengths[:-1])))
    assert len(optimal_boundaries) <= n_buckets
    assert count_padded_tokens(optimal_boundaries) == min(
        count_padded_tokens([*inner, *lengths[-1:]]) for inner in candidates
    )


def test_batches_preserve_all_words_and_respect_token_budget(spark, any_units):
    rows = make_noisy_corpus()
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows * 2)
    packed_df = pack_batches(
        split_sequences(docs, 128), n_buckets=4, token_budget=1_000
    )
    sequences = packed_df.orderBy("doc_id", "part").collect()
    slots_by_batch = defaultdict(list)
    words_by_doc = defaultdict(list)
    for row in sequences[::2]:
        words_by_doc[row.doc_id] += split_words(row.text)
    assert words_by_doc == {
        doc_id: split_words(text) for doc_id, text, _ in rows if split_words(text)
    }

    for row in sequences:
        assert len(split_words(row.text)) == row.n_tokens <= row.padded_length <= 128
        slots_by_batch[row.batch_id, row.bucket, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_batch.values()
    )
    assert all(
        len(slots) * length <= 1_000 for (_, _, length), slots in slots_by_batch.items()
    )
    partial_batch_buckets = [
        bucket
        for (_, bucket, length), slots in slots_by_batch.items()
        if len(slots) < 1_000 // length
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))
    repacked_df = pack_batches(
        split_sequences(docs.repartition(3), 128), n_buckets=4, token_budget=1_000
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)


def test_duplicate_sequences_are_numbered_without_partition_skew(
    spark, monkeypatch, any_units
):
    original_with_offset = packing.with_offset
    partition_sizes = []

    def with_offset_spy(rows, name, amount, order):
        if "lane" in order:
            partition_sizes.extend(row[amount] for row in rows.collect())
        return original_with_offset(rows, name, amount, order)

    monkeypatch.setattr(packing, "LANE_TOKENS", 500)
    monkeypatch.setattr(packing, "with_offset", with_offset_spy)
    sequences_df = spark.range(3_000).selectExpr(
        "if(id < 2000, id % 2, id) AS doc_id", "10 AS n_tokens"
    )
    packed_df = pack_batches(sequences_df, token_budget=100)
    assert collect_sorted_tuples(packed_df.select("batch_id", "slot")) == [
        divmod(index, 10) for index in range(3_000)
    ]
    assert collect_sorted_tuples(packed_df.select("doc_id")) == collect_sorted_tuples(
        sequences_df.select("doc_id")
    )
    assert max(partition_sizes) < 100
    assert collect_sorted_tuples(
        pack_batches(sequences_df.repartition(3), token_budget=100)
    ) == collect_sorted_tuples(packed_df)


def test_packing_drops_null_and_zero_lengths_and_rejects_oversized_sequences(spark):
    lengths_df = make_df(spark, "n_tokens int", [(None,), (0,), (5,), (9,)])
    assert collect_sorted_tuples(
        pack_batches(lengths_df, 1, 18).select("n_tokens", "batch_id")
    ) == [(5, 0), (9, 0)]
    with pytest.raises(ValueError, match="more than 8 tokens"):
        pack_batches(lengths_df, token_budget=8)


def test_token_id_sequences_decode_to_original_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(0), 300) + "<|endoftext|>"]
    token_ids_by_doc = defaultdict(list)
    for row in (
        split_sequences(make_corpus_df(spark, texts), 64, get_tokenizer_path())
        .orderBy("part")
        .collect()
    ):
        assert len(row.token_ids) == row.n_tokens <= 64
        token_ids_by_doc[row.doc_id] += row.token_ids
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert {
        doc_id: tokenizer.decode(token_ids)
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {doc_id: text for doc_id, text in enumerate(texts) if text}
