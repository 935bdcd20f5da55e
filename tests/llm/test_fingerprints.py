"""Tests comparing bottom-k sketch estimates with exact results computed from shingle sets."""

import random

import pytest
from pyspark.sql.functions import col, lit

from matrixframe.llm import fingerprints as fp
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import make_df, get_physical_plan


def shingles(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def estimate_similarity(spark, pairs, k):
    pairs_df = make_df(spark, "left string, right string", pairs)
    a, b = col("a"), col("b")
    sketches_df = pairs_df.select(
        fp.sketch("left", k).alias("a"), fp.sketch("right", k).alias("b")
    )
    return sketches_df.select(
        fp.estimate_distinct_shingles(a, k),
        fp.estimate_jaccard(a, b, k),
        fp.estimate_containment(a, b, k),
    ).collect()


def compute_exact_similarity(left, right):
    a, b = shingles(left), shingles(right)
    return (
        len(a),
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
    )


def test_estimates_are_exact_when_all_shingles_fit_in_sketch(spark):
    text = prose(random.Random(0), 120)
    texts = [*EDGE_CASE_TEXTS, text, replace_random_words(random.Random(1), text, 9)]
    pairs = [(left, right) for left in texts for right in texts]
    assert [tuple(row) for row in estimate_similarity(spark, pairs, 128)] == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_sampling_error(spark):
    rng = random.Random(0)
    text = prose(rng, 20_000)
    pairs = [
        (text, replace_random_words(rng, text, n_edits))
        for n_edits in (0, 300, 2_000, 9_000)
    ] + [(text[:40_000], text)]
    for pair, (n_shingles, jaccard, containment) in zip(
        pairs, estimate_similarity(spark, pairs, 1024)
    ):
        assert n_shingles == pytest.approx(compute_exact_similarity(*pair)[0], rel=0.1)
        assert (jaccard, containment) == pytest.approx(
            compute_exact_similarity(*pair)[1:], abs=0.05
        )


def test_merged_chunk_sketches_equal_full_document_sketch(spark):
    words = split_words(prose(random.Random(0), 3_000))
    chunks = [
        (start, " ".join(words[start : start + 1_004]), None)
        for start in range(0, 3_000, 1_000)
    ]
    sketches_df = fp.fingerprint_documents(
        make_df(spark, DOCUMENTS_SCHEMA, [*chunks, *chunks, (1, None, "hollow")])
    )
    full_doc = fp.fingerprint_documents(
        make_corpus_df(spark, [" ".join(words)])
    ).first()
    merged_by_source = {
        row.source: row[1:]
        for row in fp.merge_sketches(sketches_df, "source").collect()
    }
    assert merged_by_source == {
        None: (full_doc.sketch, full_doc.n_shingles),
        "hollow": ([], 0),
    }
    merged_halves = fp.merge(
        *(fp.sketch(lit(" ".join(half))) for half in (words[:1_504], words[1_500:]))
    )
    assert spark.range(1).select(merged_halves).first()[0] == full_doc.sketch


def test_hex_encoding_round_trips_without_python_udfs_or_shuffles(spark):
    sketches_df = fp.fingerprint_documents(
        make_corpus_df(spark, [*EDGE_CASE_TEXTS, prose(random.Random(0), 5_000)])
    )
    round_trip_df = sketches_df.withColumn(
        "sketch", fp.from_hex(fp.to_hex(col("sketch")))
    )
    assert collect_by_doc_id(round_trip_df, "sketch") == collect_by_doc_id(
        sketches_df, "sketch"
    )
    assert not any(
        node_name in get_physical_plan(round_trip_df)
        for node_name in ("Python", "Exchange")
    )
