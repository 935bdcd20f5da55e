"""Tests for the Jaccard join and word- and byte-level substring deduplication against brute-force references."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matrixframe.llm import jaccard_join, queries, substring_dedup, suffix_dedup, tally
from matrixframe.llm.components import connected_components
from matrixframe.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    count_overlaps,
)
from matrixframe.llm.substring_dedup import (
    drop_repeated_windows,
    remove_repeated_windows,
)
from matrixframe.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    make_corpus_df,
    replace_random_words,
    make_noisy_corpus,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def find_component_roots(vertices, edges):
    component_by_vertex = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        merged = component_by_vertex[a] | component_by_vertex[b]
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in component_by_vertex.items()}


def expected_components(rows, shingle=5, percent=80):
    shingle_sets = {}
    inverted_index = defaultdict(set)
    for doc_id, text, _ in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle])
            for start in range(max(len(words) - shingle + 1, 1))
            if words
        }
        for ngram in shingle_sets[doc_id]:
            inverted_index[ngram].add(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(ids), 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_component_roots(shingle_sets, edges)
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            roots[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingle_sets
    }


def expected_kept_words(rows, window=13):
    seen, expected = set(), {}
    for doc_id, text, _ in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(windows)
            if ngram in seen
            for offset in range(window)
        }
        expected[doc_id] = (
            len(words),
            len(removed_positions),
            [word for i, word in enumerate(words) if i not in removed_positions],
        )
        seen.update(windows)
    return expected


def expected_kept_bytes(rows, threshold=100):
    seen, expected = set(), {}
    for doc_id, text, _ in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - threshold + 1):
            if data[start : start + threshold] in seen:
                removed_mask[start : start + threshold] = True
            seen.add(data[start : start + threshold])
        n_spans = np.count_nonzero(np.diff(removed_mask, prepend=False) & removed_mask)
        expected[doc_id] = (
            len(data),
            removed_mask.sum(),
            n_spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return expected


@pytest.mark.parametrize(("shingle", "percent"), [(5, 80), (2, 45)])
def test_jaccard_join_finds_all_similar_pairs(spark, any_units, shingle, percent):
    rows = make_noisy_corpus()
    components_df = jaccard_components(
        make_df(spark, DOCUMENTS_SCHEMA, rows), shingle, percent / 100
    )
    assert collect_by_doc_id(
        components_df, "n_shingles", "component_id", "n_links"
    ) == expected_components(rows, shingle, percent)


def test_jaccard_join_has_inclusive_threshold_and_handles_duplicate_and_null_ids(spark):
    rows = [
        (7, "a b c d", ""),
        (7, "a b c d", ""),
        (5, "a b c d e", ""),
        (6, "a b c d f g", ""),
        (None, "A B C D", ""),
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, (None, "alone", ""), (9, "twice", ""), (9, "twice", "")],
    )
    expected_rows = [
        (None, 4, 5, 3),
        (5, 5, 5, 3),
        (6, 6, 6, 0),
        (7, 4, 5, 3),
        (7, 4, 5, 3),
        (9, 1, 9, 1),
        (9, 1, 9, 1),
    ]
    assert collect_sorted_tuples(jaccard_components(docs, shingle=1)) == [
        (None, 1, None, 0),
        *expected_rows,
    ]
    assert [
        row[0] for row in collect_sorted_tuples(drop_near_duplicates(docs, shingle=1))
    ] == [None, 5, 6, 9]


def test_templated_documents_match_only_when_similarity_meets_threshold(spark):
    template = [f"word{n}" for n in range(16)]
    texts = [
        " ".join([*template, *(f"{n_unique}.{variant}.{n}" for n in range(n_unique))])
        for n_unique, variant in np.ndindex(6, 3)
    ]
    actual = collect_by_doc_id(
        jaccard_components(make_corpus_df(spark, texts), shingle=1),
        "n_shingles",
        "component_id",
        "n_links",
    )
    assert actual == expected_components(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], shingle=1
    )
    assert [actual[doc_id][2] for doc_id in range(0, 18, 3)] == [14, 11, 8, 6, 3, 0]


def test_near_duplicates_with_unique_suffixes_collapse_to_one_matrix_row(
    spark, monkeypatch
):
    original_multiply = jaccard_join._multiply_tiles
    row_counts = []

    def multiply_spy(matrix, ratio):
        row_counts.append(matrix.count())
        return original_multiply(matrix, ratio)

    monkeypatch.setattr(jaccard_join, "_multiply_tiles", multiply_spy)
    text_expr = f"concat('{prose(random.Random(0), 60, 60)} visitor', id) AS text"
    components_df = jaccard_components(
        spark.range(5_000).selectExpr("id AS doc_id", text_expr)
    )
    assert collect_sorted_tuples(
        components_df.groupBy("component_id", "n_links").count()
    ) == [(0, 4_999, 5_000)]
    assert row_counts == [1]


def test_large_near_duplicate_cluster_with_random_edits_produces_no_tiles(
    spark, monkeypatch
):
    original_meetings = jaccard_join._meetings
    candidate_counts = []

    def meetings_spy(postings, ratio):
        candidates_df = original_meetings(postings, ratio)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(jaccard_join, "_meetings", meetings_spy)
    word_expr = "if(n IN (pmod(hash(id, 0), 200), pmod(hash(id, 1), 200)), concat('edit', id % 3), string(n))"
    text_expr = f"concat_ws(' ', transform(sequence(0, 199), n -> {word_expr})) AS text"
    docs = spark.range(5_000).selectExpr("id AS doc_id", text_expr)
    assert collect_sorted_tuples(
        jaccard_components(docs).groupBy("component_id", "n_links").count()
    ) == [(0, 4_999, 5_000)]
    assert candidate_counts == [0]


def test_cliques_preserve_edges_to_other_cliques_and_non_members(
    spark, monkeypatch, any_units
):
    rng = random.Random(0)
    base_text = prose(rng, 160, 160)
    templates = [
        base_text,
        replace_random_words(rng, base_text, 2),
        replace_random_words(rng, base_text, 3),
        prose(rng, 120, 120),
    ]
    texts = [
        replace_random_words(rng, rng.choice(templates), rng.choice([0, 1, 1, 1, 2, 4]))
        for _ in range(240)
    ]
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 12)
    actual = collect_by_doc_id(
        jaccard_components(make_corpus_df(spark, texts)),
        "n_shingles",
        "component_id",
        "n_links",
    )
    assert actual == expected_components(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    ("module", "operator", "column", "expected"),
    [
        (jaccard_join, jaccard_components, "n_links", [900, 900, 0]),
        (
            substring_dedup,
            remove_repeated_windows,
            "n_removed = n_words",
            [False, True, False],
        ),
        (
            suffix_dedup,
            remove_repeated_bytes,
            "n_removed = n_bytes",
            [False, True, False],
        ),
    ],
    ids=["jaccard", "windows", "bytes"],
)
def test_duplicate_rows_are_spread_across_buckets(
    spark, monkeypatch, module, operator, column, expected
):
    def tally_with_row_limit(rows, examine, *arguments, **options):
        def examine_with_row_limit(table):
            if len(table) > 200:
                raise MemoryError(f"{len(table)} rows in one home")
            return examine(table)

        return tally.tally(rows, examine_with_row_limit, *arguments, **options)

    monkeypatch.setattr(tally, "HOME_BYTES", (10_000, 20_000))
    monkeypatch.setattr(module, "tally", tally_with_row_limit)
    text, other_text = (prose(random.Random(seed), 50) for seed in (0, 1))
    result_df = operator(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*[(1, text, "a")] * 900, (2, text, "a"), (3, other_text, "a")],
        )
    )
    counts_df = (
        result_df.selectExpr("doc_id", f"{column} AS finding")
        .groupBy("doc_id", "finding")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == list(
        zip([1, 2, 3], expected, [900, 1, 1])
    )


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PRODUCTS_AT_ONCE", 300)
    incidence = np.random.default_rng(0).random((150, 900)) < np.geomspace(
        0.9, 0.003, 900
    )
    left, right = (
        pa.array([np.flatnonzero(row) for row in side])
        for side in (incidence[:90], incidence[90:])
    )
    np.testing.assert_array_equal(
        count_overlaps(left, right), incidence[:90].astype(int) @ incidence[90:].T
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    roots = find_component_roots({vertex for edge in edges for vertex in edge}, edges)
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted_tuples(components_df) == sorted(
        (vertex, root) for vertex, root in roots.items() if vertex != root
    )


@pytest.mark.parametrize("window", [13, 1])
def test_repeated_windows_are_removed(spark, any_units, window):
    rows = make_noisy_corpus(1)
    deduped = collect_by_doc_id(
        remove_repeated_windows(make_df(spark, DOCUMENTS_SCHEMA, rows), window),
        "n_words",
        "n_removed",
        "text",
    )
    actual = {
        doc_id: (*counts, split_words(text))
        for doc_id, (*counts, text) in deduped.items()
    }
    assert actual == expected_kept_words(rows, window)


def test_window_removal_preserves_other_whitespace_and_reports_maximal_spans(spark):
    docs = make_corpus_df(
        spark,
        [
            "a b c\nd e f",
            " a b c  x\ty d e f a b c\nz ",
            "q a b c\n",
            "d e f",
            None,
            " u v ",
        ],
    )
    assert collect_by_doc_id(
        remove_repeated_windows(docs, 3), "text", "removed_spans"
    ) == {
        0: ("a b c\nd e f", []),
        1: ("x\ty\nz ", [(0, 3), (5, 11)]),
        2: ("q\n", [(1, 4)]),
        3: ("", [(0, 3)]),
        4: (None, []),
        5: (" u v ", []),
    }
    assert sorted(collect_by_doc_id(drop_repeated_windows(docs, 3), "text")) == [
        0,
        1,
        2,
        4,
        5,
    ]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_substring_dedup_preserves_duplicate_rows_and_orders_null_ids_last(
    spark, remove
):
    text = prose(random.Random(0), 50)
    deduped_df = remove(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(3, text, "a"), (3, text, "a"), (None, text, None)],
        )
    )
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (None, ""),
        (3, text),
        (3, text),
    ]


@pytest.mark.parametrize(("threshold", "first_depth"), [(100, 25), (11, 2)])
def test_repeated_bytes_are_removed(spark, any_units, threshold, first_depth):
    rows = make_noisy_corpus(2)
    deduped_df = remove_repeated_bytes(
        make_df(spark, DOCUMENTS_SCHEMA, rows), threshold, first_depth
    )
    actual = collect_by_doc_id(
        deduped_df.selectExpr("*", "size(removed_spans) AS spans"),
        "n_bytes",
        "n_removed",
        "spans",
        "kept_bytes",
    )
    assert actual == expected_kept_bytes(rows, threshold)


def test_byte_removal_counts_overlapping_matches_and_may_split_multibyte_characters(
    spark,
):
    deduped_df = remove_repeated_bytes(
        make_corpus_df(spark, ["aaaaaa", "xyzé", "-xyzè", "pq", "rs", "pqrs"]),
        threshold=4,
    )
    assert collect_by_doc_id(deduped_df, "text", "removed_spans") == {
        0: ("a", [(1, 6)]),
        1: ("xyzé", []),
        2: ("-�", [(1, 5)]),
        3: ("pq", []),
        4: ("rs", []),
        5: ("pqrs", []),
    }


def test_queries_match_brute_force_on_sample_documents(spark, sample_tables):
    rows = read_sample_rows(sample_tables)

    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    groups_df = queries.near_duplicate_groups(spark, sample_tables)
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "n_links"
    ) == expected_components(rows)
    expected_words = {
        doc_id: (*counts, sha256_hex(" ".join(kept_words).encode()))
        for doc_id, (*counts, kept_words) in expected_kept_words(rows).items()
    }
    assert (
        collect_by_doc_id(
            queries.repeated_windows_removed(spark, sample_tables),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected_words
    )
    expected_bytes = {
        doc_id: (*counts, sha256_hex(kept_bytes))
        for doc_id, (*counts, kept_bytes) in expected_kept_bytes(rows).items()
    }
    deduped_df = queries.repeated_bytes_removed(spark, sample_tables)
    assert (
        collect_by_doc_id(deduped_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected_bytes
    )
