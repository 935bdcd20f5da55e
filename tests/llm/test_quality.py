"""Tests for text quality metrics, boilerplate line removal and the factorization machine classifier."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matrixframe.llm import quality_classifier, queries
from matrixframe.llm.quality_classifier import fit_quality_model, score_quality
from matrixframe.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    drop_low_quality,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_noisy_corpus,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import (
    make_df,
    get_physical_plan,
    get_data_dir,
    collect_sorted_tuples,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, label int"


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark, sample_tables):
    for rows, result_df in [
        (
            make_noisy_corpus(),
            apply_quality_rules(make_df(spark, DOCUMENTS_SCHEMA, make_noisy_corpus())),
        ),
        (
            read_sample_rows(sample_tables),
            queries.quality_verdicts(spark, sample_tables),
        ),
    ]:
        assert collect_by_doc_id(result_df, *BASE_METRIC_COLUMNS) == {
            doc_id: expected_base_metrics(text) for doc_id, text, _ in rows
        }
        assert result_df.where("kept AND base_failed").isEmpty()


def test_removes_boilerplate_lines_per_host_and_drops_mostly_boilerplate_documents(
    spark, any_units
):
    rng = random.Random(0)
    long_notice = prose(random.Random(9), 70, 70)
    bodies = [prose(rng, 20) for _ in range(20)]
    rows = [
        (n, f"Page {n * 7}  of 99\n\n{bodies[n]}\nPAGE 1 of 2 ", None) for n in range(4)
    ]
    rows += [(n, f"Page {n} of 99\n{bodies[n]}", "at the limit") for n in range(4, 7)]
    rows += [(n, bodies[7], "copies") for n in range(7, 12)]
    rows += [
        (n, f"{long_notice}\n{bodies[n]}\n{bodies[n + 4] * (n < 14)}", "notices")
        for n in range(12, 16)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    thresholds = QualityThresholds(max_line_documents=3)

    results = collect_by_doc_id(
        apply_quality_rules(docs, limits=thresholds),
        "text",
        "n_lines_removed",
        "n_words_kept",
        "kept",
    )
    assert all(results[n] == (f"\n{bodies[n]}", 2, 20, True) for n in range(4))
    assert all(results[n][:2] == (rows[n][1], 0) for n in range(4, 12))
    assert [results[n][2:] for n in range(12, 16)] == [
        (40, True),
        (40, True),
        (20, False),
        (20, False),
    ]
    expected_rows = [
        (n, results[n][0], source) for n, _, source in rows if results[n][3]
    ]
    assert collect_sorted_tuples(
        drop_low_quality(docs.union(docs), limits=thresholds)
    ) == sorted(expected_rows * 2, key=lambda row: row[0])


def test_line_removal_also_requires_exceeding_per_host_percent_threshold(spark):
    rng = random.Random(0)
    docs = make_corpus_df(
        spark,
        [prose(rng, 30) + "\nrare" * (n < 4) + "\ncommon" * (n < 5) for n in range(20)],
    )
    result_df = apply_quality_rules(
        docs, limits=QualityThresholds(max_line_documents=2, max_line_percent=20)
    )
    assert collect_by_doc_id(result_df, "text")[0].endswith("\nrare")


def test_filtering_evaluates_metrics_udf_once(spark):
    plan = get_physical_plan(drop_low_quality(make_corpus_df(spark, EDGE_CASE_TEXTS)))
    assert plan.count(") ArrowEvalPython") == 1


@pytest.fixture
def good_and_bad(spark):
    rng = random.Random(0)
    # Odd-numbered documents are synthetic low-quality text with symbols appended to the words.
    texts = [prose(rng, 60).replace(" ", "### " if n % 2 else " ") for n in range(120)]
    labels = [
        *((n, 1 - n % 2) for n in range(80)),
        (80, None),
        (81, 7),
        (None, 1),
        (999, 0),
    ]
    return make_corpus_df(spark, [*texts, *EDGE_CASE_TEXTS]), make_df(
        spark, LABELS_SCHEMA, labels
    )


def test_classifier_separates_unseen_documents_and_scores_edge_cases(
    spark, good_and_bad
):
    docs, labels = good_and_bad
    scored_df = score_quality(docs, fit_quality_model(docs, labels))
    scores = collect_by_doc_id(scored_df, "score")
    assert all((scores[n] > 0.5) == (n % 2 == 0) for n in range(80, 120))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[120] == scores[121]
    assert (
        collect_by_doc_id(
            score_quality(
                docs.repartition(3), fit_quality_model(docs.repartition(5), labels)
            ),
            "score",
        )
        == scores
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_classifier_learns_nonlinear_feature_interaction(spark):
    docs = make_corpus_df(spark, ["same text"] * 400)
    labels = docs.selectExpr(
        "doc_id", "int((doc_id % 2 = 0) = (doc_id % 4 < 2)) AS label"
    )
    scores = collect_by_doc_id(
        score_quality(
            docs, fit_quality_model(docs, labels, ["doc_id % 2", "doc_id % 4 < 2"])
        ),
        "score",
    )
    assert {
        doc_id: int(score > 0.5) for doc_id, score in scores.items()
    } == collect_by_doc_id(labels, "label")


def test_linear_time_score_matches_explicit_pairwise_sum(good_and_bad):
    model = fit_quality_model(*good_and_bad, steps=5)
    feature_matrix = quality_classifier._extract_features(
        pa.record_batch({"text": ["some words # here"], "categories": [[3]]})
    )
    features = list(zip(feature_matrix.columns, feature_matrix.values))
    pairwise_sum = sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(features, 2)
    )
    expected = (
        model.bias[0]
        + model.linear[feature_matrix.columns] @ feature_matrix.values
        + pairwise_sum
    )
    assert model.logits(feature_matrix)[0][0] == pytest.approx(expected, abs=1e-5)


def test_classifier_without_labels_returns_neutral_score(spark):
    docs = make_corpus_df(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    assert set(collect_by_doc_id(score_quality(docs, model), "score").values()) == {0.5}


def test_classifier_is_accurate_on_held_out_sample_documents(spark):
    data_dir = get_data_dir("sf0.1")
    predictions = collect_by_doc_id(
        queries.quality_scores(spark, data_dir).where("held_out"), "predicted"
    )
    labels = read_sample_rows(data_dir, "labels", ("doc_id", "quality"))
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        > 0.93
    )
