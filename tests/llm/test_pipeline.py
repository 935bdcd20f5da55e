"""End-to-end pipeline tests and edge-case contract tests for all operators and stages."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from matrixframe.llm import queries
from matrixframe.llm.fingerprints import fingerprint_documents
from matrixframe.llm.jaccard_join import jaccard_components
from matrixframe.llm.licenses import fit_license_model, scan_licenses
from matrixframe.llm.quality_classifier import fit_quality_model, score_quality
from matrixframe.llm.quality_rules import apply_quality_rules
from matrixframe.llm.substring_dedup import remove_repeated_windows
from matrixframe.llm.suffix_dedup import remove_repeated_bytes
from matrixframe.plans.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def classify(docs):
    return score_quality(
        docs, fit_quality_model(docs, docs.selectExpr("doc_id", "1 AS label"), steps=3)
    )


OPERATORS = {
    "licenses": lambda docs: scan_licenses(docs, fit_license_model(rows_per_class=20)),
    "fingerprints": fingerprint_documents,
    "rules": apply_quality_rules,
    "classifier": classify,
    "jaccard": jaccard_components,
    "windows": remove_repeated_windows,
    "mix": lambda docs: queries.build_standard_mix(docs).usage(),
    "bytes": remove_repeated_bytes,
    **{
        name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
        for name, stage in corpus_pipeline.STAGES
    },
}

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = "key others home host size lot block part KEPT n_words score sketch spans bucket start a.b `x".split()


def documents(spark, rows):
    full_rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    return make_df(spark, queries.SCHEMAS["documents"], full_rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_nulls_duplicate_rows_column_name_conflicts_and_empty_input(
    spark, name
):
    text = prose(random.Random(0), 5_000)
    rows = [
        (doc_id, edge_case_text, None)
        for doc_id, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, None, None), (None, text, "a"), (50, text, "a")]
    docs = documents(spark, rows * 2)
    baseline_df = OPERATORS[name](docs)
    extra_columns = [
        create_map(lit("extra"), lit(n)).alias(column)
        for n, column in enumerate(CONFLICTING_COLUMN_NAMES)
    ]
    with_conflicts_df = OPERATORS[name](docs.select("*", *extra_columns))
    assert (
        collect_sorted_tuples(with_conflicts_df.select(*baseline_df.columns))
        == collect_sorted_tuples(baseline_df)
        != []
    )
    if "lang" in baseline_df.columns:
        assert with_conflicts_df.select("`a.b`").first()[0] == {
            "extra": CONFLICTING_COLUMN_NAMES.index("a.b")
        }
    empty_df = OPERATORS[name](documents(spark, []))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    clean_texts = [prose(rng, 150) for _ in range(30)]
    shared_passage = prose(rng, 60, 60)
    texts = dict(enumerate(f"{text}\nFollow us for more" for text in clean_texts))
    texts |= {
        30: "too short",
        31: "spam " * 100,
        32: clean_texts[0],
        33: replace_random_words(rng, clean_texts[1], 1),
        34: clean_texts[2][:400],
    }
    texts[34] = texts[34].rpartition(" ")[0]
    unique_text = prose(rng, 100)
    texts |= {
        35: f"{prose(rng, 100)}\n{shared_passage}",
        36: f"{shared_passage}\n{unique_text}",
    }
    docs = documents(
        spark, [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in texts.items()]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
        assert results[-1].where("n_chars != length(text)").isEmpty()
    _, filtered_df, near_deduped_df, substring_deduped_df, mixed_df, packed_df = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    expected = {**texts, **dict(enumerate(clean_texts))}
    assert collect_by_doc_id(filtered_df, "text") == {
        doc_id: text for doc_id, text in expected.items() if doc_id not in (30, 31)
    }
    assert collect_by_doc_id(near_deduped_df, "text") == {
        doc_id: text for doc_id, text in expected.items() if doc_id not in range(30, 34)
    }
    assert collect_by_doc_id(substring_deduped_df, "text") == {
        **dict(enumerate(clean_texts)),
        35: texts[35],
        36: unique_text,
    }
    mixed_word_counts = Counter(
        word for row in mixed_df.collect() for word in split_words(row.text)
    )
    assert mixed_word_counts.total() == 1.5 * (30 * 150 + 260)
    assert (
        Counter(word for row in packed_df.collect() for word in split_words(row.text))
        == mixed_word_counts
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_tuples(packed_df)
