"""Tests for license detection on notices outside the training data. All notices are synthetic."""

import random

import pytest

from matrixframe.llm import queries
from matrixframe.llm.license_templates import LICENSE_FAMILIES
from matrixframe.llm.licenses import fit_license_model, scan_licenses, scan_paragraphs
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    prose,
    read_sample_rows,
)
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

LICENSE_NOTICES = {
    "This project is distributed under the MIT licence, see COPYING.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Our tools are released under the GNU General Public License, version 2 or later.": "GPL",
    "The library is available under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Text is available under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Photos are licensed under CC BY-NC-ND 4.0": "CC-BY-NC",
    "These notes are licensed under a Creative Commons Attribution 4.0 License.": "CC-BY",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Code licensed under the 3-clause BSD license": "BSD",
    "My fishing license expired last week.": "unknown",
    "Ich gehe mit dem Hund, all day long.": "unknown",
    "An Apache helicopter was shown to the general public.": "unknown",
    "Licensed under the Frobnitz Source License.": "unknown",
}


@pytest.fixture(scope="module")
def model():
    return fit_license_model()


def test_classifies_unseen_notices_and_hard_negatives_alone_and_in_long_paragraphs(
    spark, model
):
    filler = prose(random.Random(0), 3_000, 1_000)
    texts = [
        *LICENSE_NOTICES,
        *(f"{filler} {notice} {filler}" for notice in LICENSE_NOTICES),
        *EDGE_CASE_TEXTS,
    ]
    scanned_df = scan_licenses(make_corpus_df(spark, texts), model)
    expected = [
        *LICENSE_NOTICES.values(),
        *LICENSE_NOTICES.values(),
        *["unknown"] * len(EDGE_CASE_TEXTS),
    ]
    assert collect_by_doc_id(scanned_df, "license") == dict(enumerate(expected))
    assert "Python" not in get_physical_plan(scanned_df)


def test_every_template_matches_its_license_family(spark, model):
    templates = [
        (text, name)
        for name, family in LICENSE_FAMILIES.items()
        for text in family.templates()
    ]
    matches_df = scan_paragraphs(
        make_corpus_df(spark, [text for text, _ in templates]), model
    )
    assert collect_by_doc_id(matches_df, "family", "similarity") == {
        doc_id: (name, 1) for doc_id, (_, name) in enumerate(templates)
    }


def test_template_matching_rejects_mention_below_min_similarity(spark, model):
    scanned_df = scan_licenses(
        make_corpus_df(spark, ["the GNU Affero, reportedly"]), model, min_similarity=0.8
    )
    assert collect_sorted_tuples(
        scanned_df.select("license", "n_confirmed", "n_unconfirmed")
    ) == [("unknown", 0, 1)]


def test_handles_multiple_notices_ties_and_duplicate_rows(spark, model):
    mixed_notices = "All rights reserved.\nx\nReleased under the MIT License."
    repeated_notice = "x\nAll rights reserved\n" * 2
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (None, mixed_notices, None),
            (1, repeated_notice, "a"),
            (1, repeated_notice, "a"),
            (2, repeated_notice, "a"),
        ],
    )
    actual = collect_sorted_tuples(
        scan_licenses(docs, model).select(
            "doc_id", "families", "n_confirmed", "paragraph", "probability"
        )
    )
    assert actual[0][:3] == (None, "MIT,proprietary", 2)
    assert [row[1:] for row in actual[1:]] == [
        ("proprietary", 2, 1, pytest.approx(actual[3][4]))
    ] * 3


def test_detects_all_notices_in_sample_documents_without_false_positives(
    spark, sample_tables
):
    keyword_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    keyword_by_family["proprietary"] = "All rights reserved"
    rows = read_sample_rows(sample_tables)
    expected = {
        doc_id: ",".join(
            name for name, keyword in keyword_by_family.items() if keyword in text
        )
        for doc_id, text, _ in rows
    }
    assert (
        collect_by_doc_id(queries.license_scan(spark, sample_tables), "families")
        == expected
    )
