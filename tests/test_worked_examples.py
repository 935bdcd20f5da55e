"""Tests on small examples with hand-computed expected results. Logs are synthetic."""

import pytest

from matrixframe.operators.clicks import top_ads
from matrixframe.queries import clicks, diagnostics
from tests.made_tables import START_TIME, at, write_tables
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    impressions = [
        (1, "s", "old", 0),
        (1, "s", "a", 0),
        (2, "s", "a", 0),
        (2, "s", "a", 0),
        (3, "t", "a", 6),
    ]
    impressions += [(4, "t", "a", 7), (5, None, None, 0), (None, "s", "a", 0)]
    cells = [
        ("A", 0, 0, 1.0),
        ("A", 0, 0, 2.0),
        ("A", 0, 2, -4.0),
        ("A", 1, 1, 5.0),
        ("A", 1, 1, -5.0),
    ]
    rows_by_table = {
        "impression_log": [
            (n, *row[:3], at(days=row[3]), at(days=row[3]))
            for n, row in enumerate(impressions)
        ],
        "click_log": [
            (impression_id, START_TIME, START_TIME)
            for impression_id in (1, 1, 3, 99, None)
        ],
        "matrix_cells": [*cells, ("A", 9, 9, None)],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


def test_trailing_click_rate_covers_current_and_previous_six_days(spark, tables):
    assert collect_sorted_tuples(clicks.daily_click_rates(spark, tables)) == [
        (None, START_TIME.date(), 1, 0, 0, 0),
        ("a", START_TIME.date(), 2, 1, 1 / 2, 1 / 2),
        ("a", at(days=6).date(), 1, 1, 1, 2 / 3),
        ("a", at(days=7).date(), 1, 0, 0, 1 / 2),
    ]


def test_click_rate_totals_aggregate_by_ad_by_referrer_and_overall(spark, tables):
    assert collect_sorted_tuples(clicks.click_rate_totals(spark, tables)) == [
        ("ad", None, None, 1, 0, 0),
        ("ad", None, "a", 4, 2, 0.5),
        ("all", None, None, 5, 2, 0.4),
        ("referrer", None, None, 1, 0, 0),
        ("referrer", "s", None, 2, 1, 0.5),
        ("referrer", "t", None, 2, 1, 0.5),
    ]


def test_audit_counts_each_type_of_data_quality_issue(spark, tables):
    assert collect_sorted_tuples(clicks.click_log_audit(spark, tables)) == [
        (8, 5, 1, 1, 5, 2, 1, 2, 1, 1)
    ]


def test_top_ads_are_ranked_by_rate_then_impressions_then_ad_id(spark):
    counts = [
        ("b", 10, 5),
        ("a", 10, 5),
        ("c", 20, 10),
        ("d", 10, 4),
        ("rare", 9, 9),
        (None, 50, 50),
    ]
    schema = (
        "referrer string, ad_id string, impressions bigint, clicked bigint, rate double"
    )
    rates_df = make_df(
        spark,
        schema,
        [
            ("s", ad_id, impressions, clicked, clicked / impressions)
            for ad_id, impressions, clicked in counts
        ],
    )
    assert collect_sorted_tuples(top_ads(rates_df, 3, 10).select("place", "ad_id")) == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_norms_sum_duplicates_first_and_count_zero_sum_cells_as_stored(spark, tables):
    assert collect_sorted_tuples(diagnostics.matrix_norms(spark, tables)) == [
        ("A", 2, 3, 3, 2, 3, 5, 4, 7)
    ]
