"""Tests for rate aggregations and click models. All sites, ads and logs are synthetic."""

import pytest

from matrixframe.operators import clicks, rates
from matrixframe.solvers.click_model import ClickModel
from matrixframe.solvers.recommendations import recommend_ads
from tests.support import make_df, collect_sorted_tuples

RATES_SCHEMA = "referrer string, ad_id string, impressions bigint, clicked bigint"


def test_rate_by_key_requires_exact_flag_and_last_by_key_applies_default(spark):
    records = [
        ("a", "1", 0),
        ("a", "0", 1),
        ("a", "1 ", 2),
        ("a", "1", 3),
        ("b", "x", 4),
        ("b", None, 5),
    ]
    flags_df = make_df(spark, "key string, flag string, n int", records)
    assert collect_sorted_tuples(rates.rate_by_key(flags_df, ["key"], "flag")) == [
        ("a", 2, 4, 0.5),
        ("b", 0, 2, 0.0),
    ]
    assert collect_sorted_tuples(
        rates.last_by_key(flags_df, ["key"], ["flag"], ["n"], default="0")
    ) == [("a", "1", 4), ("b", "0", 2)]


def test_click_through_rate_deduplicates_clicks_and_ignores_unmatched_clicks(spark):
    impressions = [
        (1, "s1", "ad1"),
        (2, "s1", "ad1"),
        (3, "s1", "ad2"),
        (4, "s2", "ad1"),
    ]
    impressions_df = make_df(
        spark, "impression_id bigint, referrer string, ad_id string", impressions
    )
    clicks_df = make_df(
        spark, "impression_id bigint", [(1,), (1,), (4,), (99,), (None,)]
    )
    assert collect_sorted_tuples(
        clicks.click_through_rate(impressions_df, clicks_df)
    ) == [
        ("s1", "ad1", 2, 1, 0.5),
        ("s1", "ad2", 1, 0, 0.0),
        ("s2", "ad1", 1, 1, 1.0),
    ]


def test_model_distinguishes_null_from_empty_string_and_falls_back_to_base_rate(
    spark, as_if_large
):
    model = ClickModel.fit(
        make_df(spark, RATES_SCHEMA, [(None, "ad", 1_000, 1_000), ("", "ad", 1_000, 0)])
    )
    input_df = make_df(
        spark,
        "referrer string, ad_id string",
        [(None, "ad"), ("", "ad"), ("new", None)],
    )
    predictions = {
        row.referrer: row.probability for row in model.predict(input_df).collect()
    }
    assert 0 < predictions[""] < 0.01 and 0.98 < predictions[None] < 1
    assert predictions["new"] == pytest.approx(0.5)


def test_recommendations_rank_by_page_affinity_and_exclude_seen_ads(spark):
    # Click rates are high when page and ad have the same parity. Each page has one unseen ad of each parity.
    unseen_ads = {page: {page % 12, (page + 1) % 12} for page in range(24)}
    counts = [
        (f"page{page}", f"ad{ad}", 1_000, 150 if (page - ad) % 2 == 0 else 20)
        for page in range(24)
        for ad in set(range(12)) - unseen_ads[page]
    ]
    recommendations_df = recommend_ads(
        make_df(spark, RATES_SCHEMA, [*counts, (None, "ad0", 5, 5)]), k=5
    )
    assert collect_sorted_tuples(
        recommendations_df.select("referrer", "place", "ad_id")
    ) == sorted(
        (f"page{page}", rank + 1, f"ad{(page + rank) % 12}")
        for page in range(24)
        for rank in range(2)
    )
