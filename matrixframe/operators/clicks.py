"""Click-through rates from an impression log and a click log.

An impression can be logged more than once; deduplication keeps the record with the highest ``log_seq``. Strings are
compared exactly, and null is treated as a distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    percentile_approx,
    to_date,
    unix_date,
)

from matrixframe.functions.times import epoch_micros
from matrixframe.operators.rates import last_by_key, rate_by_key
from matrixframe.operators.similarity import column_cosines
from matrixframe.plans.ordering import top_k_per_group
from matrixframe.plans.skew import salted_join

IMPRESSION_ID = "impression_id"
REFERRER_AD_KEYS = ("referrer", "ad_id")


def get_latest_impressions(impression_log: DataFrame) -> DataFrame:
    """Return the latest record for each non-null ID. A log without ``log_seq`` is assumed to have no duplicates."""
    impressions = impression_log.where(f"{IMPRESSION_ID} IS NOT NULL")
    if "log_seq" not in impressions.columns:
        return impressions
    return last_by_key(
        impressions,
        [IMPRESSION_ID],
        [name for name in impressions.columns if name != IMPRESSION_ID],
        ["log_seq"],
    ).drop("n_records")


def attribute_clicks(impression_log: DataFrame, click_log: DataFrame) -> DataFrame:
    """Flag each impression with ``clicked`` 1 or 0. Duplicate clicks count once, and unmatched clicks are ignored."""
    clicked_ids = (
        click_log.select(IMPRESSION_ID)
        .distinct()
        .selectExpr(IMPRESSION_ID, "1 AS clicked")
    )
    return (
        get_latest_impressions(impression_log)
        .join(clicked_ids, IMPRESSION_ID, "left")
        .fillna(0, ["clicked"])
    )


def click_rates(
    attributed: DataFrame, keys: Sequence[str] = REFERRER_AD_KEYS
) -> DataFrame:
    """Compute ``impressions``, ``clicked`` and ``rate`` per key from the output of ``attribute_clicks``."""
    return rate_by_key(attributed, keys, "clicked").selectExpr(
        *keys, "total AS impressions", "hits AS clicked", "rate"
    )


def click_through_rate(
    impression_log: DataFrame,
    click_log: DataFrame,
    keys: Sequence[str] = REFERRER_AD_KEYS,
) -> DataFrame:
    """Compute ``impressions``, ``clicked`` and ``rate`` per key from the raw logs."""
    return click_rates(attribute_clicks(impression_log, click_log), keys)


def daily_rates(attributed: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute counts, ``rate`` and ``trailing_rate`` per ad and ``shown_on`` date.

    The trailing window covers ``trailing_days`` calendar days.
    """
    with_date = attributed.where("shown_at IS NOT NULL").withColumn(
        "shown_on", to_date("shown_at")
    )
    trailing_window = (
        Window.partitionBy("ad_id")
        .orderBy(unix_date("shown_on"))
        .rangeBetween(1 - trailing_days, 0)
    )
    trailing_rate = F.sum("clicked").over(trailing_window) / F.sum("impressions").over(
        trailing_window
    )
    return click_rates(with_date, ["ad_id", "shown_on"]).withColumn(
        "trailing_rate", trailing_rate
    )


def rate_totals(attributed: DataFrame) -> DataFrame:
    """Aggregate counts and rates at each ``grain``: 'referrer', 'ad' and 'all'. Empty input still has an 'all' row."""
    by_grain = attributed.selectExpr(
        "stack(3, 'referrer', referrer, NULL, 'ad', NULL, ad_id, 'all', NULL, NULL) AS (grain, referrer, ad_id)",
        "1 AS impressions",
        "clicked",
    )
    zero_total_row = attributed.sparkSession.sql("SELECT 'all', NULL, NULL, 0, 0")
    grouped = by_grain.union(zero_total_row).groupBy("grain", *REFERRER_AD_KEYS)
    counts = grouped.agg(
        F.sum("impressions").alias("impressions"), F.sum("clicked").alias("clicked")
    )
    return counts.selectExpr("*", "try_divide(clicked, impressions) AS rate")


def top_ads(rates: DataFrame, k: int, min_impressions: int) -> DataFrame:
    """Return each referrer's top ``k`` ads with at least ``min_impressions``, ranked by rate, impressions, then ID."""
    eligible = rates.dropna(subset=REFERRER_AD_KEYS).where(
        f"impressions >= {min_impressions}"
    )
    ranked = top_k_per_group(
        eligible, ["referrer"], [desc("rate"), desc("impressions"), "ad_id"], k
    )
    return ranked.select("referrer", "place", "ad_id", "impressions", "clicked", "rate")


def similar_ads(rates: DataFrame) -> DataFrame:
    """Compute column cosine similarities in the referrer-by-ad rate matrix, for ads clicked on a common referrer."""
    entries = rates.dropna(subset=REFERRER_AD_KEYS).selectExpr(
        "referrer AS i", "ad_id AS j", "rate AS v"
    )
    return column_cosines(entries).toDF("ad_1", "ad_2", "shared_referrers", "cosine")


def audit_logs(impression_log: DataFrame, click_log: DataFrame) -> DataFrame:
    """Return one row of counts for data quality issues that the rates ignore.

    These are null, duplicate and conflicting IDs, and duplicate and orphan clicks.
    """
    impression_stats = impression_log.groupBy(IMPRESSION_ID).agg(
        expr("count(*) AS shown"),
        expr(
            "min(struct(referrer, ad_id)) <> max(struct(referrer, ad_id)) AS conflict"
        ),
    )
    click_counts = click_log.groupBy(IMPRESSION_ID).agg(expr("count(*) AS clicks"))
    per_id = impression_stats.join(click_counts, IMPRESSION_ID, "full").selectExpr(
        "*", f"{IMPRESSION_ID} IS NOT NULL AS has_id"
    )
    return per_id.selectExpr(
        "coalesce(sum(shown), 0) AS impression_rows",
        "coalesce(sum(clicks), 0) AS click_rows",
        "coalesce(sum(shown) FILTER (WHERE NOT has_id), 0) AS impression_null_ids",
        "coalesce(sum(clicks) FILTER (WHERE NOT has_id), 0) AS click_null_ids",
        "count_if(has_id AND shown > 0) AS impressions",
        "count_if(has_id AND shown > 1) AS resent",
        "count_if(has_id AND conflict) AS conflicting",
        "count_if(has_id AND shown > 0 AND clicks > 0) AS clicked",
        "count_if(has_id AND shown > 0 AND clicks > 1) AS multi_clicked",
        "count_if(has_id AND shown IS NULL) AS orphans",
    )


def first_click_delays(impression_log: DataFrame, click_log: DataFrame) -> DataFrame:
    """Return ``(impression_id, ad_id, delay)``: the seconds from each impression to the first click at or after it."""
    impressions = get_latest_impressions(impression_log).select(
        IMPRESSION_ID, "ad_id", "shown_at"
    )
    clicks = salted_join(
        click_log.select(IMPRESSION_ID, "clicked_at").dropna(),
        impressions,
        [IMPRESSION_ID],
        spread_by="clicked_at",
    )
    delay = F.min(epoch_micros("clicked_at") - epoch_micros("shown_at")) / 1e6
    return (
        clicks.where("clicked_at >= shown_at")
        .groupBy(IMPRESSION_ID, "ad_id")
        .agg(delay.alias("delay"))
    )


def delay_quantiles(
    delays: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 1_000
) -> DataFrame:
    """Compute ``n_delays`` and percentiles such as ``p50`` per ad. Rank error is at most ``n_delays / accuracy``."""
    quantiles = percentile_approx(
        "delay", [percent / 100 for percent in percents], accuracy
    ).alias("quantiles")
    per_ad = delays.groupBy("ad_id").agg(count("*").alias("n_delays"), quantiles)
    return per_ad.selectExpr(
        "ad_id",
        "n_delays",
        *(f"quantiles[{n}] AS p{p}" for n, p in enumerate(percents)),
    )
