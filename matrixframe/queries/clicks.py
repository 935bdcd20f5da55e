"""Queries on the impression log and the click log."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.jobs.rate_files import click_through_rates
from matrixframe.operators import clicks
from matrixframe.plans.workspace import resolve_output_path
from matrixframe.queries.inputs import IMPRESSIONS_SQL, load_ad_logs
from matrixframe.solvers.click_model import ClickModel, split_by_recent_days
from matrixframe.solvers.recommendations import recommend_ads
from matrixframe.sources.tables import table_path


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every impression with a flag indicating whether it was clicked."""
    return clicks.attribute_clicks(*load_ad_logs(spark, data_dir)).select(
        "impression_id", "referrer", "ad_id", "clicked"
    )


CLICK_ATTRIBUTION_SQL = (
    f"WITH {IMPRESSIONS_SQL} SELECT impression_id, referrer, ad_id, clicked FROM shown"
)


def click_through_rate_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Compute the click-through rate per referrer and ad using the two-stage job, which also writes it as text."""
    resolved_path = resolve_output_path(spark, output_path, "click-through-rates")
    log_paths = table_path(data_dir, "impression_log"), table_path(
        data_dir, "click_log"
    )
    return click_through_rates(spark, *log_paths, resolved_path).rows


CLICK_THROUGH_RATES_SQL = f"WITH {IMPRESSIONS_SQL} SELECT * FROM rates"


def daily_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's daily and trailing seven-day click-through rates."""
    daily_df = clicks.daily_rates(
        clicks.attribute_clicks(*load_ad_logs(spark, data_dir)), trailing_days=7
    )
    return daily_df.withColumnRenamed("trailing_rate", "rate_7d")


DAILY_CLICK_RATES_SQL = f"""
WITH {IMPRESSIONS_SQL},
days AS (
    SELECT ad_id, shown_at::DATE AS shown_on, count(*) AS impressions, sum(clicked)::BIGINT AS clicked
    FROM shown WHERE shown_at IS NOT NULL GROUP BY ALL)
SELECT *, clicked / impressions AS rate, sum(clicked) OVER week / sum(impressions) OVER week AS rate_7d FROM days
WINDOW week AS (PARTITION BY ad_id ORDER BY shown_on RANGE INTERVAL 6 DAYS PRECEDING)
"""


def click_rate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rates per referrer, per ad and overall in a single report."""
    return clicks.rate_totals(clicks.attribute_clicks(*load_ad_logs(spark, data_dir)))


CLICK_RATE_TOTALS_SQL = f"""
WITH {IMPRESSIONS_SQL}
SELECT CASE grouping(referrer, ad_id) WHEN 1 THEN 'referrer' WHEN 2 THEN 'ad' ELSE 'all' END AS grain, referrer, ad_id,
       count(*) AS impressions, coalesce(sum(clicked), 0)::BIGINT AS clicked, avg(clicked) AS rate
FROM shown GROUP BY GROUPING SETS ((referrer), (ad_id), ())
"""


def top_ads_per_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referrer's top three ads by click-through rate, among those with at least ten impressions there."""
    return clicks.top_ads(
        clicks.click_through_rate(*load_ad_logs(spark, data_dir)),
        k=3,
        min_impressions=10,
    )


TOP_ADS_PER_REFERRER_SQL = f"""
WITH {IMPRESSIONS_SQL}
SELECT referrer, (row_number() OVER (PARTITION BY referrer ORDER BY rate DESC, impressions DESC, ad_id))::INT AS place,
       ad_id, impressions, clicked, rate
FROM rates WHERE referrer IS NOT NULL AND ad_id IS NOT NULL AND impressions >= 10 QUALIFY place <= 3
"""


def click_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null ids, duplicates, conflicting records and orphan clicks that the rate calculations ignore."""
    return clicks.audit_logs(*load_ad_logs(spark, data_dir))


CLICK_LOG_AUDIT_SQL = """
WITH shown AS (
    SELECT impression_id, count(*) AS n, count(DISTINCT (referrer, ad_id)) AS variants
    FROM impression_log WHERE impression_id IS NOT NULL GROUP BY ALL),
clicks AS (SELECT impression_id, count(*) AS n FROM click_log WHERE impression_id IS NOT NULL GROUP BY ALL)
SELECT (SELECT count(*) FROM impression_log) AS impression_rows,
       (SELECT count(*) FROM click_log) AS click_rows,
       (SELECT count(*) FROM impression_log WHERE impression_id IS NULL) AS impression_null_ids,
       (SELECT count(*) FROM click_log WHERE impression_id IS NULL) AS click_null_ids,
       (SELECT count(*) FROM shown) AS impressions,
       (SELECT count(*) FROM shown WHERE n > 1) AS resent,
       (SELECT count(*) FROM shown WHERE variants > 1) AS conflicting,
       (SELECT count(*) FROM clicks SEMI JOIN shown USING (impression_id)) AS clicked,
       (SELECT count(*) FROM clicks SEMI JOIN shown USING (impression_id) WHERE n > 1) AS multi_clicked,
       (SELECT count(*) FROM clicks ANTI JOIN shown USING (impression_id)) AS orphans
"""


def ad_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of click-through rates across referrers for ads clicked on the same pages."""
    return clicks.similar_ads(clicks.click_through_rate(*load_ad_logs(spark, data_dir)))


AD_SIMILARITY_SQL = f"""
WITH {IMPRESSIONS_SQL},
unit AS (
    SELECT referrer, ad_id, rate / sqrt(sum(rate * rate) OVER (PARTITION BY ad_id)) AS v
    FROM rates WHERE referrer IS NOT NULL AND ad_id IS NOT NULL AND rate > 0)
SELECT p.ad_id AS ad_1, q.ad_id AS ad_2, count(*) AS shared_referrers, sum(p.v * q.v) AS cosine
FROM unit p JOIN unit q ON p.referrer = q.referrer AND p.ad_id < q.ad_id GROUP BY ALL
"""


def click_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's approximate median, 90th and 99th percentile time to first click, in seconds."""
    return clicks.delay_quantiles(
        clicks.first_click_delays(*load_ad_logs(spark, data_dir))
    )


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probability from referrer and ad for the last seven days' impressions, training on earlier ones."""
    train_df, holdout_df = split_by_recent_days(
        clicks.attribute_clicks(*load_ad_logs(spark, data_dir)), days=7
    )
    model = ClickModel.fit(clicks.click_rates(train_df))
    return model.predict(holdout_df).select("impression_id", "clicked", "probability")


def ad_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referrer's top five ads by predicted click-through rate, among those it has never shown."""
    return recommend_ads(clicks.click_through_rate(*load_ad_logs(spark, data_dir)), k=5)
