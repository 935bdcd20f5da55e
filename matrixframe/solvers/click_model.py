"""Click probability model: a base click-through rate multiplied by a referrer lift and an ad lift."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, to_date, unix_date

from matrixframe.operators.clicks import REFERRER_AD_KEYS
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize_with_metrics

_RATE_EPSILON = 1e-6


def _with_null_safe_keys(df: DataFrame) -> DataFrame:
    """Add ``referrer_key`` and ``ad_id_key``: compact, non-null join keys that distinguish null from empty strings."""
    return df.selectExpr(
        "*",
        *(
            f"coalesce(unhex(md5({name})), X'') AS {name}_key"
            for name in REFERRER_AD_KEYS
        ),
    )


@dataclass(frozen=True)
class ClickModel:
    """A fitted model. ``lifts`` holds lookup tables for 'referrer' and 'ad_id'; unseen values get a lift of 1."""

    base_rate: float
    lifts: Mapping[str, Lookup]

    @classmethod
    def fit(
        cls, rates_df: DataFrame, prior_clicks: float = 3.0, passes: int = 2
    ) -> "ClickModel":
        """Fit the model to ``impressions`` and ``clicked`` counts per referrer and ad.

        A value's lift is its observed clicks divided by the clicks expected given the other feature's lifts. Adding
        ``prior_clicks`` to both shrinks the lifts of rare values towards 1. The two features are refitted alternately.
        """
        counts_df, metrics = materialize_with_metrics(
            _with_null_safe_keys(rates_df).select(
                "referrer_key", "ad_id_key", "impressions", "clicked"
            ),
            base_rate=expr(
                "(coalesce(sum(clicked), 0) + 1) / (coalesce(sum(impressions), 0) + 2)"
            ),
        )
        lifts: dict[str, Lookup] = {}
        for feature, other_feature in [
            ("ad_id", "referrer"),
            ("referrer", "ad_id"),
        ] * passes:
            exposure_df = counts_df
            exposure = col("impressions")
            if other_feature in lifts:
                exposure_df = lifts[other_feature].join(
                    counts_df, spread_by=f"{feature}_key"
                )
                exposure *= col(f"{other_feature}_lift")
            lift = (F.sum("clicked") + prior_clicks) / (
                F.sum(exposure) * metrics["base_rate"] + prior_clicks
            )
            lifts[feature] = Lookup.of(
                exposure_df.groupBy(f"{feature}_key").agg(
                    lift.alias(f"{feature}_lift")
                ),
                [f"{feature}_key"],
            )
        return cls(metrics["base_rate"], lifts)

    def with_lifts(self, df: DataFrame) -> DataFrame:
        """Add ``referrer_lift`` and ``ad_id_lift`` to a DataFrame with ``referrer`` and ``ad_id`` columns."""
        joined_df = _with_null_safe_keys(df)
        for feature, other_feature in (REFERRER_AD_KEYS, REFERRER_AD_KEYS[::-1]):
            joined_df = (
                self.lifts[feature]
                .join(joined_df, "left", spread_by=other_feature)
                .drop(f"{feature}_key")
            )
        return joined_df.fillna(
            1.0, [f"{feature}_lift" for feature in REFERRER_AD_KEYS]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted click ``probability``, clipped to lie strictly between 0 and 1."""
        # Two large lifts can push the estimate above 1. Cap it, as overconfident errors are heavily penalized.
        max_probability = min(max(0.99, self.base_rate), 1 - _RATE_EPSILON)
        estimate = col("referrer_lift") * col("ad_id_lift") * self.base_rate
        probability = least(
            greatest(estimate, lit(_RATE_EPSILON)), lit(max_probability)
        )
        return self.with_lifts(df).select(*df.columns, probability.alias("probability"))


def split_by_recent_days(
    impressions_df: DataFrame, days: int
) -> tuple[DataFrame, DataFrame]:
    """Split impressions into (earlier, last ``days`` days of data). Rows with a null ``shown_at`` are dropped."""
    dated_df = impressions_df.where("shown_at IS NOT NULL").withColumn(
        "_day", unix_date(to_date("shown_at"))
    )
    materialized_df, metrics = materialize_with_metrics(
        dated_df, last_day=expr("coalesce(max(_day), 0)")
    )
    is_recent = col("_day") > metrics["last_day"] - days
    return materialized_df.where(~is_recent).drop("_day"), materialized_df.where(
        is_recent
    ).drop("_day")
