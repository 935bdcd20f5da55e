"""Ad recommendations per referrer, based on a factorization of the referrer-by-ad click-through rate matrix."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, expr, lit

from matrixframe.functions.arrow import to_list_array, to_matrix
from matrixframe.functions.numeric import hashed_uniform, weighted_vector_sum
from matrixframe.operators.clicks import REFERRER_AD_KEYS
from matrixframe.operators.neighbors import top_inner_products
from matrixframe.plans.skew import HotKeys
from matrixframe.plans.workspace import materialize
from matrixframe.solvers.click_model import ClickModel
from matrixframe.solvers.pinned import IterationState


class RateFactors(NamedTuple):
    """Factor Rows for referrers and ads. The inner product of a pair is its predicted click-through rate."""

    referrers: DataFrame
    ads: DataFrame


def factorize_rates(
    rates: DataFrame,
    rank: int = 4,
    penalty: float = 12.0,
    passes: int = 3,
    seed: int = 0,
) -> RateFactors:
    """Factorize the observed click-through rates, weighted by impressions. Pairs with a null key are dropped.

    The first factor is the ``ClickModel`` baseline, which captures overall referrer and ad effects. Another ``rank``
    factors are fitted to its residuals by alternating least squares (ALS) and capture referrer-ad interactions.
    """
    observed_rates = rates.dropna(subset=REFERRER_AD_KEYS)
    baseline = ClickModel.fit(observed_rates)
    residual = (
        col("clicked")
        - expr("impressions * referrer_lift * ad_id_lift") * baseline.base_rate
    )
    residuals_df = materialize(
        baseline.with_lifts(observed_rates).withColumn("surplus", residual)
    )
    hot_keys = {key: HotKeys.measure(residuals_df, [key]) for key in REFERRER_AD_KEYS}
    states = {key: IterationState() for key in REFERRER_AD_KEYS}

    initial_vec = array(
        *(
            hashed_uniform(seed, "ad_id", lit(k), low=-0.3, high=0.3)
            for k in range(rank)
        )
    )
    factors = {
        "ad_id": residuals_df.select("ad_id").distinct().withColumn("vec", initial_vec)
    }
    for key, fixed_key in [("referrer", "ad_id"), ("ad_id", "referrer")] * passes:
        joined = hot_keys[fixed_key].join(
            residuals_df, factors[fixed_key].select(fixed_key, "vec"), spread_by=key
        )
        factors[key], _ = states[key].advance(
            _solve_als_step(joined, key, rank, penalty)
        )

    referrers, ads = (
        factors[key].select(
            col(key).alias("i"), array_prepend("vec", col("lift") * scale).alias("vec")
        )
        for key, scale in (("referrer", baseline.base_rate), ("ad_id", 1.0))
    )
    return RateFactors(referrers, ads)


def _solve_als_step(
    joined: DataFrame, key: str, rank: int, penalty: float
) -> DataFrame:
    """Solve one ridge regression per ``key`` value. The normal equations are sums, so hot keys combine map-side."""
    gram_exprs = ", ".join(
        f"sum(impressions * vec[{p}] * vec[{q}])"
        for p in range(rank)
        for q in range(rank)
    )
    normal_equations = joined.groupBy(key).agg(
        F.max(f"{key}_lift").alias("lift"),
        expr(f"array({gram_exprs}) AS gram"),
        weighted_vector_sum("surplus", "vec", rank).alias("target"),
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = to_matrix(batch["gram"]).reshape(-1, rank, rank) + penalty * np.eye(
                rank
            )
            solutions = np.linalg.solve(grams, to_matrix(batch["target"])[:, :, None])[
                :, :, 0
            ]
            yield batch.select([key, "lift"]).append_column(
                "vec", to_list_array(solutions)
            )

    return normal_equations.mapInArrow(
        solve_batches, f"{key} string, lift double, vec array<double>"
    )


def recommend_ads(rates: DataFrame, k: int) -> DataFrame:
    """Return ``(referrer, place, ad_id, predicted_rate)`` for the top ``k`` ads that each referrer has never shown."""
    rates = materialize(rates.dropna(subset=REFERRER_AD_KEYS))
    referrers, ads = factorize_rates(rates)
    top_ads = top_inner_products(
        referrers,
        ads,
        k,
        exclude=rates.selectExpr("referrer AS i", "ad_id AS neighbor"),
    )
    rate_expr = "least(greatest(score, 0d), 1d) AS predicted_rate"
    return top_ads.selectExpr("i AS referrer", "place", "neighbor AS ad_id", rate_expr)
