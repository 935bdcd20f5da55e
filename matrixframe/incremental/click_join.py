"""Incremental interval join of impressions to clicks in the following hour, over batches that arrive in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matrixframe.operators.clicks import IMPRESSION_ID
from matrixframe.plans.skew import MAX_BROADCAST_ROWS, HotKeys
from matrixframe.sources.keyed_table import RecordSet

HOUR_MICROS = 3_600_000_000

DAY_PARTITION_EXPR = f"time_us div {24 * HOUR_MICROS}"


class IncrementalClickJoin:
    """Stores both logs as deduplicated ``(impression_id, *detail_cols, time_us, is_click)`` records.

    ``detail_cols`` lists an impression's string columns, which are null for clicks. Records are partitioned by day and
    event type, and a batch reads only the days within an hour of its records.
    """

    def __init__(
        self, spark: SparkSession, path: str, detail_cols: Sequence[str]
    ) -> None:
        col_types = {
            IMPRESSION_ID: "bigint",
            **dict.fromkeys(detail_cols, "string"),
            "time_us": "bigint",
            "is_click": "boolean",
        }
        schema = ", ".join(map(" ".join, col_types.items()))
        self._records = RecordSet(
            spark,
            path,
            schema,
            tuple(col_types),
            f"2 * ({DAY_PARTITION_EXPR}) + int(is_click)",
        )

    def add(
        self, version: int, records: DataFrame, how: str
    ) -> tuple[DataFrame, DataFrame]:
        """Store a batch, and return its new impressions and the join matches involving a new impression or click.

        An 'inner' join returns impressions with the click's ``clicked_us``; 'left_semi' returns only the impressions.
        """
        new_records = self._records.add(version, records)
        impressions = new_records.where("NOT is_click")
        clicks = new_records.where("is_click")
        joined = _join_within_hour(
            impressions,
            self._partners(impressions, HOUR_MICROS, version).where("is_click"),
            how,
        )
        if version > 0:
            prior_impressions = self._partners(clicks, -HOUR_MICROS, version - 1).where(
                "NOT is_click"
            )
            joined = joined.union(_join_within_hour(prior_impressions, clicks, how))
        return impressions, joined

    def _partners(self, records: DataFrame, offset_us: int, as_of: int) -> DataFrame:
        bounds_expr = f"explode(array(time_us, time_us + {offset_us})) AS time_us"
        return self._records.near(
            records.selectExpr(bounds_expr, "NOT is_click AS is_click"), as_of
        )


def _join_within_hour(impressions: DataFrame, clicks: DataFrame, how: str) -> DataFrame:
    """Join impressions to clicks in the following hour, using id and hour bucket as the join key and salting hot keys."""
    hour_expr = f"time_us div {HOUR_MICROS}"
    bucketed = impressions.selectExpr("*", f"{hour_expr} AS hour", "hash(*) AS spread")
    hot_keys = HotKeys.measure(bucketed, [IMPRESSION_ID, "hour"])
    probes = clicks.selectExpr(
        IMPRESSION_ID,
        "time_us AS clicked_us",
        f"explode(array({hour_expr} - 1, {hour_expr})) AS hour",
    )
    probes = hot_keys.replicate(probes).withColumnsRenamed(
        {key: f"probed_{key}" for key in hot_keys.join_keys}
    )
    # Choose the join strategy explicitly: based on the clicks' compressed size, Spark would broadcast millions of rows.
    probes = probes.hint(
        "broadcast" if 2 * clicks.count() <= MAX_BROADCAST_ROWS else "merge"
    )
    key_condition = " AND ".join(f"{key} = probed_{key}" for key in hot_keys.join_keys)
    condition = expr(
        f"{key_condition} AND clicked_us BETWEEN time_us AND time_us + {HOUR_MICROS}"
    )
    joined = hot_keys.scatter(bucketed, spread_by="spread").join(probes, condition, how)
    return joined.select(
        *impressions.columns, *(["clicked_us"] if how == "inner" else [])
    )
