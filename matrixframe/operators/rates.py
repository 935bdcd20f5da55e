"""Per-key aggregations of flagged records. Both use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, struct


def rate_by_key(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Return ``hits``, ``total`` and ``rate`` per key. Only a flag of exactly "1" is a hit; all count in the total."""
    is_hit = col(flag_col).cast("string") == "1"
    counts = df.groupBy(*keys).agg(
        count_if(is_hit).alias("hits"), count("*").alias("total")
    )
    return counts.selectExpr("*", "hits / total AS rate")


def last_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
    default: str | float | None = None,
) -> DataFrame:
    """Return ``value_cols`` from each key's last record, plus ``n_records``. Nulls are replaced with ``default``.

    Records that tie on ``order_by`` must be exact duplicates.
    """
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    last_values = (
        coalesce(max_by(name, sort_key), lit(default)).alias(name)
        for name in value_cols
    )
    return df.groupBy(*keys).agg(*last_values, count("*").alias("n_records"))
