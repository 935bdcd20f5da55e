"""Column expressions for UTC timestamps stored as ``TIMESTAMP_NTZ``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since the Unix epoch. Unlike a cast to ``TIMESTAMP``, this ignores the session time zone."""
    return expr(
        f"bigint(cast(`{timestamp_col}` - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6)) * 1000000)"
    )
