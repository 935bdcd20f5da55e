"""Clean raw stored records into valid matrices for the other operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from matrixframe.functions.numeric import all_finite, is_finite


def filter_finite_rows(rows: DataFrame, width: int) -> DataFrame:
    """Keep the Rows whose ``vec`` has exactly ``width`` elements, all finite."""
    return rows.where((size("vec") == width) & all_finite("vec"))


def filter_finite_entries(entries: DataFrame) -> DataFrame:
    """Keep the Entries, or Vector components, whose ``v`` is finite."""
    return entries.where(is_finite("v"))


def sum_duplicate_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the Entries that share a cell. Cells that sum to 0 are kept as explicit zeros."""
    return entries.groupBy(*by, "i", "j").agg(F.sum("v").alias("v"))
