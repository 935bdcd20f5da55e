"""Writers for tab-separated text and Parquet. All of them fail if the output directory already exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from matrixframe.functions.text import NULL_FIELD, TAB, format_numbers
from matrixframe.plans.sizing import MAX_TASKS, get_shuffle_partition_count
from matrixframe.session import get_child_session, bind_to_session


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(
    df: DataFrame,
    path: str,
    line_expr: Column,
    order: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Write one text line per row, partitioned into subdirectories by ``partition_by``.

    With ``order``, each directory is sorted by those columns, both within files and across files in name order. The
    columns should identify rows uniquely to avoid a skewed sort. Without it, the existing partitioning is kept.
    """
    # Number formatting and file creation are expensive per byte, so use all cores even for a small output.
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    if get_shuffle_partition_count(df.sparkSession) > MAX_TASKS:
        settings["spark.sql.shuffle.partitions"] = str(MAX_TASKS)
    ordered = df.orderBy(*partition_by, *order) if order else df
    lines = bind_to_session(
        ordered.select(*partition_by, line_expr.alias("line")),
        get_child_session(df.sparkSession, settings),
    )
    lines.write.option("maxRecordsPerFile", 0).partitionBy(*partition_by).text(
        path, lineSep="\n"
    )


def write_keyed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    value: str,
    order: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``key<TAB>value`` lines, sorted by ``keys`` unless ``order`` is given. Nulls are written as ``\\N``."""
    fields = [
        coalesce(col(name).cast("string"), lit(NULL_FIELD)) for name in [*keys, value]
    ]
    write_lines(
        df,
        path,
        concat_ws(TAB, *fields),
        keys if order is None else order,
        partition_by,
    )


def write_matrix(
    df: DataFrame,
    path: str,
    indexed: bool = False,
    partition_by: Sequence[str] = (),
    presorted: bool = False,
) -> None:
    """Write a Rows DataFrame as text, one row per line in ascending ``i``, prefixed with the index if ``indexed``.

    Set ``presorted`` to skip the sort when the partitions are already in that order.
    """
    formatted_values = format_numbers("vec")
    line_expr = (
        concat_ws(TAB, col("i").cast("string"), formatted_values)
        if indexed
        else formatted_values
    )
    write_lines(df, path, line_expr, () if presorted else ["i"], partition_by)
