"""Streaming jobs over matrix rows and cell updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matrixframe.incremental.cell_store import MatrixEntryStore
from matrixframe.incremental.products import IncrementalVectorProduct
from matrixframe.operators.cleaning import filter_finite_rows
from matrixframe.operators.tall import partial_grams
from matrixframe.sources import files
from matrixframe.sources.keyed_table import KeyedTable
from matrixframe.streaming.runner import (
    StreamJob,
    commit_batches,
    deduplicate_within_batches,
)


def running_gram_matrices(rows: DataFrame, num_cols: int, folder: str) -> StreamJob:
    """Maintain the upper triangle of the Gram matrix for each ``matrix_name`` in ``grams``.

    Rows are deduplicated by index without a watermark, so the state holds one key for every distinct row seen.
    """
    spark = rows.sparkSession
    keys = ("matrix_name", "j1", "j2")
    schema = "matrix_name string, j1 bigint, j2 bigint, n_rows bigint, v double"
    table = KeyedTable(spark, files.join(folder, "grams"), schema, keys)
    row_key = ["matrix_name", "i"]
    new_rows = deduplicate_within_batches(
        filter_finite_rows(rows, num_cols), row_key
    ).dropDuplicates(row_key)
    partial_sums = (
        partial_grams(new_rows, ["matrix_name"])
        .where("i <= j")
        .withColumnsRenamed({"i": "j1", "j": "j2"})
    )
    totals = partial_sums.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("v").alias("v")
    )
    return StreamJob(
        spark, [commit_batches(totals, folder, "grams", table.commit)], table.read
    )


def running_vector_product(
    updates: DataFrame,
    initial_cells: DataFrame,
    vector: DataFrame,
    folder: str,
    operand: str = "A",
) -> StreamJob:
    """Maintain the product of one operand and a fixed Vector in ``product`` as cell updates arrive in any order.

    The matrix itself is stored in ``cells``. Each batch merges its updates there and recomputes the affected rows.
    """
    spark = updates.sparkSession
    store = MatrixEntryStore(spark, files.join(folder, "cells"))
    product = IncrementalVectorProduct(
        store, vector, files.join(folder, "product"), operand
    )
    store.load(initial_cells.where(col("operand") == operand))
    product.refresh()

    def commit_batch(batch_id: int, batch_df: DataFrame) -> bool:
        store.merge(batch_df, version=batch_id + 1)
        product.refresh()
        return True

    writer = commit_batches(
        updates.where(col("operand") == operand),
        folder,
        "product",
        commit_batch,
        mode="append",
    )
    return StreamJob(spark, [writer], product.table.read)
