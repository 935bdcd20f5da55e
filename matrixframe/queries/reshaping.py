"""Queries that change a matrix's layout or shape."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.operators import reshape
from matrixframe.operators.cleaning import sum_duplicate_entries
from matrixframe.operators.layouts import to_entries, to_sparse_rows
from matrixframe.operators.vectors import columns
from matrixframe.plans.workspace import resolve_output_path
from matrixframe.queries.inputs import (
    DENSE_MATRICES_SQL,
    SPARSE_MATRICES_SQL,
    load_dense_matrix,
    load_dense_records,
    load_sparse_matrix,
)
from matrixframe.sources.sinks import write_table
from matrixframe.sources.tables import read_table


def matrix_column_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two columns of X as a pair of vectors."""
    return columns(load_dense_records(spark, data_dir, "X"), x=0, y=1).dropDuplicates(
        ["i"]
    )


MATRIX_COLUMN_PAIR_SQL = (
    f"WITH {DENSE_MATRICES_SQL} SELECT i, vec[1] AS x, vec[2] AS y FROM x_rows"
)


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored rows and explode them into entries tagged by matrix name. Values are not validated."""
    rows_df = read_table(spark, data_dir, "matrix_rows").dropDuplicates(
        ["matrix_name", "i"]
    )
    return to_entries(rows_df.select("matrix_name", "i", "vec"))


ROWS_TO_CELLS_SQL = """
SELECT matrix_name, i, unnest(range(len(vec))) AS j, unnest(vec) AS v FROM (SELECT DISTINCT * FROM matrix_rows)
"""


def cells_to_rows(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write A as one sorted sparse record per row, and return each entry with its position in that record."""
    output = resolve_output_path(spark, output_path, "sparse-rows")
    rows_df = write_table(
        to_sparse_rows(load_sparse_matrix(spark, data_dir, "A")), output
    )
    entries_df = rows_df.selectExpr(
        "i",
        "size(cols) AS row_size",
        "posexplode(arrays_zip(cols, vals)) AS (slot, cell)",
    )
    return entries_df.selectExpr(
        "i", "slot", "cell.cols AS j", "cell.vals AS v", "row_size"
    )


CELLS_TO_ROWS_SQL = f"""
WITH {SPARSE_MATRICES_SQL}
SELECT i, (row_number() OVER (PARTITION BY i ORDER BY j) - 1)::INT AS slot, j, v,
       (count(*) OVER (PARTITION BY i))::INT AS row_size
FROM a
"""


def dense_transpose(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the few, very wide rows of ``X.T`` in chunks sorted by row and column, and return its entries."""
    output = resolve_output_path(spark, output_path, "transpose")
    chunks_df = reshape.transpose_in_strips(
        load_dense_matrix(spark, data_dir, "X")
    ).orderBy("i", "j0")
    stored_df = write_table(chunks_df, output)
    return stored_df.selectExpr("*", "posexplode(cols) AS (k, j)").selectExpr(
        "i", "j", "vals[k] AS v"
    )


DENSE_TRANSPOSE_SQL = f"WITH {DENSE_MATRICES_SQL} SELECT x.j AS i, x.i AS j, v FROM x"


def sparse_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose A by swapping the row and column indices of its stored entries."""
    return reshape.transpose(
        sum_duplicate_entries(load_sparse_matrix(spark, data_dir, "A"))
    )


SPARSE_TRANSPOSE_SQL = f"WITH {SPARSE_MATRICES_SQL} SELECT a.j AS i, a.i AS j, v FROM a"


def repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of X with each row repeated three times consecutively."""
    return to_entries(
        reshape.repeat_rows(load_dense_matrix(spark, data_dir, "X"), count=3)
    )


REPEAT_ROWS_SQL = (
    f"WITH {DENSE_MATRICES_SQL} SELECT 3 * i + unnest(range(3)) AS i, j, v FROM x"
)


def tile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of X tiled three times vertically. Rows with a negative index are dropped."""
    return to_entries(
        reshape.tile_rows(
            load_dense_matrix(spark, data_dir, "X").where("i >= 0"), count=3
        )
    )


TILE_ROWS_SQL = f"""
WITH {DENSE_MATRICES_SQL} SELECT unnest(range(3)) * (SELECT max(i) + 1 FROM x) + i AS i, j, v FROM x WHERE x.i >= 0
"""


def stack_side_by_side(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the entries of X and Y stacked horizontally. Unmatched row indices are written to a report instead."""
    output = resolve_output_path(spark, output_path, "unmatched-rows")
    unmatched_df = reshape.unmatched_rows(
        load_dense_records(spark, data_dir, "X"),
        load_dense_records(spark, data_dir, "Y"),
    )
    write_table(unmatched_df, output)
    x = load_dense_matrix(spark, data_dir, "X")
    y = load_dense_matrix(spark, data_dir, "Y")
    return to_entries(reshape.hstack(x, y, strict=False))


STACK_SIDE_BY_SIDE_SQL = f"""
WITH {DENSE_MATRICES_SQL}
SELECT i, j, v FROM x SEMI JOIN y_rows USING (i) UNION ALL SELECT i, j + 32, v FROM y SEMI JOIN x_rows USING (i)
"""


def stack_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of X and Y stacked vertically. Rows with a negative index are dropped."""
    x = load_dense_matrix(spark, data_dir, "X")
    y = load_dense_matrix(spark, data_dir, "Y")
    return to_entries(reshape.vstack(x.where("i >= 0"), y.where("i >= 0")))


STACK_BELOW_SQL = f"""
WITH {DENSE_MATRICES_SQL}
SELECT i, j, v FROM x WHERE i >= 0
UNION ALL SELECT i + (SELECT coalesce(max(i) + 1, 0) FROM x WHERE i >= 0), j, v FROM y WHERE i >= 0
"""
