"""Shared test data builders and assertion helpers."""

import io
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matrixframe.operators.layouts import to_entries
from matrixframe.sources.tables import SCHEMAS

ENTRIES_SCHEMA = "i bigint, j bigint, v double"


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table,
    rtol: float = 1e-9,
    atol: float = 1e-11,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=rtol, atol=atol, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so that scanning it does not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def rows_of(
    spark: SparkSession, matrix, indices: Iterable[int] | None = None
) -> DataFrame:
    """Convert a matrix to a DataFrame in the Rows layout (i, vec)."""
    indices = range(len(matrix)) if indices is None else indices
    return make_df(
        spark,
        "i bigint, vec array<double>",
        [(int(i), list(row)) for i, row in zip(indices, matrix)],
    )


def entries_of(spark: SparkSession, matrix) -> DataFrame:
    """Convert a matrix's nonzero cells to a DataFrame in the Entries layout (i, j, v)."""
    cells = [(i, j, float(v)) for (i, j), v in np.ndenumerate(np.asarray(matrix)) if v]
    return make_df(spark, ENTRIES_SCHEMA, cells)


def to_numpy(df: DataFrame, shape: tuple[int, int] | None = None) -> np.ndarray:
    """Convert a Rows or Entries DataFrame to a NumPy matrix. Cell coordinates must be unique."""
    cells = (to_entries(df) if "vec" in df.columns else df).toArrow()
    i, j, v = (cells[name].to_numpy() for name in "ijv")
    assert len(set(zip(i, j))) == len(v), "a cell appears twice"
    matrix = np.zeros(shape or (i.max() + 1, j.max() + 1))
    matrix[i, j] = v
    return matrix


def make_skewed_sparse_matrix(size: int, seed: int) -> np.ndarray:
    """Generate a sparse square matrix of small integer values in which row 1 and column 1 are dense."""
    rng = np.random.default_rng(seed)
    values = rng.choice([-3.0, -2.0, -1.0, 1.0, 2.0, 3.0], (size, size))
    nonzero_mask = rng.random((size, size)) < 3 / size
    nonzero_mask[1, :] = nonzero_mask[:, 1] = True
    return values * nonzero_mask


def write_files(base_dir: Path, contents: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of relative path to lines, and return the base directory."""
    for relative_path, lines in contents.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(base_dir)


def to_tsv_lines(matrix) -> list[str]:
    """Format a matrix as tab-separated lines."""
    return ["\t".join(f"{v:.18e}" for v in row) for row in matrix]


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a directory's part files, in file name order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def read_output_matrix(output_dir: Path) -> np.ndarray:
    """Parse a directory's tab-separated part files into a NumPy matrix."""
    return np.array(
        [
            [float(field) for field in line.split("\t")]
            for line in read_output_lines(output_dir)
        ]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))
