"""Small edge-case tables for tests. All data is synthetic, including the malformed text and the URLs."""

import datetime as dt
from collections.abc import Mapping
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from matrixframe.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}

# A Sunday with a DST transition: clocks in some time zones skip from 02:00 to 03:00.
START_TIME = dt.datetime(2025, 3, 9, 1, 30)


def at(**offset: float) -> dt.datetime:
    """Return the timestamp at the given offset from START_TIME."""
    return START_TIME + dt.timedelta(**offset)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every table and return the directory path. Tables with no rows provided are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate shuffled edge-case rows for every table."""
    rng = np.random.default_rng(0)
    tables = {
        **_make_line_tables(),
        **_make_dense_tables(rng),
        **_make_sparse_tables(rng),
        **_make_log_tables(rng),
    }
    return {
        name: [rows[n] for n in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def _number_lines(lines_by_file: Mapping[tuple, list[str]]) -> list[tuple]:
    return [
        (*file_key, 5_000 * n, line)
        for file_key, lines in lines_by_file.items()
        for n, line in enumerate(lines)
    ]


def _make_line_tables() -> dict[str, list[tuple]]:
    vector_files = {
        (1,): ["0.1\t4", "3\t5", "4\t4", "4\t4"],
        (2,): [" +2. \t.5e1\textra", "1E+1\t-1e-1\t\t"],
        (3,): ["NaN\t1", "1\t1"],
        (4,): ["-Infinity\t2", "1\t1"],
        (-5,): [
            "1\t2",
            "",
            "# note",
            "nan\t1",
            "1,5\t2",
            "1d\t2",
            "0x1p3\t1",
            "1\t2\r",
            "−1\t2",
            "１\t2",
        ],
        (6,): ["7"],
        (7,): ["# only a comment", "  "],
        (8,): ["INF\t2 # any case", "1\t3", "\t"],
    }
    packed_files = {
        (1, "input.csv"): ["1\t2\t5\t7", "1\t2\t6\t8", "3\t4\t5\t7", "3\t4\t6\t8"],
        (2, "b 2%+.csv"): ["1\t2\t3\t4\té\U0001f600", "1\t1\t1\t1\t\t"],
        (2, "B.csv"): ["NaN\t1\t0\t1", "Infinity\t1\t2\t1"],
        (3, "007"): ["", "x", "2\t3\t\r", "2\t3", "2\t3"],
        (3, "_hidden"): ["4\t5"],
        (3, ""): ["6\t7"],
        (4, "input.csv"): ["1\t2", "\t5", "1\t2\tx\t3"],
        (5, "input.csv"): ["3\t3"],
    }
    matrix_files = {
        (1, "ma.csv"): ["# header", "1\t2", "", " 3\t4 # note"],
        (1, "mb.csv"): ["1\t0\t2", "0\t3\t-1"],
        (1, "notes.txt"): ["a\tb", "c"],
        (2, "ma.csv"): ["0\t1", "-inf\t1"],
        (2, "mb.csv"): ["NA\t1", "\t2"],
        (3, "ma.csv"): ["1\t2", "3"],
        (3, "mb.csv"): ["1", "2"],
        (4, "ma.csv"): ["1\t2\t3"],
        (4, "mb.csv"): ["1", "2"],
        (5, "ma.csv"): ["2"],
        (5, "mb.csv"): ["# hollow"],
        (6, "MA.CSV"): ["1"],
    }
    indexed_files = {
        (1, "ma.csv"): [
            "1\t3\t4",
            "0\t1\t2\t",
            "0\t1\t2",
            "999999999999999999\t1\t0\t5",
            "7\t2",
        ],
        (1, "mb_0.csv"): ["0\t5", "5\t1\t1\t1\t1"],
        (1, "MA.CSV"): ["001\t7\t8\t 9 "],
        (2, "ma.csv"): [
            "0\t1e999",
            "-1\t2",
            "1.0\t2",
            " 1\t2",
            "3",
            "",
            "1\tNaN",
            "1\t\t2",
            "1234567890123456789\t1",
        ],
        (2, "mb.csv"): ["0\t1"],
        (3, "ma.csv"): ["0\t1", "1\t0\t0"],
        (3, "mb.csv"): ["1\t4\t5"],
    }
    flag_files = {
        (1,): ["a\tad\t1", "a\tad\t0", "a\tad\tx", "", "1", "\t", "a\t\t1", "A\tad\t1"],
        (2,): [
            "a\tad\t\U0001f600",
            "a\tad\t1 ",
            "a\tad1",
            "b\t１",
            "é\t1",
            "é\t0",
            "c\t1\r",
        ],
    }
    expected_files = {
        (1, "test_out.csv"): ["# header", "1\t2\r", " 3\tnan \r\r"],
        (1, "other.csv"): ["5\t6\t", "a\rb"],
        (2, "test_out.csv"): ["inf"],
        (3, "test_out.csv"): ["\r"],
        (4, "only.csv"): ["\ufeff"],
    }
    grid_files = {
        (1, "test_out.csv"): ["1.000001\t2", "3\tNaN"],
        (1, "other.csv"): ["\ufeff\ufeff5\t6.5", "\ufeff7", "0"],
        (2, "test_out.csv"): ["-Infinity"],
        (2, "TEST_OUT.CSV"): ["\ufeffinf"],
    }
    keyed_files = {
        (1, "part-r-00000"): ["1.0E1\tNaN", "0.0\t1\r", "8.0\t3"],
        (1, "part-r-00001"): ["# note", "-0.0\t2"],
        (2, "part-r-00000"): [
            "key\tvalue",
            "1.0\t2",
            "1.0\tinf",
            "1.0",
            "1\t2\t3",
            "inf\t1",
        ],
        (5, "part-r-00000"): [""],
    }
    tables = {
        "vector": vector_files,
        "packed": packed_files,
        "matrix": matrix_files,
        "indexed": indexed_files,
        "flag": flag_files,
    }
    tables |= {"expected": expected_files, "grid": grid_files, "keyed": keyed_files}
    return {f"{name}_lines": _number_lines(files) for name, files in tables.items()}


def _make_dense_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    def sample_vector(size: int) -> list[float]:
        return list(rng.integers(-4096, 4096, size) / 1024)

    def make_invalid_vectors(size: int) -> list[list | None]:
        return [
            None,
            [],
            sample_vector(size - 1),
            sample_vector(size + 1),
            *(
                [*sample_vector(size - 1), invalid]
                for invalid in (None, nan, inf, -inf)
            ),
        ]

    rows, duplicate_vec = [], sample_vector(32)
    for name, indices in (
        ("X", range(-3, 60)),
        ("Y", range(-1, 70, 2)),
        ("x", range(2)),
    ):
        rows += [(i, name, sample_vector(32)) for i in indices]
        rows += [
            (100 + n, name, vec)
            for n, vec in enumerate(
                [*make_invalid_vectors(32), [0.0] * 32, *[duplicate_vec] * 14]
            )
        ]
        rows += [(10**12, name, sample_vector(32))]
    weights = [("W", k, sample_vector(10)) for k in range(3, 34)] + [
        ("W", 0, sample_vector(4)),
        ("W", 1, [nan, None, *sample_vector(10)]),
    ]
    weights += [
        ("W", -1, sample_vector(10)),
        ("P", 0, sample_vector(32)),
        ("P", 5, duplicate_vec),
        ("P", 6, [0.0] * 32),
        ("P", 7, sample_vector(3)),
    ]
    components = [
        (i, name, v)
        for name in ("x", "y", "target")
        for i, v in enumerate([*sample_vector(40), None, nan, inf, 0.0], -2)
    ]
    components += [(70, "x", 2.0), (71, "y", 3.0)]
    duplicate_embedding = sample_vector(64)
    embeddings = enumerate(
        [
            *(sample_vector(64) for _ in range(12)),
            *make_invalid_vectors(64),
            [0.0] * 64,
            *[duplicate_embedding] * 8,
        ],
        -4,
    )
    return {
        "matrix_rows": rows + rows[::5],
        "weight_rows": weights,
        "vector_cells": components + components[::4],
        "embeddings": list(embeddings),
    }


def _make_sparse_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    def sample_cells(operand: str) -> list[tuple]:
        coords = (
            rng.integers(-2, 40, (70, 2)).tolist()
            + [[i, 7] for i in range(30)]
            + [[7, j] for j in range(25)]
        )
        cells = [(operand, i, j, rng.integers(-4096, 4096) / 1024) for i, j in coords]
        edge_cases = [
            (50, 51, 1.5),
            (50, 51, -1.5),
            (52, 7, 0.0),
            (10**12, 3, 1.0),
            (3, 10**12, 2.0),
        ]
        invalid_cells = [
            (3, 4, None),
            (60, 60, nan),
            (61, 5, inf),
            (5, 62, -inf),
            (63, 63, None),
        ]
        return (
            cells
            + cells[:9]
            + [(operand, *cell) for cell in edge_cases + invalid_cells]
        )

    a_cells = sample_cells("A")
    modified_a_cells = [("A2", i, j, v) for _, i, j, v in a_cells[4:]]
    modified_a_cells += [("A2", 20, 3, 1.0), ("A2", 21, 7, 1e-12), ("A2", 80, 90, 1.0)]
    changes = [
        ("A", 0, 7, 1.0, 5),
        ("A", 0, 7, 2.0, 1),
        ("A", 1, 7, 3.0, 2),
        ("A", 1, 7, None, 2),
        ("A", 52, 7, nan, 0),
        ("A", 90, 7, 0.0, 0),
        ("A", 91, 91, None, 0),
        ("B", 7, 3, inf, 0),
        ("B", 7, 99, 2.5, 0),
        ("C", 0, 0, 1.0, 0),
    ]
    updates = [
        (n, *change[:4], at(hours=change[4])) for n, change in enumerate(changes)
    ]
    line_items = [
        (1, 1, 2.0, 0.5),
        (1, 1, 2.0, 0.5),
        (1, 2, -4.0, None),
        (None, 1, 1.0, 0.25),
        (2, None, 1.0, nan),
    ]
    return {
        "matrix_cells": a_cells
        + modified_a_cells
        + sample_cells("B")
        + [("a", 0, 0, 1.0), ("hollow", 1, 1, nan)],
        "cell_updates": updates + updates[:3],
        "lineitem": line_items
        + [
            (2, 1, nan, 0.1),
            (2, 3, 1.0, 0.1),
            (2, 4, 1.0, 0.1),
            (3, 9, 1.0, 0.1),
            (3, 5, 3.0, 0.0),
        ],
        "part": [
            (1, 10, 1.5),
            (2, 10, 1.5),
            (3, None, 2.0),
            (4, 20, inf),
            (5, 30, -1.0),
        ],
    }


def _make_log_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    referrers = ["https://a.example", "https://A.example", "", None, "tab\there"]
    ad_ids = ["ad-1", "ad-～", "ad-\U0001f600", "", None]
    impressions, clicks = [], []
    for impression_id in range(400):
        impression_time = at(minutes=int(rng.integers(0, 14_000)))
        impressions.append(
            (
                impression_id,
                referrers[rng.integers(5)],
                ad_ids[rng.integers(5)],
                impression_time,
                impression_time,
            )
        )
        if rng.random() < 0.3:
            click_time = impression_time + dt.timedelta(
                seconds=rng.uniform(-100, 5_000)
            )
            clicks.append((impression_id, click_time, click_time))
    impressions += [
        (None, "https://a.example", "ad-1", START_TIME, START_TIME),
        (500, "https://a.example", "ad-gone", START_TIME, START_TIME),
        (500, "https://b.example", "ad-1", at(days=1), at(days=9)),
        (501, None, None, None, START_TIME),
        (502, "https://a.example", "ad-1", at(minutes=45), at(minutes=45, hours=24)),
        (502, "https://a.example", "ad-1", at(minutes=45), START_TIME),
        (502, "https://a.example", "ad-1", at(days=8), at(days=8)),
        (503, "https://a.example", "ad-1", START_TIME, at(hours=24, microseconds=1)),
    ]
    clicks += [
        (None, START_TIME, START_TIME),
        (999, START_TIME, START_TIME),
        (500, None, START_TIME),
        (501, START_TIME, START_TIME),
        (503, START_TIME, START_TIME),
    ]
    boundary_times = (
        at(minutes=45),
        at(minutes=105),
        at(minutes=105, microseconds=1),
        at(days=8),
    )
    clicks += [(502, time, time) for time in boundary_times]
    clicks += [(399, at(days=-3), at(days=-8))]
    return {
        "impression_log": [(n, *row) for n, row in enumerate(impressions)],
        "click_log": clicks + clicks[::6],
    }
