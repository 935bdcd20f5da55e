"""Tests for the text file validation, line ending repair and solver jobs. Incorrect and corrupt files are synthetic."""

import numpy as np
import pytest
from numpy.linalg import norm

from matrixframe import cli
from matrixframe.jobs import (
    line_endings,
    matrix_files,
    packed_files,
    result_checks,
    vector_files,
)
from matrixframe.solvers import linear_systems
from tests.support import (
    to_tsv_lines,
    to_numpy,
    collect_sorted_tuples,
    write_files,
    read_output_lines,
    read_output_matrix,
)


def build_paths(base_dir, *names):
    return [str(base_dir / name) for name in names]


def test_compare_files_reports_mismatched_and_missing_cells(spark, tmp_path):
    write_files(tmp_path, {"actual": ["1\t2.5"], "expected": ["1.000001\t2\t0"]})
    result = result_checks.compare_matrix_files(
        spark, *build_paths(tmp_path, "actual", "expected", "out")
    )
    mismatches_df = spark.read.parquet(str(tmp_path / "out/result")).drop("file_name")
    assert collect_sorted_tuples(mismatches_df) == [
        (0, 0, 1, 2.5, 2.0),
        (0, 0, 2, None, 0.0),
    ]
    assert collect_sorted_tuples(result.failures) == [
        (0, "test_out.csv", 2, 1, 0, 1, 0.5, False)
    ]


def test_compare_directories_detects_swapped_files(spark, tmp_path):
    write_files(tmp_path, {"right/ma.csv": ["1"], "right/mb.csv": ["2"]})
    write_files(tmp_path, {"swapped/ma.csv": ["2"], "swapped/mb.csv": ["1"]})
    assert cli.main(["compare", *build_paths(tmp_path, "right", "right", "out1")]) == 0
    assert (
        cli.main(["compare", *build_paths(tmp_path, "swapped", "right", "out2")]) == 1
    )


def test_keyed_product_output_is_validated_against_dense_matrix(spark, tmp_path):
    packed = ["1\t2\t5\t7", "1\t2\t6\t8", "3\t4\t5\t7", "3\t4\t6\t8"]
    write_files(
        tmp_path,
        {
            "in": packed,
            "grid": ["19\t22", "43\t50"],
            "flipped": ["19\t43", "22"],
            "dot": ["2.8e+01"],
        },
    )
    packed_files.packed_product(spark, *build_paths(tmp_path, "in", "product"))
    vector_files.dot_product(spark, *build_paths(tmp_path, "in", "sum"))

    def run_check(actual, expected):
        result = result_checks.check_keyed_output(
            spark, *build_paths(tmp_path, actual, expected, f"{expected}.out")
        )
        return collect_sorted_tuples(result.rows)

    assert run_check("product/result", "grid") == [(0, 4, 4, 0, 0, None, True)]
    assert run_check("product/result", "flipped") == [(0, 3, 4, 0, 2, 1, False)]
    assert run_check("sum/result", "dot") == [(0, 1, 1, 0, 0, None, True)]


def test_repaired_files_multiply_correctly_and_valid_files_are_not_copied(
    spark, tmp_path
):
    contents = {
        "ma.csv": ["\ufeff1\t2\r", "3\t4\r"],
        "mb.csv": ["5\t6\r7\t8\r\r"],
        "sound": ["x", "\ufeffy"],
    }
    write_files(tmp_path / "in", contents)
    report_df = line_endings.repair_line_endings(
        spark, *build_paths(tmp_path, "in", "plain")
    ).rows
    assert collect_sorted_tuples(report_df.drop("job_id")) == [
        ("ma.csv", 2, 0, True, 2, 8, True),
        ("mb.csv", 1, 2, False, 3, 9, True),
        ("sound", 0, 0, False, 2, 7, False),
    ]
    repaired_files = {
        path.name: read_output_lines(path)
        for path in (tmp_path / "plain/result/job_id=0").iterdir()
    }
    assert repaired_files == {
        "file_name=ma.csv": ["1\t2", "3\t4"],
        "file_name=mb.csv": ["5\t6", "7\t8", ""],
    }
    product = matrix_files.dense_product(
        spark, *build_paths(tmp_path, "plain/result", "product")
    )
    assert to_numpy(product.rows).tolist() == [[19, 22], [43, 50]]


@pytest.mark.parametrize("side", [1_024, 4])
def test_dense_solve_solves_nonsingular_systems_and_reports_failures(
    spark, tmp_path, monkeypatch, side
):
    monkeypatch.setattr(linear_systems, "SIDE", side)
    rng = np.random.default_rng(0)
    u, _, v = np.linalg.svd(rng.normal(size=(9, 9)))
    nonsingular = [
        rng.uniform(-5, 5, (14, 14)),
        np.eye(11)[::-1],
        u * np.geomspace(1, 1e-8, 9) @ v,
        np.eye(1) / 1e200,
    ]
    invalid = [
        np.zeros((5, 5)),
        u[:, :8] @ v[:8],
        np.ones((2, 3)),
        np.array([[np.inf]]),
    ]
    systems = [(a, rng.uniform(-5, 5, (a.shape[1], 6))) for a in nonsingular + invalid]
    for job_id, (a, b) in enumerate(systems):
        write_files(
            tmp_path / f"in/job_id={job_id}",
            {"ma.csv": to_tsv_lines(a), "mb.csv": to_tsv_lines(b)},
        )

    result = matrix_files.dense_solve(spark, *build_paths(tmp_path, "in", "out"))
    assert collect_sorted_tuples(result.failures) == [
        (4, "singular"),
        (5, "singular"),
        (6, "not square"),
        (7, "not finite"),
    ]
    assert result.rows.count() == 6 * sum(map(len, nonsingular))
    for job_id, (a, b) in enumerate(systems[:4]):
        solution = read_output_matrix(tmp_path / f"out/result/job_id={job_id}")
        assert norm(a @ solution - b) <= 1e-13 * norm(a, 1) * norm(solution, 1)
