"""End-to-end tests for the file-based jobs and the CLI. Malformed lines and logs are synthetic test data."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from matrixframe import cli
from matrixframe.jobs import (
    exports,
    indexed_files,
    matrix_files,
    packed_files,
    random_files,
    rate_files,
    vector_files,
)
from matrixframe.operators import dense
from tests.made_tables import START_TIME, write_rows
from tests.support import (
    count_spark_jobs,
    to_tsv_lines,
    to_numpy,
    collect_sorted_tuples,
    write_files,
    read_output_lines,
    read_output_matrix,
)

PACKED_LINES = ["1\t2\t5\t7", "1\t2\t6\t8", "3\t4\t5\t7", "3\t4\t6\t8"]
A = np.random.default_rng(0).uniform(-5, 5, (9, 6))
B = np.random.default_rng(1).uniform(-5, 5, (6, 7))


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def operand_files(tmp_path):
    contents = {"job_id=1/ma.csv": to_tsv_lines(A), "job_id=1/mb.csv": to_tsv_lines(B)}
    return write_files(
        tmp_path / "in",
        {**contents, "job_id=2/ma.csv": ["1\t2"], "job_id=2/mb.csv": ["1"]},
    )


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(dense, "_MIN_SIDE", 4)
    monkeypatch.setattr(dense, "_MAX_SIDE", 4)


def stop(*arguments, **options):
    raise RuntimeError("stopped")


def test_dot_product_fails_only_input_with_malformed_line(spark, tmp_path, out):
    inputs = {
        "job_id=1/v.txt": ["0.1\t4", "3\t5", "4\t4"],
        "job_id=2/v.txt": ["1\t1", ""],
    }
    result = vector_files.dot_product(
        spark, write_files(tmp_path / "in", inputs), str(out)
    )
    assert read_output_lines(out / "result/job_id=1") == ["1.0\t31.4"]
    assert not (out / "result/job_id=2").exists()
    assert not result.succeeded
    assert collect_sorted_tuples(result.failures) == [(2, "failed", 2, 1, None)]


def test_dot_product_and_expected_dot_agree_on_generated_vectors(spark, tmp_path, out):
    generated = random_files.random_vectors(
        spark, str(tmp_path / "data"), length=300, seed=7
    )
    pairs = read_output_matrix(tmp_path / "data/result")
    assert_array_equal(pairs, np.array(collect_sorted_tuples(generated.rows))[:, 1:])
    assert vector_files.dot_product(
        spark, str(tmp_path / "data/result"), str(out)
    ).succeeded
    assert vector_files.expected_dot(
        spark, str(tmp_path / "data/result"), str(tmp_path / "expected")
    ).succeeded
    assert_allclose(
        read_output_matrix(out / "result/job_id=0"), [[1.0, pairs[:, 0] @ pairs[:, 1]]]
    )
    assert_allclose(
        read_output_matrix(tmp_path / "expected/result/job_id=0"),
        [[pairs[:, 0] @ pairs[:, 1]]],
    )


def test_vector_load_quarantines_malformed_lines_with_file_and_line_number(
    spark, tmp_path, out
):
    vector_files.load_vector_files(
        spark, write_files(tmp_path / "in", {"v": ["2\t3", "2,3", "1\t1"]}), str(out)
    )
    assert collect_sorted_tuples(spark.read.parquet(str(out / "result"))) == [
        (0, "v", 0, 2, 3, 6),
        (0, "v", 2, 1, 1, 1),
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(out / "quarantine"))) == [
        (0, "v", 1, "2,3")
    ]


def test_packed_product_is_keyed_by_offset_and_interleaves_files(
    spark, tmp_path, out, as_if_large
):
    inputs = {
        "job_id=1/a": PACKED_LINES,
        "job_id=1/b": ["", "2\t2"],
        "job_id=2/a": ["1\t1", "x\t1"],
    }
    result = packed_files.packed_product(
        spark, write_files(tmp_path / "in", inputs), str(out)
    )
    assert read_output_lines(out / "result/job_id=1") == [
        "0\t19.0",
        "0\t0.0",
        "1\t4.0",
        "8\t22.0",
        "16\t43.0",
        "24\t50.0",
    ]
    assert not (out / "result/job_id=2").exists()
    assert collect_sorted_tuples(result.failures) == [(2, 1)]


def test_packed_cells_reports_incomplete_inputs(spark, tmp_path, out):
    inputs = {
        "job_id=1/a": PACKED_LINES[:1],
        "job_id=1/b": PACKED_LINES[1:],
        "job_id=2/a": PACKED_LINES[:3],
    }
    result = packed_files.packed_cells(
        spark, write_files(tmp_path / "in", inputs), str(out)
    )
    assert_array_equal(to_numpy(result.rows), [[19, 22], [43, 50]])
    assert collect_sorted_tuples(result.failures.select("job_id", "verdict")) == [
        (2, "not square")
    ]


def test_packed_load_preserves_position_of_malformed_line(spark, tmp_path, out):
    result = packed_files.load_packed_files(
        spark, write_files(tmp_path / "in", {"p": ["x\t1", "", "2\t3"]}), str(out)
    )
    assert collect_sorted_tuples(result.rows) == [(0, 1, [], []), (0, 2, [2], [3])]
    assert collect_sorted_tuples(spark.read.parquet(str(out / "quarantine"))) == [
        (0, "p", 0, "x\t1")
    ]


def test_matrix_load_reports_ragged_files(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", {"good": ["# note", "1\t2"], "ragged": ["1\t2", "3"]}
    )
    result = matrix_files.load_matrix_files(spark, input_dir, str(out))
    assert collect_sorted_tuples(result.rows) == [(0, "good", 0, [1, 2])]
    assert collect_sorted_tuples(result.failures) == [(0, "ragged", 1, 2)]


def test_dense_product_writes_matrix_and_reports_shape_mismatches(
    spark, operand_files, out, small_tiles
):
    result = matrix_files.dense_product(spark, operand_files, str(out))
    assert_allclose(read_output_matrix(out / "result/job_id=1"), A @ B)
    assert collect_sorted_tuples(result.failures) == [(2, 1, 2, 1, 1, "mismatch")]


def test_pack_operands_writes_every_row_column_pair_losslessly(
    spark, operand_files, out
):
    matrix_files.pack_operands(spark, operand_files, str(out))
    assert_array_equal(
        read_output_matrix(out / "result/job_id=1"),
        [[*row, *column] for row in A for column in B.T],
    )


def test_unpack_recovers_operands_and_reports_inconsistent_copies(spark, tmp_path, out):
    inputs = {
        "job_id=1/a": PACKED_LINES,
        "job_id=2/a": [*PACKED_LINES[:3], "3\t4\t6\t9"],
    }
    result = packed_files.unpack_operands(
        spark, write_files(tmp_path / "in", inputs), str(out)
    )
    assert collect_sorted_tuples(result.failures) == [(2, "inconsistent")]
    matrix_files.dense_product(spark, str(out / "result"), str(tmp_path / "product"))
    assert read_output_lines(tmp_path / "product/result/job_id=1") == [
        "19.0\t22.0",
        "43.0\t50.0",
    ]


@pytest.mark.parametrize(
    "names", [("d1/in.csv", "d2/in.csv"), ("part-00000", "part-00001")]
)
def test_packed_offsets_reset_per_file(spark, tmp_path, out, names):
    input_dir = write_files(
        tmp_path / "in", dict(zip(names, [["1\t2", "3\t4"], ["5\t6"]]))
    )
    cells_df = packed_files.packed_product(spark, input_dir, str(out)).rows
    assert collect_sorted_tuples(cells_df) == [
        (0, names[0], 0, 2),
        (0, names[0], 4, 12),
        (0, names[1], 0, 30),
    ]


def test_join_parts_flag_concatenates_packed_part_files(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", {"part-00000": ["1\t2", "3\t4"], "part-00001": ["5\t6"]}
    )
    assert cli.main(["packed-product", input_dir, str(out), "--join-parts"]) == 0
    assert read_output_lines(out / "result/job_id=0") == [
        "0\t2.0",
        "4\t12.0",
        "8\t30.0",
    ]


def test_text_file_products_stay_within_spark_job_limit(
    spark, tmp_path, operand_files, out
):
    left_dir, right_dir = (
        write_files(tmp_path / name, {name: ["0\t1\t2", "1\t3\t4"]})
        for name in ("ma.csv", "mb.csv")
    )
    assert (
        count_spark_jobs(
            spark,
            lambda: indexed_files.indexed_product(spark, left_dir, right_dir, str(out)),
        )
        <= 22
    )
    assert (
        count_spark_jobs(
            spark,
            lambda: matrix_files.dense_product(spark, operand_files, f"{out}-dense"),
        )
        <= 20
    )


def test_generated_matrices_pass_cross_check(spark, tmp_path, out):
    generated = random_files.random_matrices(spark, str(tmp_path / "data"))
    a, b = (
        read_output_matrix(tmp_path / "data/result" / name)
        for name in ("ma.csv", "mb.csv")
    )
    assert_array_equal(a, to_numpy(generated.rows.where("operand = 'A'")))
    result = matrix_files.cross_check_product(
        spark, str(tmp_path / "data/result"), str(out)
    )
    assert_allclose(
        collect_sorted_tuples(result.rows), [(0, 100, 0, np.linalg.norm(a @ b), 0)]
    )
    assert_allclose(
        read_output_matrix(out / "product/result/job_id=0")[:, 1], (a @ b).ravel()
    )


def test_cross_check_raises_on_mismatched_cell(spark, operand_files, out, monkeypatch):
    def corrupt_first_cell(*arguments, **options):
        result = packed_files.packed_product(*arguments, **options)
        return type(result)(
            result.rows.selectExpr("* EXCEPT (v)", "if(byte_offset = 0, v + 1, v) AS v")
        )

    monkeypatch.setattr(matrix_files, "packed_product", corrupt_first_cell)
    with pytest.raises(matrix_files.ProductMismatchError, match="1 cells of job 1"):
        matrix_files.cross_check_product(spark, operand_files, str(out))
    assert not out.exists()


def test_indexed_product_resumes_from_intermediate_output(
    spark, tmp_path, out, monkeypatch, small_tiles
):
    a_lines, b_lines = (
        [f"{i}\t{line}" for i, line in enumerate(to_tsv_lines(m))][::-1] for m in (A, B)
    )
    left_dir = write_files(tmp_path / "left", {"ma.csv": ["row\tvalues", *a_lines]})
    right_dir = write_files(
        tmp_path / "right", {"top": b_lines[3:], "bottom": b_lines[:3]}
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(indexed_files, "write_matrix", stop)
        indexed_files.indexed_product(spark, left_dir, right_dir, str(out))

    monkeypatch.setattr(indexed_files, "read_lines", stop)
    indexed_files.indexed_product(spark, left_dir, right_dir, str(out))
    assert_allclose(
        read_output_matrix(out / "result/job_id=0"), np.c_[np.arange(9), A @ B]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(out / "quarantine"))) == [
        (0, "ma.csv", 0, "row\tvalues")
    ]


@pytest.mark.parametrize("spoiled", ["incomplete", "outdated"])
def test_click_rates_recompute_incomplete_or_stale_intermediate_output(
    spark, tmp_path, out, monkeypatch, spoiled
):
    log_paths = tmp_path / "impressions.parquet", tmp_path / "clicks.parquet"
    impressions = [(1, "a\tb", "ad"), (2, "a\tb", "ad"), (3, None, "")]
    write_rows(
        log_paths[0],
        "impression_log",
        [(n, *row, START_TIME, START_TIME) for n, row in enumerate(impressions)],
    )
    write_rows(
        log_paths[1],
        "click_log",
        [] if spoiled == "outdated" else [(1, START_TIME, START_TIME)],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(rate_files, "write_keyed", stop)
        rate_files.click_through_rates(spark, *map(str, log_paths), str(out))

    if spoiled == "outdated":
        write_rows(log_paths[1], "click_log", [(1, START_TIME, START_TIME)])
    else:
        for intermediate_file in tmp_path.glob("out.intermediate/*/*"):
            intermediate_file.unlink()
    assert rate_files.click_through_rates(
        spark, *map(str, log_paths), str(out)
    ).succeeded
    assert read_output_lines(out / "result") == ["\\N\t\t0.0", "a\\tb\tad\t0.5"]


def test_flag_rates_reads_all_input_files(spark, tmp_path, out):
    contents = {
        "part-0": ["s\tad\t1", "s\tad\t0"],
        "part-1": ["s\tad\tx", "s\tad\t1", "b\t0"],
    }
    input_dir = write_files(tmp_path / "in", contents)
    rate_files.flag_rates(spark, input_dir, str(out))
    assert read_output_lines(out / "result") == ["b\t0.0", "s\tad\t0.5"]


def test_sorted_export_splits_duplicate_records_across_files(spark, out):
    records_df = spark.range(4_000).selectExpr(
        "if(id % 2 = 0, 50, id % 120) AS key", "1d AS v"
    )
    result = exports.export_sorted(records_df, "key", "v", str(out))
    lines = read_output_lines(out / "result")
    assert lines == [f"{key}\t{v}" for key, v in collect_sorted_tuples(records_df)]
    assert lines == [f"{key}\t{v}" for _, key, v in collect_sorted_tuples(result.rows)]
    assert (
        max(
            len(part_file.read_text().splitlines())
            for part_file in (out / "result").glob("part-*")
        )
        < 1_000
    )


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_rejects_existing_output_dir(spark, tmp_path, capsys, name):
    num_paths = sum(
        parameter.endswith("_path") for parameter in cli.JOBS[name].__annotations__
    )
    assert cli.main([name, *[str(tmp_path)] * num_paths]) == 1
    assert "exists already" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_cli_requires_input_and_output_paths():
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["dot", "only-one-path"])
    assert exc_info.value.code == 2


def test_cli_exit_code_reflects_job_status(spark, tmp_path, capsys):
    write_files(tmp_path, {"good": ["1\t2"], "bad": ["1"]})
    assert cli.main(["dot", str(tmp_path / "good"), str(tmp_path / "out1")]) == 0
    assert cli.main(["dot", str(tmp_path / "bad"), str(tmp_path / "out2")]) == 1
    assert "'bad_lines': 1" in capsys.readouterr().err


def test_cli_runs_query_by_name(spark, sample_tables, out):
    assert cli.main(["query", "matrix_compare", sample_tables, str(out)]) == 0
    summary = spark.read.parquet(str(out / "result")).first()
    assert summary.mismatches == spark.read.parquet(str(out / "details")).count() > 0
