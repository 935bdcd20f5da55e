"""Tests for parsing, reading and writing the text formats. All malformed lines are synthetic."""

import gzip
import itertools
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from matrixframe.session import session_settings
from matrixframe.sources import formats
from matrixframe.sources.lines import LINE_END_SETTING, read_lines
from matrixframe.sources.sinks import write_keyed, write_matrix
from tests.support import (
    make_df,
    rows_of,
    to_tsv_lines,
    to_numpy,
    collect_sorted_tuples,
    write_files,
    read_output_lines,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def parse(spark, parser, lines):
    return {
        row.line: row
        for row in parser(
            make_df(spark, "line string", [(line,) for line in lines])
        ).collect()
    }


def test_vector_parser_accepts_only_ascii_numbers(spark):
    valid_lines = {
        "2\t3\tx": 2.0,
        " +2. \t3": 2.0,
        ".5\t3\t\t": 0.5,
        "1E+3\t3": 1000.0,
        "-Infinity\t3": -math.inf,
    }
    invalid_lines = [
        "7",
        "",
        "2,3",
        "x\t3",
        "nan\t3",
        "inf\t3",
        "1d\t3",
        "0x10\t3",
        ".\t3",
        "1e\t3",
        "2\t3\r",
        "٢\t3",
        "\t3",
    ]
    parsed = parse(spark, formats.parse_vector_lines, [*valid_lines, *invalid_lines])
    accepted = {line: (row.x, row.y) for line, row in parsed.items() if row.is_good}
    assert accepted == {line: (x, 3.0) for line, x in valid_lines.items()}
    assert all(
        parsed[line].x is None and parsed[line].y is None for line in invalid_lines
    )


def test_packed_parser_ignores_unpaired_trailing_field(spark):
    expected = {
        "1\t2\t3\t4\tx": ([1.0, 2.0], [3.0, 4.0]),
        "2\t3\t\t": ([2.0], [3.0]),
        "2,3": ([], []),
        "": ([], []),
        "x\t3": (None, None),
        "1\t\t2\t3": (None, None),
    }
    parsed = parse(spark, formats.parse_packed_lines, expected)
    assert {line: (row.a, row.b) for line, row in parsed.items()} == expected


def test_number_parsing_matches_python_float_on_all_short_fields(spark):
    def try_parse_float(field):
        try:
            return float(field)
        except ValueError:
            return None

    fields = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("1.e-+ ", repeat=length)
    ]
    parsed = parse(
        spark, formats.parse_vector_lines, [f"{field}\t1" for field in fields]
    )
    assert [parsed[f"{field}\t1"].x for field in fields] == [
        try_parse_float(field) for field in fields
    ]


def test_very_wide_lines_are_not_truncated(spark):
    line = "\t".join(["1"] * 200_001)
    assert len(parse(spark, formats.parse_packed_lines, [line])[line].b) == 100_000
    assert len(parse(spark, formats.parse_indexed_lines, [line])[line].vec) == 200_000


def test_flag_is_the_last_code_point(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"one": ["a\t1", "", "1"], "deeper/two": ["a\t\t\U0001f600", "a\t1 "]}
    )
    assert collect_sorted_tuples(formats.read_flags(spark, input_dir)) == [
        ("", "1"),
        ("a", "1"),
        ("a\t", "\U0001f600"),
        ("a\t1", " "),
    ]


def test_readers_raise_on_malformed_line(spark, tmp_path):
    input_dir = write_files(tmp_path, {"data.csv": ["1\t2", "x\t3"]})
    for reader in (
        formats.read_vector_pairs,
        formats.read_packed_pairs,
        formats.read_indexed_matrix,
    ):
        with pytest.raises(PySparkException, match="bad line in data.csv"):
            reader(spark, input_dir).collect()


def test_read_lines_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "absent"))


def test_read_vector_pairs_supports_compressed_files(spark, tmp_path):
    (tmp_path / "data.gz").write_bytes(gzip.compress(b"0.1\t4\n3\t5"))
    assert collect_sorted_tuples(formats.read_vector_pairs(spark, str(tmp_path))) == [
        (0, 0.1, 4.0),
        (0, 3.0, 5.0),
    ]


@pytest.mark.parametrize(
    ("path", "job_id", "file_name"),
    [
        ("a b+c.csv", 0, "a b+c.csv"),
        ("ma.csv/part-00000", 0, "ma.csv"),
        ("job_id=7/ma.csv", 7, "ma.csv"),
        ("job_id=7/old copy/ma.csv", 7, "old copy/ma.csv"),
        ("job_id=7/ma.csv/part-00000", 7, "ma.csv"),
        ("job_id=7/file_name=007/part-00000", 7, "007"),
    ],
)
def test_job_id_and_file_name_are_derived_from_path(
    spark, tmp_path, path, job_id, file_name
):
    lines_df = read_lines(spark, write_files(tmp_path, {path: ["text"]}))
    assert collect_sorted_tuples(lines_df.select("job_id", "file_name", "line")) == [
        (job_id, file_name, "text")
    ]


def test_read_lines_supports_mixed_plain_files_and_part_directories(spark, tmp_path):
    contents = {
        "job_id=1/ma.csv": ["a"],
        "job_id=1/mb.csv/part-0": ["b"],
        "job_id=2/mb.csv/part-0": ["c"],
    }
    lines_df = read_lines(spark, write_files(tmp_path, contents)).select(
        "job_id", "file_name", "line"
    )
    assert collect_sorted_tuples(lines_df) == [
        (1, "ma.csv", "a"),
        (1, "mb.csv", "b"),
        (2, "mb.csv", "c"),
    ]


def test_read_lines_raises_on_file_outside_job_partitions(spark, tmp_path):
    with pytest.raises(ValueError, match="stray.csv"):
        read_lines(
            spark, write_files(tmp_path, {"job_id=1/ma.csv": ["a"], "stray.csv": ["b"]})
        )


def test_positions_and_byte_offsets_are_correct_across_splits_and_files(
    spark, tmp_path
):
    lines = [f"{n}\t1\t{'é' * (n % 7)}" for n in range(400)]
    input_dir = write_files(tmp_path, {"a.csv": lines[:250], "b.csv": lines[250:]})
    with session_settings(spark, SMALL_SPLITS_CONF):
        pairs = formats.read_packed_pairs(spark, input_dir).orderBy("pos").collect()
    assert [(row.pos, row.a) for row in pairs] == [(n, [n]) for n in range(400)]
    file_start_indices = [0] * 250 + [250] * 150
    assert [row.byte_offset for row in pairs] == [
        sum(len(line.encode()) + 1 for line in lines[start:n])
        for n, start in enumerate(file_start_indices)
    ]


def test_crlf_line_endings_are_configurable_and_counted_in_byte_offsets(
    spark, tmp_path
):
    with session_settings(spark, {LINE_END_SETTING: "crlf"}):
        pairs_df = formats.read_packed_pairs(
            spark, write_files(tmp_path, {"p": ["1\t2\r", "3\t4\r"]})
        )
    assert collect_sorted_tuples(pairs_df.select("byte_offset", "b")) == [
        (0, [2.0]),
        (5, [4.0]),
    ]


def test_glob_file_names_start_at_first_wildcard_segment(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"d1/in.csv": ["a"], "d2/in.csv": ["b"], "d2/other": ["c"]}
    )
    assert collect_sorted_tuples(
        read_lines(spark, f"{input_dir}/d*/in.csv").select("file_name")
    ) == [("d1/in.csv",), ("d2/in.csv",)]


def test_bom_and_carriage_return_are_preserved_and_logged(spark, tmp_path, caplog):
    contents = {
        "marked": ["\ufeff1\t2", *["3\t4"] * 400],
        "plain": ["1\t2"],
        "windows": ["1\t2\r"],
    }
    input_dir = write_files(tmp_path, contents)
    (tmp_path / "unended").write_bytes("\ufeff5\t6".encode())
    with session_settings(spark, SMALL_SPLITS_CONF):
        parsed_df = formats.parse_vector_lines(read_lines(spark, input_dir))
        invalid_rows = collect_sorted_tuples(
            parsed_df.where("NOT is_good").select("file_name", "line")
        )
    assert invalid_rows == [
        ("marked", "\ufeff1\t2"),
        ("unended", "\ufeff5\t6"),
        ("windows", "1\t2\r"),
    ]
    assert (
        "1 input file(s) have lines that end in a carriage return and 2 begin with a byte-order mark"
        in caplog.text
    )


def test_read_matrix_skips_comments_and_blank_lines_when_indexing_rows(spark, tmp_path):
    matrix = np.random.default_rng(0).uniform(-5, 5, (60, 3))
    lines = [
        line
        for tsv_line in to_tsv_lines(matrix)
        for line in ("# note", "  ", f" {tsv_line} # trailing")
    ]
    with session_settings(spark, SMALL_SPLITS_CONF):
        rows_df = formats.read_matrix(spark, write_files(tmp_path, {"m.csv": lines}))
    np.testing.assert_array_equal(to_numpy(rows_df), matrix)


def test_read_matrix_rejects_ragged_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="differ in width"):
        formats.read_matrix(spark, write_files(tmp_path, {"m.csv": ["1\t2", "3"]}))


def test_operands_are_identified_by_exact_file_name(spark, tmp_path):
    write_files(
        tmp_path, {"left/ma.csv": ["1\t3\t4", "0\t1\t2"], "right/MA.CSV": ["0\t5"]}
    )
    operands_df = formats.read_operands(
        spark, str(tmp_path / "left/ma.csv"), str(tmp_path / "right")
    )
    assert collect_sorted_tuples(operands_df) == [
        (0, "A", 0, [1.0, 2.0]),
        (0, "A", 1, [3.0, 4.0]),
        (0, "B", 0, [5.0]),
    ]


@pytest.mark.parametrize("indexed", [False, True])
def test_matrix_round_trip_is_lossless(spark, tmp_path, indexed):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((300, 4)) * 10.0 ** rng.integers(-300, 300, (300, 4))
    write_matrix(rows_of(spark, matrix).repartition(5), str(tmp_path / "m"), indexed)
    reader = formats.read_indexed_matrix if indexed else formats.read_matrix
    np.testing.assert_array_equal(to_numpy(reader(spark, str(tmp_path / "m"))), matrix)


def test_write_keyed_sorts_numerically_and_does_not_overwrite(spark, tmp_path):
    df = make_df(spark, "key bigint, value double", [(16, 43.0), (8, None), (0, 19.0)])
    write_keyed(df, str(tmp_path / "out"), ["key"], "value")
    assert read_output_lines(tmp_path / "out") == ["0\t19.0", "8\t\\N", "16\t43.0"]
    with pytest.raises(PySparkException, match="already exists"):
        write_keyed(df, str(tmp_path / "out"), ["key"], "value")
