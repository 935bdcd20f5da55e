"""Tests that streaming results match batch results across input batches, restarts and replays. Logs are synthetic."""

import datetime as dt
import itertools

import pytest

from matrixframe.queries import inputs
from matrixframe.queries import streams as sql
from matrixframe.session import session_settings
from matrixframe.sources.keyed_table import RecordSet
from matrixframe.sources.tables import BATCH_BYTES_SETTING, read_table, stream_table
from matrixframe.streaming import clicks, lines, matrices
from matrixframe.streaming.runner import LateDataError
from tests.made_tables import START_TIME, at, make_edge_case_rows, write_rows
from tests.support import assert_same_rows, run_sql

LOG_TABLES = ("impression_log", "click_log")
NUM_INPUT_BATCHES = 3


def vector_product(updates, folder):
    spark = updates.sparkSession
    data_dir = f"{folder}-data"
    static_dfs = read_table(spark, data_dir, "matrix_cells"), inputs.load_vector(
        spark, data_dir, "x"
    )
    return matrices.running_vector_product(updates, *static_dfs, folder)


def gram_matrices(rows, folder):
    return matrices.running_gram_matrices(rows, inputs.ROW_WIDTH, folder)


QUARANTINE_COUNT_SQL = """
SELECT count(*) FROM (
    SELECT impression_id, shown_at AS own, logged_at FROM impression_log UNION ALL FROM click_log)
WHERE impression_id IS NULL OR own IS NULL OR abs(epoch_us(logged_at) - epoch_us(own)) > 86400000000
"""
BAD_VECTOR_LINES_SQL = (
    f"WITH {inputs.VECTOR_LINES_SQL} SELECT count(*) FROM components WHERE NOT is_good"
)
BAD_PACKED_LINES_SQL = (
    f"WITH {inputs.PACKED_LINES_SQL} SELECT count(*) FROM packed WHERE NOT is_good"
)

CASES = [
    (
        lines.running_dot_products,
        ["vector_lines"],
        sql.RUNNING_DOT_PRODUCTS_SQL,
        {"quarantine": BAD_VECTOR_LINES_SQL},
    ),
    (
        lines.packed_product_cells,
        ["packed_lines"],
        sql.PACKED_LINE_VALUES_SQL,
        {"quarantine": BAD_PACKED_LINES_SQL},
    ),
    (lines.running_flag_rates, ["flag_lines"], sql.FLAG_RATES_SQL, {}),
    (gram_matrices, ["matrix_rows"], sql.GRAM_TRIANGLES_SQL, {}),
    (vector_product, ["cell_updates"], sql.UPDATED_MATRIX_TIMES_VECTOR_SQL, {}),
    (
        clicks.match_clicks,
        LOG_TABLES,
        sql.CLICK_MATCHES_SQL,
        {"set_aside": QUARANTINE_COUNT_SQL},
    ),
    (
        clicks.hourly_click_rates,
        LOG_TABLES,
        sql.HOURLY_CLICK_RATES_SQL,
        {"set_aside": QUARANTINE_COUNT_SQL},
    ),
]


def get_input_batch(table, rows, batch_index):
    """Return one input batch of a table. Rows arrive out of order, with impressions one batch ahead of clicks."""
    if table not in LOG_TABLES:
        return rows[batch_index::NUM_INPUT_BATCHES]
    halves = [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return ([*halves, []] if table == "impression_log" else [[], *halves])[batch_index]


def remove_last_commit(folder):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in folder.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink()


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_output_is_exactly_once_across_restarts_and_batch_replay(spark, tmp_path, case):
    build, tables, result_sql, side_outputs = case
    rows = make_edge_case_rows()
    job_dir = tmp_path / "job"
    data_dir = tmp_path / "job-data"
    for table in ("matrix_cells", "vector_cells"):
        write_rows(data_dir / f"{table}.parquet", table, rows[table])
    for batch_index in range(NUM_INPUT_BATCHES):
        for table in tables:
            write_rows(
                data_dir / f"{table}.parquet/{batch_index}.parquet",
                table,
                get_input_batch(table, rows[table], batch_index),
            )
        result_df = build(
            *(stream_table(spark, str(data_dir), table) for table in tables),
            str(job_dir),
        ).catch_up()
        if batch_index == 1:
            remove_last_commit(job_dir)

    assert_same_rows(result_df, run_sql(result_sql, str(data_dir)))
    for name, count_sql in side_outputs.items():
        assert (
            spark.read.parquet(str(job_dir / name)).count()
            == run_sql(count_sql, str(data_dir))[0][0].as_py()
            > 0
        )


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "flag_lines")


@pytest.mark.parametrize("order", ["interleaved", "reversed"])
@pytest.mark.parametrize(
    ("query", "result_sql"),
    [
        (sql.stream_click_matches, sql.CLICK_MATCHES_SQL),
        (sql.stream_hourly_click_rates, sql.HOURLY_CLICK_RATES_SQL),
    ],
    ids=["matches", "rates"],
)
def test_click_queries_handle_out_of_order_micro_batches_without_data_loss(
    spark, tmp_path, query, result_sql, order
):
    latest_first = {
        table: sorted(
            make_edge_case_rows()[table], key=lambda row: row[-1], reverse=True
        )
        for table in LOG_TABLES
    }
    for batch_indices in ([0, 1], [2, 3]):
        for (table, rows), n in itertools.product(latest_first.items(), batch_indices):
            batch_rows = (
                rows[n::4]
                if order == "interleaved"
                else rows[len(rows) * n // 4 : len(rows) * (n + 1) // 4]
            )
            write_rows(tmp_path / f"{table}.parquet/{n}.parquet", table, batch_rows)
        with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
            result_df = query(spark, str(tmp_path), str(tmp_path / "job"))
    assert_same_rows(result_df, run_sql(result_sql, str(tmp_path)))
    assert len(list(tmp_path.glob("job/checkpoints/set_aside/commits/[0-9]*"))) == 4


def append_log_batch(spark, folder, batch_index, impression_events, click_events):
    """Append ``(id, time)`` events to the impression and click logs, and return both as streaming DataFrames."""
    impressions = [
        (100 * batch_index + n, key, None, "a", time, time)
        for n, (key, time) in enumerate(impression_events)
    ]
    write_rows(
        folder / f"impression_log.parquet/{batch_index}.parquet",
        "impression_log",
        impressions,
    )
    write_rows(
        folder / f"click_log.parquet/{batch_index}.parquet",
        "click_log",
        [(*click, click[1]) for click in click_events],
    )
    return [stream_table(spark, str(folder), table) for table in LOG_TABLES]


@pytest.mark.parametrize("build", [clicks.match_clicks, clicks.hourly_click_rates])
def test_unbounded_lateness_does_not_use_state_store(spark, tmp_path, build):
    job = build(
        *append_log_batch(spark, tmp_path, 0, [(1, START_TIME)], [(1, START_TIME)]),
        str(tmp_path / "job"),
    )
    queries = job.start(availableNow=True)
    for query in queries:
        query.awaitTermination()
    assert [
        state.operatorName
        for query in queries
        for state in query.lastProgress.stateOperators
    ] == []
    assert job.result().count() == 1


@pytest.mark.parametrize(
    ("build", "result_sql"),
    [
        (clicks.match_clicks, sql.CLICK_MATCHES_SQL),
        (clicks.hourly_click_rates, sql.HOURLY_CLICK_RATES_SQL),
    ],
    ids=["matches", "rates"],
)
def test_matches_across_midnight_are_counted_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, build, result_sql
):
    night = at(hours=22)
    morning = at(hours=23)
    job_dir = str(tmp_path / "job")
    logs = append_log_batch(
        spark,
        tmp_path,
        0,
        [(1, night), (3, START_TIME)],
        [(2, morning), (3, START_TIME)],
    )
    build(*logs, job_dir).catch_up()
    impression_events = [(2, night), (3, START_TIME), (3, at(days=9))]
    click_events = [(1, morning), (3, at(minutes=1)), (3, at(days=9))]
    logs = append_log_batch(spark, tmp_path, 1, impression_events, click_events)
    original_add = RecordSet.add

    def add_then_fail(*args):
        original_add(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(RecordSet, "add", add_then_fail)
        build(*logs, job_dir).catch_up()
    assert_same_rows(
        build(*logs, job_dir).catch_up(), run_sql(result_sql, str(tmp_path))
    )


def test_restart_without_watermark_raises_when_state_store_exists(spark, tmp_path):
    logs = append_log_batch(spark, tmp_path, 0, [(1, START_TIME)], [])
    clicks.match_clicks(
        *logs, str(tmp_path / "job"), disorder=dt.timedelta(days=1)
    ).catch_up()
    with pytest.raises(ValueError, match="state store"):
        clicks.match_clicks(*logs, str(tmp_path / "job"))


def test_out_of_order_micro_batches_within_allowed_lateness_match_batch_result(
    spark, tmp_path
):
    rows = make_edge_case_rows()
    for table, batch_index in itertools.product(LOG_TABLES, range(NUM_INPUT_BATCHES)):
        write_rows(
            tmp_path / f"{table}.parquet/{batch_index}.parquet",
            table,
            rows[table][batch_index::NUM_INPUT_BATCHES],
        )
    logs = (
        stream_table(spark, str(tmp_path), table, maxFilesPerTrigger=1)
        for table in LOG_TABLES
    )
    rates_df = clicks.hourly_click_rates(
        *logs, str(tmp_path / "job"), disorder=dt.timedelta(days=30)
    ).catch_up()
    assert_same_rows(rates_df, run_sql(sql.HOURLY_CLICK_RATES_SQL, str(tmp_path)))


@pytest.mark.parametrize("build", [clicks.match_clicks, clicks.hourly_click_rates])
def test_stream_stream_join_evicts_state_on_both_sides(spark, tmp_path, build):
    for batch_index, time in enumerate([START_TIME, at(days=10), at(days=11)]):
        impression = (batch_index, batch_index, "s", "a", time, time)
        write_rows(
            tmp_path / f"impression_log.parquet/{batch_index}",
            "impression_log",
            [impression],
        )
        write_rows(
            tmp_path / f"click_log.parquet/{batch_index}",
            "click_log",
            [(-1, time, time)],
        )
        logs = (stream_table(spark, str(tmp_path), table) for table in LOG_TABLES)
        queries = build(
            *logs, str(tmp_path / "job"), disorder=dt.timedelta(days=3)
        ).start(availableNow=True)
        for query in queries:
            query.awaitTermination()

    evicted_counts = {
        state.operatorName: state.numRowsRemoved
        for state in queries[0].lastProgress.stateOperators
    }
    # Evicts the first impression, plus one copy of the first click per salt bucket in each of its two hourly buckets.
    assert evicted_counts["symmetricHashJoin"] == 1 + 2 * clicks.JOIN_SALT_BUCKETS


def test_records_beyond_allowed_lateness_raise_late_data_error(spark, tmp_path):
    def write_and_process_batch(batch_index, time):
        impression = (batch_index, batch_index, "s", "a", time, time)
        write_rows(
            tmp_path / f"impression_log.parquet/{batch_index}",
            "impression_log",
            [impression],
        )
        write_rows(
            tmp_path / f"click_log.parquet/{batch_index}",
            "click_log",
            [(batch_index, time, time)],
        )
        logs = (stream_table(spark, str(tmp_path), table) for table in LOG_TABLES)
        return clicks.match_clicks(
            *logs, str(tmp_path / "job"), disorder=dt.timedelta(0)
        ).catch_up()

    write_and_process_batch(0, at(days=10))
    assert write_and_process_batch(1, at(days=11)).count() == 2
    with pytest.raises(LateDataError):
        write_and_process_batch(2, START_TIME)
    with pytest.raises(LateDataError):
        write_and_process_batch(3, at(days=12))
