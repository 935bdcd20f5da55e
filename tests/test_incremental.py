"""Tests for incremental tables: idempotency, failure recovery and late-arriving records. All logs are synthetic."""

import datetime as dt
import shutil
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_array_equal

from matrixframe.incremental import click_counts
from matrixframe.incremental.cell_store import MatrixEntryStore
from matrixframe.incremental.click_join import IncrementalClickJoin
from matrixframe.incremental.products import IncrementalMatrixProduct
from matrixframe.operators.reshape import union_operands
from matrixframe.plans.skew import HotKeys
from matrixframe.queries import updates as queries
from matrixframe.sources.keyed_table import KeyedTable, RecordSet
from matrixframe.sources.tables import SCHEMAS
from tests.made_tables import START_TIME, at, make_edge_case_rows, write_tables
from tests.support import (
    assert_same_rows,
    entries_of,
    make_df,
    run_sql,
    make_skewed_sparse_matrix,
    to_numpy,
    collect_sorted_tuples,
)

CHANGES_SCHEMA = "key string, value bigint, removed boolean"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        "key string, value bigint",
        ("key",),
        compact_every=3,
    )


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, table, tmp_path
):
    rng, state, expected_states = np.random.default_rng(0), {}, []
    for version in range(8):
        changes = [
            (key, version, bool(rng.random() < 0.3))
            for key in (None, "", "a", "b")
            if rng.random() < 0.6
        ]
        assert table.commit(version, make_df(spark, CHANGES_SCHEMA, changes))
        state = {
            **state,
            **{key: None if removed else value for key, value, removed in changes},
        }
        expected_states.append(
            {key: value for key, value in state.items() if value is not None}
        )
    assert [
        dict(collect_sorted_tuples(table.read(as_of=version))) for version in range(8)
    ] == expected_states
    assert sorted(
        int(snapshot_dir.name.split(".")[0])
        for snapshot_dir in tmp_path.glob("table/*.snapshot.*")
    ) == [3, 6]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_commit_is_atomic_and_idempotent(spark, table):
    assert collect_sorted_tuples(table.read()) == []
    table.commit(0, make_df(spark, CHANGES_SCHEMA, [("a", 1, False)]))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('stopped'), id) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        table.commit(1, failing_df)
    assert (table.last_version(), collect_sorted_tuples(table.read())) == (
        0,
        [("a", 1)],
    )
    assert table.commit(1, make_df(spark, CHANGES_SCHEMA, [("a", 2, False)]))
    assert not table.commit(1, make_df(spark, CHANGES_SCHEMA, [("a", 3, False)]))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_lookups_and_snapshots_prune_partitions_and_obsolete_directories_are_safe_to_delete(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key bigint, value bigint",
        ("key",),
        "key div 10",
        compact_every=2,
    )
    table.commit(0, spark.range(40).selectExpr("id AS key", "0 AS value"))
    table.commit(
        1, spark.range(10).selectExpr("id AS key", "0 AS value", "true AS removed")
    )
    for version in range(2, 8):
        table.commit(
            version, spark.range(15, 16).selectExpr("id AS key", f"{version} AS value")
        )

    matched_df = table.lookup(spark.range(15, 16).toDF("key"))
    assert collect_sorted_tuples(matched_df) == [(15, 7)]
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        "partition_no=1"
    }
    assert {path.parent.name for path in tmp_path.glob("*.snapshot.*/*/*.parquet")} == {
        "partition_no=1"
    }
    for path in table.obsolete(oldest_needed=6):
        shutil.rmtree(urlparse(path).path)
    assert len(list(tmp_path.iterdir())) == 4
    assert collect_sorted_tuples(table.read(as_of=6)) == [
        (key, 6 * (key == 15)) for key in range(10, 40)
    ]
    assert collect_sorted_tuples(table.read()) == [
        (key, 7 * (key == 15)) for key in range(10, 40)
    ]


def test_record_set_deduplicates_across_compactions(spark, tmp_path):
    schema = "key bigint, label string"
    record_set = RecordSet(
        spark, str(tmp_path), schema, ("key", "label"), "key div 10", compact_every=2
    )
    for version in (0, 1, 2, 2, 3):
        input_rows = [(10 * n, None) for n in range(version + 1)]
        assert (
            collect_sorted_tuples(
                record_set.add(version, make_df(spark, schema, input_rows * 2))
            )
            == input_rows[-1:]
        )
    assert collect_sorted_tuples(
        record_set.near(make_df(spark, "key bigint", [(15,), (25,)]), as_of=1)
    ) == [(10, None)]
    assert collect_sorted_tuples(record_set.read()) == input_rows


def test_hot_key_impressions_join_each_click_once(spark, tmp_path):
    impressions_df = spark.range(20_000).selectExpr(
        "1L AS impression_id", "id AS time_us", "false AS is_click"
    )
    clicks_df = spark.range(9_999, 20_000, 10_000).selectExpr("1L", "id", "true")
    _, pairs_df = IncrementalClickJoin(spark, str(tmp_path), []).add(
        0, impressions_df.union(clicks_df), "inner"
    )
    assert collect_sorted_tuples(pairs_df.groupBy("clicked_us").count()) == [
        (9_999, 10_000),
        (19_999, 20_000),
    ]


def make_updates_df(spark, *rows):
    return make_df(spark, SCHEMAS["cell_updates"], rows)


def test_merge_ignores_duplicate_and_stale_updates(spark, tmp_path):
    store = MatrixEntryStore(spark, str(tmp_path / "cells"))
    store.load(
        make_df(spark, SCHEMAS["matrix_cells"], [("A", 0, j, 1.0) for j in range(3)])
    )
    updates_df = make_updates_df(
        spark,
        (5, "A", 0, 0, None, START_TIME),
        (6, "A", 0, 1, 0.0, START_TIME),
        (7, "A", 9, 9, 2.0, START_TIME),
    )
    stale_df = make_updates_df(
        spark, (8, "A", 0, 0, 4.0, at(hours=-1)), (4, "A", 0, 1, None, START_TIME)
    )
    for batch_df in (updates_df, updates_df, stale_df):
        store.merge(batch_df)
        assert collect_sorted_tuples(store.cells()) == [
            ("A", 0, 1, 0, "replaced"),
            ("A", 0, 2, 1, "kept"),
            ("A", 9, 9, 2, "inserted"),
        ]
    assert store.changed("A", after=1).isEmpty()


def test_large_partition_is_split_across_files_and_small_update_writes_one_file(
    spark, tmp_path
):
    store = MatrixEntryStore(spark, str(tmp_path))
    store.load(
        spark.range(600_000).selectExpr(
            "'A' AS operand", "id div 100 AS i", "id % 100 AS j", "sin(id) AS v"
        )
    )
    store.merge(
        make_updates_df(spark, *((n, "A", n, n, 1.0, START_TIME) for n in range(50)))
    )
    base_row_counts, change_row_counts = (
        [
            pq.read_metadata(part).num_rows
            for part in tmp_path.glob(f"*.{kind}.*/*/*.parquet")
        ]
        for kind in ("base", "changes")
    )
    assert sum(base_row_counts) == 600_000
    assert max(base_row_counts) < 400_000
    assert change_row_counts == [50]


def test_incremental_product_refresh_matches_full_recompute(
    spark, tmp_path, as_if_large
):
    a = make_skewed_sparse_matrix(15, 0)
    b = make_skewed_sparse_matrix(15, 1)
    a[4, 1] = 1e30
    store = MatrixEntryStore(spark, str(tmp_path / "cells"))
    store.load(union_operands(entries_of(spark, a), entries_of(spark, b), offset=0))
    product = IncrementalMatrixProduct(store, str(tmp_path / "product"))
    product.refresh()

    deletes = [(10 + j, "A", 6, j, None, START_TIME) for j in range(15)]
    updates_df = make_updates_df(spark, (1, "A", 4, 1, 2.0, START_TIME), *deletes)
    store.merge(updates_df)
    store.merge(make_updates_df(spark, (2, "B", 1, 9, 5.0, START_TIME)))
    a[4, 1], a[6], b[1, 9] = 2.0, 0.0, 5.0
    product.refresh()
    assert_array_equal(to_numpy(product.entries()), a @ b)
    assert product.entries().where("i = 6").isEmpty()

    store.merge(updates_df)
    assert product.refresh().isEmpty()


def test_refresh_salts_hot_key_when_updated_cell_joins_every_row(
    spark, tmp_path, monkeypatch
):
    original_scatter = HotKeys.scatter
    bucket_sizes = []

    def scatter_spy(hot_keys, rows, **kwargs):
        salted_df = original_scatter(hot_keys, rows, **kwargs)
        bucket_sizes.extend(
            row["count"]
            for row in salted_df.groupBy("k", *hot_keys.join_keys).count().collect()
        )
        return salted_df

    store = MatrixEntryStore(spark, str(tmp_path / "cells"))
    column_vector_df = spark.range(40_000).selectExpr(
        "'A' AS operand", "id AS i", "0L AS j", "double(id) AS v"
    )
    store.load(
        column_vector_df.union(
            make_df(spark, SCHEMAS["matrix_cells"], [("B", 0, 0, 1.0)])
        )
    )
    product = IncrementalMatrixProduct(store, str(tmp_path / "product"))
    product.refresh()
    store.merge(make_updates_df(spark, (1, "B", 0, 0, 3.0, START_TIME)))
    monkeypatch.setattr(HotKeys, "scatter", scatter_spy)
    product.refresh()
    assert product.entries().where("v = 3 * i").count() == sum(bucket_sizes) == 40_000
    assert max(bucket_sizes) < 2_000


def test_weekly_merge_recovers_from_failure_between_table_commits(
    spark, tmp_path, monkeypatch
):
    next_week = at(days=2)
    impressions = [(0, 1, "s", "old", START_TIME, START_TIME)]
    impressions += [
        (1, 1, "s", "new", START_TIME, next_week),
        (2, 2, "s", None, START_TIME, next_week),
    ]
    logs = make_df(spark, SCHEMAS["impression_log"], impressions), make_df(
        spark, SCHEMAS["click_log"], [(2, START_TIME, START_TIME)]
    )
    original_add_counts = click_counts.add_counts

    def fail_on_second_load(table, *args):
        if table.last_version() is not None:
            raise RuntimeError("stopped")
        return original_add_counts(table, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(click_counts, "add_counts", fail_on_second_load)
        click_counts.DailyClickCounts(spark, str(tmp_path)).merge_logs(*logs)

    for _ in range(2):
        daily_counts = click_counts.DailyClickCounts(spark, str(tmp_path))
        assert daily_counts.merge_logs(*logs) == [
            dt.date(2025, 3, 3),
            dt.date(2025, 3, 10),
        ]
        assert collect_sorted_tuples(daily_counts.counts.read()) == [
            (START_TIME.date(), None, 1, 1, 1.0),
            (START_TIME.date(), "new", 1, 0, 0.0),
        ]


@pytest.mark.parametrize("first_run", ["ends mid-week", "lacks records of all weeks"])
def test_weekly_merge_after_partial_load_matches_full_recompute(
    spark, tmp_path, odd_tables, first_run
):
    logs = {
        table: rows
        for table, rows in make_edge_case_rows().items()
        if table.endswith("_log")
    }
    if first_run == "ends mid-week":
        partial_logs = {
            table: [row for row in rows if row[-1] < at(days=3)]
            for table, rows in logs.items()
        }
    else:
        partial_logs = {table: rows[::2] for table, rows in logs.items()}
    queries.click_rate_weekly_merge(
        spark, write_tables(tmp_path / "early", partial_logs), str(tmp_path / "state")
    )
    result_df = queries.click_rate_weekly_merge(
        spark, odd_tables, str(tmp_path / "state")
    )
    assert_same_rows(
        result_df, run_sql(queries.CLICK_RATE_WEEKLY_MERGE_SQL, odd_tables)
    )


def test_product_refresh_recovers_from_failure_after_merge(
    spark, tmp_path, odd_tables, monkeypatch
):
    original_merge = MatrixEntryStore.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(MatrixEntryStore, "merge", merge_then_fail)
        queries.product_refresh(spark, odd_tables, str(tmp_path))
    changed_cells_df = queries.product_refresh(spark, odd_tables, str(tmp_path))
    assert_same_rows(changed_cells_df, run_sql(queries.PRODUCT_REFRESH_SQL, odd_tables))
