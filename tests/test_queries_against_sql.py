"""Every query that SQL can state gives the rows that DuckDB gives, on ordinary, odd and empty tables."""

import pytest

from matrixframe.plans import workspace
from matrixframe.queries import (
    clicks,
    diagnostics,
    models,
    products,
    reshaping,
    similarity,
    streams,
    text_files,
    updates,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql

SQL_BY_QUERY = {
    text_files.vector_lines_load: text_files.VECTOR_LINES_LOAD_SQL,
    text_files.packed_product_cells: text_files.PACKED_PRODUCT_CELLS_SQL,
    text_files.unpacked_operands: text_files.UNPACKED_OPERANDS_SQL,
    text_files.operand_shape_report: text_files.OPERAND_SHAPE_REPORT_SQL,
    text_files.matrix_power: text_files.MATRIX_POWER_SQL,
    text_files.last_flag_by_key: text_files.LAST_FLAG_BY_KEY_SQL,
    text_files.matrix_text_export: text_files.MATRIX_TEXT_EXPORT_SQL,
    reshaping.matrix_column_pair: reshaping.MATRIX_COLUMN_PAIR_SQL,
    reshaping.rows_to_cells: reshaping.ROWS_TO_CELLS_SQL,
    reshaping.cells_to_rows: reshaping.CELLS_TO_ROWS_SQL,
    reshaping.dense_transpose: reshaping.DENSE_TRANSPOSE_SQL,
    reshaping.sparse_transpose: reshaping.SPARSE_TRANSPOSE_SQL,
    reshaping.repeat_rows: reshaping.REPEAT_ROWS_SQL,
    reshaping.tile_rows: reshaping.TILE_ROWS_SQL,
    reshaping.stack_side_by_side: reshaping.STACK_SIDE_BY_SIDE_SQL,
    reshaping.stack_below: reshaping.STACK_BELOW_SQL,
    products.quantity_discount_dot: products.QUANTITY_DISCOUNT_DOT_SQL,
    products.vector_dot: products.VECTOR_DOT_SQL,
    products.row_dot_products: products.ROW_DOT_PRODUCTS_SQL,
    products.dense_times_weights: products.DENSE_TIMES_WEIGHTS_SQL,
    products.transposed_dense_product: products.TRANSPOSED_DENSE_PRODUCT_SQL,
    products.embedding_gram_matrix: products.EMBEDDING_GRAM_MATRIX_SQL,
    products.cellwise_sum_and_product: products.CELLWISE_SUM_AND_PRODUCT_SQL,
    products.sparse_product: products.SPARSE_PRODUCT_SQL,
    products.product_top_cells: products.PRODUCT_TOP_CELLS_SQL,
    products.sparse_times_vector: products.SPARSE_TIMES_VECTOR_SQL,
    products.sparse_times_dense: products.SPARSE_TIMES_DENSE_SQL,
    products.chain_product: products.CHAIN_PRODUCT_SQL,
    products.masked_dense_product: products.MASKED_DENSE_PRODUCT_SQL,
    products.supplier_size_product: products.SUPPLIER_SIZE_PRODUCT_SQL,
    diagnostics.matrix_compare: diagnostics.MATRIX_COMPARE_SQL,
    diagnostics.matrix_norms: diagnostics.MATRIX_NORMS_SQL,
    similarity.probe_top_rows: similarity.PROBE_TOP_ROWS_SQL,
    similarity.nearest_rows_exact: similarity.NEAREST_ROWS_EXACT_SQL,
    similarity.column_cosine_pairs: similarity.COLUMN_COSINE_PAIRS_SQL,
    similarity.triangle_counts: similarity.TRIANGLE_COUNTS_SQL,
    models.column_correlations: models.COLUMN_CORRELATIONS_SQL,
    models.power_iteration: models.POWER_ITERATION_SQL,
    models.stationary_ranks: models.STATIONARY_RANKS_SQL,
    clicks.click_attribution: clicks.CLICK_ATTRIBUTION_SQL,
    clicks.click_through_rate_job: clicks.CLICK_THROUGH_RATES_SQL,
    clicks.daily_click_rates: clicks.DAILY_CLICK_RATES_SQL,
    clicks.click_rate_totals: clicks.CLICK_RATE_TOTALS_SQL,
    clicks.top_ads_per_referrer: clicks.TOP_ADS_PER_REFERRER_SQL,
    clicks.click_log_audit: clicks.CLICK_LOG_AUDIT_SQL,
    clicks.ad_similarity: clicks.AD_SIMILARITY_SQL,
    updates.cell_upsert: updates.CELL_UPSERT_SQL,
    updates.product_refresh: updates.PRODUCT_REFRESH_SQL,
    updates.click_rate_weekly_merge: updates.CLICK_RATE_WEEKLY_MERGE_SQL,
    streams.stream_dot_product: streams.RUNNING_DOT_PRODUCTS_SQL,
    streams.stream_packed_product: streams.PACKED_LINE_VALUES_SQL,
    streams.stream_flag_rates: streams.FLAG_RATES_SQL,
    streams.stream_gram_matrix: streams.GRAM_TRIANGLES_SQL,
    streams.stream_matrix_times_vector: streams.UPDATED_MATRIX_TIMES_VECTOR_SQL,
    streams.stream_click_matches: streams.CLICK_MATCHES_SQL,
    streams.stream_hourly_click_rates: streams.HOURLY_CLICK_RATES_SQL,
}

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, request, monkeypatch, query, tables):
    data_dir = request.getfixturevalue(tables)
    plans = []
    write = workspace.write_observed

    def note_plan_and_write(frame, *arguments, **metrics):
        plans.append(get_physical_plan(frame))
        return write(frame, *arguments, **metrics)

    if tables == "odd_tables":
        monkeypatch.setattr(workspace, "write_observed", note_plan_and_write)
    result = query(spark, data_dir)
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], data_dir))
    plan = "".join([*plans, get_physical_plan(result)])
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
