"""Queries that persist a result and then update it incrementally."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.incremental.cell_store import MatrixEntryStore
from matrixframe.incremental.click_counts import DailyClickCounts
from matrixframe.incremental.products import IncrementalMatrixProduct
from matrixframe.plans.workspace import resolve_output_path
from matrixframe.queries.inputs import UPDATED_CELLS_SQL, load_ad_logs
from matrixframe.sources import files
from matrixframe.sources.tables import read_table


def cell_upsert(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored matrices and return each entry, marked as kept, replaced or inserted."""
    output = resolve_output_path(spark, output_path, "cells")
    store = MatrixEntryStore(spark, output)
    store.load(read_table(spark, data_dir, "matrix_cells"))
    store.merge(read_table(spark, data_dir, "cell_updates"))
    return store.cells()


CELL_UPSERT_SQL = f"WITH {UPDATED_CELLS_SQL} SELECT * FROM updated"


def product_refresh(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Refresh the stored product ``A @ B`` from the change feed and return entries that changed by more than 1e-9."""
    output = resolve_output_path(spark, output_path, "product-refresh")
    operand_filter = "operand IN ('A', 'B')"
    store = MatrixEntryStore(spark, files.join(output, "operands"))
    product = IncrementalMatrixProduct(store, files.join(output, "product"))
    store.load(read_table(spark, data_dir, "matrix_cells").where(operand_filter))
    if not product.table.has(0):
        product.refresh()
    store.merge(read_table(spark, data_dir, "cell_updates").where(operand_filter))
    return product.refresh().where("abs(new_v - old_v) > 1e-9")


PRODUCT_REFRESH_SQL = f"""
WITH {UPDATED_CELLS_SQL},
before AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY ALL),
after AS (
    SELECT p.i, q.j, sum(p.v * q.v) AS v FROM updated p JOIN updated q ON p.j = q.i
    WHERE p.operand = 'A' AND q.operand = 'B' GROUP BY ALL)
SELECT i, j, coalesce(before.v, 0) AS old_v, coalesce(after.v, 0) AS new_v
FROM before FULL JOIN after USING (i, j) WHERE abs(new_v - old_v) > 1e-9
"""


def click_rate_weekly_merge(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Merge the logs in weekly batches and return a snapshot of the daily click counts per ad after each batch."""
    output = resolve_output_path(spark, output_path, "daily-click-counts")
    daily_counts = DailyClickCounts(spark, output)
    return daily_counts.states(daily_counts.merge_logs(*load_ad_logs(spark, data_dir)))


CLICK_RATE_WEEKLY_MERGE_SQL = """
WITH weeks AS (
    SELECT date_trunc('week', logged_at)::DATE AS load_week FROM impression_log
    UNION SELECT date_trunc('week', logged_at)::DATE FROM click_log),
known AS (
    SELECT load_week, impression_id, ad_id, shown_at::DATE AS shown_on
    FROM weeks JOIN impression_log ON logged_at < load_week + 7 WHERE impression_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_week, impression_id ORDER BY log_seq DESC) = 1),
first_clicks AS (SELECT impression_id, min(logged_at) AS logged_at FROM click_log GROUP BY ALL)
SELECT load_week, shown_on, ad_id, count(*) AS impressions, count(*) FILTER (logged_at < load_week + 7) AS clicked,
       clicked / impressions AS rate
FROM known LEFT JOIN first_clicks USING (impression_id) WHERE shown_on IS NOT NULL GROUP BY load_week, shown_on, ad_id
"""
