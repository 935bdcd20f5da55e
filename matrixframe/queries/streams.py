"""Queries that read tables as streams, process all available data, and return the current result."""

from pyspark.sql import DataFrame, SparkSession

from matrixframe.plans.workspace import resolve_output_path
from matrixframe.queries import inputs
from matrixframe.sources.tables import read_table, stream_table
from matrixframe.streaming import clicks, lines, matrices


def stream_dot_product(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain a running dot product per job over the valid lines of the vector stream."""
    output = resolve_output_path(spark, output_path, "running-dots")
    stream_df = stream_table(spark, data_dir, "vector_lines")
    return lines.running_dot_products(stream_df, output).catch_up()


RUNNING_DOT_PRODUCTS_SQL = f"""
WITH {inputs.VECTOR_LINES_SQL}
SELECT job_id, count(*) FILTER (is_good) AS good_lines, count(*) FILTER (NOT is_good) AS bad_lines,
       coalesce(sum(x * y), 0) AS dot
FROM components GROUP BY job_id
"""


def stream_packed_product(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Append the value of each valid packed line exactly once as it arrives."""
    output = resolve_output_path(spark, output_path, "packed-cells")
    stream_df = stream_table(spark, data_dir, "packed_lines")
    return lines.packed_product_cells(stream_df, output).catch_up()


PACKED_LINE_VALUES_SQL = f"""
WITH {inputs.PACKED_LINES_SQL} SELECT job_id, file_name, line_no, v FROM packed WHERE is_good
"""


def stream_flag_rates(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain each key's running fraction of flags equal to 1 as flag lines arrive."""
    output = resolve_output_path(spark, output_path, "running-rates")
    stream_df = stream_table(spark, data_dir, "flag_lines")
    return lines.running_flag_rates(stream_df, output).catch_up()


FLAG_RATES_SQL = f"""
WITH {inputs.FLAG_LINES_SQL}
SELECT flag_key, count(*) FILTER (flag = '1') AS hits, count(*) AS total, hits / total AS rate
FROM flags GROUP BY flag_key
"""


def stream_gram_matrix(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain the upper triangle of each tall matrix's Gram matrix from a row stream that may contain duplicates."""
    output = resolve_output_path(spark, output_path, "running-grams")
    stream_df = stream_table(spark, data_dir, "matrix_rows")
    return matrices.running_gram_matrices(
        stream_df, inputs.ROW_WIDTH, output
    ).catch_up()


GRAM_TRIANGLES_SQL = f"""
WITH {inputs.DENSE_MATRICES_SQL},
elements AS (SELECT matrix_name, i, unnest(range(32)) AS j, unnest(vec) AS v FROM kept)
SELECT matrix_name, p.j AS j1, q.j AS j2, count(*) AS n_rows, sum(p.v * q.v) AS v
FROM elements p JOIN elements q USING (matrix_name, i) WHERE p.j <= q.j GROUP BY ALL
"""


def stream_matrix_times_vector(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain ``A @ x`` from a stream of out-of-order updates to A's entries."""
    output = resolve_output_path(spark, output_path, "running-product")
    return matrices.running_vector_product(
        stream_table(spark, data_dir, "cell_updates"),
        read_table(spark, data_dir, "matrix_cells"),
        inputs.load_vector(spark, data_dir, "x"),
        output,
    ).catch_up()


UPDATED_MATRIX_TIMES_VECTOR_SQL = f"""
WITH {inputs.UPDATED_CELLS_SQL}, {inputs.VECTORS_SQL}
SELECT u.i, count(*) AS n_cells, sum(u.v * coalesce(x.v, 0)) AS v
FROM updated u LEFT JOIN x_vector x ON u.j = x.i WHERE operand = 'A' GROUP BY u.i
"""


def stream_click_matches(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Join the impression and click streams, returning each click within an hour of its impression and its delay."""
    output = resolve_output_path(spark, output_path, "click-matches")
    log_streams = stream_table(spark, data_dir, "impression_log"), stream_table(
        spark, data_dir, "click_log"
    )
    return clicks.match_clicks(*log_streams, output).catch_up()


_ON_TIME_LOGS_SQL = """
shown AS (
    SELECT * FROM impression_log
    WHERE impression_id IS NOT NULL AND abs(epoch_us(logged_at) - epoch_us(shown_at)) <= 86400000000),
matches AS (
    SELECT shown.*, epoch_us(clicked_at) - epoch_us(shown_at) AS delay_us
    FROM shown JOIN click_log USING (impression_id)
    WHERE abs(epoch_us(click_log.logged_at) - epoch_us(clicked_at)) <= 86400000000
      AND delay_us BETWEEN 0 AND 3600000000)"""

CLICK_MATCHES_SQL = f"WITH {_ON_TIME_LOGS_SQL} SELECT DISTINCT impression_id, referrer, ad_id, delay_us FROM matches"


def stream_hourly_click_rates(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain each ad's hourly click-through rate from the two log streams, with a one-hour attribution window."""
    output = resolve_output_path(spark, output_path, "hourly-rates")
    log_streams = stream_table(spark, data_dir, "impression_log"), stream_table(
        spark, data_dir, "click_log"
    )
    return clicks.hourly_click_rates(*log_streams, output).catch_up()


HOURLY_CLICK_RATES_SQL = f"""
WITH {_ON_TIME_LOGS_SQL}
SELECT ad_id, shown_at::DATE AS shown_on, hour(shown_at)::INT AS hour_of_day, count(*) AS showings,
       count(hit) AS clicked, clicked / showings AS rate
FROM (SELECT DISTINCT impression_id, ad_id, shown_at FROM shown)
LEFT JOIN (SELECT DISTINCT impression_id, shown_at, 1 AS hit FROM matches) USING (impression_id, shown_at)
GROUP BY ad_id, shown_on, hour_of_day
"""
