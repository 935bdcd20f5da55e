"""Streaming jobs over text lines: dot products, packed product cells and flag rates."""

from pyspark.sql import DataFrame

from matrixframe.operators.packed import matmul_packed
from matrixframe.operators.rates import rate_by_key
from matrixframe.operators.vectors import dot_of_good_lines
from matrixframe.sources import files
from matrixframe.sources.formats import (
    parse_flag_lines,
    parse_packed_lines,
    parse_vector_lines,
)
from matrixframe.sources.keyed_table import KeyedTable
from matrixframe.sources.lines import JOB_KEYS
from matrixframe.streaming.runner import (
    StreamJob,
    append_to_table,
    commit_batches,
    read_appended_rows,
)


def running_dot_products(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain each job's line counts and dot product in ``dots``. Malformed lines are quarantined, not fatal."""
    spark = lines.sparkSession
    schema = "job_id bigint, good_lines bigint, bad_lines bigint, dot double"
    table = KeyedTable(spark, files.join(folder, "dots"), schema, JOB_KEYS)
    parsed = parse_vector_lines(lines)
    writers = [
        commit_batches(
            dot_of_good_lines(parsed, JOB_KEYS), folder, "dots", table.commit
        ),
        append_to_table(
            parsed.where("NOT is_good").select(*lines.columns), folder, "quarantine"
        ),
    ]
    return StreamJob(spark, writers, table.read)


def packed_product_cells(lines: DataFrame, folder: str) -> StreamJob:
    """Append each packed line's value ``v`` to ``cells`` and malformed lines to ``quarantine``. This is stateless."""
    parsed = parse_packed_lines(lines)
    cells = matmul_packed(parsed.where("is_good")).drop("line", "is_good")
    writers = [
        append_to_table(cells, folder, "cells"),
        append_to_table(
            parsed.where("NOT is_good").select(*lines.columns), folder, "quarantine"
        ),
    ]
    return StreamJob(
        lines.sparkSession, writers, lambda: read_appended_rows(cells, folder, "cells")
    )


def running_flag_rates(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain the fraction of flags equal to 1 per key in ``rates``. Each batch upserts only the changed keys."""
    spark = lines.sparkSession
    schema = "flag_key string, hits bigint, total bigint, rate double"
    table = KeyedTable(spark, files.join(folder, "rates"), schema, ("flag_key",))
    rates = rate_by_key(parse_flag_lines(lines), ["flag_key"], "flag")
    return StreamJob(
        spark, [commit_batches(rates, folder, "rates", table.commit)], table.read
    )
