"""Normalize text files whose carriage returns or byte-order marks (BOMs) would break numeric parsing."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from matrixframe.jobs.outputs import (
    REPORT_DIR,
    RESULT_DIR,
    JobResult,
    read_published_table,
)
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize, write_observed
from matrixframe.session import get_child_session, bind_to_session
from matrixframe.sources import files
from matrixframe.sources.lines import (
    BYTE_ORDER_MARK,
    FILE_KEYS,
    INSPECT_SETTING,
    LINE_END_SETTING,
    read_lines,
    with_line_index,
)
from matrixframe.sources.sinks import write_lines

_RAW_READ_SETTINGS = {LINE_END_SETTING: "lf", INSPECT_SETTING: "true"}


def repair_line_endings(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write normalized copies of text files that contain carriage returns or a byte-order mark. The input is unchanged.

    One leading U+FEFF is stripped, and each CRLF or lone CR becomes LF. Copies are written under
    ``job_id=<n>/file_name=<name>``, a layout that all jobs can read. A final line with no LF is treated as having
    one. The result, also saved as the report, has per-file statistics and a ``repaired`` flag.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        lines = bind_to_session(
            read_lines(get_child_session(spark, _RAW_READ_SETTINGS), input_path), spark
        )
        starts_with_bom = col("line").startswith(BYTE_ORDER_MARK)
        file_stats = lines.groupBy(*FILE_KEYS).agg(
            expr("count(*) AS lines"),
            expr("sum(octet_length(line) + 1) AS bytes"),
            expr(
                r"sum(octet_length(line) - octet_length(replace(line, '\r'))) AS returns"
            ),
            expr(r"count_if(endswith(line, '\r')) AS crlf_ends"),
            F.min(struct("block", "place", starts_with_bom.alias("marked")))[
                "marked"
            ].alias("has_bom"),
        )
        report = file_stats.selectExpr(
            *FILE_KEYS,
            "crlf_ends",
            "returns - crlf_ends AS lone_crs",
            "has_bom",
            "lines + returns - crlf_ends AS plain_lines",
            f"bytes - crlf_ends - if(has_bom, {len(BYTE_ORDER_MARK.encode())}, 0) AS plain_bytes",
            "returns > 0 OR has_bom AS repaired",
        )
        n_files = write_observed(
            report, files.join(staging_dir, REPORT_DIR), size=count("*")
        )["size"]
        files_to_repair = Lookup(
            read_published_table(report, staging_dir, REPORT_DIR)
            .where("repaired")
            .select(*FILE_KEYS),
            FILE_KEYS,
            n_files,
        )

        numbered_lines = with_line_index(
            materialize(files_to_repair.join(lines, "left_semi", spread_by="place")),
            "line_no",
        )
        without_bom = when(
            starts_with_bom & (col("line_no") == 0), expr("substr(line, 2)")
        ).otherwise(col("line"))
        normalized_line = replace(
            regexp_replace(without_bom, r"\r\z", ""), lit("\r"), lit("\n")
        )
        write_lines(
            numbered_lines,
            files.join(staging_dir, RESULT_DIR),
            normalized_line,
            order=["line_no"],
            partition_by=FILE_KEYS,
        )
    return JobResult(read_published_table(report, output_path, REPORT_DIR))
