"""Rule-based quality filtering: remove per-host boilerplate lines and reject documents with too little text left."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count_distinct,
    expr,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from matrixframe.llm.columns import (
    bind_once,
    pack_other_columns,
    row_key,
    unpack_with_results,
    words,
)
from matrixframe.llm.text_statistics import STATISTIC_NAMES, text_statistics
from matrixframe.llm.texts import configure_arrow_batch_size
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize_and_release


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing lines and rejecting documents.

    A line is removed if it appears in more than ``max_line_documents`` and more than ``max_line_percent`` of its
    host's documents. A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of its words are in repeated windows. It is flagged as ``depleted`` if line removal leaves
    fewer than ``min_words`` words or less than ``min_kept_percent`` of the original words.
    """

    max_line_documents: int = 10
    max_line_percent: float = 1
    min_words: int = 10
    max_repeat_percent: float = 20
    min_kept_percent: float = 25


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds | None = None,
) -> DataFrame:
    """Remove each host's boilerplate lines and add quality flags to every document.

    Lines are compared after lowercasing, replacing each number with 0 and normalising whitespace. Identical texts
    within a host count as one document: exact duplicates are left to deduplication and should not make the original
    look like boilerplate. Rows with a null host are grouped as one host. Lines with no words are retained.

    Returns every row with its cleaned ``text``, the ``text_statistics`` of the original, ``n_lines_removed``,
    ``n_words_kept``, and the flags ``base_failed``, ``depleted`` and ``kept`` (true if neither of the others is).
    Null and empty texts are unchanged and fail the base rules. Duplicate rows get the same result. A value exactly
    at a threshold passes.
    """
    limits = limits or QualityThresholds()
    configure_arrow_batch_size(docs.sparkSession)
    host = xxhash64(host, isnull(host))
    rows = docs.select(
        pack_other_columns(docs), "text", row_key(host).alias("key"), host.alias("host")
    )
    with_stats = rows.withColumn("counts", text_statistics("text")).select(
        "others", "text", "key", "counts.*"
    )
    result = with_stats.join(
        _find_boilerplate_lines(rows, limits), "key", "left"
    ).select(
        "others",
        *STATISTIC_NAMES,
        when(isnull("lines"), col("text"))
        .otherwise(_remove_lines("text", col("lines")))
        .alias("text"),
        expr("bigint(coalesce(array_size(lines), 0)) AS n_lines_removed"),
        expr("n_words - coalesce(lost_words, 0) AS n_words_kept"),
    )
    n_words = col("n_words")
    n_kept = col("n_words_kept")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    too_few_kept = (n_kept < limits.min_words) | (
        100 * n_kept < limits.min_kept_percent * n_words
    )
    flags = {
        "base_failed": (n_words < limits.min_words) | is_repetitive,
        "depleted": (n_kept < n_words) & too_few_kept,
    }
    result = result.withColumns(flags).withColumn(
        "kept", expr("NOT (base_failed OR depleted)")
    )
    return unpack_with_results(
        result,
        docs.columns,
        "text",
        *STATISTIC_NAMES,
        "n_lines_removed",
        "n_words_kept",
        *flags,
        "kept",
    )


def drop_low_quality(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds | None = None,
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, with boilerplate removed and no extra columns."""
    host = col(host) if isinstance(host, str) else host
    flagged = apply_quality_rules(
        docs.select("doc_id", "text", host.alias("host"), pack_other_columns(docs)),
        "host",
        limits,
    )
    return unpack_with_results(flagged.where("kept"), docs.columns, "text")


def _find_boilerplate_lines(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers (``lines``) and their word count (``lost_words``) per affected document."""
    normalised = regexp_replace(lower("text"), "[0-9]+", "0")
    lines = rows.select(
        "key", "host", posexplode(split(normalised, "\n")).alias("line_no", "line")
    )
    summary = bind_once(
        words("line"),
        lambda tokens: struct(
            xxhash64(tokens).alias("line"), size(tokens).alias("size")
        ),
    )
    line_hashes = materialize_and_release(
        lines.withColumn("summary", summary).select(
            "key", "host", "line_no", "summary.*"
        )
    )
    lines = line_hashes.where("size > 0")

    # A distinct count first shuffles by document as well, so a hot line or host does not skew a single task.
    doc_count = count_distinct("key.content")
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("holders"))
    candidates = materialize_and_release(
        line_counts.where(col("holders") > limits.max_line_documents)
    )
    host_counts = lines.groupBy("host").agg(doc_count.alias("documents"))
    host_counts = Lookup.of(
        host_counts.where(col("documents") > limits.max_line_documents), ["host"]
    )
    boilerplate = host_counts.join(candidates, spread_by="line")
    boilerplate = boilerplate.where(
        100 * col("holders") > limits.max_line_percent * col("documents")
    )
    boilerplate = Lookup.of(boilerplate.select("host", "line"), ["host", "line"])

    removed = boilerplate.join(lines, "semi", spread_by="key")
    removed = removed.groupBy("key").agg(
        collect_set(struct("line_no", "size")).alias("removed")
    )
    removed = removed.selectExpr(
        "key",
        "removed.line_no AS lines",
        "aggregate(removed.size, 0L, (sum, size) -> sum + size) AS lost_words",
    )
    return materialize_and_release(
        removed, line_hashes, candidates, host_counts.table, boilerplate.table
    )


def _remove_lines(text_col: str, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return bind_once(split(text_col, "\n"), join_remaining_lines)
