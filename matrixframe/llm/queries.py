"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, sha2

from matrixframe.llm.columns import words
from matrixframe.llm.html_extraction import extract_main_text
from matrixframe.llm.jaccard_join import jaccard_components
from matrixframe.llm.licenses import fit_license_model, scan_licenses
from matrixframe.llm.mixing import Mixture, mix_sources
from matrixframe.llm.packing import pack_batches, split_sequences
from matrixframe.llm.quality_classifier import fit_quality_model, score_quality
from matrixframe.llm.quality_rules import apply_quality_rules
from matrixframe.llm.substring_dedup import remove_repeated_windows
from matrixframe.llm.suffix_dedup import remove_repeated_bytes
from matrixframe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families that each document declares."""
    return scan_licenses(read_table(spark, data_dir), fit_license_model())


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's structure statistics and quality flags, using ``source`` as the host."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    flagged = apply_quality_rules(read_table(spark, data_dir))
    return flagged.select(
        "doc_id", *base_columns, "kept", "depleted", "n_lines_removed", "n_words_kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on 80% of the labels, with length as the only metadata."""
    docs = read_table(spark, data_dir)
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels, ["floor(log2(n_chars))"])
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.3) AS predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir))


def repeated_windows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 13-word windows that occur in an earlier document."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        digest,
        expr("bigint(size(removed_spans)) AS n_spans"),
    )


def build_standard_mix(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5 times the corpus, with source weights cycling 3, 1, 2 and at most two epochs each."""
    return mix_sources(
        docs,
        lambda names: dict(zip(names, cycle([3, 1, 2]))),
        total_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    return build_standard_mix(read_table(spark, data_dir)).usage()


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 100-byte substrings that also start earlier in the corpus."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    summary_exprs = (
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 words and assign each sequence a position in a batch."""
    return pack_batches(
        split_sequences(read_table(spark, data_dir).select("doc_id", "text"))
    )
