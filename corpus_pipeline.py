"""Corpus preprocessing pipeline: quality filtering, near-duplicate removal, substring dedup, mixing and packing.

Every stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. All but the last
preserve the document schema, and ``n_chars`` is recomputed wherever the text changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from matrixframe.llm.jaccard_join import drop_near_duplicates
from matrixframe.llm.packing import pack_batches, split_sequences
from matrixframe.llm.quality_rules import drop_low_quality
from matrixframe.llm.queries import read_table, build_standard_mix
from matrixframe.llm.substring_dedup import drop_repeated_windows
from matrixframe.plans.workspace import settle_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that fail the quality rules."""
    return _with_char_count(drop_low_quality(docs))


def thin_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words."""
    return _with_char_count(drop_repeated_windows(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document appears once per pass that samples it, with its original id."""
    return _with_char_count(build_standard_mix(docs).as_documents())


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into sequences and assign each a position in a batch."""
    return _with_char_count(pack_batches(split_sequences(docs)))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", thin_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        with settle_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir), docs)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
