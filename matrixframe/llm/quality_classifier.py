"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Each pairwise feature interaction is the inner product of two low-rank factor vectors. By the identity
``sum over pairs = (square of the sum - sum of the squares) / 2``, scoring is linear in a document's number of
features (Rendle, ICDM 2010). Scoring scans the corpus once and needs no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from matrixframe.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    sizes_to_group_ids,
    concat_ranges,
    runs,
    to_list_array,
)
from matrixframe.llm.columns import require_positive
from matrixframe.llm.text_statistics import count_bytes, compute_structure_counts
from matrixframe.llm.texts import Texts, slice_batches, configure_arrow_batch_size
from matrixframe.llm.training import sample_by_hash, minimize_with_adam, sigmoid

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10

# The frequencies of these character classes are used as features alongside the ``text_statistics`` counts.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "!?",
    ".",
)
_N_STATISTICS = 7 + len(_CHARACTER_CLASSES)
_N_FEATURES = _N_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS

_FEATURES_SCHEMA = "columns array<int>, values array<float>"


class _Rows(NamedTuple):
    """Sparse feature rows in a CSR-like layout. Every row starts with its statistics, so no row is empty."""

    columns: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, row_indices: np.ndarray) -> "_Rows":
        entries = concat_ranges(
            sizes_to_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return _Rows(
            self.columns[entries], self.values[entries], self.sizes[row_indices]
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, sizes_to_offsets(self.sizes)[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. ``metadata`` holds its input SQL expressions, and ``factors`` has one column per feature."""

    metadata: tuple[str, ...]
    centres: np.ndarray
    scales: np.ndarray
    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def standardise(self, rows: _Rows) -> _Rows:
        """Standardise the statistics with the centres and scales of the training set, and clip outliers."""
        values = (rows.values - self.centres[rows.columns]) / self.scales[rows.columns]
        return rows._replace(values=np.clip(values, -8, 8))

    def logits(self, rows: _Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds of standardised rows and the per-row sums of their weighted factor vectors."""
        terms = self.factors.take(rows.columns, axis=1) * rows.values
        factor_sums = rows.sums(terms)
        interactions = (
            np.square(factor_sums).sum(axis=0) - rows.sums(np.square(terms).sum(axis=0))
        ) / 2
        return (
            self.bias
            + rows.sums(self.linear[rows.columns] * rows.values)
            + interactions,
            factor_sums,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    max_rows: int = 20_000,
    rank: int = 6,
    steps: int = 400,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit a model on a sample of at most ``max_rows`` ``labels`` ``(doc_id, label)``, where 1 is good and 0 is bad.

    ``metadata`` lists SQL expressions over the documents, treated as categorical features with null as a category.
    Features (at most about 34,000 per document) are extracted on the executors, and only they are collected to the
    driver. Labels that are null or neither 0 nor 1 are ignored, and rows with the same id are deduplicated. Without
    labels, every score is 0.5.
    """
    require_positive(max_rows=max_rows, rank=rank, steps=steps)
    configure_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select("doc_id", col("label").cast("double")).where(
        "label IN (0, 1)"
    )
    inputs = docs.select(
        "doc_id",
        struct("text", _hash_metadata(metadata).alias("categories")).alias("input"),
    )
    labelled = inputs.join(broadcast(sample_by_hash(valid_labels, max_rows)), "doc_id")
    labelled = (
        labelled.groupBy("doc_id", "label")
        .agg(F.max("input").alias("input"))
        .select("input.*", "label")
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = _extract_features(batch)
            features = {
                "columns": to_list_array(rows.columns, rows.sizes),
                "values": to_list_array(rows.values, rows.sizes),
            }
            yield pa.record_batch(
                {**features, "label": batch["label"], "lot": batch["lot"]}
            )

    labelled = labelled.select(
        "text",
        "categories",
        "label",
        xxhash64("text", "categories", "label").alias("lot"),
    )
    sample = (
        labelled.mapInArrow(featurise, f"{_FEATURES_SCHEMA}, label double, lot bigint")
        .toArrow()
        .sort_by("lot")
    )
    (columns, sizes), (values, _) = (
        from_list_array(sample[name].combine_chunks()) for name in ("columns", "values")
    )
    rows = _Rows(columns.to_numpy(), values.to_numpy(), sizes)
    zeros = np.zeros((2 + rank, _N_FEATURES), np.float32)
    model = FactorisationMachine(
        tuple(metadata),
        centres=zeros[0],
        scales=zeros[0] + 1,
        bias=np.zeros(1),
        linear=zeros[1],
        factors=zeros[2:],
    )
    if len(sample):
        _train(model, rows, sample["label"].to_numpy(), steps, seed)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a ``score`` column with the predicted probability that each document is good.

    The score depends only on the text and the model's metadata, so duplicate rows get the same score. Null text is
    scored as empty text.
    """

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch(list(columns), ["text", "categories"])
            for columns in batches
        ):
            yield pa.array(
                sigmoid(model.logits(model.standardise(_extract_features(batch)))[0]),
                pa.float64(),
            )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "score", arrow_udf(score, "double")("text", _hash_metadata(model.metadata))
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(field), expr(field).cast("string")) for field in metadata]
    return array(*(pmod(value, lit(METADATA_BUCKETS)) for value in hashes)).cast(
        "array<bigint>"
    )


def _extract_features(batch: pa.RecordBatch) -> _Rows:
    """Build sparse feature rows: statistics, then categories, then the L2-normalised distinct word buckets."""
    texts = Texts.of(batch["text"])
    words = texts.words()
    hashes = words.hashes()
    counts = compute_structure_counts(words, hashes)
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    statistics = [
        np.log1p(counts["n_words"]),
        10 / (10 + counts["n_words"]),
        np.log(n_chars / n_words),
        np.log(n_words / n_lines),
        np.sqrt(counts["n_symbols"] / n_chars),
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        *(
            np.sqrt(count_bytes(texts, char_class.encode()) / n_chars)
            for char_class in _CHARACTER_CLASSES
        ),
    ]
    categories = (
        from_list_array(batch["categories"])[0].to_numpy().reshape(len(batch), -1)
    )
    keys = np.sort(
        sizes_to_group_ids(words.sizes) * WORD_BUCKETS
        + (hashes % np.uint64(WORD_BUCKETS)).view(np.int64)
    )
    row_ids, buckets = np.divmod(keys[runs(keys)[0]], WORD_BUCKETS)
    n_buckets = np.bincount(row_ids, minlength=len(batch))
    n_fixed = _N_STATISTICS + categories.shape[1]

    offsets = sizes_to_offsets(n_fixed + n_buckets)
    columns = np.empty(offsets[-1], np.int32)
    values = np.ones(offsets[-1], np.float32)
    statistic_idx, category_idx = np.split(
        offsets[:-1, None] + np.arange(n_fixed), [_N_STATISTICS], axis=1
    )
    word_idx = concat_ranges(offsets[:-1] + n_fixed, n_buckets)
    columns[statistic_idx], values[statistic_idx] = np.arange(
        _N_STATISTICS
    ), np.column_stack(statistics)
    columns[category_idx] = _N_STATISTICS + categories
    columns[word_idx], values[word_idx] = (
        _N_STATISTICS + METADATA_BUCKETS + buckets,
        1 / np.sqrt(n_buckets[row_ids]),
    )
    return _Rows(columns, values, n_fixed + n_buckets)


def _train(
    model: FactorisationMachine, rows: _Rows, labels: np.ndarray, steps: int, seed: int
) -> None:
    """Minimise log loss over minibatches. Weight decay acts as a prior, so it weakens as the training set grows."""
    rng = np.random.default_rng(seed)
    statistics = rows.values[rows.columns < _N_STATISTICS].reshape(-1, _N_STATISTICS)
    model.centres[:_N_STATISTICS], model.scales[:_N_STATISTICS] = (
        statistics.mean(axis=0),
        statistics.std(axis=0) + 0.02,
    )
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    model.bias[:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    decay = np.full(_N_FEATURES, 1 / len(labels) + 2e-4, np.float32)
    # The statistics are dense features, so their weights need much less regularisation than those of rare words.
    decay[:_N_STATISTICS] /= 20

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(labels), size=128)
        batch = model.standardise(rows.take(batch_indices))
        logits, factor_sums = model.logits(batch)
        errors = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        entry_grads = np.repeat(errors, batch.sizes) * batch.values

        def sum_by_feature(weights: np.ndarray) -> np.ndarray:
            return np.bincount(batch.columns, weights, _N_FEATURES).astype(np.float32)

        factor_grads = np.stack(
            [
                sum_by_feature(entry_grads * np.repeat(total, batch.sizes))
                for total in factor_sums
            ]
        )
        factor_grads += (
            10 * decay - sum_by_feature(entry_grads * batch.values)
        ) * model.factors
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads) + decay * model.linear,
            factor_grads,
        ]

    minimize_with_adam(
        [model.bias, model.linear, model.factors], compute_gradients, steps, rate=0.03
    )
