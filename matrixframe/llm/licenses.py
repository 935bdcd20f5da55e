"""License detection: logistic regression on each paragraph's word n-grams, confirmed by template matching.

The model is trained on a bounded set of labelled paragraphs. Scanning uses only built-in Spark functions: each
paragraph's n-grams are joined to the broadcast weights, so only paragraphs with a matching n-gram are shuffled.
"""

import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
)

from matrixframe.llm.columns import (
    bind_once,
    create_literal_table,
    require_positive,
    row_key,
)
from matrixframe.llm.license_templates import (
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    STOP_WORDS,
    CONTEXT_SENTENCES,
    LicenseFamily,
)
from matrixframe.llm.training import minimize_with_adam

UNKNOWN_LICENSE = "unknown"

# Python and Spark must tokenize identically, so the pattern lists Latin letters (including accented ones) explicitly.
_WORD_PATTERN = "[0-9a-zß-ɏ]+"

_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated softmax weights with one row per n-gram and one column per class. Class 0 is ``UNKNOWN_LICENSE``.

    ``templates`` stores each family's templates as lists of ``(n-gram index, normalized weight)``. N-grams that occur
    in fewer classes get higher weights, so a license's name counts for more than "licensed under".
    """

    classes: list[str]
    ngrams: list[str]
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[list[tuple[int, float]]]]


def fit_license_model(
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    rows_per_class: int = 240,
) -> LicenseModel:
    """Train on ``rows_per_class`` augmented templates per family, plus three times as many hard negatives.

    A quarter of the rows is held out and used to choose the temperature and the unknown-class bias offset that
    minimize log loss.
    """
    require_positive(rows_per_class=rows_per_class)
    texts = {
        UNKNOWN_LICENSE: [*hard_negatives, ""],
        **{name: family.templates() for name, family in families.items()},
    }
    ngrams = sorted(
        {
            gram
            for group in [*texts.values(), CONTEXT_SENTENCES]
            for text in group
            for gram in _extract_feature_ngrams(text)
        }
    )
    ngram_to_index = {gram: index for index, gram in enumerate(ngrams)}
    rng = random.Random(0)

    def get_ngram_indices(text: str) -> list[int]:
        return sorted(
            ngram_to_index[gram]
            for gram in _extract_feature_ngrams(text)
            if gram in ngram_to_index
        )

    labels = np.repeat([0, 0, *range(len(texts))], rows_per_class)
    groups = list(texts.values())
    features = np.zeros((len(labels), len(ngrams)), np.float32)
    for example, label in zip(features, labels):
        example[get_ngram_indices(_augment_text(rng.choice(groups[label]), rng))] = 1

    held_out = np.arange(len(labels)) % 4 == 0
    weights, bias = _fit_softmax(
        features[~held_out], np.eye(len(texts), dtype=np.float32)[labels[~held_out]]
    )
    scale, bias_offset = _calibrate(
        features[held_out] @ weights + bias, labels[held_out]
    )
    class_freq = Counter(
        index
        for group in groups
        for index in {index for text in group for index in get_ngram_indices(text)}
    )

    def compute_ngram_weights(template: list[int]) -> list[tuple[int, float]]:
        return [
            (
                index,
                1
                / class_freq[index]
                / sum(1 / class_freq[other] for other in template),
            )
            for index in template
        ]

    templates = {
        name: [compute_ngram_weights(get_ngram_indices(text)) for text in texts[name]]
        for name in families
    }
    return LicenseModel(
        list(texts), ngrams, scale * weights, scale * bias + bias_offset, templates
    )


def scan_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = "\n",
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return one row per paragraph predicted to be a license family. ``separator`` is a regular expression.

    Columns: the row ``key``, ``doc_id``, the ``paragraph`` index, the ``family``, its ``probability``, the
    ``unknown_probability``, and ``similarity``: the highest weighted fraction of any of the family's templates found
    in the paragraph. A prediction is ``confirmed`` if its similarity is at least ``min_similarity``. Ties go to the
    unknown class, then to the first family listed. Null and empty texts produce no rows, and duplicate input rows
    are reported once.
    """
    spark = docs.sparkSession
    class_ids = range(len(model.classes))
    weights = zip(
        model.ngrams,
        range(len(model.ngrams)),
        model.weights.astype(float).round(4).tolist(),
    )
    weights = create_literal_table(
        spark, "ngram string, row int, weights array<double>", weights
    )
    families = [
        (
            model.classes.index(name),
            name,
            [
                [{"row": row, "share": share} for row, share in template]
                for template in templates
            ],
        )
        for name, templates in model.templates.items()
    ]
    schema = "class int, family string, templates array<array<struct<row: int, share: double>>>"
    families = create_literal_table(spark, schema, families)

    key_cols = ["key", "doc_id", "paragraph"]
    paragraphs = docs.select(row_key().alias("key"), "doc_id", "text")
    paragraphs = paragraphs.select(
        "key", "doc_id", posexplode(split("text", separator)).alias("paragraph", "text")
    )
    matches = paragraphs.select(
        *key_cols, explode(_ngrams_expr("text")).alias("ngram")
    ).join(broadcast(weights), "ngram")
    # Duplicate rows contribute each n-gram once per copy, so the sums are divided by the copy count below.
    weight_sums = matches.groupBy(*key_cols).agg(
        collect_set("row").alias("rows"),
        count("*").alias("hits"),
        array(*(F.sum(col("weights")[c]) for c in class_ids)).alias("sums"),
    )
    n_copies = col("hits") / size("rows")
    scores = array(
        *(col("sums")[c] / n_copies + float(model.bias[c]) for c in class_ids)
    )
    scored = weight_sums.withColumn("scores", scores).withColumn(
        "best", array_max("scores")
    )
    predictions = scored.withColumn(
        "class", expr("array_position(scores, best) - 1")
    ).join(broadcast(families), "class")
    return predictions.selectExpr(
        *key_cols,
        "family",
        "1 / aggregate(scores, 0d, (sum, score) -> sum + exp(score - best)) AS probability",
        "probability * exp(scores[0] - best) AS unknown_probability",
        """round(array_max(transform(templates, template ->
            aggregate(template, 0d, (sum, gram) -> sum + if(array_contains(rows, gram.row), gram.share, 0))
        )), 6) AS similarity""",
    ).withColumn("confirmed", col("similarity") >= min_similarity)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = "\n",
    min_similarity: float = 0.5,
) -> DataFrame:
    """Summarize the licenses confirmed by ``scan_paragraphs`` for each input row.

    Columns: ``doc_id``; the ``license``, ``probability``, ``similarity`` and ``paragraph`` index of the most probable
    confirmed paragraph (the first on ties); all confirmed ``families``, sorted and comma-separated; and the paragraph
    counts ``n_confirmed`` and ``n_unconfirmed``. If no paragraph is confirmed, as with null or empty text, the
    license is ``unknown``, ``families`` is empty, and the probability, similarity and paragraph index are null.
    """
    findings = scan_paragraphs(docs, model, separator, min_similarity).groupBy("key")
    findings = findings.agg(
        expr(
            "max(struct(probability, -paragraph AS before, family, similarity)) FILTER (WHERE confirmed) AS best"
        ),
        expr("collect_set(family) FILTER (WHERE confirmed) AS families"),
        expr("count_if(confirmed) AS n_confirmed"),
        expr("count_if(NOT confirmed) AS n_unconfirmed"),
    )
    doc_keys = docs.select(row_key().alias("key"), "doc_id")
    return doc_keys.join(findings, "key", "left").selectExpr(
        "doc_id",
        f"coalesce(best.family, '{UNKNOWN_LICENSE}') AS license",
        "best.probability",
        "best.similarity",
        "-best.before AS paragraph",
        "concat_ws(',', sort_array(families)) AS families",
        "coalesce(n_confirmed, 0) AS n_confirmed",
        "coalesce(n_unconfirmed, 0) AS n_unconfirmed",
    )


def _ngrams_expr(text_col: str) -> Column:
    """Build an expression for the distinct word unigrams and bigrams of a text column."""

    def add_bigrams(words: Column) -> Column:
        return array_union(
            words,
            transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1))),
        )

    normalized = replace(lower(text_col), lit("licence"), lit("license"))
    return bind_once(regexp_extract_all(normalized, lit(_WORD_PATTERN), 0), add_bigrams)


def _extract_feature_ngrams(text: str) -> set[str]:
    """Return the same n-grams as ``_ngrams_expr``, excluding those made up entirely of stop words."""
    words = re.findall(_WORD_PATTERN, text.lower().replace("licence", "license"))
    grams: Iterable[tuple[str, ...]] = [*zip(words), *pairwise(words)]
    return {" ".join(gram) for gram in grams if not STOP_WORDS.issuperset(gram)}


def _augment_text(text: str, rng: random.Random) -> str:
    """Add realistic noise: randomly truncate long text (as a line break would), drop words and add context."""
    words = text.split()
    if len(words) > 12 and rng.random() < 0.3:
        words = (
            words[: rng.randint(12, len(words))]
            if rng.random() < 0.5
            else words[-rng.randint(12, 20) :]
        )
    prefix, suffix = (
        rng.choice(CONTEXT_SENTENCES) if rng.random() < 0.3 else "" for _ in range(2)
    )
    return " ".join([prefix, *(word for word in words if rng.random() > 0.04), suffix])


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _fit_softmax(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    bias = np.zeros(targets.shape[1], np.float32)

    def compute_gradients() -> list[np.ndarray]:
        errors = (np.exp(_log_softmax(features @ weights + bias)) - targets) / len(
            targets
        )
        return [features.T @ errors + _WEIGHT_DECAY * weights, errors.sum(axis=0)]

    minimize_with_adam([weights, bias], compute_gradients, steps=150, rate=0.2)
    return weights, bias


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the score scale and the unknown-class bias offset that minimize log loss."""
    bias_offsets = np.arange(-3, 3.1, 0.5)[:, None] * (np.arange(scores.shape[1]) == 0)

    def log_likelihood(params: tuple[float, np.ndarray]) -> float:
        return _log_softmax(params[0] * scores + params[1])[
            np.arange(len(labels)), labels
        ].sum()

    return max(product(np.geomspace(0.5, 2, 13), bias_offsets), key=log_likelihood)
