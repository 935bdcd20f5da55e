"""Extract the main text of web pages with a linear-chain conditional random field (CRF) over their leaf blocks.

Each block is labelled as content (1) or boilerplate (0). Its feature weights sum to the emission score for content.
Adjacent labels are scored by one transition matrix within a container and another across containers. Extraction
requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from matrixframe.llm.arrays import sizes_to_offsets, sizes_to_group_ids
from matrixframe.llm.html_blocks import TextBlock, extract_text_blocks
from matrixframe.llm.page_layouts import generate_labelled_pages
from matrixframe.llm.texts import slice_batches, configure_arrow_batch_size
from matrixframe.llm.training import sample_by_hash, minimize_with_adam

# L2 regularization strength: the inverse variance of the Gaussian prior on each weight.
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class BlockLabeller:
    """A fitted CRF. ``transitions[continues][a][b]`` is the score of a transition from label ``a`` to label ``b``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, blocks: Sequence[TextBlock]) -> list[int]:
        """Return the most likely labels for a page's blocks using Viterbi decoding. Ties resolve to boilerplate."""
        boilerplate_score, content_score, backpointers = 0.0, 0.0, []
        for block in blocks:
            transition = (
                self.transitions[block.continues] if backpointers else [[0, 0], [0, 0]]
            )
            to_boilerplate, to_content = (
                (
                    boilerplate_score + transition[0][label],
                    content_score + transition[1][label],
                )
                for label in (0, 1)
            )
            backpointers.append(
                (to_boilerplate[1] > to_boilerplate[0], to_content[1] > to_content[0])
            )
            boilerplate_score = max(to_boilerplate)
            content_score = max(to_content) + fsum(
                self.weights.get(feature, 0.0) for feature in block.features
            )
        labels, label = [], content_score > boilerplate_score
        for prev_labels in reversed(backpointers):
            labels.append(int(label))
            label = prev_labels[label]
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        """Return the text of a page's content blocks, one per line."""
        blocks = extract_text_blocks(page)
        return "\n".join(
            block.text for block, label in zip(blocks, self.decode(blocks)) if label
        )


def extract_main_text(
    pages: DataFrame, model: BlockLabeller | None = None
) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, without markup or boilerplate (menus, ads, comments).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Pages that are null, empty or have no content yield an empty string, and malformed HTML is parsed on a best-effort
    basis. Rows are processed independently, so duplicate rows get identical text. ``model`` defaults to
    ``default_labeller()``.
    """
    labeller = model or default_labeller()
    configure_arrow_batch_size(pages.sparkSession)

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slice_batches(
            (pa.record_batch({"html": batch}) for batch in batches), "html"
        ):
            yield pa.array(
                [labeller.main_text(page) for page in chunk["html"].to_pylist()],
                pa.string(),
            )

    return pages.withColumn(
        "text", arrow_udf(extract, "string")(make_valid_utf8("html"))
    )


def fit_labeller(labelled_pages: DataFrame, max_pages: int = 2_000) -> BlockLabeller:
    """Fit on at most ``max_pages`` ``(html, main_text)`` rows. A block is content if it is a line of ``main_text``."""
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    return _fit_crf(sample_by_hash(valid_pages, max_pages).collect())


@cache
def default_labeller(pages: int = 1_200) -> BlockLabeller:
    """Return a model fitted on the given number of synthetic pages with common layouts."""
    return _fit_crf(generate_labelled_pages(pages))


def _fit_crf(labelled_pages: Iterable[tuple[str, str]]) -> BlockLabeller:
    """Minimize the L2-regularized negative log-likelihood. Its gradient is expected minus observed feature counts."""
    blocks, labels, sequence_lengths = [], [], []
    for page, main_text in labelled_pages:
        if page_blocks := extract_text_blocks(page):
            content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
            blocks += page_blocks
            labels += [block.text in content_lines for block in page_blocks]
            sequence_lengths.append(len(page_blocks))
    feature_names = sorted({feature for block in blocks for feature in block.features})
    weights = np.zeros(len(feature_names))
    transitions = np.zeros((2, 2, 2))
    if not blocks:
        return BlockLabeller({}, transitions.tolist())

    feature_index = {name: i for i, name in enumerate(feature_names)}
    feature_ids = np.array(
        [
            feature_index[feature]
            for block in blocks
            for feature in sorted(block.features)
        ]
    )
    block_ids = sizes_to_group_ids(np.array([len(block.features) for block in blocks]))
    labels, sequence_lengths = np.array(labels, int), np.array(sequence_lengths)
    transition_types = np.array([block.continues for block in blocks], int)
    non_initial = np.delete(
        np.arange(len(blocks)), sizes_to_offsets(sequence_lengths)[:-1]
    )
    observed = np.zeros_like(transitions)
    np.add.at(
        observed,
        (transition_types[non_initial], labels[non_initial - 1], labels[non_initial]),
        1,
    )

    def compute_gradients() -> list[np.ndarray]:
        content_probs, pair_probs = chain_marginals(
            np.bincount(block_ids, weights[feature_ids]),
            transitions[transition_types],
            sequence_lengths,
        )
        expected = np.stack(
            [
                pair_probs[transition_types[non_initial] == transition_type].sum(axis=0)
                for transition_type in (0, 1)
            ]
        )
        weight_grads = np.bincount(feature_ids, (content_probs - labels)[block_ids])
        return [
            weight_grads + _L2_PENALTY * weights,
            expected - observed + _L2_PENALTY * transitions,
        ]

    minimize_with_adam([weights, transitions], compute_gradients, steps=100, rate=0.6)
    return BlockLabeller(
        dict(zip(feature_names, weights.tolist())), transitions.tolist()
    )


def chain_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm, vectorized over concatenated sequences of the given lengths.

    ``scores[t]`` is the emission score of label 1, and ``transitions[t, a, b]`` is the score of label ``b`` following
    ``a``. Returns the marginal probability of label 1 at every position, and the pairwise marginals at every position
    except the first of each sequence.
    """
    offsets = sizes_to_offsets(lengths)
    emissions = np.column_stack([np.zeros_like(scores), scores])
    edge_scores = transitions + emissions[:, None, :]
    positions_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
    ]
    forward, backward = emissions.copy(), np.zeros_like(emissions)
    for positions in positions_by_step:
        forward[positions] = np.logaddexp(
            *(
                forward[positions - 1, a, None] + edge_scores[positions, a]
                for a in (0, 1)
            )
        )
    for positions in reversed(positions_by_step):
        backward[positions - 1] = np.logaddexp(
            *(
                edge_scores[positions, :, b] + backward[positions, b, None]
                for b in (0, 1)
            )
        )
    backward -= np.repeat(np.logaddexp(*forward[offsets[1:] - 1].T), lengths)[:, None]
    non_initial = np.delete(np.arange(len(scores)), offsets[:-1])
    pair_log_probs = (
        forward[non_initial - 1, :, None]
        + edge_scores[non_initial]
        + backward[non_initial, None, :]
    )
    return np.exp(forward + backward)[:, 1], np.exp(pair_log_probs)
