"""Small test corpora and related helpers. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "no\u00a0break \u2003wide \x00nul \x1fsep",
    "É é 😀 " * 30,
    "a" * 700,
    "ab " * 400,
    "\n\nline\n\nline\nline \n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int, words_per_line: int = 25) -> str:
    """Generate ``n_words`` random words, split into lines of ``words_per_line`` words."""
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after ``n_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def make_noisy_corpus(seed: int = 0) -> list[tuple[int, str | None, str | None]]:
    """Build rows with random IDs: clean texts, exact and near duplicates, chained edits, a shared passage and edge cases."""
    rng = random.Random(seed)
    clean_texts = [prose(rng, rng.randint(20, 200)) for _ in range(40)]
    shared_passage = prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *clean_texts,
        *[clean_texts[0]] * 30,
        prose(rng, 30_000),
    ]
    texts += [
        replace_random_words(rng, rng.choice(clean_texts[:6]), rng.randint(1, 4))
        for _ in range(70)
    ]
    texts += [
        f"{prose(rng, 30)} {shared_passage[rng.randrange(200):]} {prose(rng, 9)}"
        for _ in range(30)
    ]
    texts += [
        "".join(rng.choices(["ab ", "b "], [9, 1], k=rng.randint(5, 90)))
        for _ in range(20)
    ]
    texts.append(prose(rng, 100))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    doc_ids = rng.sample(range(-(1 << 61), 1 << 61), len(texts))
    return [
        (doc_id, text, rng.choice(["hot", "hot", "a", "B", "é", None]))
        for doc_id, text in zip(doc_ids, texts)
    ]


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "site") for doc_id, text in enumerate(texts)],
    )


def read_sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text", "source")
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def get_tokenizer_path() -> str:
    """Return the path to a public byte-level BPE tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
