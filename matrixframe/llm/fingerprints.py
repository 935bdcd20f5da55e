"""Bottom-k sketches of word shingles, implemented with built-in Spark functions only.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes, which is a uniform sample of the
shingles. With fewer than ``k`` shingles it contains all of them and every estimate is exact. Otherwise, the error
is about ``1 / sqrt(k)``. Sketches that are merged or compared must have been built with the same parameters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from matrixframe.llm.columns import bind_once, require_positive, words
from matrixframe.plans.ordering import top_k_per_group

SKETCH_SIZE = 128

_HASH_RANGE = 2.0**63
_HEX_DIGITS = 16


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle: int = 5) -> Column:
    """Compute the bottom-k sketch of the lowercased text.

    A text with fewer than ``shingle`` words counts as one shingle. A null text, or one without words, has none.
    """
    require_positive(k=k, shingle=shingle)

    def hash_shingles(hashes: Column) -> Column:
        window_starts = F.slice(hashes, 1, greatest(size(hashes) - shingle + 1, lit(1)))
        return transform(
            window_starts,
            lambda _, i: shiftrightunsigned(
                xxhash64(F.slice(hashes, i + 1, shingle)), 1
            ),
        )

    word_hashes = transform(words(lower(text)), lambda word: xxhash64(word))
    return _bottom_k(array_distinct(bind_once(word_hashes, hash_shingles)), k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return _bottom_k(array_union(left, right), k)


def estimate_distinct_shingles(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles, based on the ``k``-th smallest hash."""
    return when(size(sketch_col) < k, size(sketch_col)).otherwise(
        (k - 1) * _HASH_RANGE / (get(sketch_col, k - 1) + 1.0)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    return _intersection_fraction(array_union(left, right), left, right, k)


def estimate_containment(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the left set that is contained in the right set. Returns 1 if the left set is empty.

    Returns null if the right set is so much larger that every hash in the left sketch is beyond its sketch's range.
    """
    return _intersection_fraction(left, left, right, k)


def to_hex(sketch_col: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(
        array_join(
            transform(sketch_col, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def from_hex(fingerprint: Column | str) -> Column:
    """Decode a string produced by ``to_hex`` back into a sketch."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle: int = 5
) -> DataFrame:
    """Add the ``sketch`` of each text and its estimated ``n_shingles``, without a shuffle.

    Identical texts get identical sketches, and null or empty texts get an empty sketch. Duplicate rows are preserved.
    """
    sketched = docs.withColumn("sketch", sketch("text", k, shingle))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def merge_sketches(df: DataFrame, by: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Aggregate to one ``sketch`` and ``n_shingles`` per value of ``by``, such as a source or a chunked document.

    Chunks that overlap by ``shingle - 1`` words merge into exactly the sketch of the full text. Null keys form their
    own group, and a null sketch is treated as empty. Each task sends at most ``k`` hashes per group to the final merge.
    """
    hashes = df.select(
        col(by).alias("group"), explode_outer("sketch").alias("hash")
    ).distinct()
    smallest_hashes = top_k_per_group(hashes, ["group"], [asc_nulls_last("hash")], k)
    merged = smallest_hashes.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select(
        col("group").alias(by),
        "sketch",
        estimate_distinct_shingles(col("sketch"), k).alias("n_shingles"),
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(hashes), 1, k)


def _intersection_fraction(
    sample: Column, left: Column, right: Column, k: int
) -> Column:
    """Return the fraction of ``sample`` found in both sets, within the hash range that both sketches fully cover."""
    max_hash = coalesce(least(get(left, k - 1), get(right, k - 1)), lit((1 << 63) - 1))
    n_in_range = bind_once(
        max_hash, lambda limit: size(F.filter(sample, lambda value: value <= limit))
    )
    return when(size(sample) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(left, right)), n_in_range)
    )
