"""An exact Jaccard self-join of word shingles, as a blocked sparse product of the incidence matrix with its transpose.

The matrix has one row per document and one column per shingle, so cell ``(a, b)`` of the product is the overlap of
two documents. A row with ``n`` entries needs an overlap of at least ``ceil(threshold * n)`` to match another. This
bound prunes the product without losing any matches:

* Singleton columns contribute to no overlap. They are dropped, along with any row left with too few entries.
* Rows of equal size that differ only in singleton columns, such as copies with different timestamps, have the same
  overlap with every other row. If they also match each other, only one representative is multiplied.
* Prefix filtering: with columns sorted by ascending frequency, two matching rows share a column in their *prefixes*
  (all but the last ``bound - 1`` entries). Rows are partitioned into blocks of bounded size, and each pair of blocks
  forms a *tile* containing only the candidate rows that pass this filter.
* Near-duplicates of a heavily duplicated text form a *clique* when their sizes guarantee that all pairs match. A
  clique's blocks form tiles only with blocks outside the clique.
* Each tile accumulates the overlaps of its rows and discards pairs below the bound for their two sizes.

Tiles never emit the full list of matching pairs. Each returns per-row match counts and a spanning forest, both linear
in its number of rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from matrixframe.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    sizes_to_group_ids,
    concat_ranges,
    rolling_hashes,
    runs,
    splitmix64,
    to_list_array,
)
from matrixframe.llm.cliques import find_cliques
from matrixframe.llm.columns import (
    pack_other_columns,
    require_positive,
    row_key,
    extend_schema,
    unpack_with_results,
)
from matrixframe.llm.components import connected_components
from matrixframe.llm.tally import (
    BYTES_PER_WORD,
    PartitionKeys,
    tally,
    with_distribution_key,
)
from matrixframe.llm.texts import Texts, Words, configure_arrow_batch_size
from matrixframe.plans.skew import skew_aware_join, salted_join, with_bounded_salt
from matrixframe.plans.workspace import release_materialized, materialize_and_release

# Target maximum rows and entries per block, which bounds the memory used by a tile.
BLOCK_ROWS = 1 << 10
BLOCK_ENTRIES = 1 << 19

# Approximate maximum number of products that a tile holds in memory at a time.
_PRODUCTS_AT_ONCE = 1 << 19

# Dense multiplication is faster for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 512

# Sentinel for rows outside any clique. Clique IDs are vertex IDs, which are never negative.
_NO_CLIQUE = -1


def jaccard_components(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by matching those whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Only ASCII letters are lowercased. A text with fewer than ``shingle`` words counts as one shingle, and a null text,
    or one without words, matches nothing. Shingles are compared by 64-bit hash. The threshold is checked with integer
    arithmetic, so pairs exactly at the threshold match.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows it matches,
    including exact duplicates) and ``component_id`` (the smallest ID in its connected component). IDs need not be
    unique: rows that share one are compared like any others. Identical shingle sets are deduplicated before
    multiplication.
    """
    return _assign_components(docs, shingle, threshold).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ID in each ``jaccard_components`` cluster, once even if that row is duplicated."""
    representative_keys = (
        _assign_components(docs, shingle, threshold)
        .where("is_first")
        .select("key.*")
        .distinct()
    )
    # Joining on the whole struct would cast it to its stored type and shuffle the texts a second time.
    keyed_docs = docs.select(
        row_key().alias("key"), pack_other_columns(docs), "text"
    ).select("key.*", "others", "text")
    return unpack_with_results(
        keyed_docs.dropDuplicates(representative_keys.columns).join(
            representative_keys, representative_keys.columns
        ),
        docs.columns,
        "text",
    )


def _assign_components(docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    require_positive(shingle=shingle)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    configure_arrow_batch_size(docs.sparkSession)
    ratio = Fraction(threshold).limit_denominator(10**6)
    rows = _build_incidence_rows(docs, shingle, ratio)

    # The row number is materialized with its row, so it remains a valid set ID after a task retry.
    distinct_sets = rows.where("entries > 0").groupBy(
        "digest", "n_shingles", "entries", "anchor"
    )
    distinct_sets = materialize_and_release(
        distinct_sets.agg(
            F.min("row_no").alias("vertex"),
            count("*").alias("copies"),
            F.min("key").alias("first"),
        )
    )
    min_overlap = f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    matrix = rows.selectExpr("row_no AS vertex", "columns").join(
        distinct_sets.drop("digest", "first"), "vertex"
    )
    matrix = materialize_and_release(
        matrix.withColumn("prefix", expr(f"int(entries - {min_overlap} + 1)"))
    )
    cliques = find_cliques(matrix, ratio, min_rows=BLOCK_ROWS)
    matrix = materialize_and_release(_assign_blocks(matrix, cliques), matrix)
    tile_edges = _multiply_tiles(matrix, ratio)
    forest = tile_edges.unionByName(cliques)

    roots = connected_components(forest.select("vertex", "leader"))
    degrees = forest.groupBy("vertex").agg(F.sum("links").alias("links"))
    clustered_sets = distinct_sets.join(roots, "vertex", "left").join(
        degrees, "vertex", "left"
    )
    select_exprs = (
        "digest",
        "first",
        "coalesce(root, vertex) AS root",
        "coalesce(links, 0) + copies - 1 AS links",
    )
    clustered_sets = materialize_and_release(
        clustered_sets.selectExpr(*select_exprs),
        distinct_sets,
        matrix,
        tile_edges,
        cliques,
        roots,
    )
    representative_keys = clustered_sets.groupBy("root").agg(
        F.min("first").alias("first")
    )
    labels = salted_join(
        clustered_sets.drop("first"), representative_keys, ["root"], spread_by="digest"
    )
    result = salted_join(
        rows, labels, ["digest"], "left", spread_by="row_no"
    ).selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "if(first.id < key.id, first.id, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(first = key, true) AS is_first",
    )
    return materialize_and_release(result, rows, clustered_sets)


def _build_incidence_rows(docs: DataFrame, shingle: int, ratio: Fraction) -> DataFrame:
    """Return each document's shared shingles as ``columns``, rarest first, or an empty list if too few for a match.

    Identical sets have the same ``digest``, as do matching rows of equal size that differ only in singleton columns.
    ``anchor`` is the row's minimum column hash. Similar rows usually share it, so it serves as the blocking key.
    """

    def extract_shingles(table: pa.Table) -> PartitionKeys:
        hashes, doc_indices = _shingle_sets(
            Texts.of(pc.ascii_lower(table["text"])).words(), shingle
        )

        def prune(doc_freqs: np.ndarray, _min_values: np.ndarray) -> pa.Table:
            sizes = np.bincount(doc_indices, minlength=len(table))
            n_shared = np.bincount(doc_indices[doc_freqs > 1], minlength=len(table))
            is_collapsible = (
                n_shared * ratio.denominator >= (2 * sizes - n_shared) * ratio.numerator
            )
            masked_hashes = np.where(
                (doc_freqs == 1) & is_collapsible[doc_indices], np.uint64(0), hashes
            )
            digests = np.zeros((2, len(table)), np.uint64)
            np.add.at(digests[0], doc_indices, splitmix64(masked_hashes))
            np.add.at(digests[1], doc_indices, splitmix64(~masked_hashes))

            n_shared[n_shared * ratio.denominator < sizes * ratio.numerator] = 0
            shared_indices = np.flatnonzero(
                (doc_freqs > 1) & (n_shared[doc_indices] > 0)
            )
            shared_indices = shared_indices[
                np.lexsort(
                    (
                        hashes[shared_indices],
                        doc_freqs[shared_indices],
                        doc_indices[shared_indices],
                    )
                )
            ]
            return pa.table(
                {
                    "key": table["key"],
                    "doc_id": table["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(
                        [digest.tobytes() for digest in digests.T], pa.binary()
                    ),
                    "entries": n_shared,
                    "columns": to_list_array(
                        hashes[shared_indices].view(np.int64), n_shared
                    ),
                }
            )

        return PartitionKeys(hashes, None, prune)

    texts, size = with_distribution_key(
        docs.select(row_key().alias("key"), col("doc_id").cast("bigint"), "text")
    )
    result_fields = (
        "n_shingles bigint, digest binary, entries bigint, columns array<bigint>"
    )
    schema = extend_schema(texts.select("key", "doc_id"), result_fields)
    rows = tally(
        texts,
        extract_shingles,
        schema,
        deal_by="lot",
        size=size,
        bytes_per_key=BYTES_PER_WORD,
    )
    return materialize_and_release(
        rows.withColumns(
            {"row_no": monotonically_increasing_id(), "anchor": array_min("columns")}
        )
    )


def _shingle_sets(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each document, and the document index of each hash."""
    word_hashes = words.hashes()
    hashes, doc_indices, _ = words.windows(word_hashes, shingle)
    for size in np.unique(words.sizes[(words.sizes > 0) & (words.sizes < shingle)]):
        short_docs = np.flatnonzero(words.sizes == size)
        full_text_hashes = rolling_hashes(
            word_hashes[(words.bounds[short_docs, None] + np.arange(size)).ravel()],
            size,
        )[::size]
        hashes = np.append(hashes, full_text_hashes)
        doc_indices = np.append(doc_indices, short_docs)
    dedup_keys = hashes ^ splitmix64(np.arange(len(words.sizes)))[doc_indices]
    order = np.argsort(dedup_keys)
    distinct_indices = order[runs(dedup_keys[order])[0]]
    return hashes[distinct_indices], doc_indices[distinct_indices]


def _assign_blocks(matrix: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign each row a ``clique`` and a ``block``. Rows are blocked by clique if they have one, else by anchor."""
    with_group = matrix.join(cliques, "vertex", "left").withColumn(
        "group", coalesce("leader", "anchor")
    )
    weight = greatest("entries", lit(BLOCK_ENTRIES // BLOCK_ROWS))
    blocked = with_bounded_salt(
        with_group, "block", "group", weight, BLOCK_ENTRIES, spread_by="vertex"
    )
    clique = coalesce("leader", lit(_NO_CLIQUE)).alias("clique")
    return blocked.select(
        "vertex", clique, "block", "n_shingles", "copies", "prefix", "columns"
    )


def _meetings(postings: DataFrame, ratio: Fraction) -> DataFrame:
    """Self-join postings on ``column``, returning each candidate pair once. Pairs within a clique are never formed."""
    left_postings = postings.where(col("clique") == _NO_CLIQUE).withColumn(
        "other_clique", col("clique")
    )
    clique_columns = postings.where(col("clique") != _NO_CLIQUE).selectExpr(
        "column", "clique AS other_clique"
    )
    if not clique_columns.isEmpty():
        clique_candidates = skew_aware_join(
            postings,
            clique_columns.distinct(),
            ["column"],
            spread_by=("block", "other_clique"),
        )
        left_postings = left_postings.unionByName(
            clique_candidates.where("clique < other_clique")
        )
    right_postings = postings.toDF(
        "column", "other_clique", "other_block", "other_rows", "other_low", "other_high"
    )
    numerator = ratio.numerator
    denominator = ratio.denominator
    return skew_aware_join(
        left_postings,
        right_postings,
        ["column", "other_clique"],
        spread_by=("block", "other_block"),
    ).where(
        f"""(clique < other_clique OR block < other_block OR block = other_block AND size(rows) > 1)
        AND high * {denominator} >= other_low * {numerator} AND other_high * {denominator} >= low * {numerator}"""
    )


def _multiply_tiles(matrix: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each matched row's match count (``links``) and component representative (``leader``) within each tile."""
    prefix_entries = matrix.withColumn(
        "column", expr("explode(slice(columns, 1, prefix))")
    )
    postings = materialize_and_release(
        prefix_entries.groupBy("column", "clique", "block").agg(
            collect_list("vertex").alias("rows"),
            F.min("n_shingles").alias("low"),
            F.max("n_shingles").alias("high"),
        )
    )
    candidate_vertices = array_distinct(
        flatten(collect_set(array_union("rows", "other_rows")))
    )
    tile_members = (
        _meetings(postings, ratio)
        .groupBy("block", "other_block")
        .agg(candidate_vertices.alias("rows"))
    )
    tile_members = tile_members.selectExpr(
        "block AS left_block", "other_block AS right_block", "explode(rows) AS vertex"
    )
    side_flags = expr("block = left_block AS is_left"), expr(
        "block = right_block AS is_right"
    )
    tile_rows = collect_list(
        struct("vertex", "n_shingles", "copies", "columns", *side_flags)
    )
    tiles = (
        tile_members.join(matrix, "vertex")
        .groupBy("left_block", "right_block")
        .agg(tile_rows.alias("rows"))
        .select("rows")
    )
    forest = materialize_and_release(
        tiles.mapInArrow(
            partial(_find_edges_in_tiles, ratio),
            "vertex bigint, leader bigint, links bigint",
        )
    )
    release_materialized(postings)
    return forest


def _find_edges_in_tiles(
    ratio: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_edges = [_find_edges_in_tile(tile.values, ratio) for tile in batch["rows"]]
        if tile_edges:
            yield pa.record_batch(
                list(np.concatenate(tile_edges, axis=1)), ["vertex", "leader", "links"]
            )


def _find_edges_in_tile(tile: pa.StructArray, ratio: Fraction) -> np.ndarray:
    vertices, sizes, copies = (
        tile.field(name).to_numpy() for name in ("vertex", "n_shingles", "copies")
    )
    left, right = (
        np.flatnonzero(tile.field(side).to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    overlaps = count_overlaps(
        tile.field("columns").take(left), tile.field("columns").take(right)
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    src, dst = np.nonzero(overlaps * ratio.denominator >= union_sizes * ratio.numerator)
    src, dst = left[src], right[dst]
    if left[0] == right[0]:
        src, dst = src[src < dst], dst[src < dst]
    src, dst = np.append(src, dst), np.append(dst, src)
    degrees = np.bincount(src, copies[dst], len(tile)).astype(np.int64)

    leaders = np.arange(len(tile))
    while np.any(leaders[src] != leaders[dst]):
        np.minimum.at(leaders, src, leaders[dst])
        leaders = leaders[leaders]
    return np.stack([vertices, vertices[leaders], degrees])[:, degrees > 0]


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for two sparse binary matrices, with each row given as a list of distinct columns."""
    (left_columns, left_sizes), (right_columns, right_sizes) = from_list_array(
        left
    ), from_list_array(right)
    unique_columns, column_ids = np.unique(
        np.append(left_columns.to_numpy(), right_columns.to_numpy()),
        return_inverse=True,
    )
    columns = np.split(column_ids, [len(left_columns)])
    rows = (sizes_to_group_ids(left_sizes), sizes_to_group_ids(right_sizes))
    column_counts = [
        np.bincount(side, minlength=len(unique_columns)) for side in columns
    ]
    product = np.zeros((len(left), len(right)), np.int64)
    is_dense = column_counts[0] * column_counts[1] > _DENSITY_THRESHOLD * product.size

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    panel_width = max(_PRODUCTS_AT_ONCE // max(product.shape), 1)
    for start in range(0, is_dense.sum(), panel_width):
        panels = [
            np.zeros((size, min(panel_width, is_dense.sum() - start)), np.float32)
            for size in product.shape
        ]
        for panel, side_rows, side_columns in zip(panels, rows, columns):
            panel_columns = dense_indices[side_columns] - start
            in_panel = (panel_columns >= 0) & (panel_columns < panel_width)
            panel[side_rows[in_panel], panel_columns[in_panel]] = 1
        product += (panels[0] @ panels[1].T).astype(np.int64)

    match_counts = np.where(is_dense, 0, column_counts[1])[columns[0]]
    if match_counts.any():
        right_rows_by_column = rows[1][np.argsort(columns[1])]
        column_offsets = sizes_to_offsets(column_counts[1])
        for start, size in zip(*runs(np.cumsum(match_counts) // _PRODUCTS_AT_ONCE)):
            chunk = slice(start, start + size)
            matched_rows = right_rows_by_column[
                concat_ranges(column_offsets[columns[0][chunk]], match_counts[chunk])
            ]
            np.add.at(
                product.ravel(),
                np.repeat(rows[0][chunk] * len(right), match_counts[chunk])
                + matched_rows,
                1,
            )
    return product
