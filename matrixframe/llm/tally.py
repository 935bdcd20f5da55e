"""Count hashed windows across a corpus and join the totals back to the texts that contain them.

A corpus has about as many windows as words. One Spark row per window would take many times the space of the texts,
so records are shuffled in packed binary messages:

1. Rows are hashed into *partitions* of a few megabytes (the ``home`` column). Each partition pre-aggregates its
   windows into one record per distinct key.
2. The records are shuffled to *reducers*, each of which merges the partial aggregates for one key range.
3. Totals for keys found in multiple partitions are shuffled back. A key with no response occurs in one partition only.

Even a hot key reaches its reducer only once per partition. The numbers of partitions and reducers scale with the
corpus size, so memory per task stays bounded. The texts are shuffled once and read twice.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from matrixframe.llm.arrays import sizes_to_group_ids, runs
from matrixframe.plans.skew import Lookup
from matrixframe.plans.workspace import materialize_and_release

# Target partition size: the minimum and maximum bytes of text, and the maximum number of keys.
HOME_BYTES = (1 << 18, 3 << 20)
KEYS_PER_PARTITION = 1 << 19

COUNTER_KEYS = 1 << 19

# Typical for prose, including the space. Used only to size tasks, which get three times the target in the worst case.
BYTES_PER_WORD = 6

# Above this many receivers, each message would hold only a few records, so messages are batched and sent in two hops.
MAX_FAN_OUT = 1 << 13

_MESSAGE_SCHEMA = "receiver bigint, sender bigint, size int, records binary"
_HALF_WIDTH_BITS = np.uint64(32)


class PartitionKeys(NamedTuple):
    """The keys extracted from one partition, and a callback that builds the partition's output.

    ``keys`` are uniformly distributed 64-bit hashes, each with an optional integer in ``values``. ``finish`` is called
    with two arrays aligned with ``keys``: each key's count and its minimum value across the corpus.
    """

    keys: np.ndarray
    values: np.ndarray | None
    finish: Callable[[np.ndarray, np.ndarray], pa.Table]


def with_distribution_key(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add the distribution key ``lot`` to rows with ``key`` and ``text``, and return them with their size in bytes.

    ``lot`` is a hash of ``key``. Duplicate rows that would overflow a partition are instead materialised with a unique
    ``lot`` each. Every row counts for a fixed overhead in bytes, so that empty texts do not skew a partition either.
    """
    keyed = rows.withColumn("lot", xxhash64("key"))
    group_bytes = expr("sum(coalesce(octet_length(text), 0) + 32L)")
    key_sizes = keyed.groupBy("lot").agg(
        group_bytes.alias("size"),
        ((count("*") > 1) & (group_bytes > HOME_BYTES[1])).alias("crowded"),
    )
    size, has_skew = key_sizes.selectExpr(
        "coalesce(sum(size), 0)", "any(crowded)"
    ).first()
    if not has_skew:
        return keyed, size

    hot_keys = Lookup.of(key_sizes.where("crowded").select("lot"), ["lot"])
    skewed, unskewed = (
        hot_keys.join(keyed, how, spread_by="key") for how in ("semi", "anti")
    )
    return (
        unskewed.unionByName(
            materialize_and_release(
                skewed.withColumn("lot", monotonically_increasing_id())
            )
        ),
        size,
    )


def tally(
    rows: DataFrame,
    extract_keys: Callable[[pa.Table], PartitionKeys],
    schema: StructType | str,
    *,
    deal_by: Column | str,
    size: int,
    bytes_per_key: float,
) -> DataFrame:
    """Count the keys from ``extract_keys`` across all rows, and return the output of its ``finish`` callback.

    Rows are partitioned by ``deal_by``. ``size`` is their total size in bytes, and ``size / bytes_per_key`` estimates
    the number of keys. ``extract_keys`` is called twice per partition with no guaranteed row order, so a row's keys
    must not depend on other rows.
    """
    n_keys = size / bytes_per_key
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, size / HOME_BYTES[0]
    )
    n_partitions = math.ceil(
        max(size / HOME_BYTES[1], n_keys / KEYS_PER_PARTITION, parallelism, 1)
    )
    n_reducers = math.ceil(max(n_keys / COUNTER_KEYS, parallelism, 1))
    to_reducers = _RangePartitioner(4, n_reducers, math.ceil(2**32 / n_reducers))
    to_partitions = _RangePartitioner(3, n_partitions, 1)

    def pre_aggregate(partition_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys, counts, min_values, _ = _aggregate_keys(extract_keys(table))
        addresses = (partition_key[0].as_py() << 32) + np.arange(len(keys))
        return to_reducers.pack(
            partition_key[0].as_py(), keys, addresses, counts, min_values
        )

    def merge_partials(reducer_key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        keys, addresses, counts, min_values = to_reducers.unpack(messages)
        order = np.argsort(keys)
        _, group_sizes = runs(keys[order])
        order, group_sizes = (
            order[np.repeat(group_sizes > 1, group_sizes)],
            group_sizes[group_sizes > 1],
        )
        starts = np.cumsum(group_sizes) - group_sizes
        totals = np.add.reduceat(counts[order], starts), np.minimum.reduceat(
            min_values[order].view(np.int64), starts
        )
        address_order = np.argsort(addresses[order])
        responses = (
            total[sizes_to_group_ids(group_sizes)[address_order]] for total in totals
        )
        return to_partitions.pack(
            reducer_key[0].as_py(), addresses[order[address_order]], *responses
        )

    def apply_totals(table: pa.Table, messages: pa.Table) -> pa.Table:
        extracted = extract_keys(table)
        _, counts, min_values, order = _aggregate_keys(extracted)
        group_ids = np.empty_like(order)
        group_ids[order] = sizes_to_group_ids(counts)
        addresses, *totals = to_partitions.unpack(messages).view(np.int64)
        local_idx = addresses & 0xFFFFFFFF
        counts[local_idx], min_values[local_idx] = totals
        return extracted.finish(counts[group_ids], min_values[group_ids])

    partitions = rows.withColumn(
        "home", pmod(xxhash64(deal_by), lit(n_partitions))
    ).groupBy("home")
    partials = to_reducers.deliver(
        partitions.applyInArrow(pre_aggregate, _MESSAGE_SCHEMA)
    )
    responses = to_partitions.deliver(
        partials.groupBy("receiver").applyInArrow(merge_partials, _MESSAGE_SCHEMA)
    )
    return partitions.cogroup(responses.groupBy("receiver")).applyInArrow(
        apply_totals, schema
    )


def _aggregate_keys(
    extracted: PartitionKeys,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the count and minimum value of each, and the indices that sort all keys."""
    order = np.argsort(extracted.keys)
    keys = extracted.keys[order]
    starts, counts = runs(keys)
    min_values = (
        np.zeros_like(counts)
        if extracted.values is None
        else np.minimum.reduceat(extracted.values[order], starts)
    )
    return keys[starts], counts, min_values, order


class _RangePartitioner(NamedTuple):
    """Routes records of 64-bit ``fields``. Each receiver owns ``width`` values of the first field's upper 32 bits."""

    fields: int
    receivers: int
    width: int

    @property
    def bundle(self) -> int:
        """The number of receivers that share each first-hop message."""
        return 1 if self.receivers <= MAX_FAN_OUT else math.isqrt(self.receivers)

    def pack(self, sender: int, *fields: np.ndarray) -> pa.Table:
        """Serialise records into first-hop messages. The records must be sorted ascending by their first field."""
        return _pack_messages(
            sender,
            np.stack([field.view(np.uint64) for field in fields]),
            self.width * self.bundle,
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Return messages addressed to individual receivers, adding a second hop if they were batched."""

        def relay(
            key: tuple[pa.Scalar, pa.Scalar], batched_messages: pa.Table
        ) -> pa.Table:
            records = self.unpack(batched_messages)
            return _pack_messages(
                key[1].as_py(), records.take(np.argsort(records[0]), axis=1), self.width
            )

        if self.bundle == 1:
            return messages
        relay_groups = messages.withColumn(
            "sender", col("sender") % self.bundle
        ).groupBy("receiver", "sender")
        return relay_groups.applyInArrow(relay, _MESSAGE_SCHEMA)

    def unpack(self, messages: pa.Table) -> np.ndarray:
        """Deserialise messages into an array with one row per field and one column per record."""
        sizes = messages["size"].to_pylist()
        codec = pa.Codec("zstd")
        offset = 0
        buffer = np.empty((self.fields, sum(sizes), 8), np.uint8)
        for size, payload in zip(sizes, messages["records"]):
            byte_planes = np.frombuffer(
                codec.decompress(payload.as_buffer(), self.fields * size * 8), np.uint8
            )
            buffer[:, offset : offset + size] = byte_planes.reshape(
                self.fields, 8, size
            ).transpose(0, 2, 1)
            offset += size
        return buffer.view(np.uint64)[:, :, 0]


def _pack_messages(sender: int, records: np.ndarray, width: int) -> pa.Table:
    receivers = (records[0] >> _HALF_WIDTH_BITS).view(np.int64) // width
    starts, sizes = runs(receivers)
    # Group bytes by significance (byte stream split) so that near-constant bytes compress to almost nothing.
    byte_planes = records[:, :, None].view(np.uint8).transpose(0, 2, 1)
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(byte_planes[:, :, start : start + size].tobytes(), asbytes=True)
        for start, size in zip(starts, sizes)
    ]
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(starts), sender),
            "size": sizes.astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )
