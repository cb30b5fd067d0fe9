"""Aggregate counts over short, high-cardinality keys, most of which are rare, and keep the frequent ones.

Shuffling a 20-byte key as its own row would be mostly overhead. Instead, each task pre-aggregates its counts
and emits all its keys for a hash bucket as a single compressed row. A key appears only once per block,
regardless of its frequency, so buckets are not skewed. Keys are compared in full; hashes only select the bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from kumopost.llm.batches import Batches, group_batches_by_key, map_batches
from kumopost.session import get_shuffle_partitions
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

KEYS_PER_BUCKET = 1 << 21
# Each shuffle splits a task's keys into at most 2**10 blocks, so they stay large enough to compress well.
FAN_OUT_BITS = 10
_BUCKETS_PER_TASK = 16
_BLOCKS = "bucket bigint, numbers binary, keys binary"


class KeyCounts(NamedTuple):
    """Keys with their counts. Equal keys must have equal hashes in every task."""

    keys: pa.Array
    counts: np.ndarray
    hashes: np.ndarray


def sum_by_index(numbers: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Return the exact sums of `values` grouped by the indices in `numbers`, as an array of length `size`."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, numbers, values)
    return sums


def concat_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    """Concatenate several `KeyCounts` into one."""
    keys, counts, hashes = zip(*partial_counts)
    return KeyCounts(
        pa.concat_arrays(keys), np.concatenate(counts), np.concatenate(hashes)
    )


def find_frequent_keys(
    df: DataFrame,
    tally: Callable[[pa.RecordBatch], Iterable[KeyCounts]],
    max_keys: int,
    min_count: int,
) -> DataFrame:
    """Sum the partial counts from `tally` and return each `key` whose total `count` is at least `min_count`.

    `max_keys` is an upper bound on the entries across all partial counts, and determines how many buckets are
    needed for each to fit in memory. If that exceeds the fan-out of one shuffle, keys are radix-partitioned
    over several shuffles and aggregated after each.
    """
    bits = (max_keys // KEYS_PER_BUCKET).bit_length()
    n_tasks = max(
        get_shuffle_partitions(df.sparkSession), (1 << bits) // _BUCKETS_PER_TASK
    )
    read = partial(_iter_row_counts, tally)
    for open_bits in (*range(bits - FAN_OUT_BITS, 0, -FAN_OUT_BITS), 0):
        blocks_df = map_batches(
            df, partial(_partition_counts, read, bits, open_bits), _BLOCKS
        )
        # Salt the unassigned low bits with the partition id. This spreads the load and is deterministic on retry.
        blocks_df = blocks_df.withColumn(
            "bucket", F.col("bucket") + F.spark_partition_id() % (1 << open_bits)
        )
        df = blocks_df.repartition(n_tasks, "bucket").sortWithinPartitions("bucket")
        read = _iter_bucket_counts
    return map_batches(
        df, partial(_filter_frequent_keys, min_count), "key binary, count bigint"
    )


def _iter_row_counts(
    tally: Callable[[pa.RecordBatch], Iterable[KeyCounts]], batches: Batches
) -> Iterator[KeyCounts]:
    return chain.from_iterable(map(tally, batches))


def _iter_bucket_counts(batches: Batches) -> Iterator[KeyCounts]:
    for bucket in group_batches_by_key(batches, "bucket"):
        blocks = chain.from_iterable(batch.to_pylist() for batch in bucket)
        entries = concat_counts(
            _unpack_counts(block["numbers"], block["keys"]) for block in blocks
        )
        encoded = entries.keys.dictionary_encode()
        key_ids = encoded.indices.to_numpy()
        hashes = np.zeros(len(encoded.dictionary), np.int64)
        hashes[key_ids] = entries.hashes
        yield KeyCounts(
            encoded.dictionary,
            sum_by_index(key_ids, entries.counts, len(hashes)),
            hashes,
        )


def _partition_counts(
    read: Callable[[Batches], Iterator[KeyCounts]],
    bits: int,
    open_bits: int,
    batches: Batches,
) -> Batches:
    """Split each `KeyCounts` into one compressed block per bucket, ignoring the lowest `open_bits` of the bucket id."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for key_counts in read(batches):
        buckets = (key_counts.hashes & ((1 << bits) - 1)).astype(
            np.min_scalar_type(1 << bits)
        )
        order = np.argsort(buckets >> open_bits, kind="stable")
        data, offsets = flatten_bytes(key_counts.keys.take(order))
        metadata = np.stack(
            (
                np.diff(offsets),
                key_counts.counts[order],
                buckets[order].astype(np.int64),
            )
        )
        target_buckets = metadata[-1] >> open_bits << open_bits
        starts = np.flatnonzero(run_start_mask(target_buckets))
        if spans := list(pairwise([*starts.tolist(), len(order)])):
            yield pa.record_batch(
                {
                    "bucket": target_buckets[starts],
                    "numbers": [
                        compress(metadata[:, start:end].tobytes())
                        for start, end in spans
                    ],
                    "keys": [
                        compress(data[offsets[start] : offsets[end]])
                        for start, end in spans
                    ],
                }
            )


def _unpack_counts(numbers: bytes, keys: bytes) -> KeyCounts:
    lengths, counts, buckets = np.frombuffer(
        zstandard.decompress(numbers), np.int64
    ).reshape(3, -1)
    data = np.frombuffer(zstandard.decompress(keys), np.uint8)
    return KeyCounts(
        to_binary_array(data, lengths_to_offsets(lengths)), counts, buckets
    )


def _filter_frequent_keys(min_count: int, batches: Batches) -> Batches:
    for keys, counts, _ in _iter_bucket_counts(batches):
        is_frequent = counts >= min_count
        yield pa.record_batch(
            {
                "key": keys.filter(is_frequent).cast(pa.binary()),
                "count": counts[is_frequent],
            }
        )
