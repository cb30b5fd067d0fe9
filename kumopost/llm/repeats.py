"""Exact substring deduplication across documents, using a depth-limited radix sort of all suffixes.

No full suffix array is built: suffixes are sorted only up to the window length, most significant digit
first, and the groups that are still tied at that depth are exactly the repeated windows. Spark shuffles
perform the first passes, and each task finishes sorting its buckets in memory. Windows are compared byte
for byte; hashes are only used for partitioning.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    merge_spans,
    row_ids_to_offsets,
    lengths_to_offsets,
    offsets_to_row_ids,
    to_struct_array,
)
from kumopost.llm.batches import (
    Batches,
    group_batches_by_key,
    map_batches,
    iter_text_slices,
    utf8,
    left_join_as_struct,
    with_computed_columns,
)
from kumopost.llm.suffix_slices import (
    BLOCKS_SCHEMA,
    COUNT,
    DOCUMENT,
    START,
    VARIANT,
    Slicer,
    Slices,
)
from kumopost.session import get_shuffle_partitions
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import materialize, scratch_tables

register_modules_by_value(__name__)

_CUT_BYTES = 1 << 17
_SLICES_PER_FLUSH = 300_000
_BUCKETS_PER_TASK = 64
# Sampling rate and thresholds for detecting hot anchors. These affect only load balancing, not the result.
_SAMPLE_ONE_IN = 256
_HOT_IN_SAMPLE = 32
_MAX_HOT_ANCHORS = 1_000_000
_RESULT = "n_bytes bigint, n_removed bigint, removed_spans array<struct<first_byte: int, end_byte: int>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_bytes: int = 50,
    whole_characters: bool = False,
    bucket_bytes: int = 4 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Adds `n_bytes`, `n_removed`, the maximal `removed_spans` as half-open UTF-8 offsets, and the `kept` bytes.
    Windows are matched against the original input, may overlap, and never cross document boundaries. With
    `whole_characters`, spans shrink to character boundaries so that `kept` is valid UTF-8.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Repeats within a document,
    or among rows with the same id, are not removed. Rows with a null id are unchanged and do not affect other
    rows. The output has one row per input row, regardless of length or duplication, so empty input gives empty
    output. Existing columns with the output names are replaced.

    Suffixes are sorted in buckets of about `bucket_bytes` of text. Each shuffle splits at most `fan_out` ways,
    which keeps its blocks large enough to compress, so a larger corpus needs one or two extra shuffles.
    """
    if window_bytes < 1 or fan_out < 2:
        raise ValueError(
            "a window needs at least one byte, and a shuffle at least two ways"
        )
    doc_id = F.col(id_col).cast("bigint")
    text = utf8(text_col)
    sizes_df = documents.groupBy(doc_id).agg(
        F.count("*").alias("rows"), F.sum(F.length(text)).alias("bytes")
    )
    max_rows_per_id, n_bytes = sizes_df.agg(F.max("rows"), F.sum("bytes")).first()
    has_duplicate_ids = (max_rows_per_id or 0) > 1
    # Distinguish rows with the same id by a hash of their text. If ids are unique, avoid shuffling that hash.
    variant = F.xxhash64(text) if has_duplicate_ids else F.lit(0).cast("bigint")
    texts_df = documents.select(
        doc_id.alias("id"), variant.alias("variant"), text.alias("text")
    ).dropna(subset="id")
    texts_df = texts_df.distinct() if has_duplicate_ids else texts_df
    with scratch_tables(documents.sparkSession) as write_scratch_table:
        wave_dfs = _repeated_runs(
            texts_df, window_bytes, -(-(n_bytes or 0) // bucket_bytes), fan_out
        )
        runs_df = reduce(DataFrame.union, map(write_scratch_table, wave_dfs))
        spans_df = materialize(
            runs_df.groupBy("id", "variant").agg(F.collect_list("span").alias("spans"))
        )
    joined_df, match_col = left_join_as_struct(
        documents, {"id": doc_id, "variant": variant}, spans_df
    )
    inputs = F.struct(
        text.alias("text"),
        F.coalesce(F.col(match_col)["spans"], F.array()).alias("spans"),
    )
    return with_computed_columns(
        joined_df, inputs, partial(_remove_spans, whole_characters), _RESULT
    ).drop(match_col)


def _count_shuffles(n_buckets: int, fan_out: int) -> int:
    return next(n for n in count(1) if fan_out**n >= n_buckets)


def _repeated_runs(
    texts_df: DataFrame, window: int, total_buckets: int, fan_out: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of `id`, `variant` and `span` per wave, with `span` packed as `start << 32 | end`.

    A corpus that needs N shuffles is sorted in N waves, each covering a subset of the anchors. A wave's
    shuffle files are released once it is stored, so disk usage stays at that of a single shuffle.
    """
    n_waves = _count_shuffles(total_buckets, fan_out)
    min_buckets = -(-total_buckets // n_waves)
    n_tasks = max(
        get_shuffle_partitions(texts_df.sparkSession), min_buckets // _BUCKETS_PER_TASK
    )
    n_buckets = n_tasks * max(1, -(-min_buckets // n_tasks))
    slicer = Slicer(window, n_buckets, _find_hot_anchors(texts_df, window))
    per_block = fan_out ** (_count_shuffles(n_buckets, fan_out) - 1)
    for wave in range(n_waves):
        blocks_df = map_batches(
            texts_df,
            partial(_first_pass, slicer, per_block, wave, n_waves),
            BLOCKS_SCHEMA,
        )
        bucketed_df = _shuffle_to_buckets(
            blocks_df, slicer, n_buckets, n_tasks, per_block, fan_out
        )
        yield map_batches(
            bucketed_df,
            partial(_last_passes, slicer, window),
            "id bigint, variant bigint, span bigint",
        )


def _shuffle_to_buckets(
    blocks_df: DataFrame,
    slicer: Slicer,
    n_buckets: int,
    n_tasks: int,
    per_block: int,
    fan_out: int,
) -> DataFrame:
    """Split blocks until each holds one bucket, then partition and sort by bucket. Salting keeps all tasks busy."""
    while per_block > 1:
        n_bucket_groups = -(-n_buckets // per_block)
        n_salts = -(-n_tasks // n_bucket_groups)
        per_block = per_block // fan_out
        partition_id = F.col("bucket") * n_salts + F.pmod(
            F.hash("facts"), F.lit(n_salts)
        )
        blocks_df = blocks_df.repartitionById(
            n_bucket_groups * n_salts, partition_id.cast("int")
        )
        blocks_df = map_batches(
            blocks_df, partial(_middle_pass, slicer, per_block), BLOCKS_SCHEMA
        )
    return blocks_df.repartitionById(
        n_tasks, (F.col("bucket") % n_tasks).cast("int")
    ).sortWithinPartitions("bucket")


def _find_hot_anchors(texts_df: DataFrame, window: int) -> np.ndarray:
    """Return the anchors frequent enough to cause bucket skew, estimated from a sample."""
    slicer = Slicer(window)

    def extract_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], _CUT_BYTES):
                yield pa.record_batch(
                    {"anchor": slicer.runs(batch["text"][chunk])[0].view(np.int64)}
                )

    sample_df = (
        texts_df.filter(F.pmod(F.xxhash64("id"), F.lit(_SAMPLE_ONE_IN)) == 0)
        .select("text")
        .distinct()
    )
    counts_df = (
        map_batches(sample_df, extract_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
    )
    hot_df = (
        counts_df.filter(F.col("count") >= _HOT_IN_SAMPLE)
        .orderBy(F.desc("count"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return hot_df.toArrow()["anchor"].to_numpy()


def _buffer_and_flush(
    parts: Iterable[Slices], flush: Callable[[Slices], Iterable]
) -> Batches:
    """Buffer slices and lazily convert each buffer to blocks with `flush`. Only one buffer is held at a time."""
    parts = iter(parts)

    def fill_buffer(first: Slices) -> Iterator[Slices]:
        n_buffered = 0
        for part in chain([first], parts):
            yield part
            if (n_buffered := n_buffered + len(part)) >= _SLICES_PER_FLUSH:
                return

    return chain.from_iterable(
        flush(Slices.joined(fill_buffer(first))) for first in parts
    )


def _first_pass(
    slicer: Slicer, per_block: int, wave: int, n_waves: int, batches: Batches
) -> Batches:
    parts = (
        slicer.cut(
            batch["text"][chunk],
            batch["id"][chunk].to_numpy(),
            batch["variant"][chunk].to_numpy(),
            wave,
            n_waves,
        )
        for batch in batches
        for chunk in iter_text_slices(batch["text"], _CUT_BYTES)
    )
    pack = partial(slicer.pack, buckets_per_block=per_block)
    return _buffer_and_flush(
        parts, lambda slices: map(pack, slicer.split_hot(slicer.settle_copies(slices)))
    )


def _middle_pass(slicer: Slicer, per_block: int, batches: Batches) -> Batches:
    return _buffer_and_flush(
        slicer.unpack(batches),
        lambda slices: [slicer.pack(slicer.settle_copies(slices), per_block)],
    )


def _last_passes(slicer: Slicer, window: int, batches: Batches) -> Batches:
    for bucket in group_batches_by_key(batches, "bucket"):
        for metadata in slicer.repeats(Slices.joined(slicer.unpack(bucket))):
            span = (
                metadata[:, START] << 32
                | metadata[:, START] + metadata[:, COUNT] + window - 1
            )
            yield pa.record_batch(
                {
                    "id": metadata[:, DOCUMENT],
                    "variant": metadata[:, VARIANT],
                    "span": span,
                }
            )


def _remove_spans(
    whole_characters: bool, load: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    data, offsets = flatten_bytes(load.field("text"))
    spans = load.field("spans").flatten().to_numpy()
    row_ids = offsets_to_row_ids(
        lengths_to_offsets(load.field("spans").value_lengths())
    )
    row_ids, starts, ends = merge_spans(row_ids, spans >> 32, spans & 0xFFFFFFFF)
    starts = starts + offsets[row_ids]
    ends = ends + offsets[row_ids]
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]
        row_ids, starts, ends = (
            row_ids[starts < ends],
            starts[starts < ends],
            ends[starts < ends],
        )
    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    span_offsets = row_ids_to_offsets(row_ids, len(load))
    removed_offsets = lengths_to_offsets(ends - starts)[span_offsets]
    kept = to_binary_array(
        data[np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)],
        offsets - removed_offsets,
    )
    removed_spans = to_list_array(
        to_struct_array(
            first_byte=starts - offsets[row_ids], end_byte=ends - offsets[row_ids]
        ),
        span_offsets,
    )
    return np.diff(offsets), np.diff(removed_offsets), removed_spans, kept
