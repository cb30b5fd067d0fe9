"""Count phrases using prefix-free parsing (Boucher et al., 2019), so that repeated text is processed only once.

A window of consecutive words is a trigger if its hash is divisible by the target chunk length. A chunk runs from one
trigger through the next, so adjacent chunks overlap by one trigger, and a passage splits into the same chunks wherever
it occurs. The distinct chunks form a dictionary, with the frequency of each in the parse. A trigger is one word shorter
than the longest phrase, so every phrase is fully contained in the chunk in which it starts before the closing trigger.
It is counted only in that chunk, weighted by the chunk's frequency.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from kumopost.llm.batches import BATCH_BYTES, Batches, map_batches, iter_text_slices
from kumopost.llm.tallies import (
    KeyCounts,
    concat_counts,
    find_frequent_keys,
    sum_by_index,
)
from kumopost.llm.words import build_translation_table, tokenize_words
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

# Phrases never span these delimiters.
PIECE_DELIMITERS = ".,;:!?\n\v\f\r"
_IS_PIECE_DELIMITER = np.isin(np.arange(256), list(PIECE_DELIMITERS.encode()))
_SEPARATOR_FOLDING = build_translation_table(f" \t{PIECE_DELIMITERS}")
# Text without triggers, such as one repeated word, is split at this multiple of the target chunk length.
_MAX_CHUNK_FACTOR = 16

Parse = tuple[np.ndarray, pa.Array, np.ndarray]


def build_chunk_dictionary(
    df: DataFrame, max_words: int, chunk_words: int
) -> DataFrame:
    """Return each language's distinct lowercased chunks of about `chunk_words` words, from binary `lang` and `text`.

    Each `chunk` has its `frequency` in the parse, and `n_own`: the number of its words before the next chunk starts.
    """
    parse = partial(_parse_batches, max(1, max_words - 1), chunk_words)
    chunks = map_batches(
        df.select("lang", "text"), parse, "lang binary, chunk binary, n_own bigint"
    )
    return chunks.groupBy("lang", "chunk", "n_own").agg(F.count("*").alias("frequency"))


def count_phrases(dictionary: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Count phrases of up to `max_words` words in a materialized chunk dictionary.

    Return `lang`, `phrase` and `count` for those that occur at least `min_count` times.
    """
    n_starts = dictionary.agg(F.sum("n_own")).first()[0] or 0
    chunks = dictionary.withColumn("lang_hash", F.xxhash64("lang"))
    key_counts = find_frequent_keys(
        chunks, partial(_iter_phrase_counts, max_words), n_starts * max_words, min_count
    )
    return key_counts.withColumn(
        "phrase", F.substring_index(F.col("key").cast("string"), "\n", -1)
    ).selectExpr(
        "string(substring(key, 1, length(key) - octet_length(phrase) - 1)) AS lang",
        "phrase",
        "count",
    )


def _parse_batches(trigger_words: int, chunk_words: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            for row_ids, chunks, n_own in split_chunks_incrementally(
                batch["text"][row_slice], trigger_words, chunk_words
            ):
                yield pa.record_batch(
                    {
                        "lang": batch["lang"][row_slice].take(row_ids),
                        "chunk": chunks,
                        "n_own": n_own,
                    }
                )


def split_chunks(texts: pa.Array, trigger_words: int, chunk_words: int) -> Parse:
    """Split texts into chunks. Return each chunk's row index, bytes, and word count before the next chunk starts."""
    return _extract_chunks(texts, *_chunk_spans(texts, trigger_words, chunk_words))


def split_chunks_incrementally(
    texts: pa.Array,
    trigger_words: int,
    chunk_words: int,
    buffer_bytes: int = BATCH_BYTES,
) -> Iterator[Parse]:
    """Yield the result of `split_chunks` in parts, reading a single long text one buffer at a time to limit memory.

    A buffer may end mid-word. Only the chunks that end before that word are complete, and the next buffer
    starts at the first incomplete chunk. If no chunk is complete, the buffer size is doubled.
    """
    read_size = buffer_bytes
    while len(texts) == 1 and len(remaining := flatten_bytes(texts)[0]) > read_size:
        buffer = to_binary_array(remaining, np.array([0, read_size]))
        _, byte_starts, _, n_own = spans = _chunk_spans(
            buffer, trigger_words, chunk_words
        )
        if n_complete := np.count_nonzero(n_own.sum() - n_own.cumsum() > trigger_words):
            yield _extract_chunks(buffer, *(values[:n_complete] for values in spans))
            texts = to_binary_array(
                remaining, np.array([byte_starts[n_complete], len(remaining)])
            )
            read_size = buffer_bytes
        else:
            read_size *= 2
    yield split_chunks(texts, trigger_words, chunk_words)


def _chunk_spans(
    texts: pa.Array, trigger_words: int, chunk_words: int
) -> tuple[np.ndarray, ...]:
    """Return each chunk's row index, start and end byte offsets in its text, and word count before the next chunk."""
    words = tokenize_words(texts, _SEPARATOR_FOLDING)
    row_ids = offsets_to_row_ids(words.offsets)
    positions = np.arange(len(words.numbers))
    word_hashes = words.hashes()
    window_hashes = np.zeros(len(positions), np.uint64)
    for shift in range(trigger_words):
        window_hashes = mix64(window_hashes + np.roll(word_hashes, -shift))
    is_trigger = (window_hashes % chunk_words == 0) & (
        positions + trigger_words <= words.offsets[row_ids + 1]
    )
    last_trigger = np.maximum.accumulate(
        np.where(is_trigger, positions, words.offsets[row_ids])
    )
    chunk_starts = np.flatnonzero(
        (positions - last_trigger) % (_MAX_CHUNK_FACTOR * chunk_words) == 0
    )

    row_ids = row_ids[chunk_starts]
    n_own = np.diff(chunk_starts, append=len(positions))
    first_word = chunk_starts - words.offsets[row_ids]
    byte_starts, byte_ends = words.byte_spans(
        row_ids,
        first_word,
        np.minimum(first_word + n_own + trigger_words, np.diff(words.offsets)[row_ids]),
    )
    return row_ids, byte_starts, byte_ends, n_own


def _extract_chunks(
    texts: pa.Array,
    row_ids: np.ndarray,
    byte_starts: np.ndarray,
    byte_ends: np.ndarray,
    n_own: np.ndarray,
) -> Parse:
    data, offsets = flatten_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    chunks = to_binary_array(
        lowercased[
            concat_ranges(offsets[row_ids] + byte_starts, byte_ends - byte_starts)
        ],
        lengths_to_offsets(byte_ends - byte_starts),
    )
    return row_ids, chunks.cast(pa.binary()), n_own


def _iter_phrase_counts(max_words: int, batch: pa.RecordBatch) -> Iterator[KeyCounts]:
    for row_slice in iter_text_slices(batch["chunk"], 8 * BATCH_BYTES):
        yield concat_counts(_weighted_phrases(batch[row_slice], max_words))


def _weighted_phrases(chunks: pa.RecordBatch, max_words: int) -> Iterator[KeyCounts]:
    """Yield weighted phrase counts for each length. A key is the language, a newline, and the space-joined words."""
    words = tokenize_words(chunks["chunk"], _SEPARATOR_FOLDING)
    languages = chunks["lang"].dictionary_encode()
    word_hashes = words.hashes()
    n_own = chunks["n_own"].to_numpy()
    piece_ids = offsets_to_row_ids(words.offsets) + words.marks_before(
        _IS_PIECE_DELIMITER[flatten_bytes(chunks["chunk"])[0]]
    )
    piece_ids = np.append(piece_ids, -1)

    # Extend every occurrence one word at a time. `phrase_ids` holds the index in `keys` of its current phrase.
    positions = concat_ranges(words.offsets[:-1], n_own)
    keys = languages.dictionary.cast(pa.large_binary())
    columns = (
        languages.indices,
        chunks["frequency"],
        chunks["lang_hash"].view(pa.uint64()),
    )
    phrase_ids, weights, hashes = (
        np.repeat(column.to_numpy(), n_own) for column in columns
    )
    for separator in "\n" + " " * (max_words - 1):
        encoded = pa.array(
            phrase_ids.astype(np.int64) << 32 | words.numbers[positions]
        ).dictionary_encode()
        phrase_ids = encoded.indices.to_numpy()
        packed_pairs = encoded.dictionary.to_numpy()
        key_parts = keys.take(packed_pairs >> 32), words.spellings.take(
            packed_pairs & 0xFFFFFFFF
        )
        keys = pc.binary_join_element_wise(*key_parts, pa.scalar(separator, keys.type))
        hashes = mix64(hashes + word_hashes[positions])
        phrase_hashes = np.zeros(len(packed_pairs), np.uint64)
        phrase_hashes[phrase_ids] = hashes
        yield KeyCounts(
            keys, sum_by_index(phrase_ids, weights, len(packed_pairs)), phrase_hashes
        )
        can_extend = piece_ids[positions + 1] == piece_ids[positions]
        positions = positions[can_extend] + 1
        phrase_ids = phrase_ids[can_extend]
        weights = weights[can_extend]
        hashes = hashes[can_extend]
