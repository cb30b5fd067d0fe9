"""Detect benchmark contamination in a corpus using word-level Wu-Manber n-gram matching."""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import (
    to_list_array,
    merge_spans,
    row_ids_to_offsets,
    concat_ranges,
    sorted_distinct,
    to_struct_array,
)
from kumopost.llm.batches import utf8, left_join_as_struct, with_computed_columns
from kumopost.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, tokenize_words
from kumopost.llm.wu_manber import WuManber
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import materialize

register_modules_by_value(__name__)

_SPANS_TYPE = (
    "array<struct<first_word: int, end_word: int, first_byte: int, end_byte: int>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
_ITEM_BYTES = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    window_words: int = 10,
    bytes_per_pass: int = 8 << 20,
) -> DataFrame:
    """Add each document's word count (`n_words`) and its overlap with a benchmark of `item_id` and `text` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    `window_words` consecutive words of a benchmark item, or the whole item if it is shorter. `hit_spans` holds
    the maximal runs of words covered by matching n-grams, as half-open word and UTF-8 byte offsets, and `n_hit`
    counts those words. `item_ids` holds the distinct ids of the matched items, as sorted strings.

    Null and empty texts have no words, in both inputs. An item with a null id produces hits but isn't listed,
    duplicate items count once, and an empty benchmark matches nothing.

    Every row is searched in full and preserved, including duplicate rows and rows with duplicate or null ids.
    Empty input gives empty output. Existing columns with the output names are overwritten.

    The search tables are built on the driver and sent to the executors, so at most `bytes_per_pass` of the
    benchmark (or a single item) is collected at a time. A benchmark within that limit needs no shuffle of the
    documents. A larger one takes one pass per shard, plus a join to merge the results.
    """
    first_shard, *remaining_shards = _shard_benchmark(benchmark, bytes_per_pass)
    result = with_computed_columns(
        documents,
        utf8(text_col),
        _BenchmarkMatcher(first_shard, window_words).run,
        _FINDINGS_SCHEMA,
    )
    if remaining_shards:
        result = _scan_remaining_shards(
            result, documents, utf8(text_col), remaining_shards, window_words
        )
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    return result.withColumn("n_hit", n_hit)


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate the items and split them on successive hash bits until each shard fits `max_bytes` or has one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8("text").alias("text")
    ).distinct()
    pending = [(items, 0)]
    while pending:
        shard, bit = pending.pop()
        n_items, n_bytes = shard.agg(
            F.count("*"), F.sum(F.length("text") + _ITEM_BYTES)
        ).first()
        if n_items <= 1 or n_bytes <= max_bytes:
            yield shard
        else:
            hash_bit = F.bit_get(F.xxhash64("item_id", "text"), F.lit(bit))
            pending += [(shard.filter(hash_bit == value), bit + 1) for value in (0, 1)]


def _scan_remaining_shards(
    first_pass: DataFrame,
    documents: DataFrame,
    text: Column,
    shards: list[DataFrame],
    window_words: int,
) -> DataFrame:
    """Merge in matches from the remaining shards. Each pass materializes one row per distinct contaminated text."""
    shard_matches = [
        materialize(
            with_computed_columns(
                documents,
                text,
                _BenchmarkMatcher(shard, window_words).run,
                _FINDINGS_SCHEMA,
            )
            .filter("size(hit_spans) > 0")
            .select(F.sha2(text, 256).alias("digest"), "hit_spans", "item_ids")
            .distinct()
        )
        for shard in shards
    ]
    matches = reduce(DataFrame.union, shard_matches).groupBy("digest")
    matches = matches.agg(
        *(
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        )
    )
    joined, match_col = left_join_as_struct(
        first_pass, {"digest": F.sha2(text, 256)}, matches
    )
    spans, item_ids = (
        F.concat(name, F.coalesce(F.col(match_col)[name], F.array()))
        for name in ("hit_spans", "item_ids")
    )
    spans = F.aggregate(F.array_sort(spans), F.array().cast(_SPANS_TYPE), _extended)
    return joined.withColumns(
        {"hit_spans": spans, "item_ids": F.array_sort(F.array_distinct(item_ids))}
    ).drop(match_col)


def _extended(runs: Column, span: Column) -> Column:
    """Merge `span` into the sorted, disjoint spans in `runs`. It must not start before any of them."""
    last = F.try_element_at(runs, F.lit(-1))
    merged = last.withField("end_word", span["end_word"]).withField(
        "end_byte", span["end_byte"]
    )
    return (
        F.when(span["end_word"] <= last["end_word"], runs)
        .when(
            span["first_word"] <= last["end_word"],
            F.array_append(F.slice(runs, 1, F.size(runs) - 1), merged),
        )
        .otherwise(F.array_append(runs, span))
    )


class _BenchmarkMatcher:
    """Matches texts against a benchmark shard's distinct n-grams, with one Wu-Manber table per n-gram length.

    Benchmark words are encoded as symbols starting at 1, and 0 represents any out-of-vocabulary word.
    """

    def __init__(self, shard: DataFrame, window_words: int) -> None:
        table = shard.toArrow().sort_by("item_id")
        words = tokenize_words(table["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
        ids = table["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = ids.dictionary
        item_codes = ids.indices.fill_null(-1).to_numpy()
        self._symbols = {
            word: symbol for symbol, word in enumerate(words.spellings.to_pylist(), 1)
        }
        self._tables = []
        n_words = np.diff(words.offsets)
        lengths = np.minimum(n_words, window_words)
        for length in sorted_distinct(lengths[lengths > 0]).tolist():
            item_rows = np.flatnonzero(lengths == length)
            n_windows = n_words[item_rows] - length + 1
            windows = sliding_window_view(words.numbers + 1, length)[
                concat_ranges(words.offsets[item_rows], n_windows)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            window_items = np.repeat(item_codes[item_rows], n_windows)
            packed_pairs = sorted_distinct(
                (pattern_ids.ravel() << 32 | window_items)[window_items >= 0]
            )
            self._tables.append(
                (
                    WuManber(patterns),
                    row_ids_to_offsets(packed_pairs >> 32, len(patterns)),
                    packed_pairs & 0xFFFFFFFF,
                )
            )

    def _occurrences(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """For each n-gram length, yield the matches' rows, start and end word offsets, and packed (row, item) pairs."""
        vocabulary = words.spellings.to_numpy(zero_copy_only=False)
        symbols = np.fromiter(
            map(self._symbols.get, vocabulary, repeat(0)), np.int32, len(vocabulary)
        )[words.numbers]
        yield (np.zeros(0, np.int64),) * 4
        for table, item_offsets, item_codes in self._tables:
            starts, pattern_ids = table.search(symbols)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            within_row = starts + table.length <= words.offsets[rows + 1]
            rows, starts = rows[within_row], (starts - words.offsets[rows])[within_row]
            hit_rows, hit_patterns = np.divmod(
                sorted_distinct(rows << 32 | pattern_ids[within_row]), 1 << 32
            )
            n_items = item_offsets[hit_patterns + 1] - item_offsets[hit_patterns]
            packed_pairs = (
                np.repeat(hit_rows, n_items) << 32
                | item_codes[concat_ranges(item_offsets[hit_patterns], n_items)]
            )
            yield rows, starts, starts + table.length, packed_pairs

    def run(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        words = tokenize_words(texts, PUNCTUATION_TRANSLATION)
        *occurrences, packed_pairs = map(np.concatenate, zip(*self._occurrences(words)))
        rows, first_word, end_word = merge_spans(*occurrences)
        first_byte, end_byte = words.byte_spans(rows, first_word, end_word)
        spans = to_struct_array(
            first_word=first_word,
            end_word=end_word,
            first_byte=first_byte,
            end_byte=end_byte,
        )
        packed_pairs = sorted_distinct(packed_pairs)
        item_ids = to_list_array(
            self._item_ids.take(packed_pairs & 0xFFFFFFFF),
            row_ids_to_offsets(packed_pairs >> 32, len(texts)),
        )
        return (
            np.diff(words.offsets),
            to_list_array(spans, row_ids_to_offsets(rows, len(texts))),
            item_ids,
        )
