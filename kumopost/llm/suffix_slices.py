"""Truncate corpus suffixes to the window length and group them into slices to reduce shuffle size.

A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings. It depends only on
the window, so equal windows have equal anchors, and it serves as their most significant digit in the
radix sort. Adjacent windows usually share an anchor, in which case they are shuffled as one slice of text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from kumopost.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    slice_by_weight,
    merge_spans,
    mix64,
    concat_ranges,
    run_start_mask,
    sliding_min,
)
from kumopost.llm.radix_sort import (
    DIGIT_BYTES,
    sliding_byte_view,
    digit_mask,
    in_mixed_group,
    find_repeated_suffixes,
)
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

BLOCKS_SCHEMA = "bucket bigint, facts binary, text binary"
# Slice metadata (`facts`): key, document id, document variant, start offset and window count.
# A negative count marks a known duplicate, whose text is no longer needed.
METADATA_FIELDS = range(5)
KEY, DOCUMENT, VARIANT, START, COUNT = METADATA_FIELDS
# A key is a bucket id followed by this many additional bits of the anchor hash.
KEY_BITS = 24

_MAX_ANCHOR_LENGTH = 16
_SUFFIXES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Slices:
    """A batch of slices, each with a metadata row in `facts` and a zero-padded row of 8-byte digits in `text`."""

    facts: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.facts)

    def __getitem__(self, row_ids: np.ndarray) -> "Slices":
        return Slices(self.facts.take(row_ids, axis=0), self.text.take(row_ids, axis=0))

    @staticmethod
    def joined(parts: Iterable["Slices"]) -> "Slices":
        """Concatenate one or more batches of slices."""
        metadata, text = zip(*((part.facts, part.text) for part in parts))
        return Slices(np.concatenate(metadata), np.concatenate(text))

    def text_hashes(self) -> np.ndarray:
        """Return a hash of each slice's text."""
        weights = mix64(np.arange(self.text.shape[1])) | 1
        chunks = np.array_split(self.text, len(self) // 8192 + 1)
        return mix64(
            np.concatenate([(chunk ^ (chunk >> 29)) @ weights for chunk in chunks])
        )


class Slicer:
    """Splits texts into slices, deduplicates their text before a shuffle, and sorts their suffixes after it."""

    def __init__(
        self, window: int, n_buckets: int = 1, hot_anchors: Iterable[int] = ()
    ) -> None:
        self._window = window
        self._n_keys = np.uint64(n_buckets << KEY_BITS)
        self._anchor = max(1, min(_MAX_ANCHOR_LENGTH, window // 3))
        self._most_windows = window - self._anchor + 1
        self._width = -(-(window + self._most_windows - 1) // DIGIT_BYTES) * DIGIT_BYTES
        # Mask of the non-padding bytes in a row, indexed by window count.
        self._in_use = (
            np.arange(self._width)
            < np.append(0, np.arange(self._most_windows) + window)[:, None]
        )
        self._masks = (self._in_use * np.uint8(255)).view(np.uint64)
        self._hot_keys = np.sort(self._keys(np.array(hot_anchors, np.int64)))

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % self._n_keys).astype(np.int64)

    def _rows(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        rows = sliding_byte_view(np.pad(data, (0, self._width)), f"V{self._width}")[
            starts
        ]
        return rows.view(np.uint64).reshape(
            len(starts), self._masks.shape[1]
        ) & self._masks.take(counts, axis=0)

    def runs(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the anchor, row id, flattened byte offset and window count of each run of same-anchor windows."""
        data, offsets = flatten_bytes(texts)
        digits = sliding_byte_view(
            np.pad(data, (0, self._width + _MAX_ANCHOR_LENGTH)), "<u8"
        ).copy()
        hashes = np.uint64(0)
        for depth in range(0, self._anchor, DIGIT_BYTES):
            hashes = hashes ^ digits[
                depth : depth + len(data) + self._most_windows
            ] & digit_mask(self._anchor - depth)
            hashes = (hashes ^ (hashes >> 32)) * GOLDEN_GAMMA
        anchors = sliding_min(hashes, self._most_windows)
        is_run_start = run_start_mask(anchors)
        is_run_start[offsets] = True
        bounds = np.flatnonzero(is_run_start)
        row_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(bounds, offsets))
        )
        counts = np.maximum(
            np.minimum(bounds[1:], offsets[row_ids + 1] - self._window + 1)
            - bounds[:-1],
            0,
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs to fit the row width.
        n_parts = -(-counts // self._most_windows)
        run_ids = np.repeat(np.arange(len(row_ids)), n_parts)
        part_offsets = concat_ranges(0, n_parts) * self._most_windows
        starts = bounds[run_ids] + part_offsets
        return (
            anchors[starts],
            row_ids[run_ids],
            starts,
            np.minimum(counts[run_ids] - part_offsets, self._most_windows),
        )

    def cut(
        self,
        texts: pa.Array,
        doc_ids: np.ndarray,
        variants: np.ndarray,
        wave: int = 0,
        n_waves: int = 1,
    ) -> Slices:
        """Return the slices for one wave. Each window belongs to exactly one wave, and equal windows share a wave."""
        (data, offsets), (anchors, row_ids, starts, counts) = flatten_bytes(
            texts
        ), self.runs(texts)
        metadata = np.column_stack(
            (
                self._keys(anchors),
                doc_ids[row_ids],
                variants[row_ids],
                starts - offsets[row_ids],
                counts,
            )
        )
        in_wave = metadata[:, KEY] % n_waves == wave
        return Slices(
            metadata[in_wave], self._rows(data, starts[in_wave], counts[in_wave])
        )

    def settle_copies(self, slices: Slices) -> Slices:
        """Mark, in place, each slice that duplicates one from an earlier document.

        Duplicates have their text cleared and are rekeyed by a hash of the document id to spread them across
        buckets. A passage's text is therefore shuffled once per task, however many documents contain it.
        """
        hashes = slices.text_hashes()
        order = np.flatnonzero(slices.facts[:, COUNT] > 0)
        order = order[np.argsort(hashes[order])]
        is_run_start = run_start_mask(hashes[order])
        order = order[~(is_run_start & np.roll(is_run_start, -1))]
        order = order[np.lexsort((slices.facts[order, DOCUMENT], hashes[order]))]
        is_run_start = run_start_mask(hashes[order])
        candidates = slices[order]
        originals = slices[order[is_run_start][is_run_start.cumsum() - 1]]
        is_match = (candidates.text == originals.text).all(axis=1) & (
            candidates.facts[:, COUNT] == originals.facts[:, COUNT]
        )
        duplicate_indices = order[
            is_match & (candidates.facts[:, DOCUMENT] > originals.facts[:, DOCUMENT])
        ]
        slices.facts[duplicate_indices, KEY] = self._keys(
            slices.facts[duplicate_indices, DOCUMENT]
        )
        slices.facts[duplicate_indices, COUNT] *= -1
        slices.text[duplicate_indices] = 0
        return slices

    def split_hot(self, slices: Slices) -> Iterator[Slices]:
        """Reduce skew by splitting hot-anchor slices into single windows, keyed by a hash of the whole window.

        Yields those windows in bounded batches, then the input slices with the split ones' counts set to zero.
        """
        hot_indices = np.flatnonzero(
            np.isin(slices.facts[:, KEY], self._hot_keys) & (slices.facts[:, COUNT] > 0)
        )
        hot_indices = hot_indices[
            np.argsort(slices.facts[hot_indices, KEY], kind="stable")
        ]
        for chunk in slice_by_weight(
            slices.facts[hot_indices, COUNT], _SUFFIXES_PER_BATCH
        ):
            yield self.settle_copies(self._single_windows(slices[hot_indices[chunk]]))
        slices.facts[hot_indices, COUNT] = 0
        yield slices

    def _single_windows(self, slices: Slices) -> Slices:
        row_ids, window_offsets = self._suffixes(slices)
        metadata = slices.facts[row_ids]
        metadata[:, START], metadata[:, COUNT] = metadata[:, START] + window_offsets, 1
        data = slices.text.view(np.uint8).ravel()
        windows = Slices(
            metadata,
            self._rows(
                data, row_ids * self._width + window_offsets, metadata[:, COUNT]
            ),
        )
        metadata[:, KEY] = self._keys(windows.text_hashes())
        return windows

    def pack(self, slices: Slices, buckets_per_block: int) -> pa.RecordBatch:
        """Serialize slices into compressed `BLOCKS_SCHEMA` rows, one per `buckets_per_block` buckets.

        Metadata is transposed into byte planes before compression.
        """
        compress = zstandard.ZstdCompressor(
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                1, min_match=5, hash_log=16
            )
        ).compress
        block_ids = (slices.facts[:, KEY] >> KEY_BITS) // buckets_per_block
        order = np.argsort(block_ids, kind="stable")
        order = order[slices.facts[order, COUNT] != 0]
        starts = np.flatnonzero(run_start_mask(block_ids[order]))
        packed_metadata = []
        packed_text = []
        for start, end in pairwise([*starts, len(order)]):
            block = slices[order[start:end]]
            block.facts[:, DOCUMENT] = np.diff(block.facts[:, DOCUMENT], prepend=0)
            packed_metadata.append(compress(block.facts.view(np.uint8).T.copy()))
            packed_text.append(
                compress(block.text.view(np.uint8)[self._bytes_in_use(block.facts)])
            )
        columns = [
            pa.array(block_ids[order[starts]]),
            pa.array(packed_metadata, pa.binary()),
            pa.array(packed_text, pa.binary()),
        ]
        return pa.record_batch(columns, ["bucket", "facts", "text"])

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Slices]:
        """Deserialize the blocks produced by `pack` into slices."""
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for packed_metadata, packed_text in zip(batch["facts"], batch["text"]):
                byte_planes = np.frombuffer(
                    decompress(packed_metadata.as_py()), np.uint8
                ).reshape(8 * len(METADATA_FIELDS), -1)
                metadata = byte_planes.T.copy().view(np.int64)
                metadata[:, DOCUMENT] = metadata[:, DOCUMENT].cumsum()
                text = np.zeros((len(metadata), self._width), np.uint8)
                text[self._bytes_in_use(metadata)] = np.frombuffer(
                    decompress(packed_text.as_py()), np.uint8
                )
                yield Slices(metadata, text.view(np.uint64))

    def _bytes_in_use(self, metadata: np.ndarray) -> np.ndarray:
        return self._in_use.take(metadata[:, COUNT], axis=0, mode="clip")

    @staticmethod
    def _suffixes(slices: Slices) -> tuple[np.ndarray, np.ndarray]:
        counts = slices.facts[:, COUNT]
        return np.repeat(np.arange(len(slices)), counts), concat_ranges(0, counts)

    def repeats(self, slices: Slices) -> Iterator[np.ndarray]:
        """Given a complete bucket, yield metadata for every run of windows that also occur in an earlier document.

        Slices are sorted by key first, to prune those whose key appears in no other document.
        """
        known_duplicates = slices.facts[slices.facts[:, COUNT] < 0]
        known_duplicates[:, COUNT] *= -1
        yield known_duplicates
        order = np.flatnonzero(slices.facts[:, COUNT] > 0)
        order = order[np.argsort(slices.facts[order, KEY])]
        order = order[
            in_mixed_group(
                slices.facts[order, DOCUMENT], run_start_mask(slices.facts[order, KEY])
            )
        ]
        bounds = np.append(
            np.flatnonzero(run_start_mask(slices.facts[order, KEY])), len(order)
        )
        for chunk in slice_by_weight(
            np.diff(bounds) * self._most_windows // 2, _SUFFIXES_PER_BATCH
        ):
            yield self._repeated_runs(
                slices[order[bounds[chunk.start] : bounds[chunk.stop]]]
            )

    def _repeated_runs(self, slices: Slices) -> np.ndarray:
        """Return metadata for each run of repeated windows. `slices` must be sorted by key."""
        row_ids, window_offsets = self._suffixes(slices)
        text = slices.text.view(np.uint8).ravel()
        positions = row_ids * self._width + window_offsets
        doc_ids = slices.facts[row_ids, DOCUMENT]
        is_group_start = run_start_mask(slices.facts[row_ids, KEY])
        row_ids, window_offsets = np.divmod(
            find_repeated_suffixes(
                text, positions, doc_ids, is_group_start, self._window
            ),
            self._width,
        )
        row_ids, starts, ends = merge_spans(row_ids, window_offsets, window_offsets + 1)
        metadata = slices.facts[row_ids]
        metadata[:, START], metadata[:, COUNT] = (
            metadata[:, START] + starts,
            ends - starts,
        )
        return metadata
