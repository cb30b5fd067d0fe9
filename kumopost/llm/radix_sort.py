"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

from kumopost.llm.arrays import reduce_over_runs, run_start_mask
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

DIGIT_BYTES = 8


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `data` as overlapping `dtype` values, one starting at each byte offset."""
    return np.ndarray(
        max(0, data.nbytes - np.dtype(dtype).itemsize + 1), dtype, data, strides=1
    )


def digit_mask(n_bytes: int) -> np.uint64:
    """Return a bitmask that selects the first `n_bytes` bytes of a little-endian digit."""
    return np.uint64((1 << 8 * min(n_bytes, DIGIT_BYTES)) - 1)


def find_repeated_suffixes(
    text: np.ndarray,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    is_group_start: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Return the positions of suffixes that share their first `max_depth` bytes with a suffix of an earlier document.

    The input must already be grouped by earlier passes. Each further pass sorts only the groups whose next
    digit differs, and prunes groups that contain a single document. The groups that remain at `max_depth`
    are exactly the windows shared between documents.
    """
    digits = sliding_byte_view(np.pad(text, (0, DIGIT_BYTES)), "<u8")
    positions = positions.copy()
    doc_ids = doc_ids.copy()
    for depth in range(0, max_depth, DIGIT_BYTES):
        digit = (digits[positions + depth] & digit_mask(max_depth - depth)).byteswap()
        unsorted = np.flatnonzero(in_mixed_group(digit, is_group_start))
        order = unsorted[
            np.lexsort((digit[unsorted], is_group_start[unsorted].cumsum()))
        ]
        positions[unsorted], doc_ids[unsorted], digit[unsorted] = (
            positions[order],
            doc_ids[order],
            digit[order],
        )
        is_group_start = is_group_start | run_start_mask(digit)
        is_shared = in_mixed_group(doc_ids, is_group_start)
        positions = positions[is_shared]
        doc_ids = doc_ids[is_shared]
        is_group_start = is_group_start[is_shared]
    return positions[doc_ids > reduce_over_runs(np.minimum, doc_ids, is_group_start)]


def in_mixed_group(values: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group contains more than one distinct value."""
    group_ids = is_group_start.cumsum(dtype=np.int32)
    is_mixed = np.zeros(len(values) + 1, bool)
    is_mixed[group_ids[run_start_mask(values) & ~is_group_start]] = True
    return is_mixed.take(group_ids)
