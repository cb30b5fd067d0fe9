"""Tokenize texts into dictionary-encoded words."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from kumopost.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)


def build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators.encode(), b" " * len(separators)))
    )


WHITESPACE_TRANSLATION = build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words for a batch of texts. The words of text `i` span `offsets[i]` to `offsets[i + 1]`."""

    numbers: np.ndarray
    spellings: pa.Array
    offsets: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray
    _text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary indices, hashes are stable across batches."""
        dictionary_hashes = map(
            xxhash.xxh3_64_intdigest, self.spellings.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(dictionary_hashes, np.uint64, len(self.spellings))[
            self.numbers
        ]

    def marks_before(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the flagged bytes before each word, given a mask over all bytes of the texts."""
        return np.searchsorted(np.flatnonzero(byte_mask), self._starts)

    def byte_spans(
        self, row_ids: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of words `[start_word, end_word)` within each given text."""
        word_offsets = self.offsets[row_ids]
        text_starts = self._text_starts[row_ids]
        return (
            self._starts[word_offsets + start_word] - text_starts,
            self._ends[word_offsets + end_word - 1] - text_starts,
        )


def tokenize_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split UTF-8 texts into words, lowercasing A-Z. Identical words share an index into `spellings`."""
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(starts, offsets),
        starts,
        ends,
        offsets,
    )
