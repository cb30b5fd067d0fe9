"""Pre-tokenize texts for BPE, using the tokenizer's split pattern compiled to a finite-state transducer."""

import re
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from kumopost.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from kumopost.llm.state_maps import SmallTransducer
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

# Split pattern and normalizer config of tokenizers that use end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SINGLE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, _SINGLE_SPACES, {"type": "Lowercase"}],
}

# Character classes. LETTER and above are letters; those after LETTER occur in contractions.
KINDS = range(10)
OTHER, NUMBER, SPACE, BLANK, APOSTROPHE, LETTER, STMD, R_OR_V, E, L = KINDS
# States: between pieces, inside a run of one character class, or partway through a possible contraction.
STATES = range(9)
(
    BETWEEN,
    IN_OTHERS,
    IN_NUMBERS,
    AFTER_SPACE,
    AFTER_BLANK,
    AFTER_APOSTROPHE,
    IN_LETTERS,
    NEEDS_E,
    NEEDS_L,
) = STATES
# Output bit flags: a piece starts at the current character, or at the previous one.
STARTS_HERE, STARTED_BEFORE = 1, 2

_RUNS = {
    OTHER: IN_OTHERS,
    APOSTROPHE: IN_OTHERS,
    NUMBER: IN_NUMBERS,
    SPACE: AFTER_SPACE,
    BLANK: AFTER_BLANK,
}
_CONTRACTION_STATES = {STMD: BETWEEN, R_OR_V: NEEDS_E, L: NEEDS_L}


def _step(state: int, char_class: int, keep_whitespace: bool) -> tuple[int, int]:
    """Return the next state and the output flags for one input character."""
    run_state = _RUNS.get(char_class, IN_LETTERS)
    if state in (NEEDS_E, NEEDS_L):
        if char_class == (E if state == NEEDS_E else L):
            return BETWEEN, 0
        next_state, output = _step(IN_LETTERS, char_class, keep_whitespace)
        return next_state, output | STARTED_BEFORE
    if state == AFTER_APOSTROPHE:
        return (
            (_CONTRACTION_STATES[char_class], 0)
            if char_class in _CONTRACTION_STATES
            else _step(IN_OTHERS, char_class, keep_whitespace)
        )
    new_piece_state = (
        AFTER_APOSTROPHE
        if char_class == APOSTROPHE
        else BETWEEN if char_class == NUMBER and not keep_whitespace else run_state
    )
    if state in (AFTER_SPACE, AFTER_BLANK):
        if char_class in (SPACE, BLANK):
            return run_state, 0
        # Split off the last whitespace character. A plain space then becomes the prefix of the next piece.
        return (
            (run_state, STARTED_BEFORE)
            if keep_whitespace and state == AFTER_SPACE
            else (new_piece_state, STARTED_BEFORE | STARTS_HERE)
        )
    return (state, 0) if state == run_state else (new_piece_state, STARTS_HERE)


def _compile(keep_whitespace: bool) -> SmallTransducer:
    """Compile the split pattern to a transducer. A second set of symbols marks the first character of a text."""
    transitions = np.array(
        [
            [_step(state, char_class, keep_whitespace) for char_class in KINDS]
            for state in STATES
        ]
    )
    reset_transitions = np.repeat(transitions[[BETWEEN]], len(STATES), axis=0)
    reset_transitions[[NEEDS_E, NEEDS_L], :, 1] |= STARTED_BEFORE
    table = np.concatenate((transitions, reset_transitions), axis=1)
    return SmallTransducer(table[..., 0], table[..., 1])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _unicode_planes() -> list[str]:
    """Return all Unicode characters, in strings of at most 65,536 characters."""
    text = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    return [text[start : start + 65536] for start in range(0, len(text), 65536)]


@cache
def _character_kinds() -> np.ndarray:
    """Classify each code point using `tokenizers`, since its Unicode version differs from Python's."""
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (BLANK, r"\S+"),
    ):
        char_classes[
            _code_points(
                "".join(
                    map(
                        normalizers.Replace(Regex(negated_pattern), "").normalize_str,
                        _unicode_planes(),
                    )
                )
            )
        ] = char_class
    for char_class, chars in (
        (SPACE, " "),
        (APOSTROPHE, "'"),
        (STMD, "stmd"),
        (R_OR_V, "rv"),
        (E, "e"),
        (L, "l"),
    ):
        char_classes[_code_points(chars)] = char_class
    return char_classes


@cache
def _build_case_mismatch_pattern() -> re.Pattern:
    """Build a regex matching the characters that Python and `tokenizers` may lowercase differently."""
    mismatches = ["Σ", "İ"]
    for plane in _unicode_planes():
        plane = plane.replace("İ", "")
        is_mismatch = _code_points(plane.lower()) != _code_points(
            normalizers.Lowercase().normalize_str(plane)
        )
        mismatches += [plane[index] for index in np.flatnonzero(is_mismatch)]
    # The leading range check lets the search skip most characters quickly.
    return re.compile(
        f"[{min(mismatches)}-{max(mismatches)}](?<=[{''.join(mismatches)}])"
    )


@dataclass(frozen=True)
class Pieces:
    """Flattened, dictionary-encoded pieces of several texts. `numbers` indexes the distinct UTF-8 `spellings`."""

    numbers: np.ndarray
    spellings: pa.Array
    offsets: np.ndarray


def compile_pretokenizer(config: dict) -> "Pretokenizer":
    """Build a pretokenizer from a tokenizer config. Raise `ValueError` if it can't be reproduced exactly."""
    pretokenizer_config = config["pre_tokenizer"] or {}
    *splits, byte_level = pretokenizer_config.get(
        "pretokenizers", [pretokenizer_config]
    )
    supported_config = (
        ([_WORD_SPLIT], _WORD_NORMALIZER, False) if splits else ([], None, True)
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (splits, config["normalizer"], byte_level.get("use_regex")) != supported_config
        or byte_level["add_prefix_space"]
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "the tokenizer's normalizer, split pattern or added tokens are not supported"
        )
    special_tokens = sorted(
        (token["content"].encode() for token in config["added_tokens"]),
        key=len,
        reverse=True,
    )
    special_pattern = re.compile(
        b"(%b)" % (b"|".join(map(re.escape, special_tokens)) or b"(?!)")
    )
    case_mismatch_pattern = _build_case_mismatch_pattern() if splits else None
    return Pretokenizer(
        not splits,
        special_pattern,
        case_mismatch_pattern,
        _character_kinds(),
        _compile(not splits),
    )


@dataclass(frozen=True)
class Pretokenizer:
    """Applies the steps that precede BPE merges: special token extraction, normalization and splitting."""

    _keeps_space: bool
    _special: re.Pattern
    _unusual: re.Pattern | None
    _kinds: np.ndarray
    _machine: SmallTransducer

    def split(self, texts: pa.Array) -> Pieces:
        """Split valid UTF-8 texts into pieces. A special token is always a separate piece."""
        parts = [self._special.split(text) for text in texts.to_pylist()]
        n_parts = np.array([len(text_parts) for text_parts in parts])
        segments = [
            part if index % 2 else self._normalized(part)
            for text_parts in parts
            for index, part in enumerate(text_parts)
        ]
        data, offsets = flatten_bytes(pa.array(segments, pa.large_binary()))

        # A sentinel character terminates the last segment. A special token is treated as one run of punctuation.
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        segment_starts = np.searchsorted(char_starts, offsets)
        char_classes = self._kinds.take(_code_points(data.tobytes().decode() + "."))
        is_special = concat_ranges(0, n_parts) % 2 == 1
        char_classes[
            concat_ranges(
                segment_starts[:-1][is_special], np.diff(segment_starts)[is_special]
            )
        ] = OTHER
        symbols = char_classes.copy()
        symbols[segment_starts] += len(KINDS)
        outputs = self._machine.run(symbols)
        is_piece_start = outputs & STARTS_HERE != 0
        is_piece_start[:-1] |= outputs[1:] & STARTED_BEFORE != 0

        boundaries = np.flatnonzero(is_piece_start)
        pieces = to_binary_array(data, char_starts[boundaries])
        piece_starts = boundaries[:-1]
        if not self._keeps_space:
            non_whitespace = ~np.isin(char_classes[piece_starts], (SPACE, BLANK))
            pieces = pieces.filter(non_whitespace)
            piece_starts = piece_starts[non_whitespace]
        pieces = pieces.dictionary_encode()
        text_starts = segment_starts[lengths_to_offsets(n_parts)]
        return Pieces(
            pieces.indices.to_numpy(),
            pieces.dictionary,
            np.searchsorted(piece_starts, text_starts),
        )

    def _normalized(self, segment: bytes) -> bytes:
        """Apply NFC and lowercasing if configured, using Python's faster built-ins where they match `tokenizers`."""
        if self._keeps_space:
            return segment
        if segment.isascii():
            return segment.lower()
        text = segment.decode()
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return (
            normalizers.Lowercase().normalize_str(text)
            if self._unusual.search(text)
            else text.lower()
        ).encode()
