"""Count BPE tokens with finite-state transducers, without materializing token sequences.

Two deterministic transducers run in cascade. The first applies the split pattern (see `pretokenizer`). The
second consumes the bytes of each pre-token, and each transition emits the number of tokens finalized at
that step. Both are vectorized over all input chunks, and a prefix scan over the per-chunk state maps
resolves each chunk's entry state.
"""

from collections.abc import Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kumopost.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    row_ids_to_offsets,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from kumopost.llm.batches import BATCH_BYTES, utf8, with_computed_columns
from kumopost.llm.state_maps import compute_entry_states
from kumopost.llm.vocabulary import (
    N_SYMBOLS,
    WORD_END,
    Vocabulary,
    build_trie,
    read_vocabulary,
)
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

_CHUNK_SYMBOLS = 64
_MAX_TRANSITIONS = 300_000
_READING_BYTES = 12
_COUNT_BITS = 12


def count_tokens(
    documents: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (byte-level BPE token count) for each full text.

    Counts match `tokenizers` with no extra tokens inserted, truncation or padding; a special token in the
    text counts as one. Null and empty texts count as 0, and invalid UTF-8 is decoded as U+FFFD.

    Rows are counted independently and all are preserved, regardless of text length, duplicates or null ids.
    Empty input returns an empty DataFrame. Existing columns with the output names are overwritten.
    """
    counter = _TokenCounter(read_vocabulary(tokenizer_path))
    schema = "n_bytes bigint, n_tokens bigint"
    return with_computed_columns(
        documents, utf8(text_col, repaired=True), counter.count, schema, 2 * BATCH_BYTES
    )


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pretokenizer = vocabulary.pretokenizer
        self._machine = CountingTransducer(vocabulary)
        self._specials = pa.array(list(vocabulary.specials), pa.large_binary())
        self._word_end = WORD_END if vocabulary.marks_word_ends else 0

    def count(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        pretokens = self._pretokenizer.split(texts)
        data, offsets = flatten_bytes(pretokens.spellings)
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += self._word_end
        counts = self._machine.count(symbols, offsets)
        counts[
            pc.is_in(pretokens.spellings, self._specials).to_numpy(zero_copy_only=False)
        ] = 1
        return pc.binary_length(texts), np.diff(
            lengths_to_offsets(counts[pretokens.numbers])[pretokens.offsets]
        )


def _lookup(table: Mapping[int, int], keys: np.ndarray) -> np.ndarray:
    return np.fromiter(map(table.get, keys.tolist(), repeat(-1)), np.int64, len(keys))


def _scatter(
    size: int, indices: np.ndarray, values: np.ndarray, fill_value: int
) -> np.ndarray:
    result = np.full(size, fill_value, np.int32)
    result[indices] = values
    return result


class CountingTransducer:
    """Token-counting transducer built by weighted subset construction over a pre-token's candidate tokenizations.

    A candidate consists of the previous token, the trie node of the partial token, and the number of tokens
    not yet emitted. A state is the list of active candidates. The state space is finite but too large to
    enumerate, so transitions are compiled lazily and cached, and the cache is reset when full.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pairs = vocabulary.pairs
        self._edges, node_tokens = build_trie(vocabulary.spellings)
        self._tokens = np.array(node_tokens)
        self._has_children = (
            np.bincount(
                np.array(list(self._edges)) // N_SYMBOLS, minlength=len(node_tokens)
            )
            > 0
        )
        self._forget()

    def _forget(self) -> None:
        self._states = [np.array([self._pairs.nothing, 0, 0], np.int32).tobytes()]
        self._numbers, self._transitions = {self._states[0]: 0}, {}

    def count(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token. Pre-tokens must be non-empty.

        A chunk's state map covers its possible entry states: the start state and every exit state of the
        previous chunk. These are discovered iteratively and indexed by pass number in the maps. In a long
        repetitive run, different entry states never converge, so each new state is also tried speculatively
        on a growing number of subsequent chunks to avoid advancing only one chunk per pass.
        """
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()
        if not len(symbols):
            return np.zeros(0, np.int64)
        n_chunks = -(-np.diff(offsets) // _CHUNK_SYMBOLS)
        starts = np.repeat(offsets[:-1], n_chunks) + _CHUNK_SYMBOLS * concat_ranges(
            0, n_chunks
        )
        remaining = np.repeat(offsets[1:], n_chunks) - starts
        total_chunks = len(starts)
        entry_states = [np.zeros(total_chunks + 1, np.int32)]
        state_maps = []
        counts = []
        chunk_ids = np.arange(total_chunks)
        while len(chunk_ids):
            exit_states, emitted = self._run(
                symbols,
                starts[chunk_ids],
                remaining[chunk_ids],
                entry_states[-1][chunk_ids],
            )
            slots = np.full(len(chunk_ids), len(entry_states))
            for pass_index, visited in enumerate(entry_states):
                slots[visited[chunk_ids + 1] == exit_states] = pass_index
            state_maps.append(_scatter(total_chunks, chunk_ids, slots, 0))
            counts.append(_scatter(total_chunks, chunk_ids, emitted, 0))
            is_new = slots == len(entry_states)
            pending_ids = chunk_ids[is_new] + 1
            lookahead = np.minimum(
                np.diff(pending_ids, append=total_chunks),
                -(-remaining[pending_ids] // _CHUNK_SYMBOLS),
            )
            lookahead = np.minimum(
                lookahead, min(total_chunks, 4 ** (len(entry_states) - 1))
            )
            next_states = _scatter(
                total_chunks + 1,
                concat_ranges(pending_ids, lookahead),
                np.repeat(exit_states[is_new], lookahead),
                -1,
            )
            for visited in entry_states:
                next_states[next_states == visited] = -1
            entry_states.append(next_states)
            chunk_ids = np.flatnonzero(next_states >= 0)
        emitted = np.stack(counts)[
            compute_entry_states(np.stack(state_maps, axis=1)), np.arange(total_chunks)
        ]
        return np.diff(lengths_to_offsets(emitted)[lengths_to_offsets(n_chunks)])

    def _run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        remaining: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's exit state and token count. A pre-token's end flushes pending tokens and resets the state."""
        states = states.astype(np.int64)
        counts = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        count_mask = (1 << _COUNT_BITS) - 1
        for step in range(min(_CHUNK_SYMBOLS, remaining.max())):
            transitions = self._take(
                states[active] * N_SYMBOLS + symbols[starts[active] + step]
            )
            at_end = remaining[active] == step + 1
            counts[active] += (
                np.where(at_end, transitions >> _COUNT_BITS, transitions) & count_mask
            )
            states[active] = np.where(at_end, 0, transitions >> 2 * _COUNT_BITS)
            active = active[~at_end]
        return states, counts

    def _take(self, keys: np.ndarray) -> np.ndarray:
        """Look up or compile transitions, bit-packed as (target state, count if the pre-token ends here, count otherwise)."""
        keys, inverse = np.unique(keys, return_inverse=True)
        transitions = _lookup(self._transitions, keys)
        if (missing := transitions < 0).any():
            transitions[missing] = self._compile(*np.divmod(keys[missing], N_SYMBOLS))
            self._transitions.update(
                zip(keys[missing].tolist(), transitions[missing].tolist())
            )
        return transitions[inverse]

    def _compile(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        data, offsets = flatten_bytes(
            pa.array(
                [self._states[state] for state in states.tolist()], pa.large_binary()
            )
        )
        candidates = data.view(np.int32).reshape(-1, 3).astype(np.int64)
        row_ids = offsets_to_row_ids(offsets // _READING_BYTES)
        candidates[:, 1] = _lookup(
            self._edges, candidates[:, 1] * N_SYMBOLS + symbols[row_ids]
        )
        is_active = candidates[:, 1] >= 0
        candidates = candidates[is_active]
        row_ids = row_ids[is_active]

        # Exactly one candidate per state can complete a token here: the BPE encoding of the input so far.
        tokens = self._tokens[candidates[:, 1]]
        terminal_indices = np.flatnonzero(tokens >= 0)
        pair_keys = (
            candidates[terminal_indices, 0] * self._pairs.size
            + tokens[terminal_indices]
        )
        terminal_indices = terminal_indices[
            np.fromiter(
                map(self._pairs.__getitem__, pair_keys.tolist()), bool, len(pair_keys)
            )
        ]
        completed = np.column_stack(
            (
                tokens[terminal_indices],
                np.zeros_like(terminal_indices),
                candidates[terminal_indices, 2] + 1,
            )
        )

        can_extend = self._has_children[candidates[:, 1]]
        row_ids = np.concatenate((row_ids[can_extend], row_ids[terminal_indices]))
        order = np.argsort(row_ids, kind="stable")
        candidates = np.concatenate((candidates[can_extend], completed))[order]
        row_ids = row_ids[order]
        offsets = row_ids_to_offsets(row_ids, len(states))
        emitted = np.minimum.reduceat(candidates[:, 2], offsets[:-1])
        candidates[:, 2] -= emitted[row_ids]
        targets = to_binary_array(
            candidates.astype(np.int32), offsets * _READING_BYTES
        ).to_numpy(zero_copy_only=False)
        target_ids = np.fromiter(map(self._number, targets), np.int64, len(targets))
        return (target_ids << _COUNT_BITS | completed[:, 2]) << _COUNT_BITS | emitted

    def _number(self, state: bytes) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id
