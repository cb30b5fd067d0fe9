"""Encode texts to BPE token ids by backtracking, and decode ids through an offset table.

The encoder never applies a merge. It takes the longest token at each position, keeps it if it is
compatible with the previous token, and otherwise tries shorter ones or backtracks. Each pre-tokenized
piece has exactly one sequence of compatible tokens, and dead-end positions are never revisited, so
encoding is exact and runs in linear time.
"""

from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import (
    flatten_bytes,
    to_list_array,
    slice_by_weight,
    lengths_to_offsets,
)
from kumopost.llm.batches import BATCH_BYTES, utf8, with_computed_columns
from kumopost.llm.vocabulary import (
    N_SYMBOLS,
    WORD_END,
    Vocabulary,
    build_trie,
    read_vocabulary,
)
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

# Token count and checksums for comparing encoded and decoded output across runs.
ENCODING_DIGESTS = (
    "bigint(size(token_ids)) AS n_tokens",
    "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)

_MAX_REMEMBERED_PIECES = 500_000
_LONGEST_REMEMBERED_PIECE = 64


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add a `token_ids` column for each full text and, if `decode` is set, a `decoded` column with the round trip.

    The ids match those from `tokenizers` with no added tokens, truncation or padding; a special token inside
    a text maps to its own id. Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD.

    Every row is encoded independently and preserved, regardless of text length or duplicate or null rows or ids.
    Empty input gives empty output. Existing columns with the output names are replaced.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)] if decode else [ids]

    schema = "token_ids array<int>" + (", decoded string" if decode else "")
    return with_computed_columns(
        documents, utf8(text_col, repaired=True), encode_batch, schema
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace a `decoded` column matching the output of `tokenizers`, including special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    decoder = Decoder(read_vocabulary(tokenizer_path))

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in slice_by_weight(
                ids.value_lengths().to_numpy(), BATCH_BYTES
            ):
                yield decoder.decode(ids[batch_slice])

    return df.withColumn(
        "decoded",
        decode_batches(F.coalesce(F.col(ids_col).cast("array<bigint>"), F.array())),
    )


class LongestMatchAutomaton:
    """An Aho-Corasick automaton over the reversed tokens.

    A single backward pass over a piece finds the longest token starting at each position. `shorter` maps
    each token to the next-longest token starting at the same position, or to -1 if there is none.
    """

    def __init__(self, spellings: dict[int, tuple[int, ...]]) -> None:
        edges, tokens = build_trie(
            {token: symbols[::-1] for token, symbols in spellings.items()}
        )
        self._keys, self._children = np.array(
            [*sorted(edges.items()), (len(tokens) * N_SYMBOLS, 0)]
        ).T.copy()
        self._fallbacks = np.zeros(len(tokens), np.int64)
        self._longest = np.array(tokens)
        self._depth = 0
        shorter = np.full(max(spellings) + 1, -1)
        parents, symbols = np.divmod(self._keys, N_SYMBOLS)
        level_mask = parents == 0
        while len(nodes := self._children[level_mask]):
            if self._depth:
                self._fallbacks[nodes] = self._advance(
                    self._fallbacks[parents[level_mask]], symbols[level_mask]
                )
            direct = self._longest[nodes]
            inherited = self._longest[self._fallbacks[nodes]]
            self._longest[nodes], shorter[direct[direct >= 0]] = (
                np.where(direct >= 0, direct, inherited),
                inherited[direct >= 0],
            )
            level_mask = np.isin(parents, nodes)
            self._depth = self._depth + 1
        self.shorter = shorter.tolist()

    def _advance(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each node by one symbol. Every symbol is a token, so transitions from the root never fail."""
        next_nodes = np.empty_like(nodes)
        pending = np.arange(len(nodes))
        while len(pending):
            keys = nodes * N_SYMBOLS + symbols[pending]
            edges = np.searchsorted(self._keys, keys)
            next_nodes[pending], failed = (
                self._children[edges],
                self._keys[edges] != keys,
            )
            nodes = self._fallbacks[nodes[failed]]
            pending = pending[failed]
        return next_nodes

    def find(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position of the given pieces.

        The input is scanned in vectorized chunks. Each scan starts one maximum token length early, so the
        automaton is in the correct state when it enters its chunk.
        """
        is_piece_end = np.zeros(len(symbols), bool)
        matches = np.zeros(len(symbols), np.int64)
        is_piece_end[offsets[1:] - 1] = True
        chunk_size = 8 * self._depth
        starts = np.arange(0, len(symbols), chunk_size)
        nodes = np.zeros_like(starts)
        for step in reversed(range(min(chunk_size + self._depth, len(symbols)))):
            positions = np.minimum(starts + step, len(symbols) - 1)
            nodes = self._advance(
                np.where(is_piece_end[positions], 0, nodes), symbols[positions]
            )
            if step < chunk_size:
                matches[positions] = self._longest[nodes]
        return matches


class Encoder:
    """A backtracking BPE encoder that caches the token ids of short pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pretokenizer = vocabulary.pretokenizer
        self._pairs = vocabulary.pairs
        self._matches = LongestMatchAutomaton(vocabulary.spellings)
        self._word_end = WORD_END if vocabulary.marks_word_ends else 0
        self._lengths = [
            len(vocabulary.spellings.get(token, ()))
            for token in range(self._pairs.size)
        ]
        self._specials = {
            text: array("i", [token]).tobytes()
            for text, token in vocabulary.specials.items()
        }
        self._known = dict(self._specials)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to a list of token ids. Texts must be valid UTF-8."""
        if len(self._known) > _MAX_REMEMBERED_PIECES:
            self._known = dict(self._specials)
        pieces = self._pretokenizer.split(texts)
        piece_bytes = pieces.spellings.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, piece_bytes))
        cache_misses = np.array(
            [piece_idx for piece_idx, ids in enumerate(encoded) if ids is None],
            np.int64,
        )
        data, offsets = flatten_bytes(pieces.spellings.take(cache_misses))
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += self._word_end
        longest_matches = self._matches.find(symbols, offsets).tolist()
        for piece_idx, (start, end) in zip(
            cache_misses.tolist(), pairwise(offsets.tolist())
        ):
            encoded[piece_idx] = array(
                "i", self._backtrack(longest_matches[start:end])
            ).tobytes()
            if end - start <= _LONGEST_REMEMBERED_PIECE:
                self._known[piece_bytes[piece_idx]] = encoded[piece_idx]
        data, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.numbers)
        )
        return to_list_array(data.view(np.int32), offsets[pieces.offsets] // 4)

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        pairs = self._pairs
        size = self._pairs.size
        lengths = self._lengths
        shorter = self._matches.shorter
        tokens = [pairs.nothing]
        dead_ends = set()
        position = 0
        token = longest_matches[0]
        while True:
            end = position + lengths[token]
            if end not in dead_ends and pairs[tokens[-1] * size + token]:
                tokens.append(token)
                if end == len(longest_matches):
                    return tokens[1:]
                position, token = end, longest_matches[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]


class Decoder:
    """A decoder that stores all token bytes in one buffer, with an offset table indexed by token id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._table = pa.array([*vocabulary.decoded, None], pa.binary())
        self._separator = vocabulary.separator

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string, replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._table) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._table.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(to_list_array(tokens, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
