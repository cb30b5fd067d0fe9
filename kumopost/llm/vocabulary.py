"""Load a byte-level BPE tokenizer file into the lookup tables used for counting, encoding and decoding."""

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from kumopost.llm.pretokenizer import Pretokenizer, compile_pretokenizer
from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

# A symbol is a byte value, plus WORD_END if it ends a pre-token and the vocabulary has an end-of-word suffix.
WORD_END = 256
N_SYMBOLS = 512
_MAX_CACHED_PAIRS = 300_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _byte_characters() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and non-printable bytes use code points starting at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class PairTable(dict):
    """Lazily populated cache of token pair compatibility, keyed by `left * size + right`.

    Two tokens are compatible if BPE encodes their concatenation as the same two tokens. A token sequence is
    the BPE encoding of its text if and only if all adjacent pairs are compatible. The sentinel token
    `nothing` marks the start of a pre-token and is compatible with every token.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_tokens: int) -> None:
        super().__init__()
        self.nothing = n_tokens
        self.size = n_tokens + 1
        self._never = len(merges) + 1
        self._merge_ranks = {
            left * self.size + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._made_at, self._left_part, self._right_part = (
            [-1] * self.size for _ in range(3)
        )
        for rank, (left, right, token) in enumerate(merges):
            self._made_at[token], self._left_part[token], self._right_part[token] = (
                rank,
                left,
                right,
            )

    def __missing__(self, key: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[key] = compatible = self.stay_apart(*divmod(key, self.size), self._never)
        return compatible

    def stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked before `rank_limit` crosses the boundary while the two tokens are built.

        Merges next to the boundary are undone in reverse rank order. On equal rank, BPE applies the leftmost first.
        """
        token_ranks = self._made_at
        while (
            self._merge_ranks.get(left * self.size + right, self._never) >= rank_limit
        ):
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._right_part[left]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = self._left_part[right]
            else:
                return True
        return False


def build_trie(
    token_symbols: Mapping[int, Sequence[int]],
) -> tuple[dict[int, int], list[int]]:
    """Return the trie's edges (`node * N_SYMBOLS + symbol` to child) and each node's token or -1. The root is node 0."""
    edges, node_tokens = {}, {}
    for token, symbols in token_symbols.items():
        node = 0
        for symbol in symbols:
            node = edges.setdefault(node * N_SYMBOLS + symbol, len(edges) + 1)
        node_tokens[node] = token
    return edges, [node_tokens.get(node, -1) for node in range(len(edges) + 1)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer tables. `spellings` maps each token BPE can produce to its symbols; `decoded` maps every id to bytes."""

    pretokenizer: Pretokenizer
    pairs: PairTable
    spellings: dict[int, tuple[int, ...]]
    specials: dict[bytes, int]
    marks_word_ends: bool
    decoded: list[bytes | None]
    separator: bytes


def read_vocabulary(path: str) -> Vocabulary:
    """Load a `tokenizers` JSON file, rejecting tokenizers whose behavior can't be reproduced exactly."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    decoder = (config["decoder"] or {}).get("type")
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or decoder not in (None, "ByteLevel")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_ids = model["vocab"]
    suffix = model["end_of_word_suffix"]
    char_to_byte = _byte_characters()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in merges
    ]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    n_tokens = max([*token_ids.values(), *special_tokens.values()]) + 1

    token_symbols = {token_ids[char]: (byte,) for char, byte in char_to_byte.items()}
    if suffix:
        token_symbols |= {
            token_ids[char + suffix]: (byte + WORD_END,)
            for char, byte in char_to_byte.items()
        }
    pairs = PairTable(merges, n_tokens)
    defined_tokens = set(token_symbols)
    for rank, (left, right, token) in enumerate(merges):
        if token in defined_tokens or not {left, right} <= defined_tokens:
            raise ValueError(
                f"{path} makes a token twice, or uses one before it is made"
            )
        defined_tokens.add(token)
        if (
            left in token_symbols
            and right in token_symbols
            and pairs.stay_apart(left, right, rank)
        ):
            token_symbols[token] = token_symbols[left] + token_symbols[right]

    decoded = {token: text for text, token in special_tokens.items()}
    for text, token in token_ids.items():
        if token not in decoded:
            decoded[token] = (
                bytes(map(char_to_byte.get, text)) if decoder else text.encode()
            )
    decode_table = [decoded.get(token) for token in range(n_tokens)]
    separator = b"" if decoder else b" "
    return Vocabulary(
        compile_pretokenizer(config),
        pairs,
        token_symbols,
        special_tokens,
        bool(suffix),
        decode_table,
        separator,
    )
