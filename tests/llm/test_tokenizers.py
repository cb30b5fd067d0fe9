"""Test token counting, encoding and decoding against the `tokenizers` library."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kumopost.llm import bpe, token_counts
from kumopost.llm.arrays import flatten_bytes
from kumopost.llm.bpe import Decoder, Encoder, decode_ids, encode_texts
from kumopost.llm.state_maps import SmallTransducer, compute_entry_states
from kumopost.llm.token_counts import CountingTransducer, count_tokens
from kumopost.llm.vocabulary import read_vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    *"  \n\t''stredvmlLA1½.!é\u0301ΣİꟋ한😀\xa0\u2000\x1c\x85\x00",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]

vocabulary = cache(lambda name: read_vocabulary(resolve_tokenizer_path(name)))
load_reference_tokenizer = cache(
    lambda name: Tokenizer.from_file(resolve_tokenizer_path(name))
)
load_codec = cache(lambda name: (Encoder(vocabulary(name)), Decoder(vocabulary(name))))


def reference_token_ids(name, texts):
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def make_edge_case_texts():
    rng = random.Random(1)
    long_runs = [
        "-" * 3333,
        "==" * 500 + "a",
        "abc" * 400,
        " " * 500,
        "0" * 777,
        "ÃÂ" * 301,
        "b" + "a" * 200_001,
    ]
    fuzzed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *long_runs,
        *fuzzed_texts,
        generate_text(rng, 30_000),
        "".join(rng.choices("abcdefgh", k=20_000)),
        "<|endof",
        "text|>",
    ]


def test_prefix_scan_composes_permutation_state_maps():
    rng = np.random.default_rng(0)
    state_maps = np.array([rng.permutation(5) for _ in range(100)])
    expected = [0]
    for state_map in state_maps[:-1]:
        expected.append(state_map[expected[-1]])
    assert compute_entry_states(state_maps).tolist() == expected


def test_chunked_transducer_matches_sequential_run():
    running_sum = (np.arange(3)[:, None] + np.arange(3)) % 3
    symbols = np.random.default_rng(0).integers(0, 3, 1000).astype(np.uint8)
    assert (
        SmallTransducer(running_sum, running_sum).run(symbols).tolist()
        == (symbols.cumsum() % 3).tolist()
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference(spark, name):
    texts = make_edge_case_texts()
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens", "N_BYTES"),
        resolve_tokenizer_path(name),
    )
    expected = [
        (len((text or "").encode()), len(ids))
        for text, ids in zip(texts, reference_token_ids(name, texts))
    ]
    assert [
        row[1:] for row in collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens")
    ] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_and_decoded_texts_match_reference(spark, name):
    texts = make_edge_case_texts()
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, texts), "token_ids", "decoded"),
        resolve_tokenizer_path(name),
        decode=True,
    )
    ids = reference_token_ids(name, texts)
    expected = list(
        zip(
            ids,
            load_reference_tokenizer(name).decode_batch(ids, skip_special_tokens=False),
        )
    )
    assert [
        row[1:] for row in collect_sorted(encoded_df, "doc_id", "token_ids", "decoded")
    ] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(max_size=60), min_size=1, max_size=8))
def test_encoding_arbitrary_unicode_matches_reference(name, texts):
    assert load_codec(name)[0].encode(
        pa.array(texts).cast(pa.binary())
    ).to_pylist() == reference_token_ids(name, texts)


def test_byte_level_encoding_round_trips(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    rows = decode_ids(
        encode_texts(documents(spark, EDGE_CASE_TEXTS), path), path
    ).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_decoding_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [64, None, -1, 10**10, 65]), (3, [127])],
        "n int, token_ids array<bigint>",
    )
    assert collect_sorted(
        decode_ids(df, resolve_tokenizer_path(TOKENIZER_FILES[0])), "n", "decoded"
    ) == [(0, ""), (1, ""), (2, "ab"), (3, "\ufffd")]


def test_full_caches_reset_without_changing_results(monkeypatch):
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 10)
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED_PIECES", 2)
    transducer = CountingTransducer(vocabulary(TOKENIZER_FILES[0]))
    encoder = Encoder(vocabulary(TOKENIZER_FILES[0]))
    for pieces in (
        ["tokenization", "kashitanmo"],
        ["kashitanri", "tokenizer"],
        ["tokenization"],
    ):
        ids = reference_token_ids(TOKENIZER_FILES[0], pieces)
        array = pa.array(pieces).cast(pa.binary())
        assert transducer.count(*flatten_bytes(array)).tolist() == list(map(len, ids))
        assert encoder.encode(array).to_pylist() == ids


def test_duplicate_rows_null_ids_invalid_utf8_and_empty_input(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    # The last text is deliberately invalid UTF-8.
    df = documents(spark, [(1, "a b"), (1, "a b"), (None, "a")]).union(
        spark.sql("SELECT 2, string(X'61FF')")
    )
    repaired_ids = reference_token_ids(TOKENIZER_FILES[0], ["a\ufffd"])[0]
    assert collect_sorted(count_tokens(df, path), "doc_id", "n_tokens") == [
        (None, 1),
        (1, 2),
        (1, 2),
        (2, len(repaired_ids)),
    ]
    assert [
        ids for _, ids in collect_sorted(encode_texts(df, path), "doc_id", "token_ids")
    ] == [[64], [64, 275], [64, 275], repaired_ids]
    assert (
        count_tokens(documents(spark, []), path).collect()
        == encode_texts(documents(spark, []), path).collect()
        == []
    )


@pytest.mark.parametrize(
    "part, change",
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {part: config[part] | change})
    )
    with pytest.raises(ValueError):
        read_vocabulary(tmp_path / "other.json")
