"""Tests for sequence packing: exact token round trips, and first-fit bin packing against a linear search."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartway.llm import queries
from cartway.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    pack_lengths,
)
from cartway.llm.token_ids import TokenEncoder
from tests.llm.made_up import documents, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "　",
    "the",
    "'s",
    "'",
    "é",
    "😀",
    "12",
    "!",
    "<|endoftext|>",
]
LENGTHS = st.lists(st.integers(1, 40), max_size=60)


def encode_token_bytes(tokenizer, text, suffix_ids=()):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.default_tokenizer_path())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TokenEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
        )
    )
    def assert_matches_reference(texts):
        assert encoder.encode(texts) == [
            encode_token_bytes(reference_tokenizer, text) for text in texts
        ]

    assert_matches_reference()


def test_word_is_tokenized_once_regardless_of_trailing_punctuation(tokenizer):
    encoder = TokenEncoder(tokenizer.to_str())
    text = "A basket, basket. basket! basket's basket\n basket7 basket"
    with patch.object(encoder, "_ids", wraps=encoder._ids) as tokenize_spy:
        assert encoder.encode([text]) == [encode_token_bytes(tokenizer, text)]
    assert (
        sum(
            fragment.count("basket")
            for call in tokenize_spy.call_args_list
            for fragment in call.args[0]
        )
        == 1
    )


def test_encoding_matches_full_text_tokenization_around_whitespace_and_punctuation(
    tokenizer,
):
    characters = [
        chr(code)
        for code in [
            *range(0x100),
            *range(0x2000, 0x2060),
            0x1680,
            0x180E,
            0x3000,
            0xFEFF,
        ]
    ]
    texts = [f"{c}we{c}re {c}it'{c}s  {c} a{c}{c} b{c}'ll {c}" for c in characters]
    assert TokenEncoder(tokenizer.to_str()).encode(texts) == [
        encode_token_bytes(tokenizer, text) for text in texts
    ]


@given(LENGTHS)
def test_pack_lengths_matches_linear_first_fit_decreasing(lengths):
    bins = []
    for size in sorted(
        (
            min(16, length - offset)
            for length in lengths
            for offset in range(0, length, 16)
        ),
        reverse=True,
    ):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= 16
        ]
        candidate_bins[0].append(size) if candidate_bins else bins.append([size])
    assert [
        [piece.length for piece in sequence] for sequence in pack_lengths(lengths, 16)
    ] == bins


@given(LENGTHS)
def test_zero_max_padding_preserves_tokens_and_minimises_sequence_count(lengths):
    sequences = pack_lengths(lengths, 16, max_padding=0)
    token_positions = [
        (doc_index, start + n)
        for sequence in sequences
        for doc_index, start, length in sequence
        for n in range(length)
    ]
    assert sorted(token_positions) == [
        (doc_index, n)
        for doc_index, length in enumerate(lengths)
        for n in range(length)
    ]
    assert len(sequences) == -(-sum(lengths) // 16)
    assert all(sum(piece.length for piece in sequence) <= 16 for sequence in sequences)


def test_edge_cases_round_trip_regardless_of_partitioning(spark, tokenizer):
    rng = random.Random(0)
    texts = {n: generate_text(rng, rng.randint(1, 60)) for n in range(200)}
    texts |= {
        200: None,
        201: "",
        202: generate_text(rng, 30_000),
        None: "no id",
        300: "again",
    }
    docs = documents(spark, [*texts.items(), *[(300, "again")] * 999])
    config = PackingConfig(capacity=96, group_bytes=4000)
    packed_df = pack_documents(docs, queries.default_tokenizer_path(), config)
    pieces = packed_df.collect()
    assert Counter(pieces) == Counter(
        pack_documents(
            docs.repartition(3), queries.default_tokenizer_path(), config
        ).collect()
    )

    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(by_sequence[piece.sequence_id])
        by_sequence[piece.sequence_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.start):
        by_document[piece.doc_id] += piece.ids
    assert len(by_document.pop(300)) == 1000 * len(
        encode_token_bytes(tokenizer, texts.pop(300), [0])
    )
    assert by_document == {
        doc_id: encode_token_bytes(tokenizer, text, [0])
        for doc_id, text in texts.items()
    }

    for sequence_id, length, token_bytes in assemble_sequences(
        packed_df, 96, pad_id=7
    ).collect():
        padding = 0 if length.bit_count() == 1 else 96 - length
        assert (
            length <= 96
            and token_bytes == by_sequence.pop(sequence_id) + b"\7\0\0\0" * padding
        )
    assert not by_sequence
    assert (
        pack_documents(documents(spark, []), queries.default_tokenizer_path()).collect()
        == []
    )


def test_query_checksums_every_piece_and_keeps_padding_low(spark, small_dir, tokenizer):
    texts = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_bytes = {
        doc_id: encode_token_bytes(tokenizer, text, [0]) for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert (
            4 * piece.doc_tokens == len(token_bytes[piece.doc_id])
            and piece.offset + piece.length <= 1024
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[piece.doc_id][
                4 * piece.start : 4 * (piece.start + piece.length)
            ]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert 4 * total_tokens == sum(map(len, token_bytes.values()))
    assert total_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
