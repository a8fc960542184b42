"""Tests for tokenization and harmonic bin packing."""

import json
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokework.llm import packing, tokenization
from tests.llm.support import documents, generate_random_text, table
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " \n ",
    "It's  ÉTÉ,\tΟΔΟΣ 12.5%",
    "a<|endoftext|> b <|endoftext|>'s",
    "e ́ é no break wide\x1cfile\x00nul\x85next",
    "自転車 🚲🚲",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenization.read_vocabulary("word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 50)
    vocabulary = tokenization.read_vocabulary(name)
    encoder = tokenization.Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary)
    text_strategy = (
        st.text() | st.text("asTÉßÿ.,!' ") | st.sampled_from(EDGE_CASE_TEXTS)
    )

    @settings(max_examples=200)
    @given(st.lists(text_strategy, min_size=1))
    @example([" ".join(EDGE_CASE_TEXTS)])
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_token_ids_match()


def test_encoder_does_not_split_text_with_prepend_normalizer():
    tokenizer_config = json.loads(tokenization.read_vocabulary("byte_bpe_50k.json"))
    vocabulary = json.dumps(
        tokenizer_config | {"normalizer": {"type": "Prepend", "prepend": "^"}}
    )
    ids, _ = tokenization.Encoder(vocabulary).encode(pa.array(["two words"]))
    assert ids.tolist() == Tokenizer.from_str(vocabulary).encode("two words").ids


@pytest.mark.parametrize("slack", [0, 0.02, 0.5])
def test_size_class_determines_piece_count_and_padding_stays_within_slack(slack):
    lengths = [int(random.Random(n).lognormvariate(5, 1.2)) + 1 for n in range(3000)]
    input_pieces = [
        packing.Piece(n, bytes(4 * size), 0, size, size)
        for n, size in enumerate(lengths)
    ]
    sequences = list(packing.harmonic_pack(input_pieces, 1000, slack))
    token_counts = [sum(piece.length for piece in pieces) for _, pieces in sequences]
    assert sum(token_counts) == sum(lengths)
    assert max(token_counts) <= 1000
    assert all(
        count >= 1000 * (1 - slack) or count.bit_count() == 1 for count in token_counts
    )

    regular_sequences = [
        sequence for sequence in sequences if sequence[0] != packing.LEFTOVER_CLASS
    ]
    assert len(regular_sequences) > 0.9 * len(sequences)
    for size_class, pieces in regular_sequences:
        assert [1000 // piece.length for piece in pieces] == [size_class] * size_class
        assert slack < 0.5 or all(
            p.length == p.doc_tokens or p.doc_tokens > 1000 for p in pieces
        )


def test_pieces_reconstruct_documents_and_are_contiguous_within_sequences(
    spark, vocabulary
):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        generate_random_text(0, 30_000),
        *(generate_random_text(n, n) for n in range(1, 80)),
    ]
    pieces_df = packing.pack_documents(
        documents(spark, texts), vocabulary, end_id=2, capacity=100
    )
    rows = pieces_df.coalesce(1).collect()

    tokens_by_doc = defaultdict(list)
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    encodings = Tokenizer.from_str(vocabulary).encode_batch(
        [text or "" for text in texts]
    )
    assert tokens_by_doc == {
        n: [*encoding.ids, 2] for n, encoding in enumerate(encodings)
    }
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            end_offsets[row.sequence_id],
            len(tokens_by_doc[row.doc_id]),
        )
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) == 100


def test_packing_is_independent_of_row_order_and_keeps_duplicates_and_null_ids(
    spark, vocabulary
):
    ids = [1, 1, None, 2]
    texts = ["a b", "a b", "c", generate_random_text(1, 9)]
    forward_df, reversed_df = (
        packing.pack_documents(
            documents(spark, texts[::step], ids[::step]).coalesce(1), vocabulary, 2, 8
        )
        for step in (1, -1)
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)
    assert collect_sorted_rows(forward_df.groupBy("doc_id").sum("length"))[::2] == [
        (1, 6),
        (None, 2),
    ]
    assert packing.pack_documents(documents(spark, []), vocabulary, 2).count() == 0


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, serialize_ids(7)),
        (0, 0, 2, serialize_ids(5, 6)),
        (1, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    pieces_df = table(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    assert collect_sorted_rows(
        packing.assemble_sequences(pieces_df, pad_id=300, capacity=6)
    ) == [
        (0, 3, serialize_ids(5, 6, 7, 300, 300, 300)),
        (1, 4, serialize_ids(1, 2, 3, 4)),
    ]
