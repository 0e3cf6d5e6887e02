"""Tests for SentencePiece encoding: library parity, BPE-dropout and round-trip decoding."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from mealmile.llm import arrays, pieces, queries
from mealmile.llm.frames import resolve_tokenizer_path
from tests.building import create_df, read_stored_table, collect_sorted_tuples
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text

TOKENIZER_PATH = resolve_tokenizer_path(queries.PIECE_MODEL)
LIBRARY = SentencePieceProcessor(model_file=TOKENIZER_PATH)
MODEL = pieces.SentencePieceModel(TOKENIZER_PATH)

TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces ",
    " " * 70 + "x",
    "tab\tand\r\nlines\n",
    "<s> <0x41> </s>",
]
TEXTS += [
    "naïve ﬁ 😀 🦩 \0 日本語のテキスト",
    "in" * 70,
    "=" * 65,
    "=" * 64,
    generate_text(random.Random(1), 80),
]


def reference_bpe_dropout(text, key, dropout):
    """Encode with naive BPE-dropout, picking the best merge across the whole text at each step."""
    symbols = dict(enumerate(("▁" + text).replace(" ", "▁") if text else ""))
    position_hashes = arrays.mix64(
        key + np.arange(len(symbols), dtype=np.uint64)
    ).tolist()
    skipped = set()
    while True:
        positions = list(symbols)
        pairs = [
            (a, b, LIBRARY[symbols[a] + symbols[b]])
            for a, b in zip(positions, positions[1:])
        ]
        candidates = [(-LIBRARY.get_score(i), a, b, i) for a, b, i in pairs if i > 258]
        if not (candidates := set(candidates) - skipped):
            break
        _, left, right, merged_id = best = min(candidates)
        if pieces.is_merge_dropped(
            position_hashes[left], merged_id, int(dropout * 2**32)
        ):
            skipped.add(best)
        else:
            symbols[left] += symbols.pop(right)
    symbol_pieces = (
        [s] if LIBRARY[s] else [f"<0x{b:02X}>" for b in s.encode()]
        for s in symbols.values()
    )
    return [LIBRARY[piece] for parts in symbol_pieces for piece in parts]


def encode_texts(texts, dropout, seed=0):
    keys = pieces.document_keys(np.arange(len(texts)), seed)
    return MODEL.encode(pa.array(texts, pa.string()), keys, dropout)


def test_ids_match_sentencepiece_without_dropout():
    texts = [*TEXTS, "th" * 20_000, generate_text(random.Random(2), 20_000)]
    assert encode_texts(texts, 0).to_pylist() == LIBRARY.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_implementation(dropout):
    keys = pieces.document_keys(np.arange(len(TEXTS)), 7)
    expected = [
        reference_bpe_dropout(text, key, dropout) for text, key in zip(TEXTS, keys)
    ]
    assert encode_texts(TEXTS, dropout, seed=7).to_pylist() == expected


def test_merges_are_dropped_at_configured_rate_and_vary_by_seed():
    is_unmerged = encode_texts(["a"] * 20_000, 0.1).value_lengths().to_numpy() == 2
    assert is_unmerged.mean() == pytest.approx(0.1, abs=0.01)
    assert (
        len(
            {str(encode_texts(TEXTS[-1:], 0.1, seed).to_pylist()) for seed in range(10)}
        )
        == 10
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("▁ a\n"), min_size=1), st.floats(0, 1))
def test_arbitrary_text_round_trips(texts, dropout):
    ids = encode_texts(texts, dropout)
    assert MODEL.decode(ids).to_pylist() == texts
    assert [LIBRARY.decode(token_ids) for token_ids in ids.to_pylist()] == texts


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    rows = [
        *enumerate([*TEXTS, None, "▁x", generate_text(random.Random(3), 200_000)]),
        (2, "a"),
        (None, "b"),
    ]
    docs_df = create_documents_df(spark, rows, "ids", "n_tokens")
    encoded_df = pieces.encode(docs_df, TOKENIZER_PATH, dropout=0.2, seed=5)
    assert collect_sorted_tuples(pieces.decode(encoded_df, TOKENIZER_PATH)) == sorted(
        rows, key=repr
    )
    assert collect_sorted_tuples(encoded_df) == collect_sorted_tuples(
        pieces.encode(docs_df.repartition(3), TOKENIZER_PATH, dropout=0.2, seed=5)
    )
    assert (len(TEXTS), None, 0, True) in collect_sorted_tuples(encoded_df)


def test_decode_handles_empty_input_and_unexpected_ids(spark):
    assert (
        pieces.decode(
            pieces.encode(create_documents_df(spark, []), TOKENIZER_PATH),
            TOKENIZER_PATH,
        ).collect()
        == []
    )
    ids_df = create_df(
        spark, "doc_id bigint, ids array<int>", (1, [1, LIBRARY["▁a"], None, 258, 2])
    )
    assert pieces.decode(ids_df, TOKENIZER_PATH).first().text == "a�"


def test_truncated_utf8_decodes_to_replacement_character(spark):
    truncated_df = spark.sql("SELECT 1 AS doc_id, string(X'61C3') AS text")
    assert (
        pieces.decode(pieces.encode(truncated_df, TOKENIZER_PATH), TOKENIZER_PATH)
        .first()
        .text
        == "a�"
    )


def test_query_is_lossless_and_yields_more_tokens_than_without_dropout(spark, data_dir):
    docs = collect_by_id(read_stored_table(spark, data_dir, "documents"))
    encoded = collect_by_id(queries.piece_encoding(spark, data_dir))
    assert all(
        LIBRARY.decode(encoded[i].ids) == row.text and encoded[i].lossless
        for i, row in docs.items()
    )
    baseline_count = sum(len(LIBRARY.encode(row.text)) for row in docs.values())
    assert (
        baseline_count
        < sum(row.n_tokens for row in encoded.values())
        < 1.2 * baseline_count
    )
