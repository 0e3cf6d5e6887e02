"""Tests for directly addressable token files, checked against the tokenizers library."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mealmile.llm import dac, queries, token_files
from mealmile.llm.frames import resolve_tokenizer_path
from tests.building import create_df, read_stored_table, collect_sorted_tuples
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text

TOKENIZER_PATH = resolve_tokenizer_path(queries.WORD_TOKENIZER)
ENCODER = token_files.CachingEncoder(Path(TOKENIZER_PATH).read_text("utf-8"), end_id=1)
ENCODER.CACHE_BYTES = 2000


def build_expected_rows(texts, tokenizer_path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    rows = {}
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows[doc_id] = doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids
        start += len(ids)
    return rows


@pytest.mark.parametrize("symbols", [1, 255, 256, 257, 4097, 70_000, 1_100_000])
def test_segment_supports_random_and_sequential_access(symbols):
    rng = np.random.default_rng(symbols)
    ids = (
        rng.permutation(np.append(np.arange(symbols), rng.zipf(1.3, 3001) % symbols))
        * 3
    )
    data = b"pad" + dac.pack_segment(np.array([5]), np.array([0, len(ids)]), ids)
    segment = dac.Segment(lambda size, offset: data[offset : offset + size], offset=3)
    positions = rng.permutation(len(ids))
    assert segment.end == len(data)
    assert (segment.all_ids() == ids).all() and (
        segment.ids_at(positions) == ids[positions]
    ).all()


def test_single_token_lookup_reads_few_pages_and_encoding_is_compact():
    ids = np.random.default_rng(1).zipf(1.3, 2_000_000) % 50_000
    read_sizes = []
    data = dac.pack_segment(np.array([5]), np.array([0, len(ids)]), ids)
    segment = dac.Segment(
        lambda size, offset: read_sizes.append(size) or data[offset : offset + size]
    )
    assert segment.ids_at(ids.argmax(keepdims=True)) == ids.max()
    assert sum(read_sizes) < 40_000 and len(data) < 1.5 * len(ids)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \t\n\x1c\x85\xa0́ Σİa's1<|>.!&"), min_size=1))
def test_word_cache_does_not_change_token_ids(texts):
    offsets, ids = ENCODER.encode(pa.array(texts))
    uncached = ENCODER.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ENCODER.is_wordwise
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*e.ids, 1] for e in uncached
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(strained_spark, output_dir, name):
    rng = random.Random(2)
    tokenizer_path = resolve_tokenizer_path(name)
    texts = [
        None,
        "",
        " \n",
        "a<|endoftext|>b",
        "😀 İ",
        "x" * 5000,
        generate_text(rng, 60_000),
    ]
    texts_by_id = {
        (i - 3) * 2**50: text
        for i, text in enumerate(texts + [generate_text(rng, 50)] * 40)
    }
    rows = [*texts_by_id.items(), (0, texts[3]), (0, None), (None, "no id")]
    docs_df = create_documents_df(
        strained_spark, rng.sample(rows, len(rows)), "start", "tokens", "file"
    )
    manifest_df = token_files.write_token_files(
        docs_df, output_dir, tokenizer_path, end_id=1, segment_bytes=2000
    )
    expected = build_expected_rows(texts_by_id, tokenizer_path)
    assert manifest_df.count() > 5
    assert (
        collect_by_id(token_files.read_documents(strained_spark, output_dir))
        == expected
    )

    stream = [token for row in expected.values() for token in row[-1]]
    positions = {0, len(stream) - 1, *rng.sample(range(len(stream)), 500)}
    positions_df = create_df(
        strained_spark,
        "position bigint",
        *([p] for p in [*positions, -1, len(stream), None]),
    )
    assert dict(
        collect_sorted_tuples(token_files.lookup_tokens(positions_df, output_dir))
    ) == {p: stream[p] for p in positions}


def test_empty_input_returns_no_rows(spark, output_dir):
    assert (
        token_files.write_token_files(
            create_documents_df(spark, []), output_dir, TOKENIZER_PATH, 1
        ).count()
        == 0
    )
    assert token_files.read_documents(spark, output_dir).count() == 0


def test_query_matches_tokenizers_library(spark, data_dir):
    texts = dict(
        read_stored_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {doc_id: row[:-1] for doc_id, row in build_expected_rows(texts).items()}
    assert collect_by_id(queries.token_stream(spark, data_dir)) == expected
