"""Tests for exact substring deduplication, checked against a brute-force reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from mealmile.llm import queries, repeats
from mealmile.llm.suffixes import longest_previous_factors, sort_suffixes
from tests.building import read_stored_table
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_remove_repeats(texts, min_bytes=50):
    """Return the byte length, removed ranges and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)]
        removed_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + min_bytes] = b"x" * min_bytes
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", removed_mask)],
            remaining,
        )
    return results


def removed(df, **options):
    rows = collect_by_id(repeats.remove_repeats(df, **options))
    return {
        i: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for i, row in rows.items()
    }


@pytest.mark.parametrize("seed", range(5))
def test_longest_previous_factors_match_brute_force(seed):
    data = bytes(random.Random(seed).choices(b"ab", k=200))
    suffix_array, lcp = sort_suffixes(data, np.arange(len(data)), depth=len(data))
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    expected = [
        max(
            (len(os.path.commonprefix([data[i:], data[j:]])) for j in range(i)),
            default=0,
        )
        for i in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp, shortest=1).tolist() == expected


def test_edge_case_texts_match_brute_force(strained_spark):
    rng = random.Random(1)
    base = generate_text(rng, 300)
    long_text = generate_text(rng, 60_000)
    letters = "".join(rng.choices("abcdefgh", k=200))
    texts = [
        base,
        None,
        "",
        base,
        replace_random_words(rng, base, 9),
        long_text,
        "é" + long_text[70_000:140_000],
        letters,
    ]
    texts += [
        letters[:49],
        letters[:50],
        "#" + letters[50:100] + "#" + letters[101:150],
        letters[170:],
    ]
    texts += [
        letters[100:150] + letters[:50],
        "a" * 5000,
        "a" * 49,
        "ba" + "a" * 70,
        "ab" * 900,
    ]
    texts += ["ba" * 40, "\0" * 60, "\0" * 55, "ü" * 30 + "ö", "é" + "ü" * 30 + "ä"]
    texts += [generate_text(rng, 40) * 3, "x" * 30, "x" * 30, "x" * 60]
    texts_by_id = {(i - 3) * 2**58: text for i, text in enumerate(texts)}
    rows = [*texts_by_id.items(), (0, base), (0, ""), (None, base)]
    docs_df = create_documents_df(
        strained_spark, rng.sample(rows, len(rows)), "start", "both", "kept"
    )
    assert removed(docs_df) == brute_force_remove_repeats(texts_by_id)


@pytest.mark.parametrize("size", [8, 21, 100])
def test_custom_min_bytes_on_binary_alphabet(spark, size):
    rng = random.Random(size)
    blocks = ["".join(rng.choices("ab", k=size // 3)) for _ in range(4)]
    texts = ["".join(rng.choices(blocks, k=rng.randrange(12))) for _ in range(60)]
    actual = removed(create_documents_df(spark, texts), min_bytes=size)
    assert actual == brute_force_remove_repeats(dict(enumerate(texts)), size)


def test_oversized_buckets_are_repartitioned(strained_spark, monkeypatch):
    rng = random.Random(2)
    shared_line = generate_text(rng, 12)
    match_calls = []
    original_match = repeats._match
    texts = [
        f"{generate_text(rng, 6)} {shared_line} {generate_text(rng, 6)}"
        for _ in range(400)
    ]
    monkeypatch.setattr(
        repeats,
        "_match",
        lambda *args: match_calls.append(args) or original_match(*args),
    )
    actual = removed(create_documents_df(strained_spark, texts), bucket_bytes=2000)
    assert actual == brute_force_remove_repeats(dict(enumerate(texts)))
    assert len(match_calls) == 2


@pytest.mark.parametrize("bucket_bytes", [repeats.BUCKET_BYTES, 20_000])
def test_periodic_text_in_many_documents(spark, bucket_bytes):
    rng = random.Random(3)
    runs = [rng.choice(["of the ", "ab", "a"]) * rng.randrange(300) for _ in range(300)]
    texts = [
        generate_text(rng, 5) + run + generate_text(rng, 5)
        for run in [*runs, "ab" * 300_000, "ab" * 99]
    ]
    rng.shuffle(texts)
    actual = removed(create_documents_df(spark, texts), bucket_bytes=bucket_bytes)
    assert actual == brute_force_remove_repeats(dict(enumerate(texts)))


@pytest.mark.parametrize("texts", [[], [None], ["short", "short"]])
def test_removes_nothing_from_empty_null_or_short_input(spark, texts):
    assert removed(create_documents_df(spark, texts)) == brute_force_remove_repeats(
        dict(enumerate(texts))
    )


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_stored_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(queries.repeated_strings(spark, data_dir)) == {
        i: (
            i,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for i, (size, spans, remaining) in brute_force_remove_repeats(texts).items()
    }
