"""Tests for MinHash near-duplicate grouping, checked against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mealmile.llm import minhash, odd_sketches, queries
from mealmile.llm.odd_sketches import SimilarityConfig
from tests.building import read_stored_table, collect_sorted_tuples
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    replace_random_words,
    find_connected_components,
    generate_text,
)


def build_shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_near_duplicates(texts_by_id, similarity):
    shingle_sets = {
        i: build_shingles(text, similarity.shingle_words)
        for i, text in texts_by_id.items()
    }
    inverted_index, edges = defaultdict(list), []
    for i, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= similarity.percent * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((i, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(i)
    return {
        i: (i, len(shingle_sets[i]), min_id, min_id == i)
        for i, min_id in find_connected_components(shingle_sets, edges).items()
    }


def test_sketches_accurately_estimate_high_jaccard_similarity():
    rng = random.Random(1)
    pairs = [
        (
            text := generate_text(rng, 400),
            replace_random_words(rng, text, rng.randrange(15)),
        )
        for _ in range(200)
    ]
    exact_jaccard = [
        len(a & b) / len(a | b)
        for a, b in ([build_shingles(t, 3) for t in pair] for pair in pairs)
    ]
    left, right = (
        odd_sketches.build_odd_sketches(
            odd_sketches.minhash_samples(*odd_sketches.shingle_sets(pa.array(texts), 3))
        )
        for texts in zip(*pairs)
    )
    estimates = odd_sketches.estimate_similarity(left, right)
    errors = np.diag(estimates) - exact_jaccard
    assert abs(errors.mean()) < 0.004 and errors.std() < 0.016
    assert (
        estimates[~np.eye(200, dtype=bool)].max()
        < SimilarityConfig().lowest_estimate / 2
    )


def test_handles_edge_case_texts(strained_spark):
    rng = random.Random(2)
    similarity = SimilarityConfig(3, 85)
    base_text = generate_text(rng, 200)
    long_text = generate_text(rng, 150_000)
    numbered_words = [f"w{i}" for i in range(102)]
    texts = [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\t\r\n"),
        replace_random_words(rng, base_text, 2),
        None,
        None,
    ]
    texts += [
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "two one",
        "one two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        "x" * 9,
        "x" * 8 + "y",
        "x" * 100_000,
        "a\0",
        "a",
        "ha " * 9,
    ]
    texts += [
        "ha ha ha",
        " ".join(numbered_words),
        " ".join(numbered_words[:87]),
        " ".join(numbered_words[16:]),
    ]
    texts_by_id = {(i - 9) * 2**58: text for i, text in enumerate(texts)}
    rows = [*texts_by_id.items(), (0, "one"), (0, None), (None, base_text)]
    documents = create_documents_df(
        strained_spark, rows, "sketch", "kept", "component_id", "first", "a.b"
    )
    expected = brute_force_near_duplicates(texts_by_id, similarity)
    assert (
        collect_by_id(minhash.group_near_duplicates(documents, similarity)) == expected
    )

    deduplicated = minhash.drop_near_duplicates(documents, similarity)
    assert deduplicated.columns == documents.columns
    assert set(collect_by_id(deduplicated)) == {None} | {
        i for i, row in expected.items() if row[-1]
    }


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 85), SimilarityConfig()], ids=str
)
def test_skewed_buckets_near_threshold_match_brute_force(spark, similarity):
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(60):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    texts = (
        [replace_random_words(rng, base_text, rng.randint(1, 6)) for _ in range(300)]
        + edit_chain
        + [edit_chain[7]] * 200
    )
    rng.shuffle(texts)
    groups = minhash.group_near_duplicates(
        create_documents_df(spark, texts), similarity, block_documents=16
    )
    assert collect_by_id(groups) == brute_force_near_duplicates(
        dict(enumerate(texts)), similarity
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            minhash.group_near_duplicates(create_documents_df(spark, []))
        )
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    texts_by_id = dict(
        read_stored_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_by_id(queries.near_duplicate_texts(spark, data_dir))
    assert actual == brute_force_near_duplicates(texts_by_id, SimilarityConfig(3, 85))
