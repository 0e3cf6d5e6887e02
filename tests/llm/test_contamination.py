"""Tests for benchmark decontamination. All benchmark items and answers are synthetic."""

import random
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from mealmile.llm import contamination, latent, queries
from tests.building import column, create_df, read_stored_table, collect_sorted_tuples
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def pairs(spark, texts, items, **options):
    benchmark = create_df(spark, ITEMS_SCHEMA, *enumerate(items))
    matches = contamination.find_contamination(
        create_documents_df(spark, texts), benchmark, **options
    )
    return set(collect_sorted_tuples(matches, "doc_id", "item_id"))


@pytest.mark.parametrize("seed", range(10))
def test_align_returns_longest_common_subsequence(seed):
    item, text = (
        np.random.default_rng([seed, size]).integers(6, size=size) for size in (25, 40)
    )

    @cache
    def lcs_length(i, j):
        if i < 0 or j < 0:
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (item[i] == text[j]),
        )

    item_indices, text_indices, _ = contamination.align(item, text)
    assert (
        len(item_indices) == lcs_length(24, 39)
        and (item[item_indices] == text[text_indices]).all()
    )
    assert (np.diff(item_indices) > 0).all() and (np.diff(text_indices) > 0).all()


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(1)
    topics = [words(rng, 12) for _ in range(8)]
    texts = pa.array(
        [
            " ".join(rng.choices(rng.choice(topics), k=rng.randrange(70)))
            for _ in range(200)
        ]
    )
    vocabulary = pd.Index(np.unique(latent.hash_words(texts).hashes)[5:])
    corpus, items = (
        latent.Blocks.of_texts(subset, vocabulary)
        for subset in (texts[20:], texts[:20])
    )
    terms_df = spark.createDataFrame(
        pa.table({"terms": corpus.to_arrow()})
    ).repartition(3)
    latent_space = latent.fit_latent_space(
        terms_df, items, len(vocabulary), rank=8, passes=3
    )

    def build_term_matrices(blocks):
        presence = np.array(
            [np.isin(np.arange(len(vocabulary)), row) for row in blocks.terms]
        )
        presence_by_text = np.split(presence, blocks.offsets[1:-1])
        return presence, np.array(
            [
                text[i : i + 2].sum(axis=0)
                for text in presence_by_text
                for i in range(len(text))
            ]
        )

    (corpus_presence, corpus_counts), (item_presence, item_counts) = (
        build_term_matrices(corpus),
        build_term_matrices(items),
    )
    term_presence = np.vstack([corpus_presence, item_presence])
    idf = np.log((len(term_presence) + 1) / term_presence.sum(axis=0))
    tfidf_matrix = (
        np.vstack(
            [
                corpus_counts * (len(item_counts) / len(corpus_counts)) ** 0.5,
                item_counts,
            ]
        )
        * idf
    )
    assert latent_space.weights[:-1] == pytest.approx(idf)
    assert latent_space.singular_values == pytest.approx(
        np.linalg.svdvals(tfidf_matrix)[:8], rel=1e-3
    )


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    rng = random.Random(2)
    items = [generate_text(rng, rng.randint(12, 150)) for _ in range(150)]

    def paraphrase(item):
        tokens = replace_random_words(rng, item, len(item.split()) // 5).upper().split()
        tokens.insert(len(tokens) // 2, "— " + " ".join(words(rng, 2)))
        return " ".join(tokens).replace(".", ";")

    snippets = [
        *items,
        *map(paraphrase, items),
        *(" ".join(item.split()[:5]) for item in items),
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(90))} {snippet} {generate_text(rng, rng.randrange(90))}"
        for snippet in snippets
    ]
    assert pairs(spark, texts, items) == {(i, i % 150) for i in range(300)}


def test_large_benchmark_is_searched_in_shards(spark):
    rng = random.Random(3)
    items = [generate_text(rng, 30) for _ in range(20)]
    assert pairs(spark, items, items, benchmark_bytes=2500) == {
        (i, i) for i in range(20)
    }


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    rng = random.Random(4)
    question = [f"q{i}" for i in range(20)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    texts = [
        f"{paraphrase} It is Forty-Two. {generate_text(rng, 30)}",
        f"{paraphrase} {generate_text(rng, 30)}",
        "forty two",
    ]
    texts += [generate_text(rng, 200) for _ in range(200)]
    benchmark = create_df(
        spark, f"{ITEMS_SCHEMA}, solution string", (7, " ".join(question), "forty two")
    )
    matches = contamination.find_contamination(
        create_documents_df(spark, texts), benchmark, answer="solution"
    )
    assert collect_sorted_tuples(
        matches, "doc_id", "item_id", "first_word", "last_word", "has_answer"
    ) == [(0, 7, 1, 19, True)]


def test_drop_contaminated_handles_edge_case_rows(strained_spark):
    rng = random.Random(5)
    item = generate_text(rng, 25)
    clean_text = generate_text(rng, 50)
    rows = [
        *enumerate(
            [
                None,
                "",
                item,
                f"{generate_text(rng, 200_000)} {item}",
                clean_text,
                "too short",
            ]
        )
    ]
    rows += [(2, item), (2, clean_text), (None, item), (None, clean_text)]
    documents = create_documents_df(
        strained_spark, rows, "row_hash", "terms", "item_id", "overlap"
    )
    benchmark = create_df(
        strained_spark,
        ITEMS_SCHEMA,
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (None, "too short"),
    )
    decontaminated = contamination.drop_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns
    expected = [row for row in rows if item not in (row[1] or "")]
    assert collect_sorted_tuples(decontaminated, "doc_id", "text") == sorted(
        expected, key=repr
    )


def test_empty_or_null_inputs_return_no_matches(spark):
    item = generate_text(random.Random(6), 30)
    assert pairs(spark, [], [item]) == pairs(spark, [item], []) == set()
    assert pairs(spark, [None], [None]) == set()
    assert pairs(spark, [None, "unrelated"], [item]) == set()


def test_query_flags_exactly_the_quoted_items(spark, data_dir):
    items = read_stored_table(spark, data_dir, "benchmark").orderBy("item_id").collect()
    flags_df = queries.benchmark_contamination(spark, data_dir)
    flags_by_id = collect_by_id(flags_df)
    for doc_id, row in collect_by_id(
        read_stored_table(spark, data_dir, "documents")
    ).items():
        quoted_ids = [item.item_id for item in items if item.text in row.text]
        assert (flags_by_id[doc_id].contaminated, flags_by_id[doc_id].item_ids) == (
            bool(quoted_ids),
            quoted_ids,
        )
    assert any(column(flags_df, "contaminated"))


def test_detects_short_items_and_partial_quotes_in_large_benchmark(spark):
    rng = random.Random(7)

    def sample_words(count, vocab_size=50_000):
        return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]

    # The quoted items contain only common words, so the rarer words around a quote outweigh them.
    items = [sample_words(size, 500) for size in [8] * 100 + [11] * 100 + [48] * 200]
    items += [sample_words(48) for _ in range(2600)]
    quotes = items[:200] + [item[9:22] for item in items[200:300]]
    quotes += [item[9:21] for item in items[300:400]]
    texts = [
        [*sample_words(rng.randint(20, 60)), "x", *quote, "x", *sample_words(40)]
        for quote in quotes
    ]
    matches = pairs(spark, [*map(" ".join, texts)], [*map(" ".join, items)])
    assert matches == {(i, i) for i in range(300)}


def test_verbatim_match_spans_item_chunks_but_not_text_boundaries(spark):
    item, other_item, filler = (
        [f"{prefix}{i}" for i in range(130)] for prefix in "abc"
    )
    texts = [item[start : start + 13] for start in range(118)]
    texts += [filler[:7] + item[:9], item[9:18], item[-9:] + other_item[:9]]
    texts += [filler[:7] + item[29:38], item[38:51]]
    documents = create_documents_df(spark, map(" ".join, texts)).coalesce(1)
    benchmark = create_df(
        spark, ITEMS_SCHEMA, (0, " ".join(item)), (1, " ".join(other_item))
    )
    matches = contamination.find_contamination(documents, benchmark)
    assert set(
        collect_sorted_tuples(matches, "doc_id", "item_id", "verbatim_words")
    ) == {(i, 0, 13) for i in [*range(118), 122]}


def test_very_short_items_require_full_match(spark):
    rng = random.Random(8)
    items = ["Which river crosses old Velmora?", "Who built Tarn?", "Yes", None]
    texts = [
        items[0],
        f"{generate_text(rng, 30)} WHICH river, crosses old Velmora {generate_text(rng, 30)}",
    ]
    texts += ["who built tarn", "Ask who built Tarn", "Who built Tarn Castle?", "Yes"]
    texts += ["Which river crosses new Velmora?"]
    with pytest.warns(UserWarning, match="2 benchmark items"):
        assert pairs(spark, texts, items) == {(0, 0), (1, 0), (2, 1)}


@pytest.mark.parametrize(
    "first, letters, per_word", [("一", 2000, 2), ("ぁ", 80, 2), ("ก", 46, 4)]
)
def test_detects_items_in_scripts_without_spaces(spark, first, letters, per_word):
    # Synthetic text built from random Chinese, Japanese or Thai characters.
    rng = random.Random(9)
    alphabet = [chr(ord(first) + i) for i in range(letters)]

    def sample_text(num_words):
        return "".join(rng.choices(alphabet, k=num_words * per_word))

    long_item = sample_text(60)
    short_item = sample_text(5)
    paraphrase = "".join(char if i % 7 else first for i, char in enumerate(long_item))
    snippets = [
        long_item,
        paraphrase,
        long_item[9 : 9 + 13 * per_word],
        f"{short_item[:3]}，{short_item[3:]}",
    ]
    snippets += [long_item[9:22], short_item[:-2], *[""] * 20]
    texts = [sample_text(30) + snippet + sample_text(30) for snippet in snippets]
    assert pairs(spark, texts, [long_item, short_item]) == {
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
    }
