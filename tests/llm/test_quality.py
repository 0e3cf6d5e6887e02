"""Tests for the attention-based quality classifier: gradients, held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pytest

from mealmile.llm import quality, queries
from mealmile.llm.attention import GatedAttention
from tests.building import column, create_df, read_stored_table, collect_sorted_tuples
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text, words

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = GatedAttention(6)
    model.weights = {
        name: rng.normal(size=weight.shape) / 2
        for name, weight in model.weights.items()
    }
    features = rng.normal(size=(9, 6))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def perturbed_loss(name, delta):
        model.weights[name] += delta
        scores = model.forward(features, sizes).scores
        model.weights[name] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, sizes, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            perturbed_loss(name, step) - perturbed_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum())


def test_attention_locates_spam_passage_from_document_labels(spark):
    rng = random.Random(2)
    texts = []
    spam_offsets = {}
    for doc_id in range(400):
        prefix = generate_text(rng, rng.randrange(600))
        suffix = generate_text(rng, rng.randrange(600))
        # Inject a short synthetic spam passage into every other document.
        spam = "$$ ".join(words(rng, 35)) if doc_id % 2 else ""
        texts.append(f"{prefix} {spam} {suffix}")
        spam_offsets[doc_id] = len(prefix.encode())
    docs_df = create_documents_df(spark, texts)
    model = quality.train(
        docs_df, create_df(spark, LABELS_SCHEMA, *((i, 1 - i % 2) for i in range(300)))
    )
    held_out_rows = quality.score(docs_df, model).filter("doc_id >= 300").collect()
    assert all((row.score < 0.5) == row.doc_id % 2 for row in held_out_rows)
    for row in (row for row in held_out_rows if row.doc_id % 2):
        assert -256 < row.focus_byte - spam_offsets[row.doc_id] < 350
        assert row.focus_weight > 0.3


def test_scores_and_filters_edge_case_rows(strained_spark):
    rng = random.Random(3)
    clean_text, spam = generate_text(rng, 100), "!!! ### " * 80
    rows = [
        *enumerate(
            [clean_text, spam, None, "", generate_text(rng, 300_000), clean_text, "😀"]
        ),
        (0, clean_text),
        (None, spam),
    ]
    docs_df = create_documents_df(
        strained_spark, rows, "score", "label", "draw", "assessment"
    )
    labels_df = create_df(
        strained_spark,
        LABELS_SCHEMA,
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (3, None),
        (99, 1),
        (None, 0),
    )
    model = quality.train(docs_df, labels_df)
    scores = collect_sorted_tuples(quality.score(docs_df, model), "doc_id", "score")
    score_by_id = dict(scores)
    assert len(scores) == len(rows) and all(
        0 <= value <= 1 for value in score_by_id.values()
    )
    assert score_by_id[0] == pytest.approx(score_by_id[5]) and score_by_id[
        2
    ] == pytest.approx(score_by_id[3])
    assert score_by_id[None] < 0.5 < score_by_id[4]
    filtered_df = quality.filter_by_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(column(filtered_df, "doc_id")) == [
        i for i, value in scores if value >= 0.5
    ]


def test_scores_default_to_half_without_labels_or_enough_byte_budget(spark):
    docs_df = create_documents_df(spark, ["some text", None])
    no_labels_model = quality.train(docs_df, create_df(spark, LABELS_SCHEMA))
    low_budget_model = quality.train(
        docs_df, create_df(spark, LABELS_SCHEMA, (0, 0)), max_bytes=5
    )
    for model in (no_labels_model, low_budget_model):
        assert column(quality.score(docs_df, model), "score") == [0.5, 0.5]
    empty_df = create_documents_df(spark, [])
    assert (
        quality.score(
            empty_df, quality.train(empty_df, create_df(spark, LABELS_SCHEMA, (0, 1)))
        ).count()
        == 0
    )


def test_query_is_accurate_and_does_not_leak_held_out_labels(spark, data_dir, tmp_path):
    scores = collect_by_id(queries.quality_scores(spark, data_dir))
    labels = dict(
        read_stored_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in scores.items()
    )
    is_correct = [
        scores[i].predicted == label
        for i, label in labels.items()
        if scores[i].held_out
    ]
    assert np.mean(is_correct) >= 0.98

    flipped_labels = (
        (i, 1 - label if scores[i].held_out else label) for i, label in labels.items()
    )
    create_df(spark, LABELS_SCHEMA, *flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_stored_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    for i, row in collect_by_id(queries.quality_scores(spark, str(tmp_path))).items():
        assert row.score == pytest.approx(scores[i].score, abs=1e-5)
