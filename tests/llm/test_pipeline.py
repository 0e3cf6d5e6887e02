"""Tests for the corpus pipeline, using a synthetic corpus with one injected case per stage."""

import random

import corpus_pipeline
from mealmile.llm import pieces, queries
from mealmile.llm.frames import resolve_tokenizer_path
from tests.building import create_df, read_stored_table, collect_sorted_tuples
from tests.llm.corpora import collect_by_id, replace_random_words, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, block int"
)


def write_corpus(spark, folder, rows, labels, benchmark_items):
    document_rows = ((i, text, None, "web", len(text or ""), 1) for i, text in rows)
    tables = {
        "documents": create_df(spark, DOCUMENTS_SCHEMA, *document_rows),
        "labels": create_df(spark, "doc_id bigint, quality int", *labels),
        "benchmark": create_df(
            spark, "item_id bigint, text string", *enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item, texts = generate_text(rng, 30), {
        i: generate_text(rng, 200) for i in range(60)
    }
    texts |= {
        100 + i: generate_text(rng, 200).upper().replace(" ", "!! ") for i in range(20)
    }
    texts |= {
        200: texts[0],
        201: replace_random_words(rng, texts[1], 2),
        300: f"{generate_text(rng, 99)} {benchmark_item}",
    }
    texts |= {
        400: f"{generate_text(rng, 200)} password: made-up-1",
        500: None,
        501: "",
        502: generate_text(rng, 99_999),
    }
    labels = [(i, 1) for i in [*range(40), 500]] + [(100 + i, 0) for i in range(15)]
    folder = write_corpus(
        spark, tmp_path, [*texts.items(), (5, texts[5])], labels, [benchmark_item]
    )

    docs_df, remaining_ids = read_stored_table(spark, folder, "documents"), set(texts)
    dropped_ids_per_stage = [set(range(100, 120)), {200, 201}, {300}, set()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_per_stage
    ):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / f"{name}.parquet"))
        input_df, docs_df, remaining_ids = (
            docs_df,
            read_stored_table(spark, folder, name),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    texts[400] = texts[400].replace("made-up-1", "[REDACTED]")
    assert collect_by_id(docs_df)[400].n_chars == len(texts[400])

    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, folder), resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert collect_sorted_tuples(decoded_df) == sorted(
        ((i, texts[i]) for i in remaining_ids), key=repr
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
