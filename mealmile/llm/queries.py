"""Entry points that run each corpus operator on its full input table with production settings."""

import posixpath
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmile.llm import (
    contamination,
    embeddings,
    minhash,
    pieces,
    quality,
    repeats,
    secrets,
    token_files,
    warc,
)
from mealmile.llm.frames import resolve_tokenizer_path
from mealmile.llm.odd_sketches import SimilarityConfig
from mealmile.sources.storage import resolve_output_folder
from mealmile.sources.tables import read_with_inferred_schema

PIECE_MODEL = "piece_bpe_32k.model"
MERGE_DROPOUT = 0.1
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and normalise WARC archives, then read each page back by offset and summarise it."""
    output_path = resolve_output_folder(spark, output_dir, "archive_pages")
    monolithic_path = posixpath.join(output_path, "monolithic")
    indexed_path = posixpath.join(output_path, "indexed")
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    warc.write_archives(
        read_with_inferred_schema(spark, data_dir, "pages"), monolithic_path, now
    )
    warc.normalise_archives(spark, monolithic_path, indexed_path)
    return warc.describe_pages(warc.read_records(warc.read_index(spark, indexed_path)))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    documents_df = read_with_inferred_schema(spark, data_dir, "documents")
    return minhash.group_near_duplicates(
        documents_df, SimilarityConfig(shingle_words=3, percent=85)
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with merge dropout, and check that it decodes to the same text."""
    documents_df = read_with_inferred_schema(spark, data_dir, "documents")
    return pieces.encode(
        documents_df, resolve_tokenizer_path(PIECE_MODEL), MERGE_DROPOUT
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains, verbatim or paraphrased."""
    documents_df = read_with_inferred_schema(spark, data_dir, "documents")
    benchmark_df = read_with_inferred_schema(spark, data_dir, "benchmark")
    matches_df = contamination.find_contamination(documents_df, benchmark_df)
    return contamination.flag_documents(documents_df, matches_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    documents_df = read_with_inferred_schema(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.train(
        documents_df,
        read_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out),
    )
    scores_df = quality.score(documents_df, model)
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *scores_df.drop("doc_id", "score").columns,
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    return repeats.remove_repeats(
        read_with_inferred_schema(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to random-access token files and read each back for verification."""
    documents_df = read_with_inferred_schema(spark, data_dir, "documents")
    output_path = resolve_output_folder(spark, output_dir, "token_stream")
    token_files.write_token_files(
        documents_df, output_path, resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return token_files.read_documents(spark, output_path, with_ids=False)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and have a cosine similarity of at least 0.93."""
    return embeddings.group_near_duplicate_vectors(
        read_with_inferred_schema(spark, data_dir, "embeddings")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.format_string("%s:%d:%d", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda secret: secret.kind == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    base_rule_spans = F.filter(
        "secrets", lambda secret: secret.rule < len(secrets.BASE_RULES)
    )
    return secrets.find_secrets(
        read_with_inferred_schema(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in secrets.BASE_RULES),
        F.sha2(format_spans(base_rule_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
