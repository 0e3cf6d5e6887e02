"""Training data pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.

Null or empty text is kept or dropped based on its classifier score; later stages pass it through
unchanged, and it encodes to zero tokens. Near-duplicate removal collapses rows that share a
`doc_id`; rows with a null `doc_id` are not deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from mealmile.llm import contamination, minhash, pieces, quality, secrets
from mealmile.llm.frames import materialize_result, resolve_tokenizer_path
from mealmile.llm.queries import MERGE_DROPOUT, PIECE_MODEL
from mealmile.sources.storage import release
from mealmile.sources.tables import read_with_inferred_schema


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects."""
    return quality.filter_by_score(
        docs, quality.train(docs, read_with_inferred_schema(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingle similarity >= 80%)."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or paraphrased."""
    return contamination.drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`."""
    return secrets.redact_secrets(docs, length_column="n_chars")


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs, with merge dropout."""
    return pieces.encode(docs, resolve_tokenizer_path(PIECE_MODEL), MERGE_DROPOUT)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("secret_scan", redact_credentials),
    ("sentencepiece_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in shared storage."""
    source_df = docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_df = docs
        docs = materialize_result(stage)(spark, docs, sf_dir)
        if input_df is not source_df:
            release(input_df)
    return docs
