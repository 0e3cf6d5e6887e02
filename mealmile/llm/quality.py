"""A multiple-instance quality classifier that learns passage weights from document labels.

Each text is split into passages of about 256 bytes. Passage features cover byte frequencies,
character-class bigrams, word lengths and word repetition. A gated-attention model encodes the
passages and scores their attention-weighted mean. A low-quality passage can therefore lower a
document's score without any passage-level labels, and the attention weights locate it.

The score depends only on the text. Null or empty text is treated as one passage with all-zero
features. Every row is scored regardless of its id, including duplicates. Null and unmatched labels
are ignored, and conflicting labels are averaged. With no labels, every text scores 0.5.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.llm import arrays
from mealmile.llm.attention import GatedAttention
from mealmile.llm.frames import settle, broadcast_model
from mealmile.sources.literal import literal_frame
from mealmile.sources.storage import release

PASSAGE_BYTES = 256

# ASCII character classes. Control characters and non-ASCII bytes form two additional classes.
_CHAR_CLASSES = (
    *(string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\r\n"),
    *(".,;:", "!?", "\"'()[]{}-", "#$%&*+/<=>@\\^_`|~"),
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES) + byte // 128,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
_MIN_INFORMATIVE_BYTES = 48

FEATURE_COUNT = 256 + _CHAR_CLASS_COUNT**2 + _WORD_LENGTH_BINS + 2

_DOCUMENTS_PER_FILE = 2_000

_PREDICTION_SCHEMA = (
    "score double, n_passages bigint, focus_byte bigint, focus_weight double"
)


def train(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8_000,
    max_bytes: int = 2**25,
    seed: int = 0,
) -> GatedAttention:
    """Fit a model to the 0/1 `label_col` of `labels_df`, joined to `documents_df` on `doc_id`.

    Training runs on the driver, using a hash-ordered sample of untruncated labelled texts capped
    by `max_documents` and `max_bytes`. The result is deterministic for the same rows and seed.
    """
    targets_df = labels_df.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    targets_df = targets_df.groupBy("doc_id").agg(F.avg("label").alias("label"))
    targets_df = targets_df.join(documents_df.select("doc_id"), "doc_id", "left_semi")
    ordered_df = targets_df.withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))
    ).orderBy("draw")
    texts_df = documents_df.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    sample_df = texts_df.join(F.broadcast(ordered_df.limit(max_documents)), "doc_id")
    sample_df = sample_df.groupBy("draw", "label").agg(F.max("text").alias("text"))
    sample_df = settle(sample_df.coalesce(max_documents // _DOCUMENTS_PER_FILE + 1))

    selected_keys = []
    for sample_key, num_bytes in sorted(
        sample_df.select("draw", F.octet_length("text")).collect()
    ):
        if num_bytes <= max_bytes:
            selected_keys.append([sample_key])
            max_bytes -= num_bytes
    selected_keys = literal_frame(
        documents_df.sparkSession, selected_keys, sample_df.select("draw").schema
    )
    train_table = (
        sample_df.join(F.broadcast(selected_keys), "draw").toArrow().sort_by("draw")
    )
    release(sample_df)

    model = GatedAttention(FEATURE_COUNT, seed)
    if len(train_table):
        features, passage_counts, _ = map(
            np.concatenate,
            zip(*_iter_feature_chunks(train_table["text"].combine_chunks())),
        )
        model.fit(features, passage_counts, train_table["label"].to_numpy())
    return model


def score(documents_df: DataFrame, model: GatedAttention) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `n_passages` and highest-attention passage.

    `focus_byte` is that passage's byte offset and `focus_weight` is its attention weight.
    """
    predictions_df = documents_df.select(
        "doc_id", _predict_quality(documents_df, model).alias("assessment")
    )
    return predictions_df.select("doc_id", "assessment.*")


def filter_by_score(
    documents_df: DataFrame, model: GatedAttention, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `min_score`, preserving all columns and avoiding a shuffle."""
    return documents_df.filter(
        _predict_quality(documents_df, model)["score"] >= min_score
    )


def extract_passage_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passage features, passage counts per text, and each passage's offset in its text."""
    data, offsets = arrays.flatten_texts(texts, end=b" ")
    text_bytes = np.diff(offsets)
    passage_counts = -(-text_bytes // PASSAGE_BYTES)
    text_idx = arrays.parent_indices(passage_counts)
    starts = (
        arrays.concat_ranges(0, passage_counts)
        * text_bytes[text_idx]
        // passage_counts[text_idx]
    )
    byte_to_passage = arrays.parent_indices(
        np.diff(offsets[text_idx] + starts, append=len(data))
    )

    def frequencies(
        passage_idx: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * num_bins + values, minlength=len(text_idx) * num_bins
        )
        counts = counts.astype(np.float32).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    char_classes = np.frombuffer(data.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    words = arrays.split_words(texts)
    word_to_passage = byte_to_passage[words.starts]
    word_keys = word_to_passage << 32 | (words.hashes >> 32).view(np.int64)
    features = np.hstack(
        [
            frequencies(byte_to_passage, np.frombuffer(data, np.uint8), 256),
            frequencies(
                byte_to_passage,
                np.roll(char_classes, 1) * _CHAR_CLASS_COUNT + char_classes,
                _CHAR_CLASS_COUNT**2,
            ),
            frequencies(
                word_to_passage,
                np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
                _WORD_LENGTH_BINS,
            ),
            frequencies(word_to_passage, np.diff(word_keys, prepend=-1) == 0, 2)[:, 1:],
            frequencies(
                word_to_passage, np.diff(np.sort(word_keys), prepend=-1) == 0, 2
            )[:, 1:],
        ]
    )
    # Frequencies in very short texts are mostly noise, so scale them down with text length.
    features *= np.minimum((text_bytes[text_idx, None] - 1) / _MIN_INFORMATIVE_BYTES, 1)
    return (255 * np.sqrt(features)).astype(np.uint8), passage_counts, starts


def _iter_feature_chunks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    return (
        extract_passage_features(texts[start:stop])
        for start, stop in arrays.text_chunk_bounds(texts)
    )


def _predict_quality(documents_df: DataFrame, model: GatedAttention) -> Column:
    model_broadcast = broadcast_model(documents_df.sparkSession, model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def assess_quality(texts: pa.Array) -> pa.Array:
        chunks = []
        for features, passage_counts, starts in _iter_feature_chunks(texts):
            result = model_broadcast.value.forward(features, passage_counts)
            attention_order = np.lexsort(
                (-result.attention, arrays.parent_indices(passage_counts))
            )
            top_idx = attention_order[arrays.lengths_to_offsets(passage_counts)[:-1]]
            chunks.append(
                (
                    result.scores,
                    passage_counts,
                    starts[top_idx],
                    result.attention[top_idx].astype(float),
                )
            )
        field_names = [field.split()[0] for field in _PREDICTION_SCHEMA.split(",")]
        return pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*chunks))), field_names
        )

    return assess_quality("text")
