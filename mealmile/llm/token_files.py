"""Store a corpus as one token id stream in `doc_id` order, using directly addressable codes (DAC).

Each task writes one file of `dac` segments for its range of ids. A Parquet manifest, written last,
lists the segments and their start positions in the stream. Readers rely on the manifest, so they
parallelize by segment and never see partial output from failed tasks.

Null or empty text is encoded as just the end id. Rows with a null `doc_id` cannot be ordered and
are dropped, and duplicate ids resolve to the greatest text. Other columns are ignored. Empty input
produces an empty manifest.
"""

import posixpath
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealmile.llm import arrays
from mealmile.llm.dac import Segment, pack_segment
from mealmile.llm.files import create_file_atomically, prepare_output_folder, open_file
from mealmile.llm.frames import (
    attach,
    deduplicate_by_id,
    settle,
    broadcast_model,
    sanitize_texts,
)
from mealmile.operators.ordering import running_totals
from mealmile.sources.storage import qualify_path, scratch_scope
from mealmile.sources.tables import read_with_inferred_schema, write_table

# Bytes of input text per segment.
SEGMENT_BYTES = 2**23

# Bin size, in tokens, for the range join between positions and segments.
_TOKENS_PER_CHUNK = 2**20

_MANIFEST_NAME = "manifest"

_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_CHAR_CLASS_TABLE = bytes.maketrans(
    ascii_letters.encode() + b",;:!?#$%&*", b"a" * 52 + b"." * 10
)


@scratch_scope()
def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Tokenize the documents, write the token files and return the manifest.

    Each text is encoded in full, without special tokens, and followed by `end_id`. The manifest has
    one row per segment: `file`, `offset`, `bytes`, `first_doc_id`, the `documents` and `tokens`
    counts, and `start`, the number of tokens that precede the segment.
    """
    spark = documents.sparkSession
    folder = prepare_output_folder(spark, folder)
    texts_df = deduplicate_by_id(sanitize_texts(documents), "doc_id", "text")
    encoder = broadcast_model(
        spark, CachingEncoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )
    segments_df = (
        texts_df.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(
                _write_file, folder=folder, encoder=encoder, segment_bytes=segment_bytes
            ),
            "file string, offset bigint, bytes bigint, "
            "first_doc_id bigint, documents bigint, tokens bigint",
        )
    )
    cumulative_df = running_totals(
        settle(segments_df), ["first_doc_id"], {"start": F.col("tokens")}
    )
    return write_table(
        cumulative_df.withColumn("start", F.col("start") - F.col("tokens")),
        folder,
        _MANIFEST_NAME,
    )


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's `start`, `n_tokens`, `ids_crc32` and optional `ids` from the token files.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments_df = read_with_inferred_schema(spark, folder, _MANIFEST_NAME).select(
        "file", "offset", "start"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return segments_df.repartition(num_partitions, "start").mapInArrow(
        partial(_read_segments, folder=qualify_path(spark, folder), with_ids=with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the `token_id` at each distinct `position`, dropping null or out-of-range positions."""
    spark = positions.sparkSession
    start = F.col("start")
    positions_df = positions.select(F.col("position").cast("bigint")).distinct()
    positions_df = positions_df.withColumn(
        "stretch", F.floor(F.col("position") / _TOKENS_PER_CHUNK)
    )
    last_position = start + F.col("tokens") - 1
    chunk_ids = F.sequence(
        F.floor(start / _TOKENS_PER_CHUNK), F.floor(last_position / _TOKENS_PER_CHUNK)
    )
    segments_df = read_with_inferred_schema(spark, folder, _MANIFEST_NAME).withColumn(
        "stretch", F.explode(chunk_ids)
    )
    joined_df = attach(positions_df, segments_df, "stretch").filter(
        F.col("position").between(start, last_position)
    )
    return (
        joined_df.select("file", "offset", "start", "position")
        .sortWithinPartitions("position")
        .mapInArrow(
            partial(_lookup_token_batches, folder=qualify_path(spark, folder)),
            "position bigint, token_id int",
        )
    )


class CachingEncoder:
    """A wrapper around the tokenizers library that caches the token ids of each distinct word.

    Per-word caching is valid for tokenizers that discard whitespace and use no context across it or
    across a letter-to-punctuation boundary. Other tokenizers fall back to encoding whole texts. The
    cache lives as long as the worker, and half of it is evicted when it is full.
    """

    CACHE_BYTES = 2**26
    _WORDS_PER_CALL = 256
    _PROBE = " It's a\tnaïve  test, e.g. a&b; why?! ,\r\nof 12 345\x0b\x0c(a-b) ́ 's ΟΔΟΣ ! ! "

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.word_ids = pa.array([], pa.string()), self._by_library([])
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [self._PROBE, *added_tokens]
        per_word_ids = self._of_words(_pretokenize(pa.array(probes))[0].to_pylist())
        self.is_wordwise = per_word_ids.flatten().equals(
            self._by_library(probes).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids, with `end_id` after each text."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.is_wordwise:
            words, word_offsets = _pretokenize(texts)
            ids = self._by_cache(words)
            offsets = ids.offsets.to_numpy()[word_offsets]
        else:
            ids = self._by_library(texts.to_pylist())
            offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], self.end_id)
        return offsets + np.arange(len(offsets)), terminated_ids

    def _by_library(self, texts: list[str]) -> pa.Array:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            (encoding.ids for encoding in encodings),
            pa.list_(pa.int32()),
            size=len(texts),
        )

    def _of_words(self, words: list[str]) -> pa.Array:
        """Encode words like `_by_library`, but batch many of them into each tokenizer call."""
        ids, word_indices = [], []
        for batch_start in range(0, len(words), self._WORDS_PER_CALL):
            batch = words[batch_start : batch_start + self._WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_indices += [batch_start + word_idx for word_idx in encoding.word_ids]
        offsets = np.searchsorted(word_indices, np.arange(len(words) + 1))
        return arrays.to_list_array(np.array(ids, np.int32), offsets)

    def _by_cache(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.word_ids.nbytes > self.CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self.words) // 2
            self.words, self.word_ids = self.words[:half], self.word_ids[:half]
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.word_ids = pa.concat_arrays(
            [self.word_ids, self._of_words(uncached_words.to_pylist())]
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        return self.word_ids.take(cache_indices[dict_array.indices.to_numpy()])


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace and at letter-to-punctuation boundaries; return words and text offsets."""
    data, offsets = arrays.flatten_texts(texts)
    data = data.translate(_WHITESPACE_TABLE)
    char_classes = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] == ord(" ")) | (
        char_classes[:-1] == ord("a")
    ) & (char_classes[1:] == ord("."))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    segment_bytes: int,
) -> Iterator[pa.RecordBatch]:
    slices = arrays.slice_text_batches(batches, segment_bytes)
    if (first_batch := next(slices, None)) is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():06}.dac"
    entries = []
    with create_file_atomically(posixpath.join(folder, file_name)) as file:
        for batch in chain([first_batch], slices):
            doc_ids = batch["doc_id"].to_numpy()
            offsets, ids = encoder.value.encode(batch["text"])
            entry = {"file": file_name, "offset": file.tell()}
            entry["bytes"] = file.write(pack_segment(doc_ids, offsets, ids))
            entry |= {
                "first_doc_id": doc_ids[0],
                "documents": len(doc_ids),
                "tokens": len(ids),
            }
            entries.append(entry)
    yield pa.RecordBatch.from_pylist(entries)


def _read_segments(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(posixpath.join(folder, entry["file"])) as file:
            segment = Segment(file.read_at, entry["offset"])
            doc_ids, offsets = segment.doc_ids.whole(), segment.offsets.whole()
            ids = segment.all_ids()
        columns = {
            "doc_id": doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        if with_ids:
            columns["ids"] = arrays.to_list_array(ids.view(np.int32), offsets)
        yield pa.record_batch(columns)


def _lookup_token_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(arrays.group_sorted_batches(batches, "start")):
        [entry] = batch[:1].to_pylist()
        with open_file(posixpath.join(folder, entry["file"])) as file:
            segment = Segment(file.read_at, entry["offset"])
            ids = segment.ids_at(batch["position"].to_numpy() - entry["start"])
        yield pa.record_batch(
            {"position": batch["position"], "token_id": ids.view(np.int32)}
        )
