"""SentencePiece BPE encoding and decoding, with seeded BPE-dropout.

A priority queue holds every pair of adjacent pieces that the vocabulary can merge. The best pair is
popped first, with ties going to the leftmost. Dropout may skip a merge, and the pair is requeued
only if one of its two pieces grows. Skips are decided by a keyed hash of the seed, document,
position and merged piece, so segmentation is independent of partitioning, batching and retries.
Without dropout, the ids match those of the SentencePiece library.

Encoding and decoding round-trip losslessly. To guarantee this, a literal U+2581, which the library
would convert to a space, is encoded with byte fallback like any out-of-vocabulary character.

Null text yields null ids and empty text yields an empty array. Each input row produces one output
row, including duplicates. A null `doc_id` is seeded as 0. Other columns are ignored.
"""

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mealmile.llm import arrays
from mealmile.llm.frames import broadcast_model, sanitize_texts

SPACE_MARK = "▁"

# Upper bounds of the word-length buckets. Each merge step is vectorised across a bucket's words.
_WIDTHS = (3, 5, 8, 12, 18, 64)
_POSITION_BITS = 6

_NO_MERGE = 2**30
_JOINT_BITS = 20


def encode(
    documents_df: DataFrame, model_file: str, dropout: float = 0.0, seed: int = 0
) -> DataFrame:
    """Encode each document, returning its `ids`, `n_tokens` and a `lossless` round-trip flag."""
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model = broadcast_model(documents_df.sparkSession, SentencePieceModel(model_file))
    return sanitize_texts(documents_df).mapInArrow(
        partial(_encode_batches, model=model, dropout=dropout, seed=seed),
        "doc_id bigint, ids array<int>, n_tokens bigint, lossless boolean",
    )


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    Control pieces and null ids produce no text, invalid UTF-8 bytes become U+FFFD, and an
    out-of-vocabulary id raises an error.
    """
    model = broadcast_model(encoded_df.sparkSession, SentencePieceModel(model_file))
    return encoded_df.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(
        partial(_decode_batches, model=model), "doc_id bigint, text string"
    )


class SentencePieceModel:
    """Lookup tables for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_file=model_file)
        pieces = [processor.id_to_piece(i) for i in range(len(processor))]
        probe = " A  ﬁ\t"
        normalised = processor.normalize(probe).replace(SPACE_MARK, " ")
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            normalised not in (probe, " " + probe)
            or processor.unk_id() in self.byte_ids
        ):
            raise ValueError(
                f"{model_file} normalises text or lacks byte pieces, so it is lossy"
            )
        self.prefix = normalised.removesuffix(probe)

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            piece.replace(SPACE_MARK, " "): i
            for i, piece in enumerate(pieces)
            if not any(is_special(i) for is_special in special_checks)
        }
        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        id_to_bytes |= {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(len(pieces))], pa.binary()
        )

        # A sentinel id just past the vocabulary marks unknown characters and word ends.
        self.unknown = len(pieces)
        self.symbols = np.full(0x110000, self.unknown, np.int32)
        for piece, i in vocab.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        merges = [
            (
                vocab[piece[:split]],
                vocab[piece[split:]],
                i,
                ord(piece[split - 1]),
                ord(piece[split]),
            )
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ]
        left, right, merged, *boundary_chars = (
            np.array(merges, np.uint32).reshape(-1, 5).T
        )
        scores = np.array([processor.get_score(i) for i in range(len(pieces))])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.pairs = pd.Index(self._pair_keys(left, right))
        self.merged = np.append(merged, self.unknown).astype(np.int32)
        self.priorities = np.append(ranks[merged] << _POSITION_BITS, _NO_MERGE).astype(
            np.int32
        )
        self.may_join = np.zeros(2**_JOINT_BITS, bool)
        self.may_join[self._joints(*boundary_chars)] = True

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as token ids, seeding merge dropout with its 64-bit key."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
        texts = pc.binary_join_element_wise(prefixes, texts, "")
        code_points = np.frombuffer(
            arrays.flatten_texts(texts)[0].decode().encode("utf-32-le"), "<u4"
        )
        char_counts = pc.utf8_length(texts).to_numpy()
        offsets = arrays.lengths_to_offsets(char_counts)
        symbols = self.symbols[code_points]
        hashes = arrays.mix64(arrays.concat_ranges(keys.view(np.int64), char_counts))
        threshold = int(dropout * 2**32)

        # Split into independent words wherever no merge can span two adjacent characters.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.may_join[
            self._joints(code_points[:-1], code_points[1:])
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for start, stop in arrays.chunk_bounds(lengths[bucket], arrays.SLICE_BYTES):
                words = bucket[start:stop]
                self._merge_words(
                    symbols, hashes, threshold, starts[words], lengths[words]
                )
        for word in np.flatnonzero(lengths > _WIDTHS[-1]):
            span = slice(boundaries[word], boundaries[word + 1])
            self._merge_long_word(symbols[span], hashes[span], threshold)

        positions = np.flatnonzero(symbols >= 0)
        ids = symbols[positions]
        offsets = np.searchsorted(positions, offsets)
        if (is_unknown := ids == self.unknown).any():
            unknown_chars = code_points[positions[is_unknown]]
            sizes = np.ones(len(ids), np.int64)
            sizes[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, "right"
            )
            utf8_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(ids, sizes)
            offsets = arrays.lengths_to_offsets(sizes)[offsets]
            ids[ids == self.unknown] = self.byte_ids[utf8_bytes]
        return arrays.to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        data, offsets = arrays.flatten_texts(self.spellings.take(id_lists.flatten()))
        text_offsets = offsets[
            arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].decode(errors="replace").removeprefix(self.prefix)
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    @staticmethod
    def _joints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Hash character pairs. A collision only makes a word longer than necessary."""
        return (
            (left * np.uint32(0x85EBCA6B) + right) * np.uint32(0x9E3779B1)
        ) >> 32 - _JOINT_BITS

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.unknown + 1) + right

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, hashes: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merged id and priority (`_NO_MERGE` if unmergeable or dropped).

        Dropping a merge has no side effects, so dropout can be applied when the pair is enqueued.
        """
        pair_idx = self.pairs.get_indexer(self._pair_keys(left, right))
        merged = self.merged[pair_idx]
        priorities = self.priorities[pair_idx]
        priorities[is_merge_dropped(hashes, merged.astype(np.uint64), threshold)] = (
            _NO_MERGE
        )
        return merged, priorities

    def _merge_words(
        self,
        symbols: np.ndarray,
        hashes: np.ndarray,
        threshold: int,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Apply BPE merges to many short words in place, setting absorbed symbols to -1.

        Each word is a column of a grid, followed by a sentinel cell. The minimum of a column in
        the queue is that word's best pair, and its low bits hold the pair's row.
        """
        num_words = len(starts)
        num_cells = len(starts) * (lengths.max() + 1)
        positions = arrays.concat_ranges(starts, lengths)
        char_rows = arrays.concat_ranges(0, lengths)
        cells = char_rows * num_words + arrays.parent_indices(lengths)
        pieces = np.full(num_cells, self.unknown, np.int32)
        cell_hashes = np.zeros(num_cells, np.uint64)
        pieces[cells], cell_hashes[cells] = symbols[positions], hashes[positions]
        next_idx = np.arange(num_words, num_cells + num_words)
        prev_idx = np.arange(-num_words, num_cells - num_words)
        cell_rows = np.repeat(
            np.arange(num_cells // num_words, dtype=np.int32), num_words
        )
        queue = np.full(num_cells, _NO_MERGE, np.int32)
        merged = np.empty(num_cells, np.int32)
        changed = cells[char_rows > 0] - num_words
        while len(changed):
            merged[changed], priorities = self._candidates(
                pieces[changed],
                pieces[next_idx[changed]],
                cell_hashes[changed],
                threshold,
            )
            queue[changed] = priorities | cell_rows[changed]
            best = queue.reshape(-1, num_words).min(axis=0)
            active_words = np.flatnonzero(best < _NO_MERGE)
            left = (best[active_words] & 2**_POSITION_BITS - 1) * np.int64(
                num_words
            ) + active_words
            right, before = next_idx[left], prev_idx[left]
            after = next_idx[right]
            pieces[left], pieces[right], queue[right] = merged[left], -1, _NO_MERGE
            next_idx[left], prev_idx[after] = after, left
            changed = np.concatenate([left, before[before >= 0]])
        symbols[positions] = pieces[cells]

    def _merge_long_word(
        self, symbols: np.ndarray, hashes: np.ndarray, threshold: int
    ) -> None:
        """Apply BPE merges to one word of any length in place, using a heap as the queue."""
        pieces = [*symbols.tolist(), self.unknown]
        heap = []
        next_idx = list(range(1, len(pieces) + 1))
        prev_idx = list(range(-1, len(pieces)))

        def push_candidate(left: int) -> None:
            pair = pieces[left], pieces[next_idx[left]]
            if (key := pair[0] * (self.unknown + 1) + pair[1]) in self.pairs:
                pair_idx = self.pairs.get_loc(key)
                heapq.heappush(
                    heap, (int(self.priorities[pair_idx]), left, pair, pair_idx)
                )

        for position in range(len(symbols)):
            push_candidate(position)
        while heap:
            _, left, pair, pair_idx = heapq.heappop(heap)
            right = next_idx[left]
            merged = int(self.merged[pair_idx])
            if (pieces[left], pieces[right]) != pair or is_merge_dropped(
                int(hashes[left]), merged, threshold
            ):
                continue
            pieces[left], pieces[right] = merged, -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(left)
            if prev_idx[left] >= 0:
                push_candidate(prev_idx[left])
        symbols[:] = pieces[:-1]


def document_keys(doc_ids: np.ndarray, seed: int) -> np.ndarray:
    """Return each document's dropout key. The hash for position n is `mix64(key + n)`."""
    return arrays.mix64(
        arrays.mix64(doc_ids) + arrays.mix64(np.array([seed])) * arrays.GOLDEN_RATIO_64
    )


def is_merge_dropped(
    position_hash: int | np.ndarray, merged: int | np.ndarray, threshold: int
) -> bool | np.ndarray:
    """Return whether dropout skips a merge at a position, with probability `threshold / 2**32`."""
    mixed = (position_hash + merged * int(arrays.GOLDEN_RATIO_64)) & 2**64 - 1
    return (
        (mixed ^ mixed >> 29) * int(arrays.GOLDEN_RATIO_64) & 2**64 - 1
    ) >> 32 < threshold


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, dropout: float, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        texts = batch["text"]
        keys = document_keys(batch["doc_id"].fill_null(0).to_numpy(), seed)
        ids = model.value.encode(texts, keys, dropout)
        ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().fill_null(0).cast(pa.int64()),
                "lossless": pc.equal(model.value.decode(ids), texts).fill_null(True),
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
        for start, stop in arrays.chunk_bounds(token_counts, arrays.SLICE_BYTES):
            chunk = batch[start:stop]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": model.value.decode(chunk["ids"])}
            )
