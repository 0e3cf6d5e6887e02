"""Latent semantic analysis of corpus passages using a distributed randomized SVD.

The TF-IDF matrix has one row per passage and one column per vocabulary word. It is never
materialized: each task multiplies its rows by a thin matrix and Spark sums the products (Halko,
Martinsson and Tropp, 2011). The data collected to the driver scales with the vocabulary, not the
corpus.

Texts are split into *blocks* of 16 words, and a passage is two adjacent blocks. Any span of 16
words is therefore fully contained in some passage.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.llm import arrays
from mealmile.llm.frames import broadcast_model

BLOCK_WORDS = 16
OVERSAMPLING = 16

# Term id for out-of-vocabulary words and for the padding in a text's last block.
OOV_TERM = -1

_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else arrays.SPACE for byte in range(256)
).lower()
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{30FB}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)

# Code point ranges of scripts written without spaces, and the fraction of a word per character.
_UNSPACED_SCRIPT_WEIGHTS = {
    (0x0E00, 0x109F): 0.25,  # Thai, Lao, Tibetan, Burmese
    (0x1780, 0x17FF): 0.25,  # Khmer
    (0x3040, 0x312F): 0.5,  # kana, bopomofo
    (0x3400, 0xA48F): 0.5,  # Han, Yi
    (0xF900, 0xFAFF): 0.5,  # Han variants
    (0xFF66, 0xFF9F): 0.5,  # half-width kana
    (0x20000, 0x323AF): 0.5,  # rare Han
}
_UNSPACED_CHAR_PATTERN = (
    "["
    + "".join(f"{chr(low)}-{chr(high)}" for low, high in _UNSPACED_SCRIPT_WEIGHTS)
    + "]"
)

_ROWS_PER_SUM = 512


def hash_words(texts: pa.Array) -> arrays.HashedWords:
    """Tokenize texts into hashed words, ignoring case and punctuation.

    In scripts written without spaces, each character is a separate token.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    spaced = pc.replace_substring_regex(normalized, _UNSPACED_CHAR_PATTERN, r" \0 ")
    return arrays.split_words(spaced, _ALPHANUMERIC_TABLE)


def term_sizes(vocabulary: pd.Index) -> np.ndarray:
    """Return each term's size in words: 1, or a fraction for a character of an unspaced script."""
    sizes = np.ones(len(vocabulary))
    for (low, high), size in _UNSPACED_SCRIPT_WEIGHTS.items():
        characters = hash_words(pa.array(["".join(map(chr, range(low, high + 1)))]))
        sizes[vocabulary.isin(characters.hashes)] = size
    return sizes


class Blocks(NamedTuple):
    """Texts as rows of `BLOCK_WORDS` term ids. Text `i` spans rows `offsets[i]:offsets[i + 1]`."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, vocabulary: pd.Index) -> "Blocks":
        """Tokenize `texts` and build their blocks with `of_words`."""
        return cls.of_words(hash_words(texts), vocabulary)

    @classmethod
    def of_words(cls, words: arrays.HashedWords, vocabulary: pd.Index) -> "Blocks":
        """Build blocks, using the index of each word's hash in `vocabulary` as its term id."""
        word_counts = np.diff(words.offsets)
        offsets = arrays.lengths_to_offsets(-(-word_counts // BLOCK_WORDS))
        terms = np.full(offsets[-1] * BLOCK_WORDS, OOV_TERM, np.int32)
        positions = arrays.concat_ranges(offsets[:-1] * BLOCK_WORDS, word_counts)
        terms[positions] = vocabulary.get_indexer(words.hashes)
        return cls(terms.reshape(-1, BLOCK_WORDS), offsets)

    @classmethod
    def from_arrow(cls, packed: pa.Array) -> "Blocks":
        """Deserialize the output of `to_arrow`."""
        data, offsets = arrays.flatten_texts(packed)
        terms = np.frombuffer(data, np.int32).reshape(-1, BLOCK_WORDS)
        return cls(terms, offsets // (4 * BLOCK_WORDS))

    def to_arrow(self) -> pa.Array:
        """Serialize to one binary value per text."""
        return arrays.to_binary_array(self.terms, self.offsets * 4 * BLOCK_WORDS)

    def distinct_terms(self) -> np.ndarray:
        """Deduplicate the terms in each block so that repeated words do not dominate a passage."""
        terms = np.sort(self.terms, axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = OOV_TERM
        return terms

    def passage_sums(self, block_values: np.ndarray) -> np.ndarray:
        """Sum `block_values` over the one or two blocks of the passage starting at each block."""
        sums = block_values.copy()
        sums[:-1] += block_values[1:]
        last_blocks = np.unique(self.offsets)[1:] - 1
        sums[last_blocks] = block_values[last_blocks]
        return sums

    def project(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply the passage-by-term counts by a matrix whose last row (`OOV_TERM`) is zero."""
        return self.passage_sums(_sum_rows(term_vectors, self.distinct_terms()))

    def add_transposed(self, passage_vectors: np.ndarray, totals: np.ndarray) -> None:
        """Add the product of the term-by-passage counts and `passage_vectors` to `totals`."""
        reversed_blocks = Blocks(self.terms, len(self.terms) - self.offsets)
        block_vectors = np.zeros((len(self.terms) + 1, totals.shape[1]), np.float32)
        block_vectors[:-1] = reversed_blocks.passage_sums(passage_vectors[::-1])[::-1]
        terms = self.distinct_terms().ravel()
        positions = np.flatnonzero(terms != OOV_TERM)
        postings = np.sort(
            terms[positions].astype(np.int64) << 32 | positions // BLOCK_WORDS
        )
        term_offsets = arrays.run_offsets(postings >> 32)
        row_offsets = arrays.lengths_to_offsets(
            -(-np.diff(term_offsets) // BLOCK_WORDS)
        )
        block_ids = np.full(row_offsets[-1] * BLOCK_WORDS, -1)
        block_ids[
            arrays.concat_ranges(row_offsets[:-1] * BLOCK_WORDS, np.diff(term_offsets))
        ] = (postings & 2**32 - 1)
        sums = _sum_rows(block_vectors, block_ids.reshape(-1, BLOCK_WORDS))
        totals[postings[term_offsets[:-1]] >> 32] += np.add.reduceat(
            sums, row_offsets[:-1]
        )


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute `table[indices].sum(axis=1)` in chunks that fit in the CPU cache."""
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _ROWS_PER_SUM):
        chunk = sums[start : start + _ROWS_PER_SUM]
        for column in indices[start : start + _ROWS_PER_SUM].T:
            chunk += table.take(column, axis=0)
    return sums


class LatentSpace(NamedTuple):
    """An LSA model with per-term IDF `weights` and IDF-scaled right singular `vectors`.

    Both end with a zero entry for `OOV_TERM`.
    """

    weights: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, blocks: Blocks) -> np.ndarray:
        """Return each passage's unit vector, or zeros if it has no in-vocabulary words."""
        vectors = blocks.project(self.vectors)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[
            :, None
        ] + np.float32(1e-12)
        return vectors


def fit_latent_space(
    corpus: DataFrame,
    queries: Blocks,
    vocab_size: int,
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Fit a truncated SVD to all passages in the packed `terms` of `corpus` and `queries`.

    Rows are scaled so that the few query passages have the same total weight as the corpus. The
    first pass both sketches the matrix and projects it onto that sketch; further passes are power
    iterations.
    """

    def add_term_counts(blocks: Blocks, totals: np.ndarray) -> None:
        counts = np.bincount(
            blocks.distinct_terms().ravel() + 1, minlength=vocab_size + 1
        )
        totals[:, 0] += np.append(counts[1:], len(blocks.terms))

    frequencies = _tree_aggregate_matrix(corpus, add_term_counts, (vocab_size + 1, 1))
    num_corpus_rows = max(frequencies[-1, 0], 1)
    add_term_counts(queries, frequencies)
    idf = np.log((frequencies[-1] + 1) / np.maximum(frequencies, 1))
    idf[OOV_TERM] = 0

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        weighted_basis = (idf * basis).astype(np.float32)

        def add_product(blocks: Blocks, totals: np.ndarray) -> None:
            blocks.add_transposed(blocks.project(weighted_basis), totals)

        product = _tree_aggregate_matrix(corpus, add_product, basis.shape) * (
            len(queries.terms) / num_corpus_rows
        )
        add_product(queries, product)
        return idf * product

    sketch_size = min(rank + OVERSAMPLING, vocab_size)
    sketch = np.random.default_rng(seed).standard_normal((vocab_size + 1, sketch_size))
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_by_gram(basis)
    # The sketch is A'A Q. Whitening by (AQ)'(AQ) makes it A'U for an orthonormal basis U of AQ.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    whitened = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, singular_values, _ = np.linalg.svd(whitened, full_matrices=False)
    return LatentSpace(
        idf[:, 0], (idf * vectors[:, :rank]).astype(np.float32), singular_values[:rank]
    )


def _tree_aggregate_matrix(
    corpus: DataFrame,
    accumulate: Callable[[Blocks, np.ndarray], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `accumulate` to each partition's texts and sum the resulting matrices.

    Row chunks are summed in parallel and in two levels, so no task reads from all the others.
    """
    accumulate_bc = broadcast_model(corpus.sparkSession, accumulate)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.float32 if shape[1] > 1 else np.float64)
        for batch in batches:
            for start, stop in arrays.text_chunk_bounds(batch["terms"], 2**20):
                accumulate_bc.value(
                    Blocks.from_arrow(batch["terms"][start:stop]), totals
                )
        for first_row in range(0, len(totals), _ROWS_PER_SUM):
            if (chunk := totals[first_row : first_row + _ROWS_PER_SUM]).any():
                yield pa.record_batch(
                    {"first": [first_row], "sums": [chunk.astype(float).tobytes()]}
                )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for first_row, sums in zip(batch["first"].to_pylist(), batch["sums"]):
                totals[first_row] = totals.get(first_row, 0) + np.frombuffer(
                    sums.as_buffer()
                )
        for first_row, sums in totals.items():
            yield pa.record_batch({"first": [first_row], "sums": [sums.tobytes()]})

    schema = "first bigint, sums binary"
    matrix = np.zeros(shape)
    num_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.spark_partition_id() % math.isqrt(num_partitions)
    chunks = (
        corpus.select("terms")
        .mapInArrow(aggregate_partition, schema)
        .withColumn("team", salt)
    )
    chunks = chunks.repartition("first", "team").mapInArrow(merge_chunks, schema)
    for first_row, sums in (
        chunks.repartition("first").mapInArrow(merge_chunks, schema).collect()
    ):
        matrix[first_row : first_row + _ROWS_PER_SUM] = np.frombuffer(sums).reshape(
            -1, shape[1]
        )
    accumulate_bc.destroy()
    return matrix
