"""Shingle sets, MinHash samples and the odd sketches folded from them, for use inside tasks.

An odd sketch flips one bit for each MinHash sample (Mitzenmacher, Pagh and Pham, 2014). Samples
that two documents share cancel in the XOR of their sketches, so all of its bits are spent on the
few samples that differ. That makes 128 bytes nearly as telling as all 512 samples when the
similarity is high.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mealmile.llm import arrays

SAMPLES, SKETCH_BITS = 512, 1024

# The chance that a pair exactly at the threshold shares no band. It falls steeply above that.
FALSE_NEGATIVE_RATE = 1e-5

# How many standard deviations a sketch may understate the similarity without losing the pair.
SKETCH_MARGIN = 4.5

_MULTIPLIERS = (arrays.mix64(np.arange(1, SAMPLES + 1)) | 1).astype(np.uint32)
_SAMPLE_SALTS = arrays.mix64(np.arange(SAMPLES + 1, 2 * SAMPLES + 1))


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near copies if their sets of shingles overlap by `percent` of their union."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 30 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and percent must be between 30 and 100"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, samples per band) that keep `MISS_CHANCE` with 50 bands."""
        return next(
            (bands, width)
            for width in range(SAMPLES // 50, 0, -1)
            for bands in range(1, 51)
            if (1 - (self.percent / 100) ** width) ** bands <= FALSE_NEGATIVE_RATE
        )

    @property
    def lowest_estimate(self) -> float:
        """The estimate below which a pair is dismissed without looking at its sets."""
        jaccard = self.percent / 100
        load = 8 * SAMPLES * (1 - jaccard) / SKETCH_BITS
        folding = SKETCH_BITS * (math.expm1(load) - load) / (4 * SAMPLES) ** 2
        return jaccard - SKETCH_MARGIN * math.sqrt(
            jaccard * (1 - jaccard) / SAMPLES + folding
        )

    def holds(self, one: np.ndarray, other: np.ndarray) -> bool:
        """The exact test on two sorted sets that are not empty."""
        common = np.count_nonzero(
            one.take(one.searchsorted(other), mode="clip") == other
        )
        return 100 * common >= self.percent * (len(one) + len(other) - common)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes, and the offsets of the texts.

    A text with fewer than `size` words is one shingle; one without words has none.
    """
    words = arrays.split_words(texts)
    word_counts = np.diff(words.offsets)
    # Zeros after each text pad a short one to a whole shingle.
    firsts = words.offsets[:-1] + np.arange(len(texts)) * (size - 1)
    padded = np.zeros(len(words.hashes) + (len(texts) + 1) * (size - 1), np.uint64)
    padded[arrays.concat_ranges(firsts, word_counts)] = words.hashes
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for place in range(size):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += padded[place : place + len(hashes)]
    counts = np.maximum(word_counts - size + 1, word_counts > 0)
    shingles = arrays.mix64(hashes[arrays.concat_ranges(firsts, counts)])
    offsets = arrays.lengths_to_offsets(counts)
    for own in np.split(shingles, offsets[1:-1]):
        own.sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[arrays.run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], arrays.lengths_to_offsets(is_first[:-1])[offsets]


def minhash_samples(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per set: its least value under each of `SAMPLES` permutations; zeros if empty."""
    filled = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32) | 1
    starts = offsets[filled]
    permuted = np.empty_like(values)
    least = np.empty((SAMPLES, len(filled)), np.uint32)
    for multiplier, row in zip(_MULTIPLIERS, least):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    samples = np.zeros((len(offsets) - 1, SAMPLES), np.uint64)
    samples[filled] = least.T
    return arrays.mix64(samples + _SAMPLE_SALTS)


def band_keys(samples: np.ndarray, bands: int, width: int) -> np.ndarray:
    """One key per band, equal for two sets if all `width` samples of that band are."""
    return (
        samples[:, : bands * width].reshape(-1, bands, width).sum(axis=2).view(np.int64)
    )


def build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Each row's odd sketch as 64-bit words: the parity of the samples that hash to each bit."""
    bits = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    is_odd = (
        np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS).astype(np.uint8)
        & 1
    )
    return np.packbits(is_odd).view(np.int64).reshape(len(samples), -1)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The Jaccard estimate for each left and each right sketch, from the bits set in their XOR."""
    odd_bits = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(
        left.view(np.uint64).T, right.view(np.uint64).T.copy()
    ):
        odd_bits += np.bitwise_count(left_words[:, None] ^ right_words)
    return _JACCARD_ESTIMATES[np.minimum(odd_bits, len(_JACCARD_ESTIMATES) - 1)]


_JACCARD_ESTIMATES = 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(
    -np.arange(0, 1, 2 / SKETCH_BITS)
)
