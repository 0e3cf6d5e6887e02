"""Find all verbatim term sequences shared between texts and a set of sources.

Fixed-width n-grams are looked up by hash, then verified and extended term by term, so there are no
false negatives or false positives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from mealmile.llm import arrays
from mealmile.llm.latent import BLOCK_WORDS, OOV_TERM, Blocks

_PAIRS_PER_CHUNK = 2**18


class VerbatimMatch(NamedTuple):
    """A match of `length` terms at offset `word` in text `row` and offset `start` in `source`."""

    row: int
    word: int
    source: int
    start: int
    length: int


class NgramIndex:
    """Hash index of all `width`-term n-grams in the sources. Each source needs at least one."""

    def __init__(self, sources: list[np.ndarray], width: int):
        lengths = np.array([len(source) for source in sources], np.int64)
        self.sources = sources
        self.width = width
        self.offsets = arrays.lengths_to_offsets(lengths)
        terms = np.concatenate([np.empty(0, np.int64), *sources])
        positions = arrays.concat_ranges(self.offsets[:-1], lengths - width + 1)
        hashes = _ngram_hashes(terms, width)[positions]
        keys, self.counts = np.unique(hashes, return_counts=True)
        self.keys, self.edges = pd.Index(keys), arrays.lengths_to_offsets(self.counts)
        self.places = positions[np.argsort(hashes, kind="stable")]
        self.preceding = _preceding_terms(terms, self.offsets)

    def find(self, blocks: Blocks) -> Iterator[VerbatimMatch]:
        """Yield each maximal match of at least `width` terms exactly once."""
        terms = blocks.terms.ravel()
        offsets = blocks.offsets * BLOCK_WORDS
        for text_pos, source_pos in self._beginnings(terms, offsets):
            row = int(offsets.searchsorted(text_pos, "right")) - 1
            source = int(self.offsets.searchsorted(source_pos, "right")) - 1
            start = source_pos - int(self.offsets[source])
            text_terms = terms[text_pos : offsets[row + 1]]
            source_terms = self.sources[source][start:]
            length = int(
                np.append(
                    text_terms[: len(source_terms)] == source_terms[: len(text_terms)],
                    False,
                ).argmin()
            )
            if length >= self.width:
                yield VerbatimMatch(
                    row, text_pos - int(offsets[row]), source, start, length
                )

    def _beginnings(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, source) positions with equal hashes that do not extend an earlier match."""
        key_idx = self.keys.get_indexer(_ngram_hashes(terms, self.width))
        hits = np.flatnonzero(key_idx >= 0)
        preceding = _preceding_terms(terms, offsets)
        posting_starts = self.edges[key_idx[hits]]
        counts = self.counts[key_idx[hits]]
        for start, stop in arrays.chunk_bounds(counts, _PAIRS_PER_CHUNK):
            text_pos = np.repeat(hits[start:stop], counts[start:stop])
            source_pos = self.places[
                arrays.concat_ranges(posting_starts[start:stop], counts[start:stop])
            ]
            is_start = (preceding[text_pos] != self.preceding[source_pos]) | (
                preceding[text_pos] == OOV_TERM
            )
            yield from zip(text_pos[is_start].tolist(), source_pos[is_start].tolist())


def _ngram_hashes(terms: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every sliding window of `width` terms."""
    term_hashes = arrays.mix64(terms)
    hashes = np.zeros(max(0, len(terms) - width + 1), np.uint64)
    for shift in range(width):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += term_hashes[shift : shift + len(hashes)]
    return hashes


def _preceding_terms(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the term before each position, or `OOV_TERM` at the start of a text."""
    preceding = np.append(OOV_TERM, terms)
    preceding[offsets] = OOV_TERM
    return preceding
