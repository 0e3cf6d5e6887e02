"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for document token ids.

Each id is replaced by its frequency rank, which is split into chunks, least significant bits first.
Level 0 stores the first chunk of every token, level 1 the second chunk of tokens that need one, and
so on. A continuation bitmap marks the entries that extend to the next level, and its rank directory
locates them there in constant time. Reading a token therefore takes only a few lookups and does not
decode its neighbours.

A *segment* has the following layout, with all numbers little-endian:

| Section | Content |
| --- | --- |
| Header | `MAGIC`, then uint64 counts of documents, distinct token ids and entries per level |
| Documents | Document ids as int64, then their start offsets and the final end offset as int64 |
| Symbols | Distinct token ids as uint32, most frequent first |
| Each level | Chunks, low nibble first; then, if the next level has entries, the bitmap in |
| | 256-bit blocks and the uint32 count of set bits before each block |
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAGIC = b"DACTOK01"

# Chunk width in bits for each level, 32 in total.
WIDTHS = (8, 4, 4, 4, 4, 8)

_BLOCK_WORDS = 4
_BLOCK_BITS = 64 * _BLOCK_WORDS
_PAGE_BYTES = 4096
_IDS_PER_RUN = 2**17
_HEADER_BYTES = len(MAGIC) + 8 * (2 + len(WIDTHS))

# Positional read function that takes a byte count and a file offset.
Reader = Callable[[int, int], bytes]


def pack_segment(
    doc_ids: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Encode documents as a segment. Consecutive `offsets` delimit each document's `token_ids`."""
    batches = np.array_split(token_ids, len(token_ids) // _IDS_PER_RUN + 1)
    vocab_size = token_ids.max() + 1
    frequencies = sum(np.bincount(batch, minlength=vocab_size) for batch in batches)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    ranks = np.zeros(len(frequencies), np.min_scalar_type(len(symbols)))
    ranks[symbols] = np.arange(len(symbols))
    values = np.concatenate([ranks.take(batch) for batch in batches])
    counts = [len(doc_ids), len(symbols)]
    sections = [doc_ids.astype("<i8"), offsets.astype("<i8"), symbols.astype("<u4")]
    for width in WIDTHS:
        counts.append(len(values))
        chunks = values.astype(np.uint8) & 2**width - 1
        if width == 4:
            chunks = np.pad(chunks, (0, len(chunks) % 2))
            chunks = chunks[::2] | chunks[1::2] << 4
        sections.append(chunks)
        has_next = values >= 2**width
        if len(values := values[np.flatnonzero(has_next)] >> width):
            bits = np.pad(has_next, (0, -len(has_next) % _BLOCK_BITS))
            bitmap = np.packbits(bits, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
    return MAGIC + b"".join(
        section.tobytes() for section in [np.array(counts, "<u8"), *sections]
    )


class _PagedArray(NamedTuple):
    """A file-backed array that reads pages on demand."""

    read: Reader
    offset: int
    dtype: np.dtype
    count: int

    def between(self, start: int, stop: int) -> np.ndarray:
        itemsize = self.dtype.itemsize
        stop = min(stop, self.count)
        return np.frombuffer(
            self.read((stop - start) * itemsize, self.offset + start * itemsize),
            self.dtype,
        )

    def whole(self) -> np.ndarray:
        return self.between(0, self.count)

    def take(self, indices: np.ndarray) -> np.ndarray:
        items_per_page = _PAGE_BYTES // self.dtype.itemsize
        page_ids, page_idx = np.unique(indices // items_per_page, return_inverse=True)
        pages = [
            self.between(n * items_per_page, (n + 1) * items_per_page)
            for n in page_ids.tolist()
        ]
        return np.concatenate(pages)[
            page_idx * items_per_page + indices % items_per_page
        ]


class _Level(NamedTuple):
    width: int
    count: int
    chunks: _PagedArray
    bitmap: _PagedArray
    directory: _PagedArray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        byte_idx, shift = np.divmod(positions * self.width, 8)
        return self.chunks.take(byte_idx) >> shift & 2**self.width - 1

    def all_chunks(self) -> np.ndarray:
        chunks = self.chunks.whole()
        if self.width == 4:
            chunks = np.column_stack([chunks & 15, chunks >> 4]).ravel()
        return chunks[: self.count].astype(np.uint32)

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the entries that continue to the next level, and their positions there."""
        block_idx, (word_idx, bit_idx) = positions // _BLOCK_BITS, np.divmod(
            positions % _BLOCK_BITS, 64
        )
        words = self.bitmap.take(
            block_idx[:, None] * _BLOCK_WORDS + np.arange(_BLOCK_WORDS)
        )
        target_word = words[np.arange(len(positions)), word_idx]
        mask = np.uint64(1) << bit_idx.astype(np.uint64)
        prior_popcounts = np.bitwise_count(words) * (
            np.arange(_BLOCK_WORDS) < word_idx[:, None]
        )
        ranks = (
            self.directory.take(block_idx)
            + prior_popcounts.sum(axis=1)
            + np.bitwise_count(target_word & mask - 1)
        )
        has_next = target_word & mask > 0
        return has_next, ranks[has_next].astype(np.int64)


class Segment:
    """Reader for a segment at a given file offset. Only the header is read on construction."""

    def __init__(self, read: Reader, offset: int = 0):
        header = read(_HEADER_BYTES, offset)
        if not header.startswith(MAGIC):
            raise ValueError(f"No segment of token codes starts at byte {offset}")
        num_docs, num_symbols, *level_counts = np.frombuffer(
            header, "<u8", offset=len(MAGIC)
        ).tolist()
        self.end = offset + _HEADER_BYTES

        def next_section(dtype: str, count: int) -> _PagedArray:
            section = _PagedArray(read, self.end, np.dtype(dtype), count)
            self.end += count * section.dtype.itemsize
            return section

        self.doc_ids = next_section("<i8", num_docs)
        self.offsets = next_section("<i8", num_docs + 1)
        self.symbols = next_section("<u4", num_symbols)
        self.levels = []
        for width, count, next_count in zip(
            WIDTHS, level_counts, [*level_counts[1:], 0]
        ):
            num_blocks = -(-count // _BLOCK_BITS) if next_count else 0
            chunks = next_section("u1", -(-count * width // 8))
            bitmap = next_section("<u8", num_blocks * _BLOCK_WORDS)
            directory = next_section("<u4", num_blocks)
            self.levels.append(_Level(width, count, chunks, bitmap, directory))

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at one or more positions, using random access into each level."""
        values = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(positions) << shift
            if not level.bitmap.count:
                break
            has_next, positions = level.follow(positions)
            pending = pending[has_next]
            shift = shift + level.width
            if not len(pending):
                break
        return self.symbols.take(values)

    def all_ids(self) -> np.ndarray:
        """Decode all token ids in order. Sequential reads do not need the rank directory."""
        values = np.empty(0, np.uint32)
        for level in reversed(self.levels):
            high_bits, values = values, level.all_chunks()
            bits = np.unpackbits(level.bitmap.whole().view(np.uint8), bitorder="little")
            values[np.flatnonzero(bits.view(bool))] |= high_bits << level.width
        return self.symbols.whole()[values]
