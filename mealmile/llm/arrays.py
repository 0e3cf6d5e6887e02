"""NumPy and Arrow helpers for tasks that work on many texts at once."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Texts are worked on in slices of about this size, so that the arrays made from them stay cached.
SLICE_BYTES = 2**18

SPACE = ord(" ")

# Translation table that lower-cases A to Z and turns all ASCII white space into spaces.
LOWERCASE_WHITESPACE_TABLE = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one-to-one, so that every bit depends on all others."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts, and where the last one ends."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into (start, stop) runs that exceed `limit` by less than their last item."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def text_chunk_bounds(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """`portions` by bytes. Every row counts for a little, so that empty ones cannot pile up."""
    return chunk_bounds(pc.binary_length(texts).fill_null(0).to_numpy() + 64, limit)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `limit` bytes in their `text` column."""
    for batch in batches:
        for start, stop in text_chunk_bounds(batch["text"], limit):
            yield batch[start:stop]


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """For rows sorted by the integer `key`, the batches of each key in turn, still streaming."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch[key].to_numpy()).tolist())
    )
    return (group for _, group in groupby(runs, lambda run: run[key][0].as_py()))


def flatten_texts(texts: pa.Array, end: bytes = b"") -> tuple[bytes, np.ndarray]:
    """All texts as one UTF-8 string, each followed by `end`, and their offsets. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if end:
        ending, nothing = pa.array([end, b""], pa.large_binary())
        values = pc.binary_join_element_wise(values, ending, nothing)
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Lists that take `values` from one offset to the next."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The reverse of `row_lists`, for at least one row."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def uint64_windows(data: bytes) -> np.ndarray:
    """For every position up to the end, the eight bytes from there as a little-endian integer."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


class HashedWords(NamedTuple):
    """The words of some texts. Those of text `i` lie between `offsets[i]` and `offsets[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array, table: bytes = LOWERCASE_WHITESPACE_TABLE
) -> HashedWords:
    """Translate the bytes by `table`, split at spaces and hash every whole word to 64 bits."""
    data, text_offsets = flatten_texts(texts, end=b" ")
    data = data.translate(table)
    in_word = np.frombuffer(b" " + data, np.uint8) != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    chunks = uint64_windows(data)
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        counts = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, counts)
        skip = 8 * concat_ranges(1, counts)
        rest = (
            chunks[starts[word] + skip]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skip, 8)]
        )
        placed = mix64(rest + skip.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(placed, lengths_to_offsets(counts)[:-1])
    return HashedWords(
        mix64(hashes), starts, lengths, np.searchsorted(starts, text_offsets)
    )


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to `count` - 1 and edges between them, the lowest node that each can reach."""
    root = np.arange(count)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, shortcut := root[root]):
            root = shortcut
    return root
