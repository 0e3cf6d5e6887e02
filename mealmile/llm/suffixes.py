"""Suffix sorting and longest previous factors (LPF) for one task's partition of a corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes; return the order and LCP array."""
    padded = np.frombuffer(data + bytes(depth), np.uint8)
    prefixes = sliding_window_view(padded, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().view(np.int64)
    prefixes = prefixes.take(order, axis=0)
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where((first_mismatch == 0) & ~mismatches[:, 0], depth, first_mismatch)
    return order, np.concatenate([[0], lcp])[: len(starts)]


def longest_previous_factors(
    doc_ids: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix match in an earlier document.

    Lengths below `shortest` are reported as 0. `lcp[i]` is the length of the longest common prefix
    of suffixes `i` and `i - 1`. The best match is either the previous or the next suffix with a
    smaller document id (Crochemore and Ilie, 2008).
    """
    prev_lengths = _match_previous_smaller(doc_ids, lcp, shortest)
    next_lengths = _match_previous_smaller(
        doc_ids[::-1], np.roll(lcp[::-1], 1), shortest
    )
    return np.maximum(prev_lengths, next_lengths[::-1])


def _match_previous_smaller(
    doc_ids: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Find all previous smaller values by pointer jumping and return the minimum LCP on each path."""
    previous = np.arange(-1, len(doc_ids) - 1)
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= shortest)
    while len(active := active[doc_ids[previous[active]] >= doc_ids[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= shortest]
    return np.where(min_lcp >= shortest, min_lcp, 0)
