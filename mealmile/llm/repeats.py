"""Exact substring deduplication using longest previous factors (LPF) over sorted suffixes.

The suffix array of a corpus does not fit on one machine, so it is built in independent partitions.
Suffixes that share their first `min_bytes` bytes also share their *anchor* (minimizer), the
substring with the lowest hash in that window, and are partitioned into buckets by it. Adjacent
suffixes usually have the same anchor and are shuffled together as one *segment* of text, which
cuts the uncompressed shuffle from about fifty times the text size to about four. Each bucket then
sorts its suffixes and derives each one's longest match in an earlier document from the previous
and next suffix with a smaller document id.

Hashes are only used for partitioning; matching compares bytes, so the result is exact. Hot keys
are mitigated in two ways. Identical segments are deduplicated map-side before the shuffle, and a
bucket or anchor that exceeds its memory limit returns its segments to be repartitioned with the
whole window as the anchor.

Null text is treated as empty. Rows with a null `doc_id` are dropped, and duplicate ids resolve to
the greatest text. Repeats within a single document are kept. Other columns are ignored.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mealmile.llm import arrays
from mealmile.llm.frames import attach, deduplicate_by_id, settle
from mealmile.llm.suffixes import longest_previous_factors, sort_suffixes

# Target bucket size, and the bytes of segments a task buffers before serializing them.
BUCKET_BYTES = 2**24

# Suffixes are sorted on this many bytes beyond the minimum match length.
_EXTRA_DEPTH = 14

_SUFFIXES_PER_SORT = 2**13

# Rows with `text` are segments that still need matching; rows with null `text` are repeated ranges.
_RANGE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "text": pa.binary()}
)


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    passes: int = 2,
) -> DataFrame:
    """Return the byte ranges (`doc_id`, `start`, `end`) that also occur in an earlier document.

    The ranges cover every substring of `min_bytes` bytes that also occurs in a document with a
    smaller id. They may overlap. The ids in `documents` must be unique.

    Anchors are split across `passes` passes. Each pass rescans the text but only needs disk space
    for its own anchors. Larger buckets use more memory and improve shuffle compression.
    """
    if not 8 <= min_bytes <= 256:
        raise ValueError("min_bytes must be between 8 and 256")
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"),
        F.lit(0).alias("start"),
        F.col("text").cast("binary"),
    )
    matches_df = _match(
        texts_df, min_bytes, max(8, min_bytes * 2 // 5), bucket_bytes, passes
    )
    overflow_df = matches_df.where(F.col("text").isNotNull())
    if not overflow_df.isEmpty():
        matches_df = matches_df.unionByName(
            _match(overflow_df, min_bytes, min_bytes, bucket_bytes, passes)
        )
    return matches_df.where(F.col("text").isNull()).drop("text")


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    passes: int = 2,
) -> DataFrame:
    """Return each document's `n_bytes`, maximal `removed` byte ranges and remaining `kept` bytes.

    Matches are computed on the original input, so the first occurrence of a substring is kept
    unless it overlaps a duplicate of another. `kept` is binary because a range boundary can fall
    inside a multi-byte character.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    packed_range = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    ranges_df = find_repeats(documents, min_bytes, bucket_bytes, passes)
    # A document's ranges are spread over all buckets, so map-side aggregation would not help.
    ranges_df = ranges_df.select("doc_id", packed_range.alias("both")).repartition(
        "doc_id"
    )
    doc_ranges_df = ranges_df.groupBy("doc_id").agg(
        F.collect_list("both").alias("both")
    )
    return attach(documents, doc_ranges_df, "doc_id", "left").mapInArrow(
        _remove_ranges,
        "doc_id bigint, n_bytes bigint, "
        "removed array<struct<start:bigint,end:bigint>>, kept binary",
    )


def _match(
    texts: DataFrame, window: int, anchor: int, limit: int, passes: int
) -> DataFrame:
    """Bucket the suffixes of `texts` by their `anchor`-byte anchors and match within each bucket."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    expansion_factor = 1 + 2 * (window - 1) / (window - anchor + 2)
    num_buckets = max(
        num_partitions, int(text_bytes * expansion_factor / limit / passes)
    )
    size_kwargs = {"window": window, "anchor": anchor, "limit": limit}

    def run_pass(pass_index: int) -> DataFrame:
        payloads_df = texts.mapInArrow(
            partial(
                _partition_segments,
                buckets=num_buckets,
                share=(pass_index, passes),
                **size_kwargs,
            ),
            "bucket int, segments int, text_bytes int, parcel binary",
        )
        shuffled_df = payloads_df.repartitionById(
            num_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        return settle(
            shuffled_df.mapInArrow(
                partial(_match_buckets, **size_kwargs), from_arrow_schema(_RANGE_SCHEMA)
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(passes)))


def _anchor_hashes(
    words: np.ndarray, places: np.ndarray | slice, anchor: int
) -> np.ndarray:
    """Hash the `anchor` bytes at each offset in `places`, given the text's `uint64_windows`."""
    hashes = words[anchor - 8 :][places] * arrays.GOLDEN_RATIO_64
    for offset in range(0, anchor - 8, 8):
        hashes ^= hashes >> 29
        hashes += words[offset:][places]
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _find_anchor_changes(
    data: bytes, window: int, anchor: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the positions where the sliding window's anchor changes, along with the new anchors.

    Each anchor is encoded as its hash, with its position in the lowest byte.
    """
    num_candidates = window - anchor + 1
    chunk_size = 2**15
    positions = np.arange(chunk_size + num_candidates, dtype=np.uint64) & 255
    for chunk_start in range(0, len(data) - window + 1, chunk_size):
        chunk = data[chunk_start : chunk_start + chunk_size + window - 1]
        count = len(chunk) - anchor + 1
        min_hashes = _anchor_hashes(
            arrays.uint64_windows(chunk).copy(), slice(count), anchor
        )
        min_hashes &= ~np.uint64(255)
        min_hashes |= positions[:count]
        width = 1
        while shift := min(width, num_candidates - width):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            width = width + shift
        changes = arrays.run_offsets(min_hashes)[:-1]
        yield chunk_start + changes, min_hashes[changes]


def _split_segments(
    batch: pa.RecordBatch, window: int, anchor: int, share: tuple[int, int]
) -> pa.RecordBatch:
    """Split texts of at least `window` bytes into segments, each with its `route` and `anchor_at`.

    Only the current pass's segments are returned; `share` is (pass index, number of passes).
    """
    data, offsets = arrays.flatten_texts(batch["text"])
    changes, anchors = map(
        np.concatenate, zip(*_find_anchor_changes(data, window, anchor))
    )
    starts = np.sort(np.concatenate([changes, offsets[:-1]]))
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[row_idx + 1]
    starts, row_idx = starts[in_bounds], row_idx[in_bounds]
    hashes = anchors[np.searchsorted(changes, starts, "right") - 1] >> 8
    # In periodic text the anchor's position advances but its bytes stay the same. Splitting such a
    # run at fixed intervals from its start yields few distinct segments, however long the run is.
    is_run_start = np.concatenate(
        [[True], (np.diff(hashes) != 0) | (np.diff(row_idx) != 0)]
    )
    starts, row_idx = starts[is_run_start], row_idx[is_run_start]
    run_ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[row_idx + 1] - window + 1
    )
    segment_counts = -((starts - run_ends) // window)
    run_idx = arrays.parent_indices(segment_counts)
    starts, row_idx = (
        starts[run_idx] + window * arrays.concat_ranges(0, segment_counts),
        row_idx[run_idx],
    )
    ends = np.minimum(starts + window, run_ends[run_idx]) + window - 1
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    partition_keys, pass_idx = np.divmod(arrays.mix64(anchors >> 8), share[1])
    selected = np.flatnonzero(pass_idx == share[0])
    starts, ends, row_idx, anchors, partition_keys = (
        arr[selected] for arr in (starts, ends, row_idx, anchors, partition_keys)
    )
    views = pa.LargeListViewArray.from_arrays(
        starts, ends - starts, np.frombuffer(data, np.uint8)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": batch["start"].to_numpy()[row_idx] + starts - offsets[row_idx],
            "anchor_at": (anchors.view(np.int64) - starts) & 255,
            "text": arrays.to_binary_array(
                views.flatten().to_numpy(), arrays.lengths_to_offsets(ends - starts)
            ),
            "route": partition_keys,
        }
    )


def _segment_lengths(segments: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(segments["text"]).fill_null(0).to_numpy()


def _is_duplicate_segment(segments: pa.RecordBatch) -> np.ndarray:
    """Flag segments identical to one in an earlier document; their suffixes need no matching."""
    text_codes = segments["text"].dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    return doc_ids > min_doc_ids[text_codes]


def _coalesce_batches(
    parts: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in parts:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) > limit:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _partition_segments(
    batches: Iterator[pa.RecordBatch],
    buckets: int,
    share: tuple[int, int],
    window: int,
    anchor: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Serialize segments into one compressed payload per bucket, omitting the text of duplicates."""
    slices = arrays.slice_text_batches(batches)
    eligible_batches = (
        batch.filter(_segment_lengths(batch) >= window) for batch in slices
    )
    segment_batches = (
        _split_segments(batch, window, anchor, share)
        for batch in eligible_batches
        if len(batch)
    )
    codec = pa.Codec("zstd", 1)
    for segments in _coalesce_batches(segment_batches, limit):
        is_duplicate = _is_duplicate_segment(segments)
        doc_ids = segments["doc_id"].to_numpy()
        partition_keys = np.where(
            is_duplicate, arrays.mix64(doc_ids), segments["route"].to_numpy()
        )
        bucket_ids = (partition_keys % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        lengths = np.where(
            is_duplicate, -_segment_lengths(segments), _segment_lengths(segments)
        )
        fields = np.stack([doc_ids, segments["start"], segments["anchor_at"], lengths])[
            :, order
        ]
        text, offsets = arrays.flatten_texts(
            segments["text"].take(pa.array(order, mask=is_duplicate[order]))
        )
        bucket_offsets = arrays.run_offsets(bucket_ids[order])
        payloads = []
        for lo, hi in pairwise(bucket_offsets.tolist()):
            metadata = fields[:, lo:hi].copy()
            metadata[0, 1:] = np.diff(metadata[0])
            # Byte-shuffle the integers so that their all-zero byte planes compress to almost nothing.
            byte_planes = metadata.view(np.uint8).reshape(-1, 8).T.tobytes()
            parts = byte_planes, text[offsets[lo] : offsets[hi]]
            payloads.append(
                b"".join(codec.compress(part, asbytes=True) for part in parts)
            )
        header_columns = (
            bucket_ids[order][bucket_offsets[:-1]],
            np.diff(bucket_offsets),
            np.diff(offsets[bucket_offsets]),
        )
        yield pa.record_batch(
            [*(values.astype(np.int32) for values in header_columns), payloads],
            ["bucket", "segments", "text_bytes", "parcel"],
        )


def _unpack_segments(parcels: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deserialize payloads into the segments to match and the ranges of known duplicates."""
    codec, metadata, texts = pa.Codec("zstd"), [], []
    for _, count, text_bytes, payload in zip(*parcels.to_pydict().values()):
        content = np.frombuffer(
            codec.decompress(payload, 32 * count + text_bytes), np.uint8
        )
        byte_planes = content[: 32 * count].reshape(8, -1)
        metadata.append(byte_planes.T.copy().view(np.int64).reshape(4, count))
        np.cumsum(metadata[-1][0], out=metadata[-1][0])
        texts.append(content[32 * count :])
    doc_ids, starts, anchor_offsets, lengths = np.concatenate(metadata, axis=1)
    text = arrays.to_binary_array(
        np.concatenate(texts), arrays.lengths_to_offsets(np.maximum(lengths, 0))
    )
    segments = pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "anchor_at": anchor_offsets, "text": text}
    )
    return segments.filter(lengths > 0), _build_range_batch(
        doc_ids, starts, starts - lengths
    ).filter(lengths < 0)


def _build_range_batch(
    doc_ids, starts, ends, texts: pa.Array | None = None
) -> pa.RecordBatch:
    texts = pa.nulls(len(doc_ids), pa.binary()) if texts is None else texts
    return pa.record_batch([doc_ids, starts, ends, texts], _RANGE_SCHEMA.names).cast(
        _RANGE_SCHEMA
    )


def _full_segment_ranges(segments: pa.RecordBatch, with_text: bool) -> pa.RecordBatch:
    starts = segments["start"].to_numpy()
    texts = segments["text"] if with_text else None
    return _build_range_batch(
        segments["doc_id"], starts, starts + _segment_lengths(segments), texts
    )


def _match_buckets(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for bucket in arrays.group_sorted_batches(batches, "bucket"):
        buffer = []
        buffered_bytes = 0
        dedup_threshold = 3 * limit
        is_overflowing = False
        payload_chunks = (
            batch[lo:hi]
            for batch in bucket
            for lo, hi in arrays.chunk_bounds(
                batch["text_bytes"].to_numpy(), limit // 4
            )
        )
        for segments, duplicate_ranges in map(_unpack_segments, payload_chunks):
            yield duplicate_ranges
            buffer.append(segments)
            if (
                buffered_bytes := buffered_bytes + segments.nbytes
            ) > dedup_threshold or is_overflowing:
                segments = pa.concat_batches(buffer)
                is_duplicate = _is_duplicate_segment(segments)
                yield _full_segment_ranges(
                    segments.filter(is_duplicate), with_text=False
                )
                buffer = [segments.filter(~is_duplicate)]
                buffered_bytes = buffer[0].nbytes
                # Whole-window anchors already hash evenly, so repartitioning them would not help.
                is_overflowing |= buffered_bytes > 2 * limit and anchor < window
                dedup_threshold = max(dedup_threshold, 2 * buffered_bytes)
            if is_overflowing:
                yield _full_segment_ranges(buffer.pop(), with_text=True)
        if buffer:
            matches = _match_bucket(pa.concat_batches(buffer), window, anchor, limit)
            yield from _coalesce_batches(matches, limit)


def _match_bucket(
    segments: pa.RecordBatch, window: int, anchor: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Sort and match suffixes a few anchors at a time, skipping anchors unique to one document."""
    if not len(segments):
        return
    data, offsets = arrays.flatten_texts(segments["text"])
    anchor_positions = offsets[:-1] + segments["anchor_at"].to_numpy()
    anchors = _anchor_hashes(arrays.uint64_windows(data), anchor_positions, anchor) >> 8
    order = np.argsort(anchors)
    group_offsets = arrays.run_offsets(anchors[order])
    doc_ids = segments["doc_id"].to_numpy()[order]
    is_shared = np.minimum.reduceat(doc_ids, group_offsets[:-1]) < np.maximum.reduceat(
        doc_ids, group_offsets[:-1]
    )
    segments = segments.take(order[np.repeat(is_shared, np.diff(group_offsets))])
    group_offsets = arrays.lengths_to_offsets(np.diff(group_offsets)[is_shared])
    suffix_counts = np.diff(
        arrays.lengths_to_offsets(_segment_lengths(segments) - window + 1)[
            group_offsets
        ]
    )
    for lo, hi in arrays.chunk_bounds(suffix_counts, _SUFFIXES_PER_SORT):
        chunk = segments[group_offsets[lo] : group_offsets[hi]]
        if suffix_counts[lo:hi].sum() * window <= limit:
            yield _to_document_ranges(
                chunk, *_find_previous_factor_ranges(chunk, window)
            )
        else:
            yield from _match_hot_anchor(chunk, window, anchor, limit)


def _match_hot_anchor(
    segments: pa.RecordBatch, window: int, anchor: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Match each distinct segment once, or emit them for repartitioning if still over `limit`."""
    is_duplicate = _is_duplicate_segment(segments)
    yield _full_segment_ranges(segments.filter(is_duplicate), with_text=False)
    segments = segments.filter(~is_duplicate)
    text_codes = segments["text"].dictionary_encode().indices.to_numpy()
    distinct = segments.take(np.unique(text_codes, return_index=True)[1])
    if (
        _segment_lengths(distinct) - window + 1
    ).sum() * window > limit and anchor < window:
        yield _full_segment_ranges(segments, with_text=True)
        return
    distinct_idx, starts, ends = _find_previous_factor_ranges(distinct, window)
    range_offsets = np.searchsorted(distinct_idx, np.arange(len(distinct) + 1))
    counts = np.diff(range_offsets)[text_codes]
    range_idx = arrays.concat_ranges(range_offsets[text_codes], counts)
    yield _to_document_ranges(
        segments, arrays.parent_indices(counts), starts[range_idx], ends[range_idx]
    )


def _find_previous_factor_ranges(
    segments: pa.RecordBatch, window: int
) -> tuple[np.ndarray, ...]:
    """Return the (segment index, start, end) ranges covered by the longest previous factors."""
    data, offsets = arrays.flatten_texts(segments["text"])
    counts = np.diff(offsets) - window + 1
    doc_ids = segments["doc_id"].to_numpy()
    starts = arrays.concat_ranges(offsets[:-1], counts)
    segment_idx = arrays.parent_indices(counts)
    order, lcp = sort_suffixes(data, starts, window + _EXTRA_DEPTH)
    suffix_lengths = (offsets[segment_idx + 1] - starts)[order]
    lcp = np.minimum(lcp, np.minimum(suffix_lengths, np.roll(suffix_lengths, 1)))
    lpf = np.empty_like(lcp)
    lpf[order] = longest_previous_factors(doc_ids[segment_idx[order]], lcp, window)
    repeated = np.flatnonzero(lpf)
    merged_idx, merged_starts, merged_ends = _merge_ranges(
        segment_idx[repeated], starts[repeated], (starts + lpf)[repeated]
    )
    return (
        merged_idx,
        merged_starts - offsets[merged_idx],
        merged_ends - offsets[merged_idx],
    )


def _to_document_ranges(
    segments: pa.RecordBatch,
    segment_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    segment_starts = segments["start"].to_numpy()[segment_idx]
    return _build_range_batch(
        segments["doc_id"].to_numpy()[segment_idx],
        starts + segment_starts,
        ends + segment_starts,
    )


def _merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each group. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > max_ends[:-1]) | (group_ids[1:] != group_ids[:-1])
    return (
        group_ids[is_new_range],
        starts[is_new_range],
        max_ends[np.roll(is_new_range, -1)],
    )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, 2**21):
        data, offsets = arrays.flatten_texts(batch["text"])
        row_idx = arrays.parent_indices(
            batch["both"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            np.divmod(batch["both"].flatten().to_numpy(), 2**32) + offsets[row_idx]
        )
        order = np.argsort(starts)
        row_idx, starts, ends = _merge_ranges(
            row_idx[order], starts[order], ends[order]
        )
        run_lengths = np.diff(
            np.concatenate([[0], np.column_stack([starts, ends]).flat, [len(data)]])
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        range_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[range_offsets]
        removed_ranges = [starts - offsets[row_idx], ends - offsets[row_idx]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(
                    pa.StructArray.from_arrays(removed_ranges, ["start", "end"]),
                    range_offsets,
                ),
                "kept": arrays.to_binary_array(
                    np.frombuffer(data, np.uint8)[keep_mask], kept_offsets
                ),
            }
        )
