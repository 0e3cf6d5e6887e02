"""Near-duplicate vector grouping using a pivot-permutation index.

Each vector's signature is its nearest *pivots* in order, and the vector is added to the inverted
lists of the first few. Two vectors with the same list and label are candidates if their signatures
share enough pivots (Tellez, Chavez and Navarro, 2013), and are linked if their double-precision
cosine similarity meets the threshold. There are no false positives. The false negative rate is
under 2% at a cosine of 0.93 and falls quickly above it. To maintain that recall on large tables,
vectors are added to more lists.

Identical vectors are indexed once, with their count. Long lists are split into tiles, a pair is
counted only in the first list it shares, and a tile emits one count and one edge per vector, so
pairs are never shuffled.

A vector is never linked if it or its label is null, if it is empty or zero, or if it has a null or
non-finite component. Vectors of different dimensions are never linked. Rows with a null `vec_id`
are dropped, and duplicate ids keep the greatest vector. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.llm import arrays
from mealmile.llm.frames import (
    attach,
    lowest_reachable,
    deduplicate_by_id,
    settle,
    materialize_result,
    broadcast_model,
)
from mealmile.operators.joins import lookup_join
from mealmile.sources.storage import release

_SCORES_PER_BLOCK = 2**21

# Up to this many pivots, `posted_to` lists per vector give sufficient recall.
_BASE_PIVOTS = 2**10

_LINK_SCHEMA = "src bigint, dst bigint, links bigint"


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots are drawn from a sample of four times the square root of the row count, capped at
    `max_pivots`. Each vector's signature holds `described_by` pivots, and the vector is added to
    the inverted lists of the first `posted_to`. The search is split into `passes` so that only a
    fraction of the postings is on disk at a time.
    """

    max_pivots: int = 2**14
    described_by: int = 16
    posted_to: int = 5
    min_shared: int = 3
    tile_side: int = 8192
    passes: int = 2

    def for_pivots(self, num_pivots: int) -> "PivotIndex":
        """Return a config with one more list per vector for each doubling of pivots beyond 1,024.

        With more pivots, similar vectors are less likely to agree on their nearest few. The number
        of passes scales proportionally, so the postings per vector in each pass do not grow.
        """
        doublings = math.ceil(math.log2(max(num_pivots / _BASE_PIVOTS, 1)))
        posted_to = min(self.posted_to + doublings, self.described_by)
        passes = math.ceil(self.passes * max(posted_to / self.posted_to, 1))
        return replace(self, posted_to=posted_to, passes=passes)


@materialize_result
def group_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return `n_links`, `component_id` (the component's minimum id) and `kept` for each `vec_id`.

    Embeddings are only compared between rows with the same `label`.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    hash_parts = (F.xxhash64(F.lit(salt), "label", "embedding") for salt in (0, 1))
    is_valid = F.col("label").isNotNull() & is_finite & is_nonzero
    content_hash = F.struct(*hash_parts)
    distinct_vectors = settle(
        vectors.filter(is_valid)
        .groupBy(content_hash.alias("content"), "label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    pivots_by_dim = _choose_pivots(distinct_vectors, min_cosine, index)
    index = index.for_pivots(max(map(len, pivots_by_dim.values()), default=0))
    pivots = broadcast_model(vectors.sparkSession, pivots_by_dim)
    schema = distinct_vectors.withColumn(
        "nearest", F.array(F.lit(None).cast("int"))
    ).schema
    indexed = settle(
        distinct_vectors.mapInArrow(
            partial(_assign_nearest_pivots, pivots=pivots, index=index), schema
        )
    )
    release(distinct_vectors)
    search = partial(_search_tiles, min_cosine=min_cosine, index=index)
    edges_per_pass = (
        settle(tiles.mapInArrow(search, _LINK_SCHEMA))
        for tiles in _build_tiles(indexed, index)
    )
    edges = reduce(DataFrame.union, edges_per_pass)

    link_counts = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    with_counts = attach(indexed, link_counts, "node", "left")
    components = attach(with_counts, lowest_reachable(edges), "node", "left").select(
        "content",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    members = vectors.select("vec_id", F.when(is_valid, content_hash).alias("content"))
    component_id = F.coalesce("component_id", "vec_id")
    return attach(
        members, settle(components.filter("n_links > 0")), "content", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def _choose_pivots(
    vectors: DataFrame, min_cosine: float, index: PivotIndex
) -> dict[int, np.ndarray]:
    """Sample unit vectors for each dimension, spaced at least twice the threshold angle apart.

    A dense cluster would otherwise supply many pivots, which its members would rank at random.
    """
    sample_size = min(index.max_pivots, 4 * math.isqrt(vectors.count()))
    sample = (
        vectors.orderBy(F.xxhash64("node"))
        .select("embedding")
        .limit(sample_size)
        .toArrow()
    )
    max_pivot_cosine = max(2 * min_cosine**2 - 1, 0.5)
    pivots = {}
    for _, normalized in _unit_vectors_by_dimension(
        sample["embedding"].combine_chunks()
    ):
        normalized, is_pivot = normalized.astype(np.float32), np.ones(
            len(normalized), bool
        )
        for start, stop in arrays.chunk_bounds(
            np.full(len(normalized), len(normalized)), _SCORES_PER_BLOCK
        ):
            for row, cosines in enumerate(
                normalized[start:stop] @ normalized[:stop].T, start
            ):
                is_pivot[row] = not (
                    is_pivot[:row] & (cosines[:row] >= max_pivot_cosine)
                ).any()
        pivots[normalized.shape[1]] = normalized[is_pivot]
    return pivots


def _build_tiles(indexed: DataFrame, index: PivotIndex) -> Iterator[DataFrame]:
    """Yield each pass's inverted lists as sorted tiles, one per block and per pair of blocks."""
    pivot = F.explode(F.slice("nearest", 1, index.posted_to))
    postings = indexed.withColumn("pivot", pivot)
    postings = postings.withColumn(
        "list", F.xxhash64("label", F.size("embedding"), "pivot")
    )
    block_counts = postings.groupBy("list").agg(
        F.ceil(F.count("*") / index.tile_side).alias("blocks")
    )
    long_lists = settle(block_counts.filter("blocks > 1"))
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("node"), num_blocks)
    other_block = F.col("other")
    tile = F.xxhash64(
        "list", F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")
    side = F.sign(block - other_block).alias("side")
    for pass_idx in range(index.passes):
        pass_postings = postings.filter(F.pmod("list", F.lit(index.passes)) == pass_idx)
        yield (
            lookup_join(pass_postings, long_lists, ["list"])
            .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
            .select(tile, side, "node", "copies", "embedding", "nearest", "pivot")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = arrays.lists_to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, _unit_vectors(embeddings.filter(dims == dim))


def _assign_nearest_pivots(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, index: PivotIndex
) -> Iterator[pa.RecordBatch]:
    """Add each vector's `nearest` pivots. A dimension too rare to be sampled gets a single list."""
    for batch in batches:
        for dim_mask, normalized in _unit_vectors_by_dimension(batch["embedding"]):
            dim_pivots = pivots.value.get(normalized.shape[1], normalized[:1])
            rows = batch.filter(dim_mask)
            k = min(index.described_by, len(dim_pivots))
            for start, stop in arrays.chunk_bounds(
                np.full(len(normalized), len(dim_pivots)), _SCORES_PER_BLOCK
            ):
                distances = -(normalized[start:stop].astype(np.float32) @ dim_pivots.T)
                nearest = np.argpartition(distances, k - 1)[:, :k].astype(np.int32)
                order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
                nearest = arrays.matrix_to_lists(
                    np.take_along_axis(nearest, order, axis=1)
                )
                yield rows[start:stop].append_column("nearest", nearest)


def _build_inverted_lists(signatures: np.ndarray, num_pivots: int) -> np.ndarray:
    """Build a 0/1 row mask for each of the first `num_pivots` pivots, plus an all-zero sentinel.

    Summing the masks of a vector's pivots gives the number of pivots it shares with each row.
    """
    masks = np.zeros((num_pivots + 1, len(signatures)), np.uint8)
    masks[signatures, np.arange(len(signatures))[:, None]] = 1
    masks[num_pivots] = 0
    return masks


def _search_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float, index: PivotIndex
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and tile-local component root of each linked vector in each tile."""
    for tile in map(
        pa.concat_batches, map(list, arrays.group_sorted_batches(batches, "tile"))
    ):
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile))
        roots = np.arange(len(tile))
        for src, dst in _find_similar_pairs(tile, min_cosine, index):
            link_counts += np.bincount(
                np.append(src, dst), copies[np.append(dst, src)], len(tile)
            )
            roots = arrays.find_component_roots(len(tile), roots[src], roots[dst])[
                roots
            ]
        if link_counts.any():
            edges = {
                "src": nodes,
                "dst": nodes[roots],
                "links": link_counts.astype(np.int64),
            }
            yield pa.record_batch(edges).filter(link_counts > 0)


def _find_similar_pairs(
    tile: pa.RecordBatch, min_cosine: float, index: PivotIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of verified row index pairs whose first shared list is this tile's list."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    pivots, nearest = np.unique(
        arrays.lists_to_matrix(tile["nearest"]), return_inverse=True
    )
    tile_pivot = pivots.searchsorted(tile["pivot"][0].as_py())
    earlier_pivots = np.minimum(nearest[:, : index.posted_to], tile_pivot)
    masks = _build_inverted_lists(nearest[right], len(pivots))
    earlier_masks = _build_inverted_lists(earlier_pivots[right], tile_pivot)
    normalized = _unit_vectors(tile["embedding"])
    for start, stop in arrays.chunk_bounds(
        np.full(len(left), len(right)), _SCORES_PER_BLOCK // 4
    ):
        left_chunk = left[start:stop]
        shared_counts = sum(masks[pivot] for pivot in nearest[left_chunk].T)
        is_candidate = shared_counts >= min(index.min_shared, nearest.shape[1])
        is_candidate &= (
            sum(earlier_masks[pivot] for pivot in earlier_pivots[left_chunk].T) == 0
        )
        if side[0] == 0:
            is_candidate &= left_chunk[:, None] < right
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        src = left_chunk[row_mask]
        dst = right[column_mask]
        is_link = is_candidate[row_mask][:, column_mask] & (
            normalized[src] @ normalized[dst].T >= min_cosine
        )
        if is_link.any():
            row, column = np.nonzero(is_link)
            yield src[row], dst[column]
