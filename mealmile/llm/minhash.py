"""Near-duplicate detection with MinHash LSH, odd-sketch prefiltering and exact verification.

Only the edges needed to connect each group are computed, so a group of n near duplicates costs
about n full set comparisons rather than n squared:

1. Documents with identical shingle sets are deduplicated to the one with the lowest id.
2. Each document that shares a band is keyed by the lowest id in any of its buckets (`home`). Each
   key's documents are split into *blocks* of bounded size, and each block is linked in one task.
3. A bucket that still spans several groups may contain a missed edge. Its members outside the
   largest group are compared by sketch with all other members, in bounded tiles. Each one that
   passes is sent once to its candidate's block as a *probe* (`is_visitor`), where it is verified
   on the full shingle sets.

No bucket is capped or skipped. Words are split on ASCII whitespace, with A to Z lowercased. A null
or blank text has no shingles and is never linked. Rows with a null `doc_id` are ignored, and
duplicate ids keep the greatest text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.functions.text import quote_identifier
from mealmile.llm import arrays, odd_sketches
from mealmile.llm.frames import (
    attach,
    repartition_per_core,
    lowest_reachable,
    deduplicate_by_id,
    settle,
    materialize_result,
)
from mealmile.llm.odd_sketches import SimilarityConfig, estimate_similarity

# Target number of documents per block or tile side, and the average shingle budget per document.
BLOCK_DOCUMENTS = 512
_SHINGLES_PER_DOCUMENT = 4096

_EDGE_SCHEMA = "src bigint, dst bigint"


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the component's minimum id) and `kept` per document."""
    return _compute_groups(
        deduplicate_by_id(documents, "doc_id", "text"), similarity, block_documents
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each group and all null-id rows, preserving every column."""
    unique_docs = deduplicate_by_id(documents, "doc_id", "text")
    duplicate_ids = (
        _compute_groups(unique_docs, similarity, BLOCK_DOCUMENTS)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    deduplicated = attach(unique_docs, duplicate_ids, "doc_id", "left_anti").select(
        *map(quote_identifier, documents.columns)
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


@materialize_result
def _compute_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    signatures = settle(
        documents.mapInArrow(
            partial(_compute_signatures, similarity=similarity),
            "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>, "
            "sketch array<bigint>",
        )
    )
    valid_signatures = signatures.filter("n_shingles > 0")
    exact_duplicates = _find_identical_shingle_sets(valid_signatures)
    distinct_signatures = attach(
        valid_signatures, exact_duplicates, "doc_id", "left_anti"
    )
    bucket_members = _find_candidate_buckets(distinct_signatures)
    blocked_docs = _assign_blocks(
        bucket_members, valid_signatures, documents, block_documents
    )

    block_members = blocked_docs.withColumns(
        {"block": F.explode("blocks"), "group": F.col("doc_id")}
    )
    edges = _find_verified_edges(
        block_members.withColumn("is_visitor", F.lit(False)), similarity
    )
    components = lowest_reachable(edges)
    missed_edges = _find_verified_edges(
        _build_candidate_blocks(
            bucket_members, blocked_docs, components, similarity, block_documents
        ),
        similarity,
    )
    if not missed_edges.isEmpty():
        components = lowest_reachable(edges.union(missed_edges))

    result = attach(
        signatures.select("doc_id", "n_shingles"), exact_duplicates, "doc_id", "left"
    )
    result = attach(
        result.withColumn("node", F.coalesce("first", "doc_id")),
        components,
        "node",
        "left",
    )
    component_id = F.coalesce("component_id", "node").alias("component_id")
    result = repartition_per_core(result.select("doc_id", "n_shingles", component_id))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


@materialize_result
def _with_min_doc_id(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows with a duplicate `key`, adding the key's minimum `doc_id` as `first`."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    duplicate_keys = settle(
        repartition_per_core(key_stats.filter("size > 1").drop("size"))
    )
    return repartition_per_core(attach(rows, duplicate_keys, key))


def _find_identical_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Map each `doc_id` that repeats a shingle set to the minimum id with that set, as `first`."""
    duplicates = _with_min_doc_id(signatures.select("doc_id", "content"), "content")
    return duplicates.filter("doc_id != first").drop("content")


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return a row per `doc_id` in each multi-member `bucket`, with its minimum id as `first`."""
    return _with_min_doc_id(
        signatures.select("doc_id", F.explode("bands").alias("bucket")), "bucket"
    )


def _assign_blocks(
    bucket_members: DataFrame,
    signatures: DataFrame,
    documents: DataFrame,
    block_documents: int,
) -> DataFrame:
    """Return the `text`, `sketch` and `blocks` of each document that has a candidate match.

    A `home` key that needs several blocks is hash-partitioned twice, with different salts, so that
    its blocks overlap.
    """
    blocking_keys = bucket_members.groupBy("doc_id").agg(F.min("first").alias("home"))
    keyed_docs = attach(
        signatures.select("doc_id", "n_shingles", "sketch"), blocking_keys, "doc_id"
    )
    weighted_count = F.sum(
        F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    )
    block_counts = keyed_docs.groupBy("home").agg(
        F.ceil(weighted_count / block_documents).alias("parts")
    )
    keyed_docs = attach(
        keyed_docs, settle(block_counts.filter("parts > 1")), "home", "left"
    )

    def compute_block_id(salt: int) -> Column:
        part = F.pmod(F.xxhash64("doc_id", F.lit(salt)), "parts") + salt * F.col(
            "parts"
        )
        return F.xxhash64("home", part)

    blocks = F.array_distinct(F.array(compute_block_id(0), compute_block_id(1))).alias(
        "blocks"
    )
    return settle(
        attach(documents, keyed_docs.select("doc_id", "sketch", blocks), "doc_id")
    )


def _build_candidate_blocks(
    bucket_members: DataFrame,
    blocked_docs: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    tile_side: int,
) -> DataFrame:
    """Return the members and probes of each block that may contain an edge between groups."""
    grouped_docs = attach(
        blocked_docs, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    grouped_docs = grouped_docs.withColumns(
        {"group": F.coalesce("component_id", "doc_id"), "block": F.col("blocks")[0]}
    )
    tiles = _build_unresolved_tiles(
        bucket_members,
        grouped_docs.select("doc_id", "group", "block", "sketch"),
        tile_side,
    )
    prefilter = partial(_prefilter_tiles, lowest=similarity.lowest_estimate)
    candidates = settle(
        repartition_per_core(
            tiles.mapInArrow(prefilter, "doc_id bigint, block bigint").distinct()
        )
    )
    # Salt blocks with many probes: replicate the block and split its probes across the replicas.
    replica_counts = candidates.groupBy("block").agg(
        F.ceil(F.count("*") / tile_side).alias("shares")
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    block_members = attach(grouped_docs, replica_counts, "block").withColumn(
        "share", replica_id
    )
    probes = attach(
        grouped_docs.drop("block"),
        attach(candidates, replica_counts, "block"),
        "doc_id",
    )
    probes = probes.withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares"))
    combined = block_members.withColumn("is_visitor", F.lit(False)).unionByName(
        probes.withColumn("is_visitor", F.lit(True))
    )
    return combined.withColumn("block", F.xxhash64("block", "share"))


def _build_unresolved_tiles(
    bucket_members: DataFrame, grouped_docs: DataFrame, tile_side: int
) -> DataFrame:
    """Tile multi-group buckets: members outside the largest group (rows) against all (columns)."""
    member_groups = attach(
        bucket_members, grouped_docs.select("doc_id", "group"), "doc_id"
    )
    group_sizes = member_groups.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max_by("group", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / tile_side).alias("row_blocks"),
        F.ceil(F.sum("count") / tile_side).alias("column_blocks"),
    )
    unresolved = attach(
        bucket_members,
        settle(repartition_per_core(bucket_stats.filter("row_blocks > 0"))),
        "bucket",
    )
    sides = F.array_distinct(F.array(F.lit(False), F.col("group") != F.col("largest")))
    return (
        attach(unresolved, grouped_docs, "doc_id")
        .withColumn("is_row", F.explode(sides))
        .withColumn("tile", F.explode(_assign_member_tiles()))
        .select(
            F.xxhash64("bucket", "tile").alias("tile"), "is_row", *grouped_docs.columns
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "is_row")
    )


def _assign_member_tiles() -> Column:
    """Return a member's tile ids, hashed so that each row-column pair shares exactly one tile."""
    row_blocks = F.col("row_blocks")
    column_blocks = F.col("column_blocks")
    doc_hash = F.xxhash64("doc_id")
    row_start = F.pmod(doc_hash, row_blocks) * column_blocks
    row_tiles = F.sequence(row_start, row_start + column_blocks - 1)
    column_tiles = F.sequence(
        F.pmod(doc_hash, column_blocks), row_blocks * column_blocks - 1, column_blocks
    )
    return F.when(F.col("is_row"), row_tiles).otherwise(column_tiles)


def _find_verified_edges(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return verified edges that connect the `group`s of each `block`'s members and probes."""
    rows = rows.select("block", "is_visitor", "group", "sketch", "text")
    sorted_rows = rows.repartition("block").sortWithinPartitions("block", "is_visitor")
    edges = sorted_rows.mapInArrow(
        partial(_verify_blocks, similarity=similarity), _EDGE_SCHEMA
    )
    return settle(repartition_per_core(edges))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    num_bands, band_width = similarity.banding
    for batch in arrays.slice_text_batches(batches, 2 * arrays.SLICE_BYTES):
        shingles, offsets = odd_sketches.shingle_sets(
            batch["text"], similarity.shingle_words
        )
        samples = odd_sketches.minhash_samples(shingles, offsets)
        prefix_sums = (
            arrays.lengths_to_offsets(hashes.view(np.int64))
            for hashes in (shingles, arrays.mix64(shingles))
        )
        content_hash = np.column_stack(
            [np.diff(prefix_sum[offsets]) for prefix_sum in prefix_sums]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "content": arrays.to_binary_array(
                    content_hash, 16 * np.arange(len(batch) + 1)
                ),
                "bands": arrays.matrix_to_lists(
                    odd_sketches.band_keys(samples, num_bands, band_width)
                ),
                "sketch": arrays.matrix_to_lists(
                    odd_sketches.build_odd_sketches(samples)
                ),
            }
        )


def _prefilter_tiles(
    batches: Iterator[pa.RecordBatch], lowest: float
) -> Iterator[pa.RecordBatch]:
    """Pair each row's `doc_id` with every `block` that has a similar sketch from another group."""
    for tile in map(
        pa.concat_batches, map(list, arrays.group_sorted_batches(batches, "tile"))
    ):
        doc_ids, groups, blocks = (
            tile[name].to_numpy() for name in ("doc_id", "group", "block")
        )
        sketches = arrays.lists_to_matrix(tile["sketch"])
        split = tile["is_row"].false_count
        is_similar = estimate_similarity(sketches[split:], sketches[:split]) >= lowest
        row, column = np.nonzero(is_similar & (groups[split:, None] != groups[:split]))
        if len(row):
            unique_blocks, block_idx = np.unique(blocks[:split], return_inverse=True)
            row, block_idx = np.divmod(
                np.unique(row * len(unique_blocks) + block_idx[column]),
                len(unique_blocks),
            )
            yield pa.record_batch(
                {"doc_id": doc_ids[split + row], "block": unique_blocks[block_idx]}
            )


class _Documents(NamedTuple):
    groups: np.ndarray
    sketches: np.ndarray
    sets: list[np.ndarray]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Documents":
        end_offsets = np.cumsum(batch["shingles"].value_lengths().to_numpy())
        shingle_sets = np.split(
            batch["shingles"].flatten().to_numpy(), end_offsets[:-1]
        )
        return cls(
            batch["group"].to_numpy().copy(),
            arrays.lists_to_matrix(batch["sketch"]),
            shingle_sets,
        )


def _verify_blocks(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's members in memory, link them, then stream its probes against them."""

    def with_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = odd_sketches.shingle_sets(
            batch["text"], similarity.shingle_words
        )
        return batch.drop_columns("text").append_column(
            "shingles", arrays.to_list_array(*shingle_sets)
        )

    for block in arrays.group_sorted_batches(
        map(with_shingles, arrays.slice_text_batches(batches)), "block"
    ):
        member_batches = []
        for batch in block:
            member_batches.append(batch[: batch["is_visitor"].false_count])
            if len(member_batches[-1]) < len(batch):
                break
        members = _Documents.of(pa.concat_batches(member_batches))
        probe_batches = map(
            _Documents.of, filter(len, chain([batch[len(member_batches[-1]) :]], block))
        )
        for probes in chain([members], probe_batches):
            if edges := list(_merge_groups(probes, members, similarity)):
                yield pa.record_batch(list(np.array(edges).T), ["src", "dst"])


def _merge_groups(
    probes: _Documents, members: _Documents, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Merge the groups of verified pairs in place, best estimate first; yield an edge per merge."""
    estimates = estimate_similarity(probes.sketches, members.sketches)
    is_candidate = estimates >= similarity.lowest_estimate
    is_candidate &= probes.groups[:, None] != members.groups
    for probe in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(
            is_candidate[probe] & (members.groups != probes.groups[probe])
        )
        if probes is members:
            is_candidate[:, probe] = False
        for candidate in candidates[np.argsort(-estimates[probe, candidates])]:
            probe_group = probes.groups[probe]
            candidate_group = members.groups[candidate]
            if probe_group != candidate_group and similarity.holds(
                probes.sets[probe], members.sets[candidate]
            ):
                for side in (probes, members):
                    side.groups[side.groups == candidate_group] = probe_group
                yield probe_group, candidate_group
