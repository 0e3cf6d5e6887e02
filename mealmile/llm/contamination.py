"""Detect benchmark contamination in a corpus, including paraphrased items.

1. Embed corpus and benchmark passages in a shared latent semantic space.
2. Compare each corpus passage with all benchmark passages, in blocks. A pair is a candidate if its
   cosine similarity is high enough and it shares enough high-IDF words. An exact n-gram index also
   adds every match of `min_words` consecutive item words, regardless of cosine similarity.
3. Align the item with the text around each candidate by longest common subsequence (LCS). The
   *overlap* is the mean of two fractions covered by the LCS: the item's words and their IDF
   weight. A document is contaminated if the overlap is high, if it is moderate and the item's
   answer appears nearby, or if a long run of words from anywhere in the item matches verbatim.

Matching ignores case and punctuation. Scripts without spaces are compared character by character:
two Chinese or Japanese characters count as one word, as do four in Thai and similar scripts. Items
longer than 64 words or such characters are split into parts that are checked separately.

Items shorter than `min_words` must match verbatim and in full. They can match anywhere in a
document if they have at least `min_letters` letters, or only an entire document if they have at
least `min_letters_alone`. Shorter items, including null and empty ones, could match by chance and
are skipped; a warning reports the count.

If an item has no `answer`, its last words are used instead, as in a cloze test. Null and empty
documents are never flagged. Rows are evaluated independently, regardless of id. Benchmark items
are deduplicated.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mealmile.functions.text import quote_identifier
from mealmile.llm import arrays
from mealmile.llm.frames import (
    attach,
    settle,
    broadcast_model,
    unique_column_name,
    sanitize_texts,
)
from mealmile.llm.latent import (
    BLOCK_WORDS,
    OOV_TERM,
    Blocks,
    LatentSpace,
    fit_latent_space,
    hash_words,
    term_sizes,
)
from mealmile.llm.quotes import NgramIndex
from mealmile.sources.literal import literal_frame
from mealmile.sources.storage import release

# Bytes of benchmark text per latent space. Larger benchmarks are searched one shard at a time.
MAX_BENCHMARK_BYTES = 2**21

PART_WORDS, CLOZE_WORDS = 64, 4

# Number of letters that one word is equivalent to in scripts without spaces.
_LETTERS_PER_WORD = 5

_COSINES_PER_BLOCK = 2**18

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "verbatim_words": pa.int64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class MatchCriteria:
    """Parameters for candidate retrieval and thresholds for confirming a match."""

    rank: int = 128
    min_cosine: float = 0.45
    min_shared_weight: float = 0.35
    min_words: int = 8
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    verbatim_words: int = 13
    min_letters: int = 20
    min_letters_alone: int = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    answer: str | None = None,
    benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return one row per matching (`doc_id`, `item_id`) pair.

    `first_word` and `last_word` are the zero-based bounds of the match. `cosine`, `overlap`,
    `verbatim_words` and `has_answer` are the match metrics. `answer` names a `benchmark` column.
    """
    answer_col = (
        (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")
    )
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), "text", answer_col
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws("", "text", "answer")) + 8)
        ).first()[0]
        or 0
    )
    num_shards = -(-total_bytes // benchmark_bytes)
    num_skipped = 0
    match_dfs = [
        literal_frame(documents.sparkSession, [], from_arrow_schema(_MATCH_SCHEMA))
    ]
    for shard_id in range(num_shards):
        shard_df = items_df.where(
            F.pmod(F.xxhash64(*items_df.columns), num_shards) == shard_id
        )
        index = _BenchmarkIndex(shard_df.orderBy(*items_df.columns).toArrow(), criteria)
        num_skipped += index.skipped
        if index.parts:
            match_dfs.append(_search_corpus(documents, index))
    if num_skipped:
        reason = f"fewer than {criteria.min_letters_alone} letters or digits"
        warnings.warn(
            f"{num_skipped} benchmark items were skipped: they have {reason}",
            stacklevel=2,
        )
    return reduce(DataFrame.union, match_dfs)


def flag_documents(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document's `contaminated` flag, matched `item_ids` and maximum `overlap`."""
    summary_df = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return attach(documents.select("doc_id"), summary_df, "doc_id", "left").select(
        "doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Drop the rows that match any benchmark item, preserving all columns."""
    join_key = unique_column_name(documents, "row_hash")
    row_hash = F.xxhash64("doc_id", "text")
    keyed_df = documents.select(row_hash.alias("doc_id"), "text")
    contaminated_df = find_contamination(keyed_df, benchmark, criteria).select(
        F.col("doc_id").alias(join_key)
    )
    clean_df = attach(
        documents.withColumn(join_key, row_hash), contaminated_df, join_key, "left_anti"
    )
    return clean_df.select(*map(quote_identifier, documents.columns))


class Alignment(NamedTuple):
    """LCS positions in an item and a text, and the length of their longest contiguous match."""

    in_item: list[int]
    in_text: list[int]
    longest_run: float


def align(
    item: np.ndarray, text: np.ndarray, sizes: np.ndarray | None = None
) -> Alignment:
    """Compute an LCS of two term sequences. Run lengths are weighted by the item's `sizes`."""
    match_matrix = item[:, None] == text
    lcs_lengths, run_lengths = np.zeros((2, len(item) + 1, len(text) + 1), np.int16)
    for row, matches in enumerate(match_matrix):
        extended = np.maximum(lcs_lengths[row, 1:], lcs_lengths[row, :-1] + matches)
        lcs_lengths[row + 1, 1:] = np.maximum.accumulate(extended)
        run_lengths[row + 1, 1:] = (run_lengths[row, :-1] + 1) * matches
    item_positions = []
    text_positions = []
    column = len(text)
    for row in range(len(item), 0, -1):
        if lcs_lengths[row, column] > lcs_lengths[row - 1, column]:
            column = int(lcs_lengths[row].searchsorted(lcs_lengths[row, column])) - 1
            item_positions.append(row - 1)
            text_positions.append(column)
    ends = np.arange(len(item) + 1)
    prefix_sums = ends if sizes is None else np.append(0, sizes.cumsum())
    longest_run = (prefix_sums - prefix_sums[ends - run_lengths.max(axis=1)]).max()
    return Alignment(item_positions[::-1], text_positions[::-1], float(longest_run))


class _ItemPart(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    answer: np.ndarray
    only_whole: bool
    only_alone: bool


class _BenchmarkIndex:
    """Benchmark vocabulary and items, split into parts for alignment and passages for retrieval."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria):
        texts, answers = (
            hash_words(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self.criteria = criteria
        self.vocabulary = pd.Index(np.union1d(texts.hashes, answers.hashes))
        texts, answers = (
            np.split(self.vocabulary.get_indexer(words.hashes), words.offsets[1:-1])
            for words in (texts, answers)
        )
        self.sizes = term_sizes(self.vocabulary)
        letter_counts = (
            pc.count_substring_regex(items["text"], r"[\pL\pM\pN]")
            .fill_null(0)
            .to_pylist()
        )
        prepared_items = map(
            self._item, items["item_id"].to_pylist(), texts, answers, letter_counts
        )
        self.items = [item for item in prepared_items if item]
        self.skipped = len(items) - len(self.items)
        self.parts = [
            item._replace(terms=part)
            for item in self.items
            for part in np.array_split(item.terms, -(-len(item.terms) // PART_WORDS))
        ]
        self.origins = [
            (part, max(0, min(start, len(part.terms) - BLOCK_WORDS)))
            for part in self.parts
            for start in range(0, len(part.terms), BLOCK_WORDS)
        ]
        terms = np.full((len(self.origins), BLOCK_WORDS), OOV_TERM, np.int32)
        for row, (part, start) in zip(terms, self.origins):
            row[: len(part.terms)] = part.terms[start : start + BLOCK_WORDS]
        self.passages = Blocks(terms, np.arange(len(terms) + 1))

    def _item(
        self,
        item_id: int | None,
        terms: np.ndarray,
        answer: np.ndarray,
        num_letters: float,
    ) -> _ItemPart | None:
        """Return the whole item as one part, or None if it is short enough to match by chance."""
        sizes, criteria = self.sizes[terms], self.criteria
        num_letters += (_LETTERS_PER_WORD * sizes[sizes < 1] - 1).sum()
        is_short = sizes.sum() < criteria.min_words
        if not len(terms) or (is_short and num_letters < criteria.min_letters_alone):
            return None
        if not len(answer):
            answer = terms[sizes[::-1].cumsum()[::-1] <= CLOZE_WORDS]
        return _ItemPart(
            item_id,
            terms,
            answer,
            is_short,
            is_short and num_letters < criteria.min_letters,
        )


class _Candidate(NamedTuple):
    """A corpus passage (by first block), a benchmark passage and any known verbatim run length."""

    block: int
    passage: int
    cosine: float
    known_run: float = 0


class _Searcher:
    """Retrieves and verifies candidate matches within a Spark task."""

    def __init__(self, benchmark: _BenchmarkIndex, space: LatentSpace):
        self.origins = benchmark.origins
        self.criteria = benchmark.criteria
        self.space = space
        self.vectors = space.embed(benchmark.passages).T.copy()
        self.terms = benchmark.passages.distinct_terms()
        weights = space.weights[self.terms].astype(np.float32)
        self.weight_shares = weights / weights.sum(axis=1, keepdims=True)
        self.items = benchmark.items
        self.sizes = benchmark.sizes
        self.only_whole = np.array([part.only_whole for part, _ in self.origins])
        lengths = np.array([len(item.terms) for item in self.items])
        ngram_sizes = np.minimum(
            lengths, min(self.criteria.min_words, self.criteria.verbatim_words)
        )
        self.indexes = []
        for ngram_size in np.unique(ngram_sizes).tolist():
            item_indices = np.flatnonzero(ngram_sizes == ngram_size)
            index = NgramIndex(
                [self.items[item_idx].terms for item_idx in item_indices], ngram_size
            )
            self.indexes.append((item_indices, index))
        # Start offsets of the items, parts and passages within the concatenation of all items.
        self.item_starts = arrays.lengths_to_offsets(lengths)[:-1]
        lengths = np.array([len(part.terms) for part in benchmark.parts])
        self.part_starts = arrays.lengths_to_offsets(lengths)[:-1]
        self.passage_starts = np.repeat(self.part_starts, -(-lengths // BLOCK_WORDS))
        self.passage_starts += [start for _, start in self.origins]

    def close_passages(
        self, blocks: Blocks, vectors: np.ndarray
    ) -> Iterator[_Candidate]:
        """Yield passage pairs that meet the cosine similarity and shared term weight thresholds."""
        num_passages = len(self.origins)
        window_terms = np.hstack(
            [blocks.terms, np.roll(blocks.terms, -1, axis=0)]
        ).T.copy()
        batch_size = max(32, _COSINES_PER_BLOCK // num_passages)
        for start in range(0, len(vectors), batch_size):
            cosines = (vectors[start : start + batch_size] @ self.vectors).ravel()
            hits = np.flatnonzero(cosines >= self.criteria.min_cosine)
            block, passage = np.divmod(start * num_passages + hits, num_passages)
            benchmark_terms = self.terms[passage].T.copy()
            corpus_terms = window_terms.take(block, axis=1)
            is_shared = (benchmark_terms == corpus_terms[:, None]).any(axis=0)
            shared_weight = np.einsum(
                "ij,ji->i", self.weight_shares[passage], is_shared
            )
            mask = (
                shared_weight >= self.criteria.min_shared_weight
            ) & ~self.only_whole[passage]
            columns = (
                block[mask].tolist(),
                passage[mask].tolist(),
                cosines[hits[mask]].tolist(),
            )
            yield from map(_Candidate, *columns)

    def quoted_passages(
        self, blocks: Blocks, vectors: np.ndarray, term_counts: list[int]
    ) -> Iterator[_Candidate]:
        """For each verbatim match, yield one candidate per item part that it overlaps."""
        exact_matches = (
            (item_indices[match.source], match)
            for item_indices, index in self.indexes
            for match in index.find(blocks)
        )
        for item_idx, match in exact_matches:
            item = self.items[item_idx]
            match_start = self.item_starts[item_idx] + match.start
            if item.only_whole and match.length < len(item.terms):
                continue
            if item.only_alone and match.length < term_counts[match.row]:
                continue
            run_length = float(
                self.sizes[item.terms[match.start : match.start + match.length]].sum()
            )
            low, high = self.part_starts.searchsorted(
                [match_start + 1, match_start + match.length]
            )
            for position in (match_start, *self.part_starts[low:high]):
                passage = self.passage_starts.searchsorted(position, "right") - 1
                word_idx = max(
                    0, match.word + self.passage_starts[passage] - match_start
                )
                block = blocks.offsets[match.row] + word_idx // BLOCK_WORDS
                cosine = float(vectors[block] @ self.vectors[:, passage])
                yield _Candidate(block, passage, cosine, run_length)

    def judge(
        self, text: np.ndarray, word_idx: int, passage: int, known_run: float
    ) -> dict | None:
        """Return match metrics if the passage's item part matches near `word_idx`, else None."""
        (part, words_before), criteria = self.origins[passage], self.criteria
        words_after = max(0, len(part.terms) - words_before - BLOCK_WORDS)
        start = max(0, word_idx - 3 * words_before // 2 - BLOCK_WORDS // 2)
        stop = word_idx + 3 * words_after // 2 + 5 * BLOCK_WORDS // 2
        window = text[start:stop]
        weights = self.space.weights[part.terms]
        sizes = self.sizes[part.terms]
        term_scores = (sizes / sizes.sum() + weights / weights.sum()) / 2
        item_positions, text_positions, run_length = align(part.terms, window, sizes)
        run_length = max(run_length, known_run)
        if (
            max(sizes[item_positions].sum(), run_length) < criteria.min_words
            and not part.only_whole
        ):
            return None
        overlap = round(term_scores[item_positions].sum(), 6)
        has_answer = _contains_phrase(
            text[start : stop + BLOCK_WORDS + len(part.answer)], part.answer
        )
        threshold = (
            criteria.min_overlap_with_answer if has_answer else criteria.min_overlap
        )
        if overlap < threshold and run_length < criteria.verbatim_words:
            return None
        return {
            "first_word": start + text_positions[0],
            "last_word": start + text_positions[-1],
            "overlap": overlap,
            "verbatim_words": int(run_length),
            "has_answer": has_answer,
        }

    def matches(
        self, doc_ids: list[int | None], blocks: Blocks, term_counts: list[int]
    ) -> list[dict]:
        """Return the highest-overlap match for each (document, item) pair."""
        best_matches = {}
        vectors = self.space.embed(blocks)
        for block, passage, cosine, known_run in chain(
            self.close_passages(blocks, vectors),
            self.quoted_passages(blocks, vectors, term_counts),
        ):
            row = blocks.offsets.searchsorted(block, "right") - 1
            item_id = self.origins[passage][0].item_id
            best_overlap = best_matches.get((row, item_id), {"overlap": 0})["overlap"]
            if best_overlap == 1:
                continue
            start, stop = blocks.offsets[row : row + 2]
            text = blocks.terms[start:stop].ravel()
            metrics = self.judge(
                text, (block - start) * BLOCK_WORDS, passage, known_run
            )
            if metrics and metrics["overlap"] > best_overlap:
                pair = {"doc_id": doc_ids[row], "item_id": item_id, "cosine": cosine}
                best_matches[row, item_id] = pair | metrics
        return list(best_matches.values())


def _contains_phrase(text: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.flatnonzero(text == phrase[0])
    return any(
        np.array_equal(text[start : start + len(phrase)], phrase) for start in starts
    )


def _search_corpus(documents: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Search for one benchmark shard, encoding the corpus once for both the SVD and the search."""
    spark = documents.sparkSession
    encode_terms = partial(
        _encode_term_batches, vocabulary=broadcast_model(spark, benchmark.vocabulary)
    )
    schema = "doc_id bigint, terms binary, n_terms bigint"
    corpus_df = settle(sanitize_texts(documents).mapInArrow(encode_terms, schema))
    space = fit_latent_space(
        corpus_df,
        benchmark.passages,
        len(benchmark.vocabulary),
        benchmark.criteria.rank,
    )
    search = partial(
        _search_batches, searcher=broadcast_model(spark, _Searcher(benchmark, space))
    )
    matches_df = settle(corpus_df.mapInArrow(search, from_arrow_schema(_MATCH_SCHEMA)))
    release(corpus_df)
    return matches_df


def _encode_term_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        words = hash_words(batch["text"])
        terms = Blocks.of_words(words, vocabulary.value).to_arrow()
        term_counts = np.diff(words.offsets)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "terms": terms, "n_terms": term_counts}
        )


def _search_batches(
    batches: Iterator[pa.RecordBatch], searcher: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in arrays.text_chunk_bounds(batch["terms"]):
            doc_ids, terms, term_counts = batch[start:stop].columns
            blocks = Blocks.from_arrow(terms)
            if matches := searcher.value.matches(
                doc_ids.to_pylist(), blocks, term_counts.to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)
