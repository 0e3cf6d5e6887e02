"""An inverted trigram index, and compilation of regular expressions to Boolean trigram queries.

A text can only match `api_?key` if it contains `api`, `pik`, `ike` and `key`, or all the trigrams
of `api_key` (Cox, 2012). For each trigram and each block of 64 document ids, the index stores a
bitmap of the documents that contain it, so a query takes a few bitwise operations per block.
Trigrams are lowercase ASCII. Queries never produce false negatives.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.llm.expressions import let

# A subpattern that matches more exact strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 16

_BLOCK_BITS = 6


class Query(NamedTuple):
    """An AND (if `needs_all`) or OR of `terms`. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of a block's matching documents, given a trigram-to-bitmap map."""
        bitmaps = [
            (
                F.coalesce(postings[term], F.lit(0))
                if isinstance(term, str)
                else term.bitmap(postings)
            )
            for term in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )

    def holds_for(self, lower_text: Column) -> Column:
        """Return whether a lowercased text satisfies the query."""
        conditions = [
            (
                lower_text.contains(term)
                if isinstance(term, str)
                else term.holds_for(lower_text)
            )
            for term in self.terms
        ]
        return reduce(and_ if self.needs_all else or_, conditions)


def regex_to_query(pattern: str) -> Query | None:
    """Return a query that every match of `pattern` satisfies, or None if no trigram is required."""
    return _to_query(_analyse(_parser.parse(pattern)))


def build_index(documents: DataFrame) -> DataFrame:
    """Build the postings for all texts: `trigram`, `block` and a `documents` bitmap.

    Persist the index for repeated searches. If it is searched directly, Spark pushes the trigram
    filter below the aggregation and builds only the postings that the queries need.
    """
    normalized_text = F.lower(F.regexp_replace("text", r"[^\x00-\x7F]+", "\x7f")).cast(
        "binary"
    )
    texts_df = documents.filter(F.octet_length("text") >= 3).select(
        document_block().alias("block"),
        document_bit().alias("bit"),
        normalized_text.alias("letters"),
    )
    positions = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("letters") - 2, F.lit(1)))
    )
    trigram = F.substring("letters", F.col("place"), 3).cast("string").alias("trigram")
    occurrences_df = texts_df.withColumn("place", positions).select(
        trigram, "block", "bit"
    )
    return occurrences_df.groupBy("trigram", "block").agg(
        F.bit_or("bit").alias("documents")
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` that has any candidates, with one `candidates` bitmap per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))
    blocks_df = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("map"))
    )
    bitmaps = F.array(*(query.bitmap(F.col("map")) for query in queries)).cast(
        "array<bigint>"
    )
    candidates_df = blocks_df.select("block", bitmaps.alias("candidates"))
    return candidates_df.filter(F.exists("candidates", lambda bitmap: bitmap != 0))


def matches_trigram_queries(queries: Sequence[Query]) -> Column:
    """Return whether a row's own text has the trigrams to be a `search_index` candidate."""

    def satisfies_any(lower_text: Column) -> Column:
        return reduce(
            or_, (query.holds_for(lower_text) for query in queries), F.lit(False)
        )

    # Preserve every indexed ASCII trigram, even in locales that lowercase I to a dotless i.
    return let(F.replace(F.lower("text"), F.lit("\u0131"), F.lit("i")), satisfies_any)


def document_block() -> Column:
    """Return a row's block id. Rows with a null `doc_id` are keyed by the hash of their text."""
    return F.shiftright(_document_key(), _BLOCK_BITS)


def document_bit() -> Column:
    """Return the bit mask that identifies a row in its block's bitmaps."""
    bit_index = _document_key().bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))


# Analysis result for a subpattern: the exact strings it matches, a query, or None if unconstrained.
_RegexInfo = frozenset[str] | Query | None


def _combine_queries(needs_all: bool, queries: Iterable[Query | None]) -> Query | None:
    queries = list(dict.fromkeys(queries))
    terms = tuple(query for query in queries if query)
    if not terms or (not needs_all and None in queries):
        return None
    return terms[0] if len(terms) == 1 else Query(needs_all, terms)


def _to_query(knowledge: _RegexInfo) -> Query | None:
    if not isinstance(knowledge, frozenset):
        return knowledge
    trigram_groups = (
        tuple(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(knowledge)
    )
    return _combine_queries(
        False,
        (Query(True, trigrams) if trigrams else None for trigrams in trigram_groups),
    )


def _alternate(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        if len(exact_strings := frozenset().union(*branches)) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _combine_queries(False, map(_to_query, branches))


def _concatenate(parts: Iterable[_RegexInfo]) -> _RegexInfo:
    conjuncts, exact_strings = [], frozenset([""])
    for part in parts:
        if not isinstance(part, frozenset):
            conjuncts += [exact_strings, part]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = frozenset(map("".join, product(exact_strings, part)))
    return (
        _combine_queries(True, map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse(nodes: Iterable[tuple]) -> _RegexInfo:
    return _concatenate(_analyse_node(str(opcode), value) for opcode, value in nodes)


def _analyse_node(opcode: str, value) -> _RegexInfo:
    match opcode:
        case "LITERAL":
            return frozenset([chr(value).lower()]) if value < 128 else None
        case "RANGE" if value[1] - value[0] < MAX_EXACT_STRINGS:
            return _alternate(
                [_analyse_node("LITERAL", c) for c in range(value[0], value[1] + 1)]
            )
        case "IN":
            return _alternate([_analyse([member]) for member in value])
        case "BRANCH":
            return _alternate([_analyse(branch) for branch in value[1]])
        case "SUBPATTERN":
            return _analyse(value[-1])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body_info = *value[:2], _analyse(value[2])
            if (min_count, max_count) == (0, 1):
                return _alternate([body_info, frozenset([""])])
            return _concatenate(
                [body_info] * min(min_count, 3)
                + ([] if min_count == max_count <= 3 else [None])
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return frozenset([""])
    return None
