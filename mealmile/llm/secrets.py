"""Secret detection and redaction using only built-in Spark SQL functions.

Each rule's regex is compiled to a trigram query, which selects candidate documents from the index.
The regex itself runs only on those candidates. A rule with no required trigrams, such as a run of
hexadecimal digits, scans every document.

Positions are 0-based code point offsets, and ends are exclusive. Null or empty text has no secrets.
Each row is processed independently, regardless of its id, and keeps its other columns.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.functions.text import quote_identifier
from mealmile.llm import trigrams
from mealmile.llm.expressions import let, prefix_scan
from mealmile.llm.frames import attach, unique_column_name


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. The regex must behave the same in Java and Python.

    Matches are leftmost and non-overlapping. `secret_group` is the capture group to redact and must
    end where the match ends. A match is dropped if that group is under `min_length` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"The pattern of {self.kind} matches the empty text")


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]{10,}",
    ),
    Rule("bearer", r"Bearer +([A-Za-z0-9._~+/=-]{24,})", secret_group=1),
    Rule(
        "url_password",
        r"://[A-Za-z0-9._%-]+:([A-Za-z0-9._%!$&*+=~-]+)(?=@)",
        secret_group=1,
    ),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, sorted by start position and then by rule order.

    Each secret has the `start` and `end` of the match, its `rule` index, its `kind`, and the
    `secret_start` of the part to redact. `index` is an optional precomputed `trigrams.build_index`
    of the same documents.
    """
    scanned_df, secrets_col = _scan(
        documents.select("doc_id", "text"), rules, index, keep_texts=False
    )
    return scanned_df.select("doc_id", secrets_col.alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret with `marker`. Overlapping or adjacent secrets share one marker.

    `length_column` is an optional character count column to adjust by the change in text length.
    """
    scanned_df, secrets_col = _scan(documents, rules, index, keep_texts=True)
    text = F.col("text")
    redacted_col = unique_column_name(scanned_df, "redacted")
    scanned_df = scanned_df.withColumn(
        redacted_col,
        let(secrets_col, lambda secrets: _redact_text(text, secrets, marker)),
    )
    if length_column:
        scanned_df = scanned_df.withColumn(
            length_column,
            F.col(length_column) + F.length(redacted_col) - F.length(text),
        )
    return scanned_df.withColumn("text", F.col(redacted_col)).select(
        *map(quote_identifier, documents.columns)
    )


def _scan(
    documents: DataFrame,
    rules: Sequence[Rule],
    index: DataFrame | None,
    keep_texts: bool,
) -> tuple[DataFrame, Column]:
    """Return the rows joined to their candidate bitmaps, and an expression for the verified matches.

    The join shuffles the rows. Unless `keep_texts` is set, rules with no trigram query are evaluated
    before the join, and only texts that could be index candidates are included in the shuffle.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigrams.regex_to_query(rule.pattern))
    }
    index = trigrams.build_index(documents) if index is None else index
    block_col = unique_column_name(documents, "block")
    bitmaps_col = unique_column_name(documents, "candidates")
    candidates_df = trigrams.search_index(index, list(queries.values())).toDF(
        block_col, bitmaps_col
    )
    df = documents.withColumn(block_col, trigrams.document_block())

    def match_rule(number: int, rule: Rule) -> Column:
        has_match = F.col("text").rlike(rule.pattern)
        if rule in queries:
            bitmap = F.col(bitmaps_col)[list(queries).index(rule)]
            is_candidate = (
                F.coalesce(bitmap, F.lit(0)).bitwiseAND(trigrams.document_bit()) != 0
            )
            has_match = is_candidate & has_match
        return F.when(
            has_match, _find_rule_matches(F.col("text"), number, rule)
        ).otherwise(F.array())

    spans = [match_rule(*indexed_rule) for indexed_rule in enumerate(rules)]
    if not keep_texts:
        for number, rule in enumerate(rules):
            if rule not in queries:
                spans_col = unique_column_name(df, "spans")
                df, spans[number] = df.withColumn(spans_col, spans[number]), F.col(
                    spans_col
                )
        needs_text = trigrams.matches_trigram_queries(list(queries.values()))
        df = df.withColumn("text", F.when(needs_text, F.col("text")))
    return attach(df, candidates_df, block_col, "left"), F.sort_array(F.concat(*spans))


def _find_rule_matches(text: Column, number: int, rule: Rule) -> Column:
    """Return a rule's match spans. End offsets are the prefix sums of the gap and match lengths."""

    def group_lengths(group: int) -> Column:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), group)
        return F.transform(matches, lambda match: F.length(match))

    def build_spans(parts: Column) -> Column:
        ends = prefix_scan(
            F.transform(parts, lambda part: F.length(part.gap) + part.whole)
        )
        return F.zip_with(parts, ends, to_span)

    def to_span(part: Column, end: Column) -> Column:
        span = F.struct(
            (end - part.whole).alias("start"),
            F.lit(number).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            end.alias("end"),
            (end - part.secret).alias("secret_start"),
        )
        return F.when(part.secret >= rule.min_length, span)

    parts = F.arrays_zip(
        F.split(text, rule.pattern), group_lengths(0), group_lengths(rule.secret_group)
    )
    parts = parts.cast("array<struct<gap:string,whole:int,secret:int>>")
    return F.array_compact(let(parts, build_spans))


def _redact_text(text: Column, secrets: Column, marker: str) -> Column:
    """Join the text before, between and after the secrets, using `marker` as the separator."""
    spans = F.transform(
        secrets, lambda secret: F.array(secret.secret_start, secret.end)
    )
    # Empty sentinel spans just outside the text let its prefix and suffix be handled as normal gaps.
    start_sentinel = F.array_repeat(F.lit(-1), 2)
    end_sentinel = F.array_repeat(F.length(text) + 1, 2)

    def find_gaps(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(sorted_spans, lambda span: span[1]), F.greatest
        )
        gaps = F.transform(
            max_ends, lambda end, i: F.array(end, F.get(sorted_spans, i + 1)[0])
        )
        return F.filter(gaps, lambda gap: gap[0] < gap[1])

    def extract_gap_texts(characters: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            start = F.greatest(gap[0], F.lit(0))
            return F.array_join(F.slice(characters, start + 1, gap[1] - start), "")

        return F.transform(
            let(
                F.sort_array(F.concat(spans, F.array(start_sentinel, end_sentinel))),
                find_gaps,
            ),
            slice_gap,
        )

    redacted = F.array_join(let(F.split(text, ""), extract_gap_texts), marker)
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)
