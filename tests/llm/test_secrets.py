"""Tests for secret scanning, checked against Python's `re` module. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mealmile.llm import queries, secrets, trigrams
from mealmile.llm.frames import attach
from tests.building import column, read_stored_table, collect_sorted_tuples
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS = [
    None,
    "",
    "ab",
    f'😀 é token = "{HEX}" 😀 {ACCESS}',
    "PassWord':  'abc.def' API_KEY=12345",
]
TEXTS += [
    "secret:token:abcdefg apikey=abcdef",
    f"{HEX[:23]} {HEX[:24]} {ACCESS[:19]} {HEX.upper()}",
]
TEXTS += [
    f"passwd={ACCESS}{HEX}",
    f"{HEX}{ACCESS}",
    "toKen=abcdef ſecret=abcdef İtoken=abcdef",
]
TEXTS += [
    "tok oke ken = abcdefgh",
    f"ghp_{'x' * 36} ftp://me:made-up@example.com Bearer {'y' * 30}",
]
TEXTS += [
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
]


def reference_scan(text):
    return sorted(
        (
            match.start(),
            rule_index,
            rule.kind,
            match.end(),
            match.start(rule.secret_group),
        )
        for rule_index, rule in enumerate(secrets.RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    )


def reference_redact(text):
    secret_positions = {
        pos for *_, end, start in reference_scan(text) for pos in range(start, end)
    }
    masked = "".join(
        "\0" if i in secret_positions else char for i, char in enumerate(text or "")
    )
    return text and re.sub("\0+", "[REDACTED]", masked)


def matches_query(text, query):
    term_matches = (
        term in text if isinstance(term, str) else matches_query(text, term)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_regex_to_query_extracts_required_trigrams():
    assert trigrams.regex_to_query("AKIA[A-Z0-9]{16}") == (True, ("aki", "kia"))
    assert trigrams.regex_to_query("x(abc|de)f+").trigrams() == {"xab", "abc", "xde"}
    assert not matches_query("api key", trigrams.regex_to_query("api_?key"))
    for pattern in ("[0-9a-f]{24,}", "abc|d", "(abc)*", "a.c", "[^a]bc", "éab"):
        assert trigrams.regex_to_query(pattern) is None
    assert [
        rule.kind for rule in secrets.RULES if not trigrams.regex_to_query(rule.pattern)
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", "é", r"\d"]
    ),
    lambda part: st.builds("{}{}".format, part, part)
    | st.builds("({}|{})".format, part, part)
    | st.builds(
        "({}){}".format, part, st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"])
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    query = trigrams.regex_to_query(pattern)
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    assert query is None or matches_query(text.lower(), query)


def test_scans_and_redacts_edge_case_rows(strained_spark):
    long_text = (
        f"{generate_text(random.Random(1), 100_000)} "
        + f"é {HEX} secret: abcdef " * 5000
    )
    rows = [((i - 4) * 37, text) for i, text in enumerate([*TEXTS, long_text])]
    rows += [rows[3], (0, "clean"), (None, TEXTS[3]), (None, None)]
    docs_df = create_documents_df(
        strained_spark, rows, "block", "Candidates", "secrets", "bit", "a.b"
    )
    findings = secrets.find_secrets(docs_df).collect()
    assert sorted(
        ((i, list(map(tuple, spans))) for i, spans in findings), key=repr
    ) == sorted(((i, reference_scan(text)) for i, text in rows), key=repr)
    redacted_df = secrets.redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == sorted(
        ((i, reference_redact(t)) for i, t in rows), key=repr
    )


def test_stored_index_determines_scan_candidates(spark, output_dir):
    docs_df = create_documents_df(spark, TEXTS)
    rules = secrets.BASE_RULES
    trigrams.build_index(docs_df).write.parquet(output_dir)
    index_df = spark.read.parquet(output_dir)
    findings_df = secrets.find_secrets(docs_df, rules, index_df)
    assert collect_sorted_tuples(findings_df) == collect_sorted_tuples(
        secrets.find_secrets(docs_df, rules)
    )
    partial_findings = collect_by_id(
        secrets.find_secrets(docs_df, rules, index_df.where("trigram != 'kia'"))
    )
    assert [span.kind for span in partial_findings[3].secrets] == ["assign", "hex"]


def test_only_potential_index_matches_are_shuffled(spark, monkeypatch):
    shuffled_texts = []

    def attach_spy(df, *args):
        shuffled_texts.extend(column(df, "text"))
        return attach(df, *args)

    monkeypatch.setattr(secrets, "attach", attach_spy)
    rows = [
        (1, ACCESS),
        (1, "clean"),
        (2, HEX),
        (3, ""),
        (4, None),
        (None, HEX),
        (None, ACCESS),
    ]
    findings = secrets.find_secrets(create_documents_df(spark, rows)).collect()
    assert [text for text in shuffled_texts if text is not None] == [ACCESS, ACCESS]
    assert sorted(
        ((i, list(map(tuple, spans))) for i, spans in findings), key=repr
    ) == sorted(((i, reference_scan(text)) for i, text in rows), key=repr)


def test_finds_secret_between_invalid_utf8_bytes(spark):
    # Synthetic input with deliberately invalid UTF-8.
    invalid_utf8_hex = (b"\xe2\x82" + ACCESS.encode() + b"\xf0").hex()
    docs_df = spark.sql(
        f"SELECT 1L AS doc_id, CAST(X'{invalid_utf8_hex}' AS STRING) AS text"
    )
    assert [span.kind for span in secrets.find_secrets(docs_df).first().secrets] == [
        "access"
    ]


def test_rules_without_trigrams_and_empty_tables(spark):
    findings = collect_by_id(
        secrets.find_secrets(create_documents_df(spark, TEXTS), secrets.BASE_RULES[2:])
    )
    assert [(span.start, span.end) for span in findings[3].secrets] == [(13, 45)]
    assert secrets.redact_secrets(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        secrets.Rule("anything", "a*")


def test_query_finds_base_rule_spans_without_python_udfs(spark, data_dir):
    base_rules = {
        "assign": (secrets.BASE_RULES[0].pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    result_df = queries.secret_spans(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    findings = collect_by_id(result_df)
    for doc_id, row in collect_by_id(
        read_stored_table(spark, data_dir, "documents")
    ).items():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                base_rules.items()
            )
            for match in re.finditer(pattern, row.text, re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        all_spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, _, kind, end, _ in reference_scan(row.text)
        )
        assert findings[doc_id] == (doc_id, *counts, digest, all_spans)
