"""Tests for WARC archives. All pages and records are synthetic; some are deliberately corrupt."""

import gzip
import hashlib
import json
import random
import zlib

import pytest

from mealmile.llm import queries, warc
from tests.building import create_df, read_stored_table, collect_sorted_tuples
from tests.llm.corpora import collect_by_id

WARC_DATE = "2025-01-02T03:04:05Z"
LARGE_HTML = "<p>é</p>" * 200


def split_gzip_members(data):
    """Return the offset, compressed length and decompressed content of each gzip member."""
    members, offset = [], 0
    while offset < len(data):
        decompressor = zlib.decompressobj(31)
        content = decompressor.decompress(data[offset:])
        length = len(data) - offset - len(decompressor.unused_data)
        members.append((offset, length, content))
        offset += length
    return members


def build_warc_record(record_type, block, extra_headers=""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}CONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def round_trip(spark, pages_df, folder):
    warc.write_archives(pages_df, str(folder / "whole"), WARC_DATE)
    warc.normalise_archives(spark, str(folder / "whole"), str(folder / "by record+1"))
    return warc.read_records(warc.read_index(spark, str(folder / "by record+1")))


def build_expected_rows(pages):
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    rows = []
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1000 and max_id_by_payload[payload] != page_id
        type_and_ref = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return sorted(rows, key=repr)


def test_edge_case_pages_round_trip(strained_spark, tmp_path):
    htmls = [
        LARGE_HTML,
        None,
        "",
        LARGE_HTML,
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        LARGE_HTML,
    ]
    htmls += ["\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0", "long 😀 " * 500_000]
    urls = [None, "", "http://example.com/a b\r\nWARC-Type: forged"] * 4
    rows = [
        (i - 2, url, html, 7, 7, 7) for i, (url, html) in enumerate(zip(urls, htmls))
    ]
    schema = "page_id bigint, url string, html string, payload int, refers_to int, digest int"
    null_id_row = (None, "u", "no id", 7, 7, 7)
    records_df = round_trip(
        strained_spark,
        create_df(strained_spark, schema, *rows, rows[0], null_id_row),
        tmp_path,
    )
    assert collect_sorted_tuples(
        warc.describe_pages(records_df)
    ) == build_expected_rows((row[0], row[2]) for row in rows)
    for page_id, record in collect_by_id(records_df, "page_id").items():
        payload = (htmls[page_id + 2] or "").encode()
        assert record.payload == (payload if record.record_type == "response" else b"")
        assert record.stated_digest == f"sha1:{hashlib.sha1(payload).hexdigest()}"
    assert {
        len(split_gzip_members(path.read_bytes()))
        for path in (tmp_path / "whole").iterdir()
    } == {1}


def test_empty_input_returns_no_records(spark, tmp_path):
    empty_df = create_df(spark, "page_id bigint, url string, html string")
    assert warc.describe_pages(round_trip(spark, empty_df, tmp_path)).collect() == []


@pytest.mark.parametrize(
    "cuts", [[], [10, 300, 2_000_000]], ids=["one stream", "stray members"]
)
def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path, cuts):
    records = [
        build_warc_record("warcinfo", b""),
        build_warc_record(
            "resource",
            random.Random(1).randbytes(3_000_000),
            "WARC-Target-URI: a\r\n\tb\r\n",
        ),
        build_warc_record("resource", build_warc_record("nested", b"inner")),
    ]
    stream = b"".join(records)
    chunks = [stream[start:end] for start, end in zip([0, *cuts], [*cuts, None])]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, chunks)))
    target_dir = tmp_path / "out"
    [report] = warc.normalise_archives(spark, str(tmp_path), str(target_dir)).collect()

    rewritten = (target_dir / "crawl.warc.gz").read_bytes()
    index_entries = map(
        json.loads, (target_dir / "crawl.warc.gz.idx").read_text().splitlines()
    )
    expected_members = [
        (entry["offset"], entry["length"], data)
        for entry, data in zip(index_entries, records)
    ]
    assert split_gzip_members(rewritten) == expected_members
    assert (report.records, report.bytes) == (3, len(rewritten))
    last_entry_df = warc.read_index(spark, str(target_dir)).filter(
        f"offset = {expected_members[2][0]}"
    )
    assert warc.read_records(last_entry_df).first().payload == build_warc_record(
        "nested", b"inner"
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(tmp_path), str(target_dir))


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(build_warc_record("resource", b"abc" * 99))[:-12],
        gzip.compress(build_warc_record("resource", b"abc" * 99)[:-40]),
        gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n"),
        gzip.compress(b"not an archive"),
    ],
    ids=["cut stream", "cut record", "no length", "no header"],
)
def test_rejects_corrupt_archive(spark, tmp_path, damaged):
    (tmp_path / "bad.warc.gz").write_bytes(damaged)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list((tmp_path / "out").glob("bad*"))


def test_query_returns_metadata_for_every_page(spark, data_dir):
    pages = (
        read_stored_table(spark, data_dir, "pages").select("page_id", "html").collect()
    )
    assert collect_sorted_tuples(
        queries.archive_pages(spark, data_dir)
    ) == build_expected_rows(pages)
