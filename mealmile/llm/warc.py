"""Write WARC 1.1 archives, normalise them to per-record gzip, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. `normalise_archives` decompresses the stream once, writes each record as a separate gzip
member and adds a sidecar index. Any record can then be fetched with a single range read.

A page without html gets an empty payload, and a page without a url gets no target URI. Pages with
a null id are dropped, and duplicate ids are resolved by keeping the greatest html value. Other
columns are ignored. Empty input produces no files.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mealmile.llm.files import (
    create_file_atomically,
    list_files,
    prepare_output_folder,
    open_file,
)
from mealmile.llm.frames import attach, deduplicate_by_id, settle, materialize_result
from mealmile.operators.joins import lookup_join
from mealmile.sources.storage import exists

ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension header fields for the page id and, on a revisit, the page id of the original response.
PAGE_FIELD = "WARC-Page-ID"
REFERS_FIELD = "WARC-Refers-To-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**20

_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@materialize_result
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str,
    min_revisit_bytes: int = 1000,
    compression_level: int = 1,
) -> DataFrame:
    """Write a record for each `page_id`, `url` and `html`; return each file's `path` and `records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is stored as the response and the others as revisit records. Each file is a single gzip
    stream, the cheapest format to write and transfer. `captured_at` is an ISO 8601 UTC timestamp.
    """
    folder = prepare_output_folder(pages.sparkSession, folder)
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = settle(
        large_pages.select("page_id", F.sha2("payload", 256).alias("digest"))
    )
    digest_counts = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*")
    )
    responses = settle(
        digest_counts.where(F.col("count(1)") > 1).select("digest", "refers_to")
    )
    revisits = (
        attach(digests, responses, "digest")
        .where("page_id != refers_to")
        .drop("digest")
    )
    write = partial(
        _write_archive, folder=folder, date=captured_at, level=compression_level
    )
    records = lookup_join(pages, settle(revisits), ["page_id"])
    return records.mapInArrow(write, "path string, records bigint")


def normalise_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the archives in `source` with one gzip member per record, each with a sidecar index.

    Record bytes and order are preserved regardless of the original member boundaries. Memory use
    is independent of file and record size. A truncated or malformed archive raises an error and
    leaves no output. Returns each new file's `path`, `records` and `bytes`.
    """
    rewrite = partial(
        _normalise_files,
        folder=prepare_output_folder(spark, target),
        level=compression_level,
    )
    archives = list_files(spark, source, f"*{ARCHIVE_SUFFIX}")
    return settle(
        archives.mapInArrow(rewrite, "path string, records bigint, bytes bigint")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path`, `offset`, `length`, `record_type`, `record_id` and `url` of every record.

    Sidecar indexes are JSON Lines files, so Spark can split and filter them like any table.
    """
    folders = [folder] if exists(spark, folder) else []
    entries = spark.read.json(
        folders, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    index_path = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    archive_path = F.left(index_path, F.length(index_path) - len(INDEX_SUFFIX))
    return entries.select(archive_path.alias("path"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """Read and decompress only the records referenced by the given `read_index` rows.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `stated_digest` and the stored `payload`.
    The payload is the message body for HTTP records (empty for a revisit), otherwise the whole
    content block.
    """
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = F.floor(F.col("offset") / (4 * _CHUNK_BYTES))
    members = index.select("path", "offset", "length").repartition(
        num_partitions, "path", offset_bucket
    )
    sorted_members = members.sortWithinPartitions("path", "offset")
    return sorted_members.mapInArrow(_read_members, from_arrow_schema(_RECORD_SCHEMA))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each page's `payload_bytes`, `payload_digest`, `record_type` and `refers_to`.

    Size and SHA-1 are computed from the stored payload. A revisit uses the original response's.
    """
    metrics = (
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    pages = records.where(F.col("page_id").isNotNull())
    pages = settle(pages.select("page_id", *metrics, "record_type", "refers_to"))
    responses = pages.where("record_type = 'response'")
    originals = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = pages.where("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to"
    )
    return responses.unionByName(attach(revisits, originals, "refers_to", "left"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{page_id}').urn}>"


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], date),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        PAGE_FIELD: page["page_id"],
    }
    if page["url"]:
        fields["WARC-Target-URI"] = quote(page["url"], safe="%/:?#[]@!$&'()*+,;=")
    if original_id is None:
        block += payload
    else:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, date)
        fields[REFERS_FIELD] = original_id
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if (first_page := next(pages, None)) is None:
        return
    path = posixpath.join(
        folder, f"pages-{TaskContext.get().partitionId():06}{ARCHIVE_SUFFIX}"
    )
    with create_file_atomically(path) as file:
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        for record_count, page in enumerate(chain([first_page], pages), 1):
            file.write(compressor.compress(_format_record(page, date)))
        file.write(compressor.flush())
    yield pa.record_batch({"path": [path], "records": [record_count]})


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Return the next raw header and its fields keyed by lowercase name; both are empty at EOF."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return b"", {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"A record starts with {line[:20]!r}")
    header, fields, name = bytearray(line), {}, ""
    while not (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise ValueError("A record's header does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record does not state its length")
    return bytes(header + line), fields


def _copy_as_members(
    stream: BinaryIO, file: pa.NativeFile, level: int
) -> Iterator[dict]:
    """Write each record of a decompressed stream as a gzip member and yield its index entry."""
    offset = 0
    for header, fields in iter(partial(_read_header, stream), (b"", {})):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        length = file.write(compressor.compress(header))
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise ValueError("A record is cut short")
            length += file.write(compressor.compress(chunk))
            remaining -= len(chunk)
        length += file.write(compressor.compress(_BLANK_LINE) + compressor.flush())
        yield {
            "offset": offset,
            "length": length,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }
        offset += length


def _normalise_files(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for source in map(itemgetter("path"), _iter_rows(batches)):
        path = posixpath.join(folder, posixpath.basename(source))
        record_count = 0
        total_bytes = 0
        # The sidecar index is committed last, so it never references a missing archive.
        with (
            open_file(source) as compressed,
            create_file_atomically(path + INDEX_SUFFIX) as sidecar,
            create_file_atomically(path) as archive,
        ):
            decompressed = io.BufferedReader(
                gzip.GzipFile(fileobj=compressed, mode="rb"), _CHUNK_BYTES
            )
            try:
                for entry in _copy_as_members(decompressed, archive, level):
                    sidecar.write(json.dumps(entry).encode() + b"\n")
                    record_count, total_bytes = (
                        record_count + 1,
                        total_bytes + entry["length"],
                    )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                raise ValueError(
                    f"{source} is damaged after {record_count} records: {exc}"
                ) from exc
        yield pa.record_batch(
            {"path": [path], "records": [record_count], "bytes": [total_bytes]}
        )


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = _read_header(stream)
    block = stream.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id, refers_to = (
        fields.get(name.lower()) for name in (PAGE_FIELD, REFERS_FIELD)
    )
    return {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": int(refers_to) if refers_to else None,
        "stated_digest": fields.get("warc-payload-digest"),
        "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
    }


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, entries in groupby(_iter_rows(batches), itemgetter("path")):
        with open_file(path) as file:
            # Buffer reads so that adjacent members share a single request.
            archive = io.BufferedReader(file, _CHUNK_BYTES // 4)
            for entry in entries:
                archive.seek(entry["offset"])
                records.append(_parse_member(archive.read(entry["length"])))
                buffered_bytes += len(records[-1]["payload"]) + entry["length"]
                if buffered_bytes > 8 * _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
