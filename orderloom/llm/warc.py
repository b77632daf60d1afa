"""Write web pages to WARC archives and read archives back, reassembling segmented records.

A long record may be stored as a first segment plus ``continuation`` records, located anywhere in any archive. The reader
groups segments by origin id, sorts them by segment number and validates their total length. Only segments are shuffled.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, starmap
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    md5,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm import files, warc_format
from orderloom.llm.tasks import map_batches
from orderloom.llm.warc_format import MalformedDataError
from orderloom.operators.combine import join_summary
from orderloom.sources.scratch import materialize, release

_PAGE_ID_HEADER = "Orderloom-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = warc_format.format_response_header("text/html; charset=utf-8")
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")

_METADATA_SCHEMA = "record_id string, record_type string, page_id bigint, url string, date string, refers_to string"
_RECORDS_SCHEMA = f"{_METADATA_SCHEMA}, payload_digest string, payload binary, n_segments bigint, problem string"
_SEGMENTS_SCHEMA = f"{_METADATA_SCHEMA}, digest string, is_http boolean, block binary, origin string, number bigint, total bigint"


class SizeLimits(NamedTuple):
    """Size limits, in bytes, for an HTTP chunk, a record segment and an archive."""

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 8 << 10
    archive_bytes: int = 256 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    limits: SizeLimits = SizeLimits(),
    least_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write each page's ``html`` as an HTTP response to gzipped WARC files in the new directory ``path``.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is stored, and
    the others become ``revisit`` records that refer to it. Null html is written as an empty payload. A null id or url is
    omitted from its record, and null ids sort last. Rows with the same id, url and payload are written once.
    """
    output_dir = files.create_output_dir(pages.sparkSession, path)
    written_at = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for page in _rows(batches)
            for record in _serialize_page_records(page, written_at, limits)
        )
        members = map(_gzip_record, records)
        for file_index, first_member in enumerate(members):
            name, archive = files.create_file(output_dir, file_index, ".warc.gz")
            with archive:
                size = archive.write(first_member)
                while size < limits.archive_bytes and (member := next(members, None)):
                    size += archive.write(member)
            yield pa.record_batch({"name": [name], "size": [size]})

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = pages.select(col("page_id").cast("bigint"), "url", payload).withColumn(
        "sha1", sha1("payload")
    )
    captures = captures.withColumn(
        "key", md5(to_json(struct("page_id", "url", "sha1")))
    )
    revisits = _find_revisits(captures.where(length("payload") >= least_revisit_bytes))
    # The join reuses this partitioning. It is by page rather than by payload, so a common payload causes no skew.
    deduplicated = captures.dropDuplicates(["key"]).join(revisits, "key", "left")
    files.write_manifest(
        map_batches(deduplicated, write_archives, "name string, size bigint"), str(path)
    )
    release(revisits)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from a directory written by ``write_warc``; see ``read_archives``."""
    return read_archives(files.read_manifest(spark, path))


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``uri`` of every file matching a glob pattern, for example to read a third-party crawl."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(col("_metadata.file_path").alias("uri"))
    )


def read_archives(archives: DataFrame, salvage: bool = False) -> DataFrame:
    """Read the plain or gzipped archives listed in the ``uri`` column, returning one row per logical record.

    The columns are ``record_id, record_type, page_id, url, date, refers_to, payload_digest, payload, n_segments`` and
    ``problem``. A revisit record has no payload, only the digest of the payload it refers to.

    Duplicate segments are dropped. A record with missing or conflicting segments, a length mismatch, invalid framing
    or a digest mismatch is returned with a null payload and the reason in ``problem``. A digest computed over the
    body including its chunked framing, as some crawlers write it, is also accepted.

    A corrupt archive fails the read. With ``salvage``, the records before the corruption are returned instead,
    plus one row containing only a ``problem`` that identifies the archive.
    """
    archives = files.spread(archives.select("uri"))
    record_schema, segment_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_RECORDS_SCHEMA, _SEGMENTS_SCHEMA)
    )

    def read_unsegmented(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unsegmented = (
            part for part in _parts(batches, salvage) if part["number"] is None
        )
        rows = (
            part if "problem" in part else _build_record(part, [part["block"]])
            for part in unsegmented
        )
        return _iter_record_batches(rows, record_schema, "payload")

    def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            (part for part in _parts(batches, salvage) if part["number"] is not None),
            segment_schema,
            "block",
        )

    def reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_origin = groupby(_rows(batches), itemgetter("origin"))
        return _iter_record_batches(
            (_reassemble_segments(segments) for _, segments in by_origin),
            record_schema,
            "payload",
        )

    segments_df = map_batches(archives, read_segments, _SEGMENTS_SCHEMA).repartition(
        "origin"
    )
    segments_df = segments_df.sortWithinPartitions("origin", "number")
    return map_batches(archives, read_unsegmented, _RECORDS_SCHEMA).union(
        map_batches(segments_df, reassemble, _RECORDS_SCHEMA)
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return the ``key`` of each page that duplicates an earlier page's payload, with the first page's key as ``original``."""
    # The archive identifies payloads by SHA-1, but SHA-1 collisions can be forged, so deduplicate on SHA-256.
    hashes = materialize(
        captures.select("key", "page_id", unhex(sha2("payload", 256)).alias("content"))
    )
    first_key = F.min(struct(isnull("page_id"), "page_id", "key"))["key"].alias(
        "original"
    )
    originals = (
        hashes.groupBy("content")
        .agg(first_key, count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    duplicates = join_summary(hashes, originals, "content").where(
        col("key") != col("original")
    )
    revisits = materialize(duplicates.select("key", "original").distinct())
    release(hashes)
    return revisits


def _serialize_page_records(
    page: dict, date: str, limits: SizeLimits
) -> Iterator[bytes]:
    record_id = uuid.UUID(page["key"], version=3)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], _URI_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        _PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{warc_format.base32(bytes.fromhex(page['sha1']))}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"]:
        original_id = f"<{uuid.UUID(page['original'], version=3).urn}>"
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield warc_format.format_record(fields | revisit_fields, _HTTP_RESPONSE_HEADER)
        return

    block = _HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
        page["payload"], limits.chunk_bytes
    )
    size = limits.segment_bytes
    yield warc_format.format_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > size else None}, block[:size]
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield warc_format.format_record(
            continuation_fields, block[start : start + size]
        )


def _gzip_record(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so other tools can read it by offset."""
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _parts(archives: Iterable[pa.RecordBatch], salvage: bool) -> Iterator[dict]:
    """Yield every unsegmented record and segment. With ``salvage``, also yield a ``problem`` row per corrupt archive."""
    for archive in _rows(archives):
        try:
            with io.BufferedReader(files.open_file(archive["uri"]), 1 << 20) as stream:
                yield from starmap(_parse_segment, warc_format.parse_archive(stream))
        except MalformedDataError as error:
            problem = f"{archive['uri']} is damaged: {error}"
            if not salvage:
                raise MalformedDataError(problem) from error
            yield {"number": None, "payload": None, "problem": problem}


def _parse_segment(fields: dict[str, str], block: bytes) -> dict:
    parse_int = partial(_parse_int_field, fields)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int(_PAGE_ID_HEADER.lower()),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "digest": fields.get("warc-payload-digest", ""),
        "is_http": fields.get("content-type", "")
        .lower()
        .startswith("application/http"),
        "block": block,
        "origin": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "number": parse_int("warc-segment-number"),
        "total": parse_int("warc-segment-total-length"),
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    if name not in fields:
        return None
    if (
        not _INTEGER_PATTERN.fullmatch(fields[name])
        or not -(1 << 63) <= int(fields[name]) < 1 << 63
    ):
        raise MalformedDataError(f"{name} is not a 64-bit number")
    return int(fields[name])


def _reassemble_segments(segments: Iterator[dict]) -> dict:
    """Reassemble a record from its segments, which must be sorted by segment number."""
    first = last = next(segments)
    blocks, problem = [first["block"]], None
    for segment in segments:
        if segment["number"] != last["number"]:
            blocks.append(segment["block"])
        elif segment["block"] != last["block"]:
            problem = "two segments with one number differ"
        last = segment
    if (first["number"], last["number"]) != (1, len(blocks)) or last["total"] is None:
        problem = "a segment is missing"
    elif last["total"] != sum(map(len, blocks)):
        problem = problem or "the segments don't add up to the total length"
    return _build_record(first | {"record_id": first["origin"]}, blocks, problem)


def _build_record(part: dict, blocks: list[bytes], problem: str | None = None) -> dict:
    algorithm, _, expected_digest = part["digest"].upper().partition(":")
    payload = None
    digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )
    if not problem and part["record_type"] != "revisit":
        try:
            payload, digest = _extract_verified_payload(
                b"".join(blocks), part["is_http"], digest
            )
        except MalformedDataError as error:
            problem = str(error)
    return part | {
        "payload_digest": digest,
        "payload": payload,
        "n_segments": len(blocks),
        "problem": problem,
    }


def _extract_verified_payload(
    block: bytes, is_http: bool, expected: str | None
) -> tuple[bytes, str]:
    payload = warc_format.extract_http_payload(block) if is_http else block
    digest = warc_format.sha1_digest(payload)
    if expected in (None, digest) or (
        is_http
        and expected
        == warc_format.sha1_digest(warc_format.parse_http_message(block)[1])
    ):
        return payload, expected or digest
    raise MalformedDataError("the payload doesn't match its digest")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(
        batch[start : start + 256].to_pylist()
        for batch in batches
        for start in range(0, len(batch), 256)
    )


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_column: str
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches of bounded size, estimated from ``binary_column``, which holds nearly all the bytes."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[binary_column] or b"") + 512
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
