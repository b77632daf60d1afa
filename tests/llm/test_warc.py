import gzip
import io
import random

import pytest
from pyspark.errors import PythonException

from orderloom.llm import warc, warc_format
from orderloom.llm.warc_format import (
    MalformedDataError,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
    sha1_digest,
)
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpora import make_dataframe, edge_case_texts

PAGES_SCHEMA = "page_id bigint, url string, html string"
RESPONSE_HEADER = warc_format.format_response_header("text/plain")


def test_decodes_chunked_transfer_encoding():
    assert extract_http_payload(
        RESPONSE_HEADER
        + b"4;name=value\r\nWiki\r\nA\r\n\r\n0\r\n\r\npad\r\n0\r\nExpires: never\r\n\r\n"
    ) == (b"Wiki\r\n0\r\n\r\npad")
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\nContent-Length: 4\n\n1\r\na")
        == b"1\r\na"
    )
    for payload in (b"", b"x", bytes(range(256))):
        assert (
            extract_http_payload(RESPONSE_HEADER + encode_chunked(payload, 7))
            == payload
        )


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nabc",
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"3\r\nabc\r\n",
        b"-1\r\n",
        b"f" * 40 + b"\r\n",
    ],
)
def test_rejects_malformed_chunked_body(body):
    # Synthetic malformed bodies.
    with pytest.raises(MalformedDataError):
        extract_http_payload(RESPONSE_HEADER + body)


def test_rejects_truncated_record():
    record = format_record(
        {"WARC-Type": "resource", "Note": "folded\r\n  line"}, b"WARC/1.1\r\n\r\n"
    )
    assert [
        headers["note"] for headers, _ in parse_records(io.BytesIO(2 * record))
    ] == ["folded line"] * 2
    with pytest.raises(MalformedDataError):
        list(parse_records(io.BytesIO(record[:-6])))


def test_edge_case_pages_round_trip_across_segments_and_archives(
    spark, many_tasks, tmp_path
):
    texts = [*edge_case_texts(), "\r\n0\r\n\r\nWARC/1.1\r\n" * 999]
    rows = [(n, f"https://shop.example/{n}", text) for n, text in enumerate(texts)]
    rows += [
        rows[5],
        (20, None, texts[5]),
        (None, "https://shop.example/a b\r\né", "x"),
    ]
    rows += [(-1, "", "first"), (-1, "", "second")]
    warc.write_warc(
        make_dataframe(spark, rows, PAGES_SCHEMA),
        tmp_path,
        warc.SizeLimits(700, 5_000, 50_000),
    )
    actual = warc.read_warc(spark, tmp_path).collect()

    records_by_id = {row.record_id: row for row in actual}
    originals = [records_by_id[row.refers_to or row.record_id] for row in actual]
    payloads = [
        (row.page_id, bytes(original.payload))
        for row, original in zip(actual, originals)
    ]
    assert sort_rows(payloads) == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in set(rows)
    )
    assert all(
        row.payload_digest == sha1_digest(payload)
        for row, (_, payload) in zip(actual, payloads)
    )
    revisits = [
        (row.page_id, records_by_id[row.refers_to].page_id)
        for row in actual
        if row.record_type == "revisit"
    ]
    assert sort_rows(revisits) == [(1, 0), (20, 5), (None, 3)]
    assert "https://shop.example/a%20b%0D%0A%C3%A9" in {row.url for row in actual}
    assert (
        max(row.n_segments for row in actual) > 100
        and len(list(tmp_path.glob("*.warc.gz"))) > 5
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = make_dataframe(
        spark,
        [
            (n, "https://shop.example/", html)
            for n, html in enumerate(["é", "é", "abc", "abc"])
        ],
        PAGES_SCHEMA,
    )
    warc.write_warc(pages_df, tmp_path, least_revisit_bytes=3)
    assert collect_sorted(
        warc.read_warc(spark, tmp_path).filter("record_type = 'revisit'"), "page_id"
    ) == [(3,)]


def test_reassembles_segments_in_order_and_reports_errors(spark, tmp_path):
    block = RESPONSE_HEADER + encode_chunked(b"the whole payload", 5)

    def make_segments(
        record_id, total_length=len(block), digest=sha1_digest(b"the whole payload")
    ):
        first = {
            "WARC-Type": "response",
            "Content-Type": "application/http",
            "WARC-Payload-Digest": f"sha1:{digest}",
        }
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        headers = [
            first | {"WARC-Record-ID": record_id},
            continuation,
            continuation | {"WARC-Segment-Total-Length": total_length},
        ]
        parts = [block[:30], block[30:80], block[80:]]
        return [
            format_record(headers[n] | {"WARC-Segment-Number": n + 1}, parts[n])
            for n in range(3)
        ]

    # Synthetic archives in which all records except the first two are deliberately corrupted.
    records = [
        *make_segments("sound"),
        *make_segments("repeated") * 2,
        *make_segments("length", total_length=5),
    ]
    records += [
        *make_segments("no first")[1:],
        *make_segments("no middle")[::2],
        *make_segments("no last")[:2],
    ]
    records += [
        *make_segments("digest", digest="A" * 32),
        *make_segments("rival"),
        make_segments("rival")[2].replace(b"lo", b"LO"),
    ]
    random.Random(13).shuffle(records)
    (tmp_path / "one a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    actual_df = warc.read_archives(warc.list_archives(spark, f"{tmp_path}/*.warc*"))
    assert collect_sorted(actual_df, "record_id", "payload", "problem") == [
        ("digest", None, "the payload doesn't match its digest"),
        ("length", None, "the segments don't add up to the total length"),
        *[
            (f"no {position}", None, "a segment is missing")
            for position in ("first", "last", "middle")
        ],
        ("repeated", b"the whole payload", None),
        ("rival", None, "two segments with one number differ"),
        ("sound", b"the whole payload", None),
    ]


def test_accepts_digest_of_chunk_encoded_body(spark, tmp_path):
    body = encode_chunked(b"the whole payload", 5)
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": f"sha1:{sha1_digest(body)}",
    }
    (tmp_path / "framed.warc").write_bytes(
        format_record(headers, RESPONSE_HEADER + body)
    )
    actual_df = warc.read_archives(warc.list_archives(spark, f"{tmp_path}/*.warc"))
    assert collect_sorted(actual_df, "payload", "payload_digest", "problem") == [
        (b"the whole payload", sha1_digest(body), None)
    ]


def test_corrupt_archives_raise_unless_salvage_is_enabled(spark, tmp_path):
    record = format_record({"WARC-Type": "resource"}, b"sound")
    member = gzip.compress(record)
    # Synthetic archives that are deliberately corrupted after their second record.
    corrupt_files = {
        "cut.warc": (3 * record)[:-7],
        "cut.warc.gz": (3 * member)[:-30],
        "garbled.warc.gz": 2 * member + member[:10] + b"\xff" * 20,
        "number.warc": 2 * record
        + format_record({"WARC-Segment-Number": "first"}, b""),
        "trailing.warc.gz": 2 * member + b"not compressed",
    }
    for name, content in {
        **corrupt_files,
        "empty.warc.gz": b"",
        "misnamed.warc": 2 * member,
    }.items():
        (tmp_path / name).write_bytes(content)
    archives = warc.list_archives(spark, f"{tmp_path}/*.warc*")
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_archives(archives).collect()

    actual = warc.read_archives(archives, salvage=True).collect()
    assert [row.payload for row in actual if not row.problem] == [b"sound"] * 12
    assert sorted(
        row.problem.split()[0].rpartition("/")[2] for row in actual if row.problem
    ) == list(corrupt_files)


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_warc(make_dataframe(spark, [], PAGES_SCHEMA), tmp_path)
    assert warc.read_warc(spark, tmp_path).collect() == []
