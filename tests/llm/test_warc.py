"""Tests for lossless WARC round trips and for reading segmented, duplicate or corrupt records."""

import base64
import gzip
import hashlib
import random
from collections import Counter

from rebuy.llm.warc import build_payload_index, read_archives, write_archives
from tests.llm.support import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"5;note=x\r\nhello\r\nA\r\n\r\n0\r\n\r\nend\r\n0\r\nTrailer: y\r\n\r\n"
)
PAYLOAD = b"hello\r\n0\r\n\r\nend"


def _build_warc_record(block, **headers):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return (
        f"WARC/1.0\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _build_warc_segments(record_id, total_length=len(CHUNKED_RESPONSE)):
    continuation_headers = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        _build_warc_record(
            CHUNKED_RESPONSE[:20],
            Type="response",
            Record_ID=record_id,
            Segment_Number=1,
        ),
        *(
            _build_warc_record(
                CHUNKED_RESPONSE[offset : offset + 4],
                Segment_Number=segment_no,
                **continuation_headers,
            )
            for segment_no, offset in enumerate(range(20, 60, 4), 2)
        ),
        _build_warc_record(
            CHUNKED_RESPONSE[60:],
            Segment_Number=12,
            Segment_Total_Length=total_length,
            **continuation_headers,
        ),
    ]


def test_round_trip_is_lossless_and_deduplicates_payloads(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["\r\n", "\r\n\r\n", "0\r\n", "WARC/1.1\r\n", "\0", "😀", "é", "<p>"]
    bodies = [None, "", "same", "same", "same", "long " * 100_000]
    bodies += ["".join(rng.choices(fragments, k=count)) for count in range(60)]
    urls = [None, "https://site.test/\r\nWARC-Type: fake"]
    pages = [(page_id, urls[page_id % 2], html) for page_id, html in enumerate(bodies)]
    pages += [pages[3], pages[5], (None, "https://site.test/unnamed", "same")]
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "payload", "content"
    )
    write_archives(
        pages_df,
        str(archive_dir),
        segment_bytes=200,
        chunk_bytes=37,
        archive_bytes=200_000,
    )

    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 3 and any(
        b"WARC-Type: continuation" in gzip.decompress(file.read_bytes())
        for file in files
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    first_id_by_payload = {payload: page_id for page_id, payload in reversed(payloads)}
    captures_df = read_archives(spark, str(archive_dir))
    stored_payloads = [
        (row.page_id, bytes(row.payload))
        for row in captures_df.filter("record_type = 'response'").collect()
    ]
    assert Counter(stored_payloads) == Counter(
        page for page in payloads if page[0] in (None, first_id_by_payload[page[1]])
    )
    assert Counter(
        row[:5] for row in build_payload_index(captures_df).collect()
    ) == Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if page_id in (None, first_id_by_payload[payload])
            else ("revisit", first_id_by_payload[payload])
        )
        for page_id, payload in payloads
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, None, html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(
        table(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "archives"),
        min_revisit_bytes=3,
    )
    index_df = build_payload_index(read_archives(spark, str(tmp_path / "archives")))
    assert dict(index_df.select("page_id", "refers_to").collect()) == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # The archives are synthetic and deliberately corrupted.
    complete_segments = _build_warc_segments("whole")
    gap_segments = _build_warc_segments("gap")
    records = [
        *complete_segments,
        complete_segments[4],
        *gap_segments[:3],
        *gap_segments[4:],
        *_build_warc_segments("cut")[:-1],
        *_build_warc_segments("headless")[1:],
    ]
    records += [
        *_build_warc_segments("short", 9),
        _build_warc_record(b"software: test", Type="warcinfo", Record_ID="info"),
        _build_warc_record(
            b"HTTP/1.0 200 OK\r\n\r\n" + PAYLOAD, Type="response", Record_ID="plain"
        ),
        _build_warc_record(
            CHUNKED_RESPONSE[:-25], Type="response", Record_ID="framing"
        ),
        _build_warc_record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        _build_warc_record(b"", Type="revisit", Record_ID="orphan", Refers_To="gap"),
    ]
    random.Random(2).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + _build_warc_record(b"lost", Type="response")[:-7]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))

    captures_df = read_archives(spark, str(tmp_path))
    actual = {
        row.record_id: row.problem or row.payload for row in captures_df.collect()
    }
    assert (
        actual.pop("whole") == actual.pop("plain") == PAYLOAD
        and actual.pop("orphan") is None
    )
    expected_errors = dict.fromkeys(["gap", "cut", "headless"], "missing") | {
        "short": "total length",
        None: "a.warc is damaged",
    }
    assert len(actual) == 7 and all(
        expected_errors.get(record_id, record_id) in error
        for record_id, error in actual.items()
    )
    assert (
        "missing"
        in build_payload_index(captures_df)
        .filter("record_type = 'revisit'")
        .first()
        .problem
    )


def test_handles_empty_input(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert (
        build_payload_index(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )
