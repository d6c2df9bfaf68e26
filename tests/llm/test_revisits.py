"""Test WARC parsing and revisit record resolution. All archives are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from ledgerlens.llm import revisits, warc
from ledgerlens.llm.urls import canonical_url
from tests.llm.corpora import with_job_result
from tests.support import collect_rows

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def build_warc_record(
    record_id,
    record_type: str,
    url: str,
    minute: int | None,
    block: bytes,
    *fields: str,
) -> bytes:
    timestamp = (
        "soon" if minute is None else datetime(2024, 1, 1) + timedelta(minutes=minute)
    )
    header_lines = [
        f"WARC/1.1\r\nWARC-Type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
    ]
    header_lines += [
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {str(timestamp).replace(' ', 'T')}Z",
    ]
    header_lines += [f"Content-Length: {len(block)}\r\n\r\n"]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def build_response_record(
    record_id, url, minute, headers: str, body=b"page", status=200, fields=()
) -> bytes:
    block = f"HTTP/1.1 {status} Status\r\n{headers}\r\n\r\n".encode() + body
    return build_warc_record(record_id, "response", url, minute, block, *fields)


def build_revisit_record(record_id, url, minute, headers: str, fields=()) -> bytes:
    block = (
        f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n\r\n".encode() if headers else b""
    )
    return build_warc_record(
        record_id, "revisit", url, minute, block, NOT_MODIFIED, *fields
    )


def make_resolve_job(*contents: bytes | None):
    def job(spark):
        rows = [(None, content, "other") for content in contents]
        files_df = spark.createDataFrame(
            rows, "path string, content binary, url string"
        )
        records_df = warc.parse_archives(files_df.coalesce(2))
        return revisits.resolve_revisits(
            records_df.selectExpr("*", "1 AS outcome", "2 AS original")
        )

    return job


def generate_capture_history() -> list[tuple]:
    """Generate captures of a few URLs, skewed to one, with many timestamp ties and long gaps."""
    rng = random.Random(1)
    urls = ["http://example.com/busy"] * 4 + [
        "http://example.com/a",
        "http://example.org/a",
    ]
    kinds = ["full", "error", "revisit", "revisit", "revisit"]
    return [
        (f"r{n:03}", rng.choice(kinds), rng.choice(urls), rng.randrange(60) ** 2, n % 2)
        for n in range(400)
    ]


def capture_to_record(record_id, kind, url, minute, etag) -> bytes:
    if kind == "revisit":
        return build_revisit_record(record_id, url, minute, f"ETag: {etag}")
    status = 200 if kind == "full" else 500
    return build_response_record(
        record_id, url, minute, f"ETag: {etag}", record_id.encode(), status
    )


@with_job_result(
    make_resolve_job(
        *(capture_to_record(*capture) for capture in generate_capture_history())
    )
)
def test_revisits_join_to_latest_earlier_full_response(outcome):
    full_responses = sorted(
        (minute, record_id, url, etag)
        for record_id, kind, url, minute, etag in generate_capture_history()
        if kind == "full"
    )
    expected = {}
    for record_id, kind, url, minute, etag in generate_capture_history():
        earlier = [
            response
            for response in full_responses
            if response[2] == url and response[0] < minute
        ]
        if kind == "revisit" and not earlier:
            expected[record_id] = "no_earlier_response", None, None
        elif kind == "revisit" and earlier[-1][3] == etag:
            expected[record_id] = "resolved", earlier[-1][1], earlier[-1][1].encode()
        elif kind == "revisit":
            expected[record_id] = "validator_mismatch", earlier[-1][1], None
    actual = [
        (row["record_id"], (row["outcome"], row["original_id"], row["payload"]))
        for row in outcome.rows
    ]
    assert sorted(actual) == sorted(expected.items())


URL = "http://example.com/a?x=1&y=2"
DATED = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
STORED_HEADERS = (
    f'Content-Length: 4\r\nETag: "v1"\r\n{DATED}\r\nVary: a\r\nVary: b\r\nX-Hop: old'
)
REVISIT_HEADERS = 'etag: W/"v1"\r\nContent-Length: 0\r\nVary: c,\r\n d\r\nConnection: X-Hop\r\nX-Hop: new'
CASES = [
    build_response_record(
        "page", URL, 0, STORED_HEADERS, fields=["WARC-Payload-Digest: sha1:AA"]
    ),
    build_response_record(
        "cut", URL, 1, 'ETag: "v2"', fields=["WARC-Truncated: length"]
    ),
    build_revisit_record(
        "weak tag",
        "HTTPS://www.Example.com:443/a/?y=2&utm_source=z&x=1#top",
        2,
        REVISIT_HEADERS,
    ),
    build_revisit_record("date", URL, 3, DATED) * 2,
    build_revisit_record("tag over date", URL, 4, f'ETag: "v2"\r\n{DATED}'),
    build_revisit_record("digest", URL, 5, "", ["WARC-Payload-Digest: sha1:aa"]),
    build_revisit_record(
        "other digest", URL, 6, 'ETag: "v1"', ["WARC-Payload-Digest: sha1:BB"]
    ),
    build_revisit_record(
        "other algorithm", URL, 7, "", ["WARC-Payload-Digest: md5:BB"]
    ),
    build_revisit_record("no date", URL, None, DATED),
    build_revisit_record("no url", "", 8, DATED),
    build_response_record("plain 304", URL, 9, DATED, b"", 304),
]


@with_job_result(make_resolve_job(b"".join(CASES), None, b""))
def test_resolves_by_validators_and_merges_only_allowed_headers(outcome):
    assert sorted((row["record_id"], row["outcome"]) for row in outcome.rows) == [
        ("date", "resolved"),
        ("date", "resolved"),
        ("digest", "resolved"),
        ("no date", "unaddressable"),
        ("no url", "unaddressable"),
        ("other algorithm", "no_validator"),
        ("other digest", "validator_mismatch"),
        ("plain 304", "resolved"),
        ("tag over date", "validator_mismatch"),
        ("weak tag", "resolved"),
    ]
    (merged_headers,) = [
        row["headers"] for row in outcome.rows if row["record_id"] == "weak tag"
    ]
    assert [tuple(header.values()) for header in merged_headers] == [
        ("content-length", "4"),
        ("last-modified", "Mon, 01 Jan 2024 00:00:00 GMT"),
        ("x-hop", "old"),
        ("etag", 'W/"v1"'),
        ("vary", "c, d"),
    ]


@with_job_result(make_resolve_job())
def test_empty_input_returns_no_rows(outcome):
    assert outcome.rows == []


def test_archives_round_trip_and_corruption_is_reported(spark, tmp_path):
    bodies = [
        b"",
        bytes(range(256)) * 4000,
        b"\r\n\r\n" + build_response_record("inner", URL, 0, "A: b"),
    ]
    records = [
        build_response_record(record_id, URL, 0, "A: b", body)
        for record_id, body in enumerate(bodies)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    # The next two files are corrupted on purpose.
    (tmp_path / "c.warc").write_bytes(records[0] + records[1][:500])
    (tmp_path / "d.warc.gz").write_bytes(gzip.compress(records[1])[:600])
    records_df = warc.read_archives(spark, str(tmp_path)).orderBy("path", "offset")
    actual = collect_rows(records_df.select("payload", col("problem").isNotNull()))
    assert (
        actual
        == [(body, False) for body in [*bodies, *bodies, b""]] + [(None, True)] * 2
    )


def test_canonical_url_normalizes_only_equivalent_urls(spark):
    expected_by_url = {
        "https://user@WWW.example.com./": "example.com",
        "http://example.com:8080/A/b?b=&a=1&gclid=7": "example.com:8080/A/b?a=1&b=",
        "FTP://m.example.com/x#y?z": "ftp://m.example.com/x",
        "/relative": None,
        None: None,
    }
    urls_df = spark.createDataFrame(zip(expected_by_url), "url string")
    assert (
        dict(collect_rows(urls_df.select("url", canonical_url(col("url")))))
        == expected_by_url
    )
