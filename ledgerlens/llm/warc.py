"""Reader that parses web archives (WARC, ISO 28500) into a DataFrame of records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower
from pyspark.sql.pandas.types import from_arrow_schema

# Maps output columns to the WARC header fields they are read from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "fetched_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
}
_FRAME_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "is_truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_HEADER_LINE_PATTERN = re.compile(r"\n([^\s:]+):([^\r\n]*)")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_BATCH_BYTES, _BATCH_RECORDS = 8 << 20, 1000
_READ_CHUNK_BYTES = 1 << 24


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files under `input_dir`.

    Each file is loaded whole by a single task.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    return parse_archives(
        spark.read.format("binaryFile").options(**options).load(input_dir)
    )


def parse_archives(files: DataFrame) -> DataFrame:
    """Parse the archives in `content` into one row per record, keyed by `path` and `offset`.

    Records are framed by Content-Length, so a payload may itself contain WARC data. On a framing
    error, one row is emitted with the message in `problem` and the rest of the file is skipped.
    Null or empty files produce no rows, and missing or unparseable fields are null. `headers`
    holds the HTTP headers in their original order, with lowercased names.
    """
    records = files.select("path", "content").mapInArrow(
        _parse_archive_batches, from_arrow_schema(_FRAME_SCHEMA)
    )
    fetched_at = col("fetched_at").try_cast("timestamp")
    return records.withColumns(
        {"fetched_at": fetched_at, "record_type": lower("record_type")}
    )


def _parse_archive_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].fill_null(b"")
        ):
            for record in _iter_records(content.as_py()):
                buffer.append({"path": path, **record})
                buffered_bytes += len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(buffer, _FRAME_SCHEMA)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _FRAME_SCHEMA)


def _iter_records(content: bytes) -> Iterator[dict]:
    """Yield the records of one file. Offsets refer to the uncompressed stream."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    offset = 0
    try:
        while line := stream.readline():
            if line.strip():
                yield {"offset": offset, **_parse_record(line, stream)}
            offset = stream.tell()
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"offset": offset, "problem": str(exc)}


def _parse_record(version_line: bytes, stream: BinaryIO) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    header_lines = [version_line]
    while (line := stream.readline()).strip():
        header_lines.append(line)
    warc_headers = dict(_parse_headers(b"".join(header_lines).decode(errors="replace")))
    if not warc_headers.get("content-length", "").isdecimal():
        raise ValueError("the record has no Content-Length")
    block = _read_exactly(stream, int(warc_headers["content-length"]))
    record = {
        column: warc_headers.get(name, "").strip("<>") or None
        for column, name in _HEADER_FIELDS.items()
    }
    record.update(is_truncated="warc-truncated" in warc_headers, payload=block)
    if status_match := _STATUS_LINE_PATTERN.match(block):
        header_end = _HEADER_END_PATTERN.search(block)
        http_headers = _parse_headers(block[: header_end.start()].decode("latin-1"))
        record.update(
            status=int(status_match[1]),
            headers=http_headers,
            payload=block[header_end.end() :],
        )
    return record


def _parse_headers(header_text: str) -> list[tuple[str, str]]:
    """Parse the `name: value` lines after the start line into pairs with lowercased names."""
    if "\n " in header_text or "\n\t" in header_text:
        header_text = _LINE_FOLD_PATTERN.sub(" ", header_text)
    return [
        (name.lower(), value.strip(" \t"))
        for name, value in _HEADER_LINE_PATTERN.findall(header_text)
    ]


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes in chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise ValueError("the file ends inside a record")
        size -= len(chunks[-1])
    return b"".join(chunks)
