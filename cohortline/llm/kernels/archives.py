"""Write and range-read WARC 1.1 files in which each record is a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs

RESPONSE, REVISIT = "response", "revisit"
INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_ROWS = 256

Row = dict[str, Any]
Batches = Iterator[pa.RecordBatch]


def write_files(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    """Write a task's pages to new WARC files in ``folder`` and yield their index rows."""
    rows = _write_records(folder, date, file_bytes, _iter_rows(batches))
    for _, chunk in groupby(enumerate(rows), lambda pair: pair[0] // _CHUNK_ROWS):
        yield pa.RecordBatch.from_pylist([row for _, row in chunk], INDEX_SCHEMA)


def read_ranges(
    folder: str, gap_bytes: int, read_bytes: int, batches: Batches
) -> Batches:
    """Yield the WARC records for the given index rows, which must be sorted by file and offset."""
    filesystem, path = _resolve_file_system(folder)
    for filename, entries in groupby(_iter_rows(batches), lambda entry: entry["file"]):
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            for group in coalesce_ranges(entries, gap_bytes, read_bytes):
                start = group[0]["offset"]
                data = file.read_at(_end_offset(group[-1]) - start, start)
                records = [
                    _parse_record(
                        data[entry["offset"] - start : _end_offset(entry) - start],
                        entry,
                    )
                    for entry in group
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def coalesce_ranges(
    entries: Iterable[Row], gap_bytes: int, read_bytes: int
) -> Iterator[list[Row]]:
    """Group one file's sorted index entries so that each group can be fetched in a single read."""
    group: list[Row] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > gap_bytes
            or _end_offset(entry) - group[0]["offset"] > read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: Row) -> int:
    return entry["offset"] + entry["length"]


def _iter_rows(batches: Batches) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            yield from batch.slice(start, _CHUNK_ROWS).to_pylist()


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_records(
    folder: str, date: str, file_bytes: int, pages: Iterator[Row]
) -> Iterator[Row]:
    filesystem, path = _resolve_file_system(folder)
    for first_page in pages:
        filename = f"{uuid4().hex}.warc.gz"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None
        ) as file:
            offset = file.write(_build_warcinfo_record(filename, date))
            for page in chain([first_page], pages):
                length = file.write(_build_page_record(page, date))
                yield {
                    **page,
                    "payload": None,
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _record(headers: Mapping[str, Any], block: bytes) -> bytes:
    all_headers = {**headers, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in all_headers if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=3, mtime=0)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: cohortline\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(page: Row, date: str) -> bytes:
    digest = page["payload_digest"]

    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["record_type"] == REVISIT:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = build_record_id(page["refers_to"])
        headers["Refers-To-Page-ID"] = page["refers_to"]
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return _record(
        headers,
        http_header % page["payload_bytes"] + _BLANK_LINE + (page["payload"] or b""),
    )


def _parse_record(gzip_member: bytes, entry: Row) -> Row:
    raw_headers, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    payload = None
    if headers["WARC-Type"] == RESPONSE:
        payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
        if hashlib.sha1(payload).hexdigest() != entry["payload_digest"]:
            raise OSError(
                f"{entry['file']} does not hold the indexed payload at {entry['offset']}"
            )

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_header("Page-ID"),
        "url": entry["url"],
        "record_type": headers["WARC-Type"],
        "payload_digest": entry["payload_digest"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "payload": payload,
    }
