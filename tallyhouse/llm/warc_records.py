"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
# With this wbits value, zlib writes a gzip header with no timestamp or file name.
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 1 << 14


class DamagedArchive(ValueError):
    """Raised when an archive is truncated or does not match its digests or manifest."""


def build_warcinfo_record(file_number: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id("file", file_number, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response record from ``payload``, or a revisit record if ``refers_to`` is set."""
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page["url"], page["page_id"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + _BLANK_LINE
    if original_id is None:
        return _compress_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, digest, date),
        "WARC-Refers-To-Target-URI": _build_target_uri(
            page["original_url"], original_id
        ),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return _compress_record(headers | revisit_headers, http_header)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the pages in an archive, validating their lengths and digests."""
    for offset, record in _iter_gzip_members(stream):
        warc_header, _, body = record.partition(_BLANK_LINE)
        headers = _parse_headers(warc_header)
        block = body[: int(headers["Content-Length"])]
        _verify_digest(block, headers["WARC-Block-Digest"], offset)
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if is_response:
            _verify_digest(payload, headers["WARC-Payload-Digest"], offset)
        yield {
            "page_id": int(headers["Page-ID"]),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "refers_to": None if is_response else int(headers["Refers-To-Page-ID"]),
            "payload": payload if is_response else None,
            "payload_bytes": int(_parse_headers(http_header)["Content-Length"]),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            "offset": offset,
        }


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _build_target_uri(url: str | None, page_id: int) -> str:
    """Percent-encode whitespace and non-ASCII in the URL, or return a URN if it is missing."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _compress_record(headers: dict, block: bytes) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    headers = headers | {
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each gzip member."""
    pending = b""
    while pending := pending or stream.read(_READ_CHUNK_BYTES):
        offset = stream.tell() - len(pending)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        try:
            parts = [decompressor.decompress(pending)]
            while not decompressor.eof and (chunk := stream.read(_READ_CHUNK_BYTES)):
                parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise DamagedArchive(
                f"the record at byte {offset} cannot be unpacked"
            ) from error
        if not decompressor.eof:
            raise DamagedArchive(f"the record at byte {offset} is cut short")
        pending = decompressor.unused_data
        yield offset, b"".join(parts)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:])


def _verify_digest(content: bytes, digest: str, offset: int) -> None:
    if digest != f"sha256:{hashlib.sha256(content).hexdigest()}":
        raise DamagedArchive(f"the record at byte {offset} differs from its digest")
