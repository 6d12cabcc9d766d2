"""Encoding and decoding of WARC records (ISO 28500), with one gzip member per record for random access.

Writes version 1.1. Reads versions 1.0 and 1.1 from any crawler.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from swipesieve.errors import SwipesieveError

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, refers_to_url string, payload binary"
)

_VERSION = "WARC/1.1"
_READABLE_VERSIONS = ("WARC/1.0", _VERSION)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_ID_PATTERN = re.compile(r"<urn:capture:.*:(-?\d+)>")
_GZIP_LEVEL = 4
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 64 << 10
_MAX_HEADER_BYTES = 64 << 20


class CorruptRecordError(SwipesieveError):
    """Raised when a WARC record is malformed or incomplete, or its payload doesn't match its digest."""


class Record(NamedTuple):
    """A capture, with the SHA-256 digest of its payload.

    A revisit has no ``payload``. Its size, digest and ``refers_to`` describe the original response,
    or are None if a third-party record omits them.
    """

    page_id: int
    url: str
    record_type: str
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


def encode(record: Record, date: str) -> bytes:
    """Encode the record as a single gzip member."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(date, record.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if record.record_type == REVISIT:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, record.refers_to),
            "WARC-Refers-To-Target-URI": record.refers_to_url,
            "WARC-Refers-To-Date": date,
        }
    return _encode_gzip_member(
        fields,
        _encode_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b""),
    )


def encode_warcinfo(date: str, first_page_id: int) -> bytes:
    """Encode the ``warcinfo`` record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, f"info:{first_page_id}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        fields, b"software: swipesieve\r\nformat: WARC File Format 1.1\r\n"
    )


def decode(member: bytes) -> Record:
    """Decode a capture from one gzip member. A response payload is checked against its digest and returned as stored."""
    decompressed = gzip.decompress(member)
    fields, body = _parse_and_validate_header(decompressed, len(decompressed))
    _, http_headers, payload = _parse_header(body.removesuffix(_BLANK_LINE))
    page_id = _page_id(fields["warc-record-id"])
    url = _strip_angle_brackets(fields["warc-target-uri"])
    algorithm, expected_digest = _parse_digest(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == REVISIT:
        size = (
            int(http_headers["content-length"])
            if http_headers.get("content-length", "").isdecimal()
            else None
        )
        original = _page_id(fields.get("warc-refers-to")), _strip_angle_brackets(
            fields.get("warc-refers-to-target-uri", url)
        )
        return Record(
            page_id,
            url,
            REVISIT,
            size,
            expected_digest.hex() if algorithm == "sha256" else None,
            *original,
            None,
        )
    digests = {
        name: hashlib.new(name, payload).digest()
        for name in {"sha256", algorithm}
        if name
    }
    # Crawlers disagree on whether the digest of a chunked body includes the chunk framing.
    if (
        expected_digest
        and digests[algorithm] != expected_digest
        and "transfer-encoding" not in http_headers
    ):
        raise CorruptRecordError(
            f"the payload of page {page_id} doesn't match its digest"
        )
    return Record(
        page_id,
        url,
        RESPONSE,
        len(payload),
        digests["sha256"].hex(),
        None,
        None,
        payload,
    )


def list_captures(file: BinaryIO) -> Iterator[tuple[str, int, int, int]]:
    """Yield the URL, page id, offset and length of every HTTP response and revisit in a file, in one pass.

    Only the start of each record is held in memory. Raises ``CorruptRecordError`` if the file is
    truncated, or was compressed as a whole rather than per record.
    """
    for offset, length, prefix, uncompressed_size in _iter_gzip_members(file):
        fields, _ = _parse_and_validate_header(prefix, uncompressed_size)
        is_http = fields.get("content-type", "").startswith("application/http")
        if fields["warc-type"] == REVISIT or (
            fields["warc-type"] == RESPONSE and is_http
        ):
            yield _strip_angle_brackets(fields["warc-target-uri"]), _page_id(
                fields["warc-record-id"]
            ), offset, length


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes, int]]:
    """Yield each gzip member's offset, length, decompressed prefix (at least the header) and uncompressed size."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        length = 0
        prefix = b""
        uncompressed_size = 0
        while not decompressor.eof:
            compressed = buffer or file.read(_READ_CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(compressed, _READ_CHUNK_BYTES)
            except zlib.error as error:
                raise CorruptRecordError(
                    f"the record at byte {offset} is no valid gzip"
                ) from error
            if not (compressed or decompressed or decompressor.eof):
                raise CorruptRecordError(f"the record at byte {offset} is cut off")
            buffer = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            length = length + len(compressed) - len(buffer)
            uncompressed_size = uncompressed_size + len(decompressed)
            if len(prefix) < _MAX_HEADER_BYTES and _BLANK_LINE not in prefix:
                prefix += decompressed
        yield offset, length, prefix, uncompressed_size
        offset += length


def _parse_and_validate_header(
    prefix: bytes, uncompressed_size: int
) -> tuple[dict[str, str], bytes]:
    """Return the header fields and remaining bytes, checking the version and that the record spans the whole member."""
    version, fields, body = _parse_header(prefix)
    block_size = uncompressed_size - (len(prefix) - len(body)) - len(_BLANK_LINE)
    if version not in _READABLE_VERSIONS or fields.get("content-length") != str(
        block_size
    ):
        raise CorruptRecordError("not one whole WARC record")
    return fields, body


def _parse_digest(field: str) -> tuple[str, bytes] | tuple[None, None]:
    """Parse a hex- or Base32-encoded SHA-1 or SHA-256 digest into its algorithm and value."""
    label, _, value = field.rstrip("=").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("sha1", "sha256"):
        return None, None
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def _encode_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    header = _encode_header(_VERSION, {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0)


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_header(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *field_lines = header.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in field_lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def _strip_angle_brackets(uri: str) -> str:
    """Strip the angle brackets that some WARC 1.0 writers put around a URI."""
    return uri[1:-1] if uri.startswith("<") and uri.endswith(">") else uri


def _record_id(date: str, name: object) -> str:
    return f"<urn:capture:{date}:{name}>"


def _page_id(record_id: str | None) -> int | None:
    """Extract the page id from a record id written by this library. For other record ids, return a 64-bit hash."""
    if record_id is None:
        return None
    if id_match := _RECORD_ID_PATTERN.fullmatch(record_id):
        return int(id_match[1])
    return int.from_bytes(hashlib.sha256(record_id.encode()).digest()[:8], signed=True)
