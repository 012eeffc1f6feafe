"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from rebuy.session import pickle_modules_by_value

pickle_modules_by_value(__name__)

CRLF = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# Exceptions raised when reading a corrupt archive.
CORRUPTION_ERRORS = (ValueError, EOFError, OSError, zlib.error)
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_READ_BYTES = 1 << 24


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_response_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, stripping transfer framing, chunk extensions and trailers."""
    stream = io.BytesIO(response)
    if not stream.readline().startswith(b"HTTP/"):
        raise ValueError("no HTTP response")
    if (
        not _read_headers(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(_read_exactly(stream, size))
        if stream.readline() not in (CRLF, b"\n"):
            raise ValueError("a chunk is longer than it says")
    return b"".join(chunks)


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        header_bytes + block + CRLF * 2, zlib.Z_BEST_SPEED, _GZIP_WINDOW
    )


def iter_archive_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (keyed by lowercase name) and content block of each record in a plain or gzipped archive."""
    is_gzipped = archive.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    archive.seek(0)
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=archive) if is_gzipped else archive
    )
    while line := stream.readline():
        if line.strip():
            if not line.startswith(b"WARC/"):
                raise ValueError("no WARC record")
            headers = _read_headers(stream)
            yield headers, _read_exactly(stream, int(headers.get("content-length", "")))


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes in bounded chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while size > 0 and (chunk := stream.read(min(size, _READ_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    if size:
        raise ValueError("the data is shorter than its stated length")
    return b"".join(chunks)
