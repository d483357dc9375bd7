"""Read and write WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A parsed WARC record. ``problem`` is None if it is valid; ``fields`` and ``http`` have lowercase keys."""

    offset: int
    problem: str | None
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def base32_sha1(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a start line and header fields, including the trailing blank line. Fields set to None are omitted."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def build_gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Build one gzip-compressed record, adding the length and digest of ``block`` to its headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            build_header_block("WARC/1.1", {**fields, **block_headers})
            + block
            + _BLANK_LINE
        )
        + compressor.flush()
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield records from a seekable stream in order, holding only one in memory at a time.

    A corrupt section yields a single ``Record`` with ``problem`` set, and reading resumes at the next valid member.
    """
    offset, buffer, recovering = 0, b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        try:
            content, buffer = _decompress_member(stream, buffer, max_record_bytes)
        except (zlib.error, EOFError) as error:
            if not recovering:
                yield Record(
                    offset,
                    "truncated" if isinstance(error, EOFError) else "bad_gzip",
                    {},
                    {},
                    b"",
                )
            offset, buffer, recovering = _seek_member(stream, offset + 1), b"", True
        else:
            yield (
                Record(offset, "too_large", {}, {}, b"")
                if content is None
                else _parse_record(offset, content)
            )
            offset, recovering = stream.tell() - len(buffer), False


def _decompress_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Return one decompressed gzip member (None if it exceeds ``max_bytes``) and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    size = 0
    while True:
        chunks.append(decompressor.decompress(buffer))
        size += len(chunks[-1])
        if size > max_bytes:
            chunks.clear()
        if decompressor.eof:
            return (
                b"".join(chunks) if size <= max_bytes else None
            ), decompressor.unused_data
        if not (buffer := stream.read(_READ_BYTES)):
            raise EOFError


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic bytes at or after ``offset``, or to EOF, and return the new position."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_READ_BYTES)
        if _GZIP_MAGIC in chunk:
            return stream.seek(offset + chunk.index(_GZIP_MAGIC))
        if len(chunk) < _READ_BYTES:
            return offset + len(chunk)
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_record(offset: int, content: bytes) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = fields.get("content-length", "")
    if not (header.startswith(b"WARC/") and length.isdecimal() and len(length) < 20):
        return Record(offset, "bad_header", fields, {}, b"")
    block, http = body[: int(length)], {}
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http = _parse_header_fields(http_header)
    # A revisit record declares the digest of a payload it does not contain, so that digest cannot be verified.
    payload_digest = (
        None
        if fields.get("warc-type") == "revisit"
        else fields.get("warc-payload-digest")
    )
    checks = {
        "bad_length": body[int(length) :] == _BLANK_LINE,
        "bad_block_digest": _digest_matches(fields.get("warc-block-digest"), block),
        "bad_payload_digest": _digest_matches(payload_digest, payload),
    }
    problem = next((name for name, passed in checks.items() if not passed), None)
    return Record(offset, problem, fields, http, payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check ``content`` against an ``algorithm:value`` digest in Base32 or hex. A missing digest passes."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
