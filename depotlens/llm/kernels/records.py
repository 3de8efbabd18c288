"""Serialisation and parsing of individual WARC records (ISO 28500)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

GZIP_MAGIC = b"\x1f\x8b"
RECORD_END = b"\r\n\r\n"
# A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB.
MEMBER_BYTES = (1 << 24) - 1
# The zlib ``wbits`` value that selects the gzip format.
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 13
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CONTINUATION = re.compile(r"\r?\n[ \t]+")

Fields = dict[str, list[str]]
Records = Iterator[tuple[Fields, bytes]]


def compress_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Compress a record into one gzip member, or several if it exceeds ``MEMBER_BYTES``.

    The last byte of the output is always zero.
    """
    lines = [
        "WARC/1.1",
        *map(": ".join, fields.items()),
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    record = memoryview(b"".join(("\r\n".join(lines).encode(), block, RECORD_END)))
    offsets = range(0, len(record), MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[i : i + MEMBER_BYTES], level, _GZIP) for i in offsets
    )


def parse_fields(header: bytes) -> Fields:
    """Parse ``Name: value`` lines into lists by lowercase name, unfolding continuation lines."""
    fields, text = {}, header.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _CONTINUATION.sub(" ", text)
    for line in text.split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip(" \t\r"))
    return fields


def split_http_message(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and body."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    return head.decode(errors="replace").removesuffix("\r"), b"".join(body)


def _iter_decompressed(archive: bytes) -> Iterator[bytes]:
    """Yield uncompressed chunks from a plain file or any number of concatenated gzip members."""
    chunks = (archive[i : i + _READ_BYTES] for i in range(0, len(archive), _READ_BYTES))
    if not archive.startswith(GZIP_MAGIC):
        yield from chunks
        return
    decompressor = zlib.decompressobj(_GZIP)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(_GZIP) if decompressor.eof else decompressor
            )
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise ValueError(f"the compressed data is damaged: {error}") from error
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("the compressed data is cut")


def parse_records(archive: bytes) -> Records:
    """Yield the header fields and content block of each record, decompressing incrementally.

    Raises ``ValueError`` when iteration reaches truncated or invalid WARC data.
    """
    return parse_stream(_iter_decompressed(archive))


def parse_stream(chunks: Iterable[bytes]) -> Records:
    """Like ``parse_records``, but for a stream of uncompressed chunks of any size."""
    buffer = bytearray()
    fields = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= content_length:
            if fields:
                yield fields, bytes(buffer[:content_length])
                del buffer[:content_length]
                fields, content_length = None, 0
            if not (blank_line := _BLANK_LINE.search(buffer)):
                break
            header = buffer[: blank_line.start()].lstrip()
            del buffer[: blank_line.end()]
            if header:
                fields = parse_fields(header)
                raw_length = fields.get("content-length", [""])[0]
                if not (header.startswith(b"WARC/") and raw_length.isdecimal()):
                    raise ValueError(
                        "a record does not begin with its version, or has no length"
                    )
                content_length = int(raw_length)
    if fields or buffer.strip():
        raise ValueError("the last record is cut")
