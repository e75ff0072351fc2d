"""Parse and serialise WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(b"WARC/|" + _GZIP_MAGIC)
_PADDING_PATTERN = re.compile(rb"\0*")
_READ_BUFFER_BYTES = 1 << 16


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: its start line, header fields and body.

    A repeated header maps to a list of its values.
    """

    first_line: str
    fields: dict[str, str | list[str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Look up a header case-insensitively, joining repeated values with commas."""
        if name not in self.fields:
            name = {key.lower(): key for key in self.fields}.get(name.lower(), name)
        value = self.fields.get(name)
        return ", ".join(value) if isinstance(value, list) else value


def parse_message(content: bytes) -> Message:
    header, *body = _BLANK_LINE_PATTERN.split(content, maxsplit=1)
    first_line, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\n")
    values_by_name: dict[str, list[str]] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            values_by_name.setdefault(name, []).append(value.strip())
    fields = {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
    return Message(first_line.strip(), fields, b"".join(body))


def parse_record(content: bytes) -> Message:
    """Parse a WARC record, trimming its body to Content-Length. Raises ValueError if corrupt."""
    record = parse_message(content)
    length = _parse_content_length(record)
    if length is None:
        raise ValueError("not a WARC record")
    if len(record.body) < length:
        raise ValueError("the block is cut short")
    return record._replace(body=record.body[:length])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty fields and adding Content-Length."""
    lines = [
        f"{name}: {value if value.isprintable() else value.translate(_LINE_BREAK_ESCAPES)}"
        for name, value in fields.items()
        if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"\r\n\r\n".join([header.encode(), block, b""])


def split_archive(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped file, with each corrupt segment as a separate item.

    After a corrupt gzip member, reading resumes at the next member.
    """
    first_marker = _RECORD_START_PATTERN.search(content)
    if not first_marker or first_marker[0] != _GZIP_MAGIC:
        yield from (item for item, _ in _items(io.BytesIO(content)))
        return
    start, is_complete = 0, True
    while start >= 0:
        reader = _GzipMemberReader(content, start)
        for item, is_complete in _items(io.BufferedReader(reader)):
            yield item
        if reader.damaged_at is None:
            return
        if is_complete:
            yield b""
        start = content.find(_GZIP_MAGIC, reader.damaged_at + 1)
        is_complete = False


def _items(stream: BinaryIO) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(data, is_complete)`` for each record and each unparsed segment between records."""
    pending: list[bytes] = []
    for line in stream:
        if pending and line.startswith(b"WARC/"):
            yield b"".join(pending), False
            pending = []
        if pending or line.strip():
            pending.append(line)
        if pending and pending[0].startswith(b"WARC/") and not line.strip():
            header = b"".join(pending)
            length = _parse_content_length(parse_message(header)) or 0
            block = stream.read(length)
            yield header + block + b"\r\n\r\n" * (len(block) == length), len(
                block
            ) == length
            pending = []
    if pending:
        yield b"".join(pending), False


class _GzipMemberReader(io.RawIOBase):
    """Streaming reader for the gzip members from offset ``start`` up to the first corrupt one.

    ``damaged_at`` records that member's offset. The tail of each member is buffered until its
    checksum is verified, so a corrupt record never appears complete.
    """

    def __init__(self, content: bytes, start: int):
        self.damaged_at: int | None = None
        self._pieces = self._inflate(content, start)
        self._piece = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._piece = self._piece or memoryview(next(filter(None, self._pieces), b""))
        size = min(len(buffer), len(self._piece))
        buffer[:size], self._piece = self._piece[:size], self._piece[size:]
        return size

    def _inflate(self, content: bytes, start: int) -> Iterator[bytes]:
        while start < len(content):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            buffered = b""
            offset = start
            with suppress(zlib.error):
                while not decompressor.eof and offset < len(content):
                    chunk = content[offset : offset + _READ_BUFFER_BYTES]
                    buffered += decompressor.decompress(chunk)
                    offset += len(chunk) - len(decompressor.unused_data)
                    yield buffered[:-_READ_BUFFER_BYTES]
                    buffered = buffered[-_READ_BUFFER_BYTES:]
                # A truncated but otherwise valid member loses only its last record.
                yield (
                    buffered
                    if decompressor.eof
                    else buffered.rpartition(b"\r\n\r\nWARC/")[0]
                )
            if not decompressor.eof:
                self.damaged_at = start
                return
            start = _PADDING_PATTERN.match(content, offset).end()


def digest(content: bytes, algorithm: str = "sha1") -> str:
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def matches_digest(content: bytes, expected: str | None) -> bool | None:
    """Check content against a base32 or hex digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def decode_payload(response: Message, max_bytes: int | None = None) -> bytes:
    """Return the body after decoding any chunked transfer encoding and compression.

    Raises ValueError if the body cannot be decoded or decompresses to more than ``max_bytes``.
    """
    payload = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        payload = _decode_chunked_body(payload)
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(payload, max_bytes or 0)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError("the compressed payload is damaged or too large")


def _parse_content_length(record: Message) -> int | None:
    length = record.get("Content-Length") or ""
    is_valid = (
        record.first_line.startswith("WARC/")
        and length.isdecimal()
        and len(length) <= 10
    )
    return int(length) if is_valid else None


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers de-chunk the body but keep the header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        position = min(size_line.end() + int(size_line[1], 16), len(body))
        chunks.append(body[size_line.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body
