"""Serialization and parsing of individual WARC records (ISO 28500), uncompressed or one gzip member each."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 * 1024 * 1024

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 4096
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def format_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting headers whose value is None. Compress it unless ``gzip_level`` is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, BLANK_LINE, block, BLANK_LINE])
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FRAMING)
    )


@dataclass(frozen=True)
class Record:
    """A parsed record: WARC headers keyed by lowercase name, the HTTP header block if present, and the payload."""

    headers: dict[str, str]
    http_head: str | None
    payload: bytes


def parse_record(data: bytes) -> Record:
    """Parse the uncompressed bytes of exactly one record."""
    header, _, rest = data.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = rest.removesuffix(BLANK_LINE)
    if int(headers.get("content-length", -1)) != len(block):
        raise ValueError(
            "the bytes are not exactly one record; a compressed archive needs a gzip member for each"
        )
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, None, block)
    http_head, _, payload = block.partition(BLANK_LINE)
    return Record(headers, http_head.decode("latin-1"), payload)


class ArchiveRange:
    """A byte range of an archive, buffered in memory. Records that start in the range can be read past its end."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self.size = file.size()
        self._held = file.read_at(stop - start + _READ_CHUNK_BYTES, start)
        self._compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC

    def _read(self, offset: int, length: int) -> bytes:
        position = offset - self._start
        if position + length <= len(self._held):
            return self._held[position : position + length]
        return self._file.read_at(length, offset) if offset < self.size else b""

    def magic_offsets(self) -> Iterator[int]:
        """Yield each offset in the range where the magic bytes occur, whether or not a record starts there."""
        magic = GZIP_MAGIC if self._compressed else PLAIN_MAGIC
        position = self._held.find(magic)
        while 0 <= position < self._stop - self._start:
            yield self._start + position
            position = self._held.find(magic, position + 1)

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if the bytes at ``offset`` do not look like a complete record."""
        return (
            self._inflate(offset, keep=False)[1]
            if self._compressed
            else self._plain_end(offset)
        )

    def record(self, offset: int) -> tuple[Record, int]:
        """Return the record at ``offset`` and the next record's offset. A record must start at ``offset``."""
        if self._compressed:
            data, end = self._inflate(offset, keep=True)
        else:
            end = self._plain_end(offset)
            data = self._read(offset, end - offset)
        return parse_record(data), end

    def _plain_end(self, offset: int) -> int | None:
        header = self._read(offset, _READ_CHUNK_BYTES)
        if not _VERSION.match(header):
            return None
        while BLANK_LINE not in header and len(header) < min(
            MAX_HEADER_BYTES, self.size - offset
        ):
            header = self._read(offset, 4 * len(header))
        header_bytes = header.find(BLANK_LINE) + len(BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(header, 0, header_bytes)
        if not length_match:
            return None
        end = offset + header_bytes + int(length_match[1])
        return (
            end + len(BLANK_LINE)
            if self._read(end, len(BLANK_LINE)) == BLANK_LINE
            else None
        )

    def _inflate(self, offset: int, keep: bool) -> tuple[bytes, int | None]:
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        data = bytearray()
        while not decompressor.eof and (chunk := self._read(offset, _READ_CHUNK_BYTES)):
            offset += len(chunk)
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                break
            if keep or len(data) < _READ_CHUNK_BYTES:
                data += decompressed
        if not decompressor.eof or not _VERSION.match(data):
            return b"", None
        return bytes(data), offset - len(decompressor.unused_data)
