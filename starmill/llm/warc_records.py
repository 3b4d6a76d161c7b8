"""Find and decode WARC records in a byte range of a file, either uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

_RECORD_MAGIC = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"

_READ_AHEAD = 2**14


class FileRange:
    """A buffered byte range of a file, from `start` to `end`. Record data beyond the buffer is read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._size = end - start
        self._data = file.read_at(self._size + _READ_AHEAD, start)

    def candidates(self, compressed: bool) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor offset) for each candidate record that starts in this range."""
        for position, successor in (
            self._gzip_members() if compressed else self._plain_records()
        ):
            yield self._start + position, self._start + successor

    def _plain_records(self) -> Iterator[tuple[int, int]]:
        # A real record follows a blank line, so it cannot start inside the header of a false positive.
        block_start = 0
        while (
            magic := _RECORD_MAGIC.search(self._data, block_start)
        ) and magic.start() < self._size:
            if (block_start := self._after_blank_line(magic.start())) is None:
                return
            if length_match := _CONTENT_LENGTH.search(
                self._data, magic.start(), block_start
            ):
                block_end = block_start + int(length_match[1])
                if self._read(block_end, len(_BLANK_LINE)) == _BLANK_LINE:
                    yield magic.start(), block_end + len(_BLANK_LINE)

    def _gzip_members(self) -> Iterator[tuple[int, int]]:
        for magic in _GZIP_MAGIC.finditer(self._data):
            if magic.start() < self._size and (end := self._member_end(magic.start())):
                yield magic.start(), end

    def _member_end(self, position: int) -> int | None:
        decompressor = zlib.decompressobj(wbits=31)
        prefix = b""
        try:
            while not decompressor.eof and (chunk := self._read(position, _READ_AHEAD)):
                prefix = (prefix + decompressor.decompress(chunk)[:16])[:16]
                position += len(chunk)
        except zlib.error:
            return None
        return (
            position - len(decompressor.unused_data)
            if decompressor.eof and _RECORD_MAGIC.match(prefix)
            else None
        )

    def _after_blank_line(self, position: int) -> int | None:
        while (index := self._data.find(_BLANK_LINE, position)) < 0:
            if not (
                chunk := self._read(
                    len(self._data), len(self._data) - position + _READ_AHEAD
                )
            ):
                return None
            self._data += chunk
        return index + len(_BLANK_LINE)

    def _read(self, position: int, size: int) -> bytes:
        if position + size <= len(self._data):
            return self._data[position : position + size]
        return (
            self._file.read_at(size, self._start + position)
            if self._start + position < self._file.size()
            else b""
        )


def decode_records(
    raw_bytes: bytes, compressed: bool
) -> Iterator[tuple[dict[str, str], str | None, bytes]]:
    """Yield (fields, http_head, payload) for a record, or for each record in a gzip member."""
    data = zlib.decompress(raw_bytes, wbits=31) if compressed else raw_bytes
    position = 0
    while position < len(data):
        content_start = data.index(_BLANK_LINE, position) + len(_BLANK_LINE)
        lines = _FOLDED_LINE.sub(
            " ", data[position:content_start].decode(errors="replace")
        ).split("\r\n")[1:-2]
        fields = {}
        for name, _, value in (line.partition(":") for line in lines):
            fields.setdefault(name.lower(), value.strip(" \t"))
        end = content_start + int(fields["content-length"])
        http_head = None
        if fields.get("content-type", "").startswith("application/http"):
            if (head_end := data.find(_BLANK_LINE, content_start, end)) >= 0:
                http_head = data[content_start:head_end].decode("latin-1")
                content_start = head_end + len(_BLANK_LINE)
        yield fields, http_head, data[content_start:end]
        position = end + len(_BLANK_LINE)
