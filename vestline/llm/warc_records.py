"""Task-side, byte-level I/O for uncompressed or individually gzipped WARC records (ISO 28500)."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"
# Size limit for a header line or gzip member, so that no file can exhaust a task's memory.
MAX_RECORD_BYTES = 2**28

_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class WarcRecord(NamedTuple):
    """A parsed record. ``headers`` has lowercase keys and is empty for an empty gzip member."""

    headers: dict[str, str]
    block: bytes
    successor: int

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP headers if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(RECORD_END)[2] if is_http else self.block


def compress_gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` as a standalone gzip member so a reader can seek directly to it."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    return compressor.compress(data) + compressor.flush()


class ArchiveReader:
    """Random-access reader for a WARC file on any file system that Arrow supports."""

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        source = filesystem.open_input_file(path)
        self._size = source.size()
        self._file = io.BufferedReader(source, 2**20)
        self._is_gzipped = self._file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def close(self) -> None:
        self._file.close()

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Return candidate record offsets in ``[start, end)`` by scanning for magic bytes."""
        magic = _GZIP_MAGIC if self._is_gzipped else _WARC_MAGIC
        self._file.seek(start)
        data = self._file.read(end - start + len(magic) - 1)
        return (start + match.start() for match in re.finditer(re.escape(magic), data))

    def record_at(self, offset: int) -> WarcRecord | None:
        """Return the complete, well-formed record at ``offset``, or None if there is none."""
        self._file.seek(offset)
        if not self._is_gzipped:
            return _parse_record(self._file, self._size)

        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        data = bytearray()
        while not decompressor.eof:
            if len(data) > MAX_RECORD_BYTES or not (chunk := self._file.read(2**13)):
                return None
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
        record = (
            _parse_record(io.BytesIO(data), len(data))
            if data
            else WarcRecord({}, b"", 0)
        )
        if record is None or record.successor != len(data):
            return None
        return record._replace(
            successor=self._file.tell() - len(decompressor.unused_data)
        )


def _parse_record(stream: BinaryIO, stream_size: int) -> WarcRecord | None:
    if stream.readline(16) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        return None
    headers, name = {}, None
    while (
        line := stream.readline(MAX_RECORD_BYTES).decode(errors="replace")
    ) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.lower()
            headers[name] = value.strip()
        else:
            return None
    content_length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", content_length):
        return None
    if int(content_length) > min(stream_size - stream.tell(), MAX_RECORD_BYTES):
        return None
    block = stream.read(int(content_length))
    is_terminated = stream.read(len(RECORD_END)) == RECORD_END
    return WarcRecord(headers, block, stream.tell()) if is_terminated else None
