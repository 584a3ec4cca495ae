"""List the members of a ZIP or ZIP64 file by reading only its central directory, per PKWARE's APPNOTE."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
BLOCK_BYTES = 1 << 18


class BadArchive(ValueError):
    """Raised when an archive is malformed or uses an unsupported feature."""


class _RecordLayout:
    """The binary layout of a ZIP record: its signature, followed by the fields this module needs."""

    def __init__(self, name: str, signature: bytes, fields: str):
        self.name = name
        self.signature = signature
        self._fields = f"<4x{fields}"
        self.size = struct.calcsize(self._fields)

    def parse(self, data: bytes, pos: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, pos) or len(data) < pos + self.size:
            raise BadArchive(f"the {self.name} is missing or cut short")
        return struct.unpack_from(self._fields, data, pos)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(file.read_at(self.size, offset))


_END = _RecordLayout("end of the central directory", b"PK\x05\x06", "H4xHIIH")
_ZIP64_LOCATOR = _RecordLayout("ZIP64 locator", b"PK\x06\x07", "4xQ4x")
_ZIP64_END = _RecordLayout(
    "ZIP64 end of the central directory", b"PK\x06\x06", "12xI12xQQQ"
)
_ENTRY = _RecordLayout("central directory entry", b"PK\x01\x02", "4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout("local file header", b"PK\x03\x04", "22xHH")
_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset. Reads the local header, whose extra fields may differ from the directory's."""
        return (
            self.header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, self.header_offset))
        )

    def blocks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's decompressed content, one block at a time."""
        if self.method not in (STORED, DEFLATED):
            raise BadArchive(
                f"{self.name} is packed by the unsupported method {self.method}"
            )
        decompress = (
            zlib.decompressobj(-zlib.MAX_WBITS).decompress
            if self.method == DEFLATED
            else bytes
        )
        start = self.data_offset(file)
        for bytes_read in range(0, self.stored_bytes, BLOCK_BYTES):
            yield decompress(
                file.read_at(
                    min(BLOCK_BYTES, self.stored_bytes - bytes_read), start + bytes_read
                )
            )


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members of an open ZIP file, using at most four range reads."""
    num_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(num_entries):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _ENTRY.parse(directory, pos)
        name_end = pos + _ENTRY.size + name_len
        name = directory[pos + _ENTRY.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadArchive(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset),
            directory[name_end : name_end + extra_len],
        )
        members.append(Member(name, method, compressed_size, header_offset))
        pos = name_end + extra_len + comment_len
    return members


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_start = max(0, file.size() - _END.size - _MAX_COMMENT_BYTES)
    tail = file.read_at(file.size() - tail_start, tail_start)
    pos = len(tail) - _END.size + 1
    # The signature may also occur inside the comment. The real record is the one whose comment ends at EOF.
    while (
        pos > 0
        and (pos := tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)) >= 0
    ):
        disk_number, num_entries, size, offset, comment_len = _END.parse(tail, pos)
        if pos + _END.size + comment_len == len(tail):
            break
    else:
        raise BadArchive(f"the {_END.name} is missing")
    locator_offset = tail_start + pos - _ZIP64_LOCATOR.size
    locator = (
        file.read_at(_ZIP64_LOCATOR.size, locator_offset)
        if locator_offset >= 0
        else b""
    )
    if locator.startswith(_ZIP64_LOCATOR.signature):
        disk_number, num_entries, size, offset = _ZIP64_END.read(
            file, *_ZIP64_LOCATOR.parse(locator)
        )
    if disk_number or offset + size > file.size():
        raise BadArchive("the central directory lies outside this file")
    return num_entries, size, offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field, in order."""
    num_sentinels = values.count(_ZIP64_SENTINEL)
    pos = 0
    if not num_sentinels:
        return values
    while pos + 4 + 8 * num_sentinels <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{num_sentinels}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        pos += 4 + size
    raise BadArchive("a ZIP64 extra field is missing")
