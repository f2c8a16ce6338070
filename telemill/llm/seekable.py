"""Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the whole file. The seek table allows random access: a reader decompresses
only the frames covering the requested range and verifies each against the low 32 bits of its XXH64.
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from telemill.llm.arrays import lengths_to_offsets

FRAME_BYTES = 1 << 16

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER_FORMAT = "<II"  # magic number, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # frame count, descriptor, magic number


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame does not match the seek table."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Writes compressed frames to `file`, each holding up to `frame_bytes` uncompressed bytes."""

    def __init__(self, file: BinaryIO, frame_bytes: int = FRAME_BYTES):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._pending, self._entries = bytearray(), []

    def write(self, data: bytes) -> None:
        self._pending += data
        while len(self._pending) >= self._frame_bytes:
            self._write_frame()

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._write_frame()
        seek_table = b"".join(
            [
                *self._entries,
                struct.pack(
                    _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
                ),
            ]
        )
        self._file.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self) -> None:
        content = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads uncompressed byte ranges from a file written by `SeekableWriter`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = file.seek(0, os.SEEK_END)
        footer_offset = file_size - struct.calcsize(_FOOTER_FORMAT)
        if footer_offset < 0:
            raise CorruptFileError("The file is too short for a seek table.")
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER_FORMAT, self._bytes(footer_offset, file_size)
        )
        table_offset = footer_offset - num_frames * struct.calcsize(_ENTRY_FORMAT)
        if (descriptor, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or table_offset < struct.calcsize(_HEADER_FORMAT):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(self._bytes(table_offset, footer_offset), "<u4")
            .reshape(num_frames, 3)
            .T
        )
        self._stored = lengths_to_offsets(compressed_sizes)
        self._content = lengths_to_offsets(decompressed_sizes)
        self._latest = (None, b"")

    def read(self, start: int, length: int) -> bytes:
        if start + length > self._content[-1]:
            raise CorruptFileError("The file ends before the bytes asked for.")
        first, stop = np.searchsorted(
            self._content, (start + 1, start + length)
        ).tolist()
        offset_in_frame = start - self._content[first - 1]
        return b"".join(map(self._frame, range(first - 1, stop)))[
            offset_in_frame : offset_in_frame + length
        ]

    def _frame(self, index: int) -> bytes:
        if self._latest[0] != index:
            try:
                content = self._decompressor.decompress(
                    self._bytes(*self._stored[index : index + 2].tolist())
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"Frame {index} cannot be decompressed."
                ) from error
            if _checksum(content) != self._checksums[index]:
                raise CorruptFileError(f"Frame {index} does not match its checksum.")
            self._latest = (index, content)
        return self._latest[1]

    def _bytes(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)
