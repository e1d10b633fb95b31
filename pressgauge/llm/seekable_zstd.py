"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard decoder can read such a file sequentially. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_UINT32_PAIR = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


class FrameWriter:
    """Writes frames to a stream. :meth:`finish` appends the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Write ``content`` as an independent compressed frame and return the frame's index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(_UINT32_PAIR.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table. No frames may be written afterwards."""
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _UINT32_PAIR.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames from a seekable stream, verifying each against its own checksum."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_start = stream.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_start, _FOOTER.size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_size = _UINT32_PAIR.size + (4 if flags & _HAS_CHECKSUMS else 0)
        seek_table = self._read(
            footer_start - n_frames * entry_size, n_frames * entry_size
        )
        frame_sizes = (
            _UINT32_PAIR.unpack_from(seek_table, i * entry_size)[0]
            for i in range(n_frames)
        )
        self._starts = list(accumulate(frame_sizes, initial=0))
        if self._starts[-1] + _UINT32_PAIR.size + len(seek_table) != footer_start:
            raise ValueError("the seek table does not account for the whole file")

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int) -> bytes:
        """Return the decompressed content of one frame."""
        start, end = self._starts[frame_index : frame_index + 2]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("the file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)
