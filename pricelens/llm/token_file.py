"""A binary file of token ids in independent zstandard frames, any of which can be read alone.

Layout: data frames, each with whole documents as little-endian ids of fixed
width; a skippable frame with the table of documents; a skippable frame with the
seek table. The seek table follows the public zstandard seekable format: for each
data frame its compressed size, its size and the low 32 bits of the XXH64 of its
content, then a nine-byte footer.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

SEEK_TABLE_MAGIC = 0x184D2A5E
DOCUMENTS_MAGIC = 0x184D2A50
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("frame", "<u4"), ("n_tokens", "<u4")])


class TokenFileWriter:
    """Writes documents in the order given; a frame closes once it holds ``frame_tokens`` ids."""

    def __init__(self, out: BinaryIO, width: int = 2, frame_tokens: int = 1 << 16) -> None:
        self.out, self.width, self.frame_bytes = out, width, frame_tokens * width
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, bool, int, int]] = []
        self.parts: list[bytes] = []
        self.pending = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, len(self.frames), len(ids) // self.width))
        self.parts.append(ids)
        self.pending += len(ids)
        if self.pending >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        content = b"".join(self.parts)
        frame = self.compressor.compress(content)
        self.out.write(frame)
        self.frames.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.parts, self.pending = [], 0

    def _skippable(self, magic: int, content: bytes) -> None:
        self.out.write(struct.pack("<II", magic, len(content)) + content)

    def finish(self) -> None:
        if self.parts:
            self._close_frame()
        documents = zstandard.ZstdCompressor().compress(np.array(self.documents, DOCUMENT).tobytes())
        self._skippable(DOCUMENTS_MAGIC, struct.pack("<B", self.width) + documents)
        footer = struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._skippable(SEEK_TABLE_MAGIC, np.array(self.frames, FRAME).tobytes() + footer)


class TokenFileReader:
    """Reads the tables at the end of a file, then only the frames that are asked for."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        end = file.seek(0, 2)
        file.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table_start = end - 9 - count * FRAME.itemsize
        file.seek(table_start)
        self.frames = np.frombuffer(file.read(count * FRAME.itemsize), FRAME)
        self.starts = np.concatenate([[0], np.cumsum(self.frames["compressed"], dtype=np.int64)])
        file.seek(int(self.starts[-1]) + 8)
        content = file.read(table_start - 8 - int(self.starts[-1]) - 8)
        self.dtype = np.dtype(f"<u{content[0]}")
        self.documents = np.frombuffer(zstandard.ZstdDecompressor().decompress(content[1:]), DOCUMENT)
        self.decompressor = zstandard.ZstdDecompressor()

    def frame(self, k: int) -> np.ndarray:
        self.file.seek(int(self.starts[k]))
        content = self.decompressor.decompress(self.file.read(int(self.frames["compressed"][k])), max_output_size=int(self.frames["size"][k]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.frames["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(content, self.dtype)

    def read(self, doc_ids: Collection[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, first position in the file and token ids of each document, or only of those in ``doc_ids``."""
        d = self.documents
        wanted = np.ones(len(d), bool) if doc_ids is None else np.isin(d["doc_id"], list(doc_ids)) & (d["known"] == 1)
        starts = np.concatenate([[0], np.cumsum(d["n_tokens"], dtype=np.int64)])
        frame_starts = np.concatenate([[0], np.cumsum(self.frames["size"] // self.dtype.itemsize, dtype=np.int64)])
        at, ids = -1, np.empty(0, self.dtype)
        for i in np.flatnonzero(wanted):
            k = int(d["frame"][i])
            if k != at:
                at, ids = k, self.frame(k)
            first = int(starts[i] - frame_starts[k])
            yield int(d["doc_id"][i]) if d["known"][i] else None, int(starts[i]), ids[first : first + int(d["n_tokens"][i])]
