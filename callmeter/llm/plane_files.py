"""The file format for token ids: fixed-size blocks, transposed into planes and compressed.

A plane holds the same byte, or the same bit, of every id in a block. Planes compress better than
raw ids: the high-order planes are nearly constant, and the others each have their own distribution.

    chunks       for each block of ids, one zstandard frame per plane, least significant first
    chunk index  the start offset of each frame, and the end offset of the last one
    documents    a `DOCUMENT_DTYPE` record for each document, in order
    trailer      ids per block, bits per plane, number of frames, number of documents, `MAGIC`

Ids are unsigned 32-bit integers, and all numbers are little-endian.
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

TOKEN_ID_DTYPE = np.dtype("<u4")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
MAGIC = b"IDPLANE1"

_OFFSET_DTYPE = np.dtype("<i8")
_TRAILER_FORMAT = "<IIQQ8s"


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose a block of token ids into planes, with one row of bytes per plane."""
    id_bytes = ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize)
    if plane_bits == 8:
        return id_bytes.T
    return np.packbits(np.unpackbits(id_bytes, axis=1, bitorder="little").T, axis=1)


def from_planes(planes: np.ndarray, plane_bits: int) -> np.ndarray:
    """Reconstruct a block's token ids. With bit planes, they are zero-padded to a multiple of 8."""
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=1), axis=0, bitorder="little")
    return np.stack(planes, axis=1).ravel().view(TOKEN_ID_DTYPE)


class PlaneWriter:
    """Appends documents to a stream, buffering at most one block of token ids."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, plane_bits: int):
        self.n_tokens = 0
        self._stream = stream
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = bytearray()
        self._offsets = [0]
        self._documents: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document's token ids."""
        self._documents.append(
            (doc_id or 0, doc_id is not None, len(ids) // TOKEN_ID_DTYPE.itemsize)
        )
        self.n_tokens += len(ids) // TOKEN_ID_DTYPE.itemsize
        self._waiting += ids
        while len(self._waiting) >= self._block_ids * TOKEN_ID_DTYPE.itemsize:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any partial block, then write the indexes and the trailer."""
        if self._waiting:
            self._write_chunk()
        counts = len(self._offsets) - 1, len(self._documents)
        self._stream.write(np.array(self._offsets, _OFFSET_DTYPE).tobytes())
        self._stream.write(np.array(self._documents, DOCUMENT_DTYPE).tobytes())
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, self._block_ids, self._plane_bits, *counts, MAGIC
            )
        )

    def _write_chunk(self) -> None:
        block = self._waiting[: self._block_ids * TOKEN_ID_DTYPE.itemsize]
        del self._waiting[: len(block)]
        for plane in to_planes(np.frombuffer(block, TOKEN_ID_DTYPE), self._plane_bits):
            frame = self._compressor.compress(plane.tobytes())
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Provides random access to a file's token ids and `documents`, without a Spark session."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a whole file of token planes")
        self._block_ids, self._plane_bits, n_frames, n_documents, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        index_bytes = (n_frames + 1) * _OFFSET_DTYPE.itemsize
        footer_bytes = index_bytes + n_documents * DOCUMENT_DTYPE.itemsize
        footer = file.read_at(footer_bytes, trailer_offset - footer_bytes)
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._offsets = np.frombuffer(footer[:index_bytes], _OFFSET_DTYPE).tolist()
        self.documents = np.frombuffer(footer[index_bytes:], DOCUMENT_DTYPE)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the chunks that contain them."""
        chunk_indices = range(start // self._block_ids, -(-stop // self._block_ids))
        chunks = np.concatenate(
            [np.zeros(0, TOKEN_ID_DTYPE), *map(self._chunk, chunk_indices)]
        )
        return chunks[start % self._block_ids :][: stop - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        n_planes = 8 * TOKEN_ID_DTYPE.itemsize // self._plane_bits
        offsets = self._offsets[
            chunk_index * n_planes : (chunk_index + 1) * n_planes + 1
        ]
        compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            compressed[start - offsets[0] : stop - offsets[0]]
            for start, stop in pairwise(offsets)
        )
        planes = np.frombuffer(
            b"".join(map(self._decompressor.decompress, frames)), np.uint8
        )
        return from_planes(planes.reshape(n_planes, -1), self._plane_bits)[
            : self._block_ids
        ]
