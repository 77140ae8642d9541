"""Directly addressable codes for token ids.

Each id is cut into chunks of 8 bits, lowest first, and only as many chunks
are kept as the id needs. Level k holds chunk k of every id that reaches it,
with one bit each that says whether the id continues on level k + 1. A rank
directory counts those bits in blocks of 512, so the place of any id's next
chunk is found without decoding the ids before it.

Layout (little-endian): ``DAC1``, number of levels (u4), number of ids (u8);
then for each level its length (u8), the chunks, the continuation bitmap
(lowest bit first) and the directory (u4 per block, plus the total).
"""

from __future__ import annotations

import struct

import numpy as np

_MAGIC = b"DAC1"
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def encode_ids(ids: np.ndarray) -> bytes:
    """Code non-negative ids below 2**32."""
    rest = np.asarray(ids, dtype=np.uint32)
    levels = []
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), _BLOCK_BYTES),
                                 dtype=np.uint32) if len(bitmap) else np.zeros(0, np.uint32)
        directory = np.concatenate([[0], np.cumsum(blocks)]).astype("<u4")
        levels.append(b"".join([struct.pack("<Q", len(rest)), (rest & 0xFF).astype(np.uint8)
                                .tobytes(), bitmap.tobytes(), directory.tobytes()]))
        rest = rest[more] >> np.uint32(8)
    return b"".join([_MAGIC, struct.pack("<IQ", len(levels), len(ids)), *levels])


class DirectCodes:
    """Random access to the ids of one coded run; reads only what is asked for."""

    def __init__(self, data: bytes):
        if data[:4] != _MAGIC:
            raise ValueError("not a run of directly addressable codes")
        n_levels, self.length = struct.unpack_from("<IQ", data, 4)
        at = 16
        self.levels = []
        for _ in range(n_levels):
            n, = struct.unpack_from("<Q", data, at)
            at += 8
            chunks = np.frombuffer(data, np.uint8, n, at)
            at += n
            bitmap = np.frombuffer(data, np.uint8, -(-n // 8), at)
            at += len(bitmap)
            directory = np.frombuffer(data, "<u4", -(-n // _BLOCK_BITS) + 1, at)
            at += directory.nbytes
            self.levels.append((chunks, bitmap, directory))

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.length:
            raise IndexError(i)
        return int(self.slice(i, i + 1)[0])

    def slice(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last - 1``."""
        return self._read(0, first, last)

    def _read(self, level: int, first: int, last: int) -> np.ndarray:
        chunks, bitmap, _ = self.levels[level]
        ids = chunks[first:last].astype(np.uint32)
        byte = first // 8
        more = np.unpackbits(bitmap[byte:-(-last // 8)], bitorder="little")
        more = np.flatnonzero(more[first - 8 * byte:last - 8 * byte])
        if len(more):
            below = self._rank(level, first)
            ids[more] |= self._read(level + 1, below, below + len(more)) << np.uint32(8)
        return ids

    def _rank(self, level: int, i: int) -> int:
        """Ids before ``i`` on a level that continue on the next one."""
        _, bitmap, directory = self.levels[level]
        block = i // _BLOCK_BITS
        count = int(directory[block]) + int(np.bitwise_count(
            bitmap[block * _BLOCK_BYTES:i // 8]).sum(dtype=np.int64))
        if i % 8:
            count += (int(bitmap[i // 8]) & ((1 << (i % 8)) - 1)).bit_count()
        return count
