"""A wavelet matrix: a sequence of token ids as succinct bit planes.

Plane by plane, from the highest bit down, the ids are split stably into those
with a 0 and those with a 1. Only the bits are kept. Counts of ones before
every 512th bit give rank in constant time, from which single ids, counts and
occurrences are read without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

MAGIC = b"WVM1"
BLOCK_BYTES = 64
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """The file image of a sequence of unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, np.uint32)
    width = max(1, int(ids.max(initial=0)).bit_length())
    if width <= 16:
        ids = ids.astype(np.uint16)
    planes, squeeze = [], zstandard.ZstdCompressor(level=1)
    for level in range(width - 1, -1, -1):
        bits = (ids >> level & 1).astype(bool)
        planes.append(squeeze.compress(np.packbits(bits).tobytes()))
        ids = np.concatenate([ids[~bits], ids[bits]])
    sizes = [len(plane) for plane in planes]
    return MAGIC + struct.pack(f"<QB{width}Q", len(ids), width, *sizes) + b"".join(planes)


class WaveletMatrix:
    """Reads what ``pack`` wrote."""

    def __init__(self, image: bytes):
        if image[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        self.size, self.width = struct.unpack_from("<QB", image, 4)
        sizes = struct.unpack_from(f"<{self.width}Q", image, 13)
        at = 13 + 8 * self.width
        self.planes: list[np.ndarray] = []
        for size in sizes:
            self.planes.append(np.frombuffer(zstandard.decompress(image[at : at + size]), np.uint8))
            at += size
        self._ranks: list[np.ndarray] = []
        self._zeros: list[int] = []

    def _index(self) -> None:
        """Ones before each block of every plane, made when first asked for."""
        for plane in self.planes:
            starts = np.arange(0, max(1, len(plane)), BLOCK_BYTES)
            ones = np.add.reduceat(_ONES[plane], starts, dtype=np.int64) if len(plane) else np.zeros(1, np.int64)
            self._ranks.append(np.concatenate([[0], np.cumsum(ones)]))
            self._zeros.append(self.size - int(self._ranks[-1][-1]))

    def _rank(self, level: int, position: int) -> int:
        """Ones before ``position`` in a plane."""
        if not self._ranks:
            self._index()
        plane, (whole, bit) = self.planes[level], divmod(position, 8)
        block = whole // BLOCK_BYTES
        ones = int(self._ranks[level][block]) + int(_ONES[plane[block * BLOCK_BYTES : whole]].sum())
        return ones + (int(_ONES[plane[whole] >> (8 - bit)]) if bit else 0)

    def _select(self, level: int, which: int, bit: int) -> int:
        """Position of the ``which``-th (from 0) bit of that value, by halving on rank."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > which:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for level in range(self.width):
            ones = self._rank(level, position)
            bit = self._rank(level, position + 1) - ones
            position = self._zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of an id in [start, stop) end up below the last plane."""
        for level in range(self.width):
            first, last = self._rank(level, start), self._rank(level, stop)
            if token >> (self.width - 1 - level) & 1:
                start, stop = self._zeros[level] + first, self._zeros[level] + last
            else:
                start, stop = start - first, stop - last
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs in [start, stop)."""
        if token >> self.width:
            return 0
        first, last = self._range(token, start, self.size if stop is None else stop)
        return max(0, last - first)

    def find(self, token: int, which: int = 0) -> int:
        """Position of the ``which``-th (from 0) occurrence of an id, or -1."""
        if which >= self.count(token):
            return -1
        position = self._range(token, 0, self.size)[0] + which
        for level in range(self.width - 1, -1, -1):
            bit = token >> (self.width - 1 - level) & 1
            position = self._select(level, position - self._zeros[level] if bit else position, bit)
        return position

    def decode(self) -> np.ndarray:
        """The whole sequence, undoing the splits from the lowest plane up."""
        ids = np.zeros(self.size, np.uint32)
        for level in range(self.width - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.size).view(bool)
            zeros = self.size - int(np.count_nonzero(bits))
            above = np.empty_like(ids)
            above[~bits] = ids[:zeros]
            above[bits] = ids[zeros:] | np.uint32(1 << (self.width - 1 - level))
            ids = above
        return ids
