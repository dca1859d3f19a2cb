"""A wavelet matrix: a sequence of numbers as bit planes that answer questions without unpacking.

The highest bits of all numbers form the first plane. Numbers with a 0 there then move before
those with a 1, in their order, and the next bits form the next plane. A running count of ones
for every ``BLOCK`` bits makes a step through a plane cheap.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
_HEAD = struct.Struct("<QI")


class WaveletMatrix:
    def __init__(self, n: int, planes: list[tuple[int, np.ndarray, np.ndarray]]):
        """``planes``: for each, highest first, the number of zeros, the packed bits, the counts of ones."""
        self.n, self.planes = n, planes

    @classmethod
    def of(cls, numbers: np.ndarray) -> WaveletMatrix:
        top = int(numbers.max()).bit_length() if len(numbers) else 0
        rest = numbers.astype(np.uint16 if top <= 16 else np.uint32)
        planes = []
        for level in reversed(range(top)):
            ones = (rest & rest.dtype.type(1 << level)).view(rest.dtype) != 0
            packed = np.packbits(ones)
            low = rest[~ones]
            planes.append((len(low), packed, cls._counts(packed)))
            rest = np.concatenate([low, rest[ones]])
        return cls(len(numbers), planes)

    @staticmethod
    def _counts(packed: np.ndarray) -> np.ndarray:
        """Ones before each block."""
        whole = np.zeros(-(-len(packed) * 8 // BLOCK) * BLOCK // 8, np.uint8)
        whole[: len(packed)] = packed
        sums = np.bitwise_count(whole.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1, dtype=np.uint32)
        return np.append(np.uint32(0), np.cumsum(sums, dtype=np.uint32))

    def numbers(self) -> np.ndarray:
        """The whole sequence, by moving all numbers back from plane to plane."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (zeros, packed, _) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(packed, count=self.n).view(bool)
            back = np.empty_like(out)
            back[~ones] = out[:zeros]
            back[ones] = out[zeros:] | out.dtype.type(1 << level)
            out = back
        return out

    def _ones(self, plane: tuple[int, np.ndarray, np.ndarray], place: int) -> int:
        """Ones before ``place``."""
        _, packed, counts = plane
        block = place // BLOCK
        bits = np.unpackbits(packed[block * BLOCK // 8 : -(-place // 8)], count=place - block * BLOCK)
        return int(counts[block]) + int(bits.sum())

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.n:
            raise IndexError(place)
        value = 0
        for plane in self.planes:
            one = int(plane[1][place >> 3]) >> (7 - (place & 7)) & 1
            before = self._ones(plane, place)
            place = plane[0] + before if one else place - before
            value = value << 1 | one
        return value

    def _range(self, number: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``number`` from ``start`` to ``end`` lie below the last plane."""
        if number >> len(self.planes):
            return 0, 0
        for level, plane in zip(reversed(range(len(self.planes))), self.planes, strict=True):
            a, b = self._ones(plane, start), self._ones(plane, end)
            start, end = (plane[0] + a, plane[0] + b) if number >> level & 1 else (start - a, end - b)
        return start, end

    def count(self, number: int, start: int = 0, end: int | None = None) -> int:
        """How often ``number`` occurs in ``[start, end)``."""
        a, b = self._range(number, start, self.n if end is None else end)
        return b - a

    def find(self, number: int, k: int) -> int:
        """The place of the ``k``-th occurrence of ``number``, from 0."""
        start, end = self._range(number, 0, self.n)
        if not 0 <= k < end - start:
            raise IndexError(k)
        place = start + k
        for level, plane in enumerate(reversed(self.planes)):
            one = number >> level & 1
            place = self._select(plane, one, place - plane[0] if one else place)
        return place

    def _select(self, plane: tuple[int, np.ndarray, np.ndarray], one: int, k: int) -> int:
        """The place of the ``k``-th bit of its kind, from 0."""
        _, packed, counts = plane
        before = counts.astype(np.int64) if one else np.arange(len(counts)) * BLOCK - counts
        block = int(np.searchsorted(before, k, side="right")) - 1
        first = block * BLOCK
        bits = np.unpackbits(packed[first // 8 : (first + BLOCK) // 8], count=min(BLOCK, self.n - first))
        return first + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def to_bytes(self) -> bytes:
        parts = [_HEAD.pack(self.n, len(self.planes))]
        for zeros, packed, counts in self.planes:
            parts += [struct.pack("<Q", zeros), packed.tobytes(), counts.astype("<u4").tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> WaveletMatrix:
        n, height = _HEAD.unpack_from(data)
        at, planes, size = _HEAD.size, [], -(-n // 8)
        n_counts = -(-size * 8 // BLOCK) + 1
        for _ in range(height):
            (zeros,) = struct.unpack_from("<Q", data, at)
            packed = np.frombuffer(data, np.uint8, size, at + 8)
            counts = np.frombuffer(data, "<u4", n_counts, at + 8 + size)
            planes.append((zeros, packed, counts))
            at += 8 + size + 4 * n_counts
        return cls(n, planes)
