"""A wavelet matrix over token ids: bit planes with rank and select.

Plane 0 holds the highest bit of every id in order.  Each next plane holds the
next bit after the ids are dealt by the bit before, zeros first.  Any id can be
read, counted or located by walking the planes, without the ids themselves.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pyarrow as pa

MAGIC = b"WMTOKEN1"
# Bytes of a plane between two stored counts of its ones.
BLOCK = 64
_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


class WaveletMatrix:
    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self._ranks: dict[int, np.ndarray] = {}

    @property
    def levels(self) -> int:
        return len(self.planes)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        kind = np.uint16 if levels <= 16 else np.uint32
        now, planes = ids.astype(kind), []
        for level in range(levels - 1, -1, -1):
            ones = ((now >> kind(level)) & kind(1)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            now = np.concatenate((now.take(np.flatnonzero(~ones)), now.take(np.flatnonzero(ones))))
        return cls(len(ids), planes)

    def ids(self) -> np.ndarray:
        """All ids in order, as unsigned 32-bit integers."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        now = np.zeros(self.n, kind)
        for level, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            ones, below = np.flatnonzero(bits), np.empty_like(now)
            zeros = self.n - len(ones)
            below[np.flatnonzero(~bits)] = now[:zeros]
            below[ones] = now[zeros:] | kind(1 << level)
            now = below
        return now.astype("<u4")

    def _counts(self, level: int) -> np.ndarray:
        """Ones before each block of the plane, and in all of it at the end."""
        if level not in self._ranks:
            ones = _ONES[self.planes[level]]
            blocks = np.add.reduceat(ones, np.arange(0, max(len(ones), 1), BLOCK), dtype=np.int64) if len(ones) else []
            self._ranks[level] = np.concatenate(([0], np.cumsum(blocks, dtype=np.int64)))
        return self._ranks[level]

    def _ones(self, level: int, i: int) -> int:
        """Ones of the plane before position ``i``."""
        byte, plane = i >> 3, self.planes[level]
        block = byte // BLOCK
        total = int(self._counts(level)[block]) + int(_ONES[plane[block * BLOCK : byte]].sum())
        return total + (int(_ONES[int(plane[byte]) & ((1 << (i & 7)) - 1)]) if i & 7 else 0)

    def _step(self, level: int, bit: int, i: int) -> int:
        ones = self._ones(level, i)
        return self.n - int(self._counts(level)[-1]) + ones if bit else i - ones

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level in range(self.levels):
            bit = int(self.planes[level][i >> 3]) >> (i & 7) & 1
            value, i = value << 1 | bit, self._step(level, bit, i)
        return value

    def _range(self, symbol: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``symbol`` before ``end`` lie below the last plane."""
        low = 0
        if symbol >> self.levels:
            return 0, 0
        for level in range(self.levels):
            bit = symbol >> (self.levels - 1 - level) & 1
            low, end = self._step(level, bit, low), self._step(level, bit, end)
        return low, end

    def rank(self, symbol: int, end: int | None = None) -> int:
        """Occurrences of ``symbol`` before position ``end`` (all, if not given)."""
        low, high = self._range(symbol, self.n if end is None else end)
        return high - low

    def select(self, symbol: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``symbol``."""
        low, high = self._range(symbol, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in range(self.levels - 1, -1, -1):
            bit = symbol >> (self.levels - 1 - level) & 1
            i = self._find(level, bit, i - (self.n - int(self._counts(level)[-1]) if bit else 0))
        return i

    def _find(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th one or zero of a plane."""
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            low, high = (low, middle) if (ones if bit else middle + 1 - ones) > k else (middle + 1, high)
        return low

    def locate(self, symbol: int) -> list[int]:
        """All positions of ``symbol``, ascending."""
        return [self.select(symbol, k) for k in range(self.rank(symbol))]


def to_bytes(matrix: WaveletMatrix, columns: dict[str, np.ndarray]) -> bytes:
    """One file: magic, header length, JSON header, then zstd parts (``columns``, then planes)."""
    codec, parts, layout = pa.Codec("zstd", compression_level=1), [], []
    named = [(k, v.astype("<i8").tobytes()) for k, v in columns.items()] + [("", p.tobytes()) for p in matrix.planes]
    for name, raw in named:
        parts.append(bytes(codec.compress(raw, asbytes=True)) if raw else b"")
        layout.append([name, len(raw), len(parts[-1])])
    header = json.dumps({"n": matrix.n, "parts": layout}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *parts])


def from_bytes(raw: bytes) -> tuple[WaveletMatrix, dict[str, np.ndarray]]:
    if raw[:8] != MAGIC:
        raise ValueError("not a token shard")
    codec, size = pa.Codec("zstd"), struct.unpack("<I", raw[8:12])[0]
    header, at = json.loads(raw[12 : 12 + size]), 12 + size
    columns, planes = {}, []
    for name, length, packed in header["parts"]:
        part = codec.decompress(raw[at : at + packed], length, asbytes=True) if length else b""
        at += packed
        if name:
            columns[name] = np.frombuffer(part, "<i8")
        else:
            planes.append(np.frombuffer(part, np.uint8))
    return WaveletMatrix(header["n"], planes), columns
