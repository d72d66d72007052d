"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SEED = np.random.default_rng(20_11).integers(1, 1 << 63, 257, dtype=np.uint64)
_BASE = _SEED[256] * np.uint64(8) + np.uint64(5)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Space and the control characters from tab to carriage return end a word.
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """The words of some texts: ``start`` and ``end`` in ``raw``, and ``first`` word of each text.

    ``raw`` holds the texts' UTF-8 bytes one after another; a word never spans texts.
    ``in_word`` tells for each byte whether it belongs to a word.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD):
        self.raw, self.offsets = raw, offsets
        inside = in_word[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(raw))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the words, or of given spans of ``raw``, with A-Z in lower case."""
        up, down = _powers(1 << max(21, len(self.raw).bit_length()))
        if self._sums is None:
            self._sums = np.zeros(len(self.raw) + 1, np.uint64)
            np.cumsum(_SEED[LOWER[self.raw]] * up[: len(self.raw)], out=self._sums[1:])
        start, end = (self.start, self.end) if start is None else (start, end)
        return mixed((self._sums[end] - self._sums[start]) * down[start])


def word_blocks(texts: pa.Array, in_word: np.ndarray = IN_WORD) -> Iterator[tuple[int, Words]]:
    """Words of blocks of texts of about BLOCK_BYTES, each with its first text's row; a NULL text is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, Words(raw[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], in_word)
        row = stop


def shingles(words: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; fewer words are one run."""
    own = words.hashes()
    factors = np.random.default_rng(width).integers(1, 1 << 62, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    runs = max(0, len(own) - width + 1)
    total = np.zeros(runs, np.uint64)
    for i in range(width):
        total += own[i : i + runs] * factors[i]
    total = mixed(total)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= width:
            found = np.sort(total[low : high - width + 1])
            fresh = np.concatenate(([True], found[1:] != found[:-1]))
            out.append(found if fresh.all() else found[fresh])
        elif high > low:
            short = (own[low:high] * factors[: high - low]).sum(dtype=np.uint64, keepdims=True)
            out.append(mixed(short + np.uint64(high - low)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
