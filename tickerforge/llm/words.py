"""Words of whole texts as NumPy arrays, cut straight from Arrow string buffers.

A chunk holds the words of some consecutive rows: their byte ranges, the row
each belongs to, and a 64-bit hash of each word. Texts are never cut; a chunk
ends between rows once it holds about a megabyte or 4096 rows. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _inverse(odd: int) -> int:
    """The number that an odd number has to be multiplied by to give 1 modulo 2**64."""
    x = odd
    for _ in range(6):
        x = x * (2 - odd * x) & _MASK
    return x


class _Powers:
    """Powers of an odd base and of its inverse, grown when a longer array needs them."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, _U), np.ones(1, _U)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            for name, base in (("up", self.base), ("down", _inverse(self.base))):
                powers = np.full(n, _U(base))
                powers[0] = 1
                setattr(self, name, np.cumprod(powers))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(_BASE)
_WORD_POWERS = _Powers(0xD6E8FEB86659FD93)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; another seed gives another order."""
    h = h ^ _U(seed * 0xA24BAED4963EE407 & _MASK)
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


@dataclass(frozen=True)
class Separators:
    """Which bytes end a word, and whether A-Z count as a-z."""

    is_word: np.ndarray
    code: np.ndarray


def _separators(ends: list[int], lower: bool) -> Separators:
    is_word = np.ones(256, bool)
    is_word[ends] = False
    code = np.random.default_rng(7).integers(1, _MASK, 256, dtype=_U)
    if lower:
        code[65:91] = code[97:123]
        is_word[65:91] = is_word[97:123]
    return Separators(is_word, code)


_WHITE = [0x20, *range(0x09, 0x0E)]
# Words between white space, as written or with A-Z read as a-z.
SPACED = _separators(_WHITE, lower=False)
SPACED_LOWER = _separators(_WHITE, lower=True)
# Runs of ASCII letters, digits and all characters beyond ASCII; A-Z read as a-z.
PLAIN_LOWER = _separators([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)], lower=True)


@dataclass
class Chunk:
    start: int  # first row of the batch that the chunk holds
    rows: int
    data: np.ndarray  # the rows' bytes, one after the other
    offsets: np.ndarray  # first byte of each row, and the end of the last: rows + 1 numbers
    begin: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    row: np.ndarray  # row of each word, from 0
    bounds: np.ndarray  # words before each row, and in all: rows + 1 numbers
    key: np.ndarray  # 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def runs(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words that lies within one row."""
        if len(self.key) < n:
            return np.zeros(0, np.int64), np.zeros(0, _U)
        at = np.flatnonzero(self.row[: len(self.row) - n + 1] == self.row[n - 1:])
        up, down = _WORD_POWERS(len(self.key) + 1)
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(self.key * up[:-1])])
        return at, mix((sums[at + n] - sums[at]) * down[at], seed + n)

    def text(self, first: int, last: int) -> bytes:
        """The bytes from one word to another, what stands between them included."""
        return self.data[self.begin[first]: self.end[last]].tobytes()


def chunks(texts: pa.Array, separators: Separators) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole rows."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), start + CHUNK_ROWS, len(texts))
        yield _chunk(start, data[offsets[start]: offsets[stop]], offsets[start: stop + 1] - offsets[start], separators)
        start = stop


def _chunk(start: int, data: np.ndarray, offsets: np.ndarray, separators: Separators) -> Chunk:
    rows = len(offsets) - 1
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = separators.is_word[data]
    # A row's first byte begins a word even where the row before ends with one.
    edges = offsets[1:-1]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _BYTE_POWERS(len(data) + 1)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(separators.code[data] * up[:-1])])
    key = mix((sums[end] - sums[begin]) * down[begin])
    bounds = np.searchsorted(begin, offsets, "left")
    return Chunk(start, rows, data, offsets, begin, end, np.repeat(np.arange(rows), np.diff(bounds)), bounds, key)
