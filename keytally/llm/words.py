"""Words of texts and their 64-bit hashes, computed for a whole batch at once.

A word is a longest run of bytes other than space, tab, LF, VT, FF and CR.
Hashes are the same in every process, so they can be shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

def byte_set(values: bytes) -> np.ndarray:
    """A table that is true at each byte of ``values``."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_SPACE = byte_set(WHITE_SPACE)
_CODES = np.random.Generator(np.random.PCG64(20210723)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, extended as longer texts come."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            powers = np.full(max(n, SLICE_BYTES), self.base, np.uint64)
            powers[0] = 1
            self.values = np.cumprod(powers, dtype=np.uint64)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


class Words:
    """Words of consecutive texts: byte offsets into ``data`` and hashes.

    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool, between: np.ndarray):
        n = len(data)
        word = ~between[data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        inner = offsets[(offsets > 0) & (offsets < n)]
        begins[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        self.data, self.offsets = data, offsets
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _UP.upto(n), out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * _DOWN.upto(max(n, 1))[self.starts])

    def text(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def batch_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _IS_SPACE) -> Iterator[tuple[int, Words]]:
    """``texts`` (binary, no nulls) in slices of about ``SLICE_BYTES``: index of the first text, words.

    A text is never cut, so memory grows with the longest text.  With
    ``lower`` the letters A-Z hash like a-z.  ``between`` marks the bytes that
    separate words, if not white space.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield at, Words(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], lower, between)
        at = end


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes (empty if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, width):
        total *= _STEP
        total += hashes[i:i + n]
    return mix(total)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words ``starts[i]:ends[i]`` for every i, whatever their lengths."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _UP.upto(len(hashes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(hashes) + 1)[starts])
