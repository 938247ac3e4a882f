"""Hashes of words and word shingles over Arrow text columns, with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are hashed without making Python objects: each
byte maps to a fixed random 64-bit value, a running sum of ``value * BASE**i``
over the batch gives any word's polynomial hash by one subtraction, and a final
mix spreads its bits. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
IS_SPACE = np.isin(np.arange(256), SPACES)

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_LOWER_BYTE_VALUES = _BYTE_VALUES.copy()
_LOWER_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_WEIGHTS = _RANDOM.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

# Bytes of text hashed at once; bounds the 8-byte-per-byte work arrays.
CHUNK_BYTES = 2 * 1024 * 1024


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible mix)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; a
    null row is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n; kept for the usual chunk size only."""
    size = max(n, CHUNK_BYTES)
    if size not in _POWERS:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        if size > CHUNK_BYTES:
            return made[0], made[1]
        _POWERS[size] = (made[0], made[1])
    return _POWERS[size]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and the n + 1 word offsets of the rows.

    ``lower`` treats A-Z as a-z."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = IS_SPACE[data]
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    before = np.empty(n, bool)
    before[0] = True
    before[1:] = space[:-1]
    starts = np.flatnonzero(~space & (before | breaks[:-1]))
    after = np.empty(n, bool)
    after[-1] = True
    after[:-1] = space[1:]
    ends = np.flatnonzero(~space & (after | breaks[1:]))
    power, inverse = _powers(n)
    total = np.cumsum((_LOWER_BYTE_VALUES if lower else _BYTE_VALUES)[data] * power[:n], dtype=np.uint64)
    until = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mix((total[ends] - until) * inverse[starts]), np.searchsorted(starts, offsets)


def char_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width`` characters from each character of the rows on, and
    the n + 1 offsets of the rows in them. A shorter row is one shingle."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = (data & 0xC0) != 0x80
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    rows = np.searchsorted(starts, offsets)
    last = np.repeat(rows[1:], np.diff(rows))
    at = np.arange(len(starts))
    whole = at + width <= last
    whole[rows[:-1][np.diff(rows) > 0]] = True
    at = np.flatnonzero(whole)
    ends = np.append(starts, len(data))[np.minimum(at + width, last[at])]
    power, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts[at]]) * inverse[starts[at]]), np.searchsorted(at, rows)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += words[i : i + n] * _WORD_WEIGHTS[i]
    return mix(total)


def shingle_sets(column: pa.Array, width: int, lower: bool = True) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has one shingle, its whole word sequence; one
    without words has none."""
    data, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        part = offsets[first : last + 1]
        words, bounds = word_hashes(data[part[0] : part[-1]], part - part[0], lower)
        windows = shingle_hashes(words, width)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                yield np.unique(windows[a : b - width + 1])
            elif b > a:
                yield shingle_hashes(words[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)
        first = last
