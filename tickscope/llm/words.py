"""Word positions and word hashes of whole Arrow text columns, without a Python loop.

A word is a longest run of bytes other than space and the control characters
tab to carriage return; offsets are byte positions in the column's own buffer.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, rows: np.ndarray, separators: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (n + 1 values)."""
    word = np.empty(len(data) + 2, bool)
    word[0] = word[-1] = False
    np.logical_not(separators[data], out=word[1:-1])
    starts = np.flatnonzero(word[1:-1] & ~word[:-2])
    ends = np.flatnonzero(word[1:-1] & ~word[2:]) + 1
    # Two rows meet without a separator: their words are cut apart there.
    inner = rows[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    glued = inner[word[inner] & word[inner + 1]] if len(inner) else inner
    if len(glued):
        starts = np.sort(np.concatenate([starts, glued]))
        ends = np.sort(np.concatenate([ends, glued]))
    return starts, ends, np.searchsorted(starts, rows)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans are sorted. ``lower`` reads A-Z as a-z."""
    out = np.empty(len(starts), np.uint64)
    codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + BLOCK, "right")))
        n = int(ends[j - 1] - lo)
        size = BLOCK if n <= BLOCK else 1 << (n - 1).bit_length()
        powers, inverse = _powers(size)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[lo : lo + n]] * powers[:n], out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` successive words, whichever rows they are from."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, size):
        h *= np.uint64(BASE)
        h += words[k : k + n]
    return mix(h)


def sorted_order(keys: np.ndarray) -> np.ndarray:
    """Positions of ``keys`` in ascending order, equal keys in their old order."""
    n = len(keys)
    if n < 2:
        return np.arange(n)
    bits = np.uint64(int(n - 1).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    places = np.arange(n, dtype=np.uint64)
    if int(keys.max()).bit_length() + int(bits) <= 64:
        return (np.sort(keys.astype(np.uint64) << bits | places) & low).astype(np.int64)
    order = (np.sort((keys & ~low) | places) & low).astype(np.int64)
    ranked = keys[order]
    if (ranked[1:] < ranked[:-1]).any():  # keys that differ in their low bits only
        return np.argsort(keys, kind="stable")
    return order


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class Words:
    """The words of a text column: where each begins and ends, its hash and its row."""

    def __init__(self, column):
        self.column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        self.data, self.rows = text_buffer(self.column)
        self.starts, self.ends, self.first = word_spans(self.data, self.rows)
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.row = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of the windows that lie in one row, and their hashes."""
        h = window_hashes(self.hashes, size)
        at = np.flatnonzero(self.row[: len(h)] == self.row[size - 1 :]) if len(h) else np.zeros(0, np.int64)
        return at, h[at]

    def without(self, removed: np.ndarray) -> pa.Array:
        """The texts without the marked words, each taken out with all bytes up to the next word or the end of its text."""
        if not removed.any():
            return self.column
        upto = np.minimum(np.append(self.starts[1:], len(self.data)), self.rows[self.row + 1])
        edge = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(edge, self.starts[removed], 1)
        np.add.at(edge, upto[removed], -1)
        kept = np.cumsum(edge[:-1], dtype=np.int8) == 0
        left = np.concatenate([[0], np.cumsum(kept)])[self.rows]
        text = pa.LargeStringArray.from_buffers(len(self.column), pa.py_buffer(left.astype(np.int64)), pa.py_buffer(self.data[kept])).cast(self.column.type)
        return pc.if_else(self.column.is_valid(), text, pa.scalar(None, text.type)) if self.column.null_count else text
