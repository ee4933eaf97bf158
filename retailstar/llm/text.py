"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Arrow hands a task its texts as one run of bytes plus offsets.  Working on that run keeps
Python out of the per-word path: a block of a million bytes takes a few milliseconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
"""Text bytes handled at once; a longer text is a block of its own."""
BLOCK_ROWS = 1 << 15
HASHED_BYTES = 1 << 16
"""Bytes hashed at once: the tables of powers are twice as long, or as long as the longest span needs."""

_random = np.random.default_rng(20240229)


def lower_ascii(table: np.ndarray) -> np.ndarray:
    """Give A-Z the entries of a-z in a table over byte values."""
    table[65:91] = table[97:123]
    return table


def not_space() -> np.ndarray:
    """Byte table: everything but ASCII white space (space and 0x09 to 0x0D)."""
    table = np.ones(256, dtype=bool)
    table[[32, 9, 10, 11, 12, 13]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Byte table: ASCII letters and digits and every byte of a non-ASCII character."""
    table = np.zeros(256, dtype=bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of up to ``BLOCK_ROWS`` rows that hold up to ``size`` text bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            to = min(to, at + BLOCK_ROWS)
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of a block of texts.

    ``start`` and ``length`` are byte positions, ``first`` holds the number of the first word
    of each text (and the total at its end), ``text`` the number of the text of each word.  A run
    of more than ``longest`` bytes is several words, as in writing without spaces.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, longest: int | None = None):
        self.data, self.offsets = data, offsets
        inside = is_word[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(starts)
        self.length = np.flatnonzero(ends) + 1 - self.start
        if longest and self.length.max(initial=0) > longest:
            parts = -(-self.length // longest)
            before = longest * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
            self.start = np.repeat(self.start, parts) + before
            self.length = np.minimum(np.repeat(self.length, parts) - before, longest)
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.is_word = is_word

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word with A-Z lower-cased."""
        return span_hashes(self.data, self.start, _LOWER_VALUES * self.is_word)


def span_hashes(data: np.ndarray, start: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash the spans that begin at ``start`` (each ends at the next): a polynomial over byte values.

    The terms use the powers of a byte's place in its slice; the power of the span's own start is
    then divided out, so that equal spans get equal hashes wherever they stand.  Bytes of value 0
    leave no trace at a span's end.
    """
    parts, at = [], 0
    while at < len(start):
        begin = start[at]
        to = max(at + 1, int(np.searchsorted(start, begin + HASHED_BYTES)))
        end = start[to] if to < len(start) else len(data)
        powers, inverses = _powers(end - begin)
        sums = np.add.reduceat(values[data[begin:end]] * powers[: end - begin], start[at:to] - begin)
        parts.append(mix(sums * inverses[start[at:to] - begin]))
        at = to
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


@lru_cache(maxsize=2)
def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    return tuple(np.multiply.accumulate(np.full(n, x, dtype=np.uint64)) for x in (base, pow(base, -1, 1 << 64)))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    return _power_table(max(2 * HASHED_BYTES, 1 << int(n - 1).bit_length()))


BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = lower_ascii(BYTE_VALUES.copy())
