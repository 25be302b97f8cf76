"""Vectorised words and word n-grams of Arrow text columns.

A batch of texts is handled as one array of UTF-8 bytes. Both word definitions used in this package
break at ASCII characters only, so byte positions give exact words for every script. Words and n-grams
are compared by 64-bit polynomial hashes, computed for all of them at once from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM_BASE = 0xD6E8FEB86659FD93 | 1
_MASK = (1 << 64) - 1


def fold_table(word_ascii: str | None = None) -> np.ndarray:
    """Maps a byte to 0 if it breaks words, else to itself with A-Z lower-cased.

    ``word_ascii`` lists the ASCII characters that words may hold; without it they may hold all but
    white space. Bytes beyond ASCII always belong to words.
    """
    table = np.arange(256, dtype=np.uint8)
    if word_ascii is None:
        table[[32, *range(9, 14)]] = 0
        table[0] = 1
    else:
        table[:128] = 0
        allowed = np.frombuffer(word_ascii.encode(), dtype=np.uint8)
        table[allowed] = allowed
    upper = np.arange(65, 91)
    table[upper] = np.where(table[upper + 32] > 0, upper + 32, 0)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            self.up, self.down = (np.full(size, b, dtype=np.uint64) for b in self.bases)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_GRAM_BASE)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of ``values[start:end]`` for every span."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Words:
    """The words of some consecutive texts: ``hashes`` of all words and ``bounds`` of each text in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
        inside = table[data]
        is_word = inside != 0
        before = np.empty_like(is_word)
        before[:1] = False
        before[1:] = is_word[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        before[heads] = False
        self.starts = np.flatnonzero(is_word & ~before)
        after = np.empty_like(is_word)
        after[-1:] = False
        after[:-1] = is_word[1:]
        after[heads[heads > 0] - 1] = False
        ends = np.flatnonzero(is_word & ~after) + 1
        self.hashes = _span_hashes(_BYTE_VALUES[inside], self.starts, ends, _byte_powers)
        self.bounds = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``n`` words that stay within a text, and the position of their first word."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= n)
        return _span_hashes(self.hashes, at, at + n, _word_powers), at

    def wholes(self) -> np.ndarray:
        """One hash of the whole word sequence of each text."""
        return _span_hashes(self.hashes, self.bounds[:-1], self.bounds[1:], _word_powers)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of texts of about ``CHUNK_BYTES``: first and last row, bytes, offsets.

    A NULL text has no bytes. A text longer than the chunk size is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, where, body = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def text_words(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """The words of every run of texts in a column."""
    for first, last, data, offsets in text_chunks(column):
        yield first, last, Words(data, offsets, table)
