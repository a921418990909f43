"""Hashes of words and of five-word shingles, computed over whole Arrow columns.

Words are runs of anything but ASCII white space, with A-Z lowered. A word's
hash is a polynomial in its bytes modulo 2**64, mixed at the end; it comes
from sums over the bytes between word starts, so no string is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
_BLOCK = 1 << 16

_rng = np.random.default_rng(20240229)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_VALUES[[0x20, *range(0x09, 0x0E)]] = 0
_FACTORS = _rng.integers(1, 1 << 63, WIDTH, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least `size` of each."""
    global _powers
    if len(_powers[0]) < size:
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def distinct(h: np.ndarray) -> np.ndarray:
    """The sorted distinct values of a non-empty array (a plain sort beats np.unique here)."""
    h = np.sort(h)
    new = np.ones(len(h), bool)
    np.not_equal(h[1:], h[:-1], out=new[1:])
    return h[new]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the offsets of its rows; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, rows: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Ranges of at most `rows` rows that fit the CPU's cache; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + _BLOCK, "right")) - 1
        last = min(max(last, first + 1), first + rows)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the number of words before each row and at the end."""
    values = _VALUES[data]
    solid = values != 0
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = solid[heads]
    at = np.flatnonzero(starts)
    counts = np.searchsorted(at, offsets)
    if not len(at):
        return np.empty(0, np.uint64), counts
    powers, inverses = _power_tables(len(data))
    return mixed(np.add.reduceat(values * powers[: len(data)], at) * inverses[at]), counts


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A text with fewer than five words has one shingle, all its words; without
    words the set is empty.
    """
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        own = offsets[first : last + 1]
        words, counts = word_hashes(data[own[0] : own[-1]], own - own[0])
        whole = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
        for k, factor in enumerate(_FACTORS):
            whole += words[k : k + len(whole)] * factor
        whole = mixed(whole)
        for a, b in zip(counts[:-1], counts[1:]):
            if b - a >= WIDTH:
                yield distinct(whole[a : b - WIDTH + 1])
            elif b > a:
                short = words[a:b] * _FACTORS[: b - a]
                yield mixed(np.add.reduce(short, keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
