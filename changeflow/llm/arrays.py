"""Text columns as numpy arrays: whole Arrow batches are split into words and hashed at once.

A chunk is one long array of UTF-8 bytes with the offsets of its rows. Hashes are 64 bits
wide and depend on content only, so every task and every run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about `limit` bytes; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hashes` gives the hash of any stretch of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end); equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that `in_word` (a table of 256) admits, within rows."""
    inside = in_word[data]
    joined = inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined[cuts - 1] = False
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~joined
    ends[:-1] &= ~joined
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower_table()


def spaced_words() -> np.ndarray:
    """Bytes of words that white space (space and control characters 9 to 13) separates."""
    table = np.ones(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


def plain_words() -> np.ndarray:
    """Bytes of words made of ASCII digits, lower-case ASCII letters and all non-ASCII characters."""
    table = np.zeros(256, bool)
    table[48:58] = table[97:123] = table[128:] = True
    return table


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of `size` words, A-Z in lower case, and where each row's hashes begin.

    A row with fewer words gives its whole sequence as one; a row without words gives none.
    """
    data = LOWER[data]
    starts, ends = words(data, offsets, spaced_words())
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    keep = np.maximum(count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(keep)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], keep)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    room = np.repeat(np.minimum(count, size), keep)
    for k in range(size):
        part = padded[at + k] * np.uint64(2 * k * 0x632BE59BD9B4E019 + _BASE & (1 << 64) - 1 | 1)
        total += np.where(room > k, part, np.uint64(0))
    return mix(total), begin
