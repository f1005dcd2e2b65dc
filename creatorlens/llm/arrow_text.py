"""Whole-batch text work on Arrow columns: byte views, blocks and word hashes.

Spark hands a Python task its text as Arrow batches.  The helpers here look at
the batch's UTF-8 bytes in place and work on blocks of a quarter of a million bytes,
so the memory of a task does not grow with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_table(separators: bytes) -> np.ndarray:
    """Maps each byte to itself, ``A-Z`` to lower case and separators to 0.

    The byte 0 itself, where it belongs to words, becomes one that UTF-8 never has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are what white space separates.
BY_SPACE = word_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
BY_SYMBOL = word_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """A 64-bit code for each byte; 0 for the byte 0."""
    codes = mix(np.arange(256, dtype=np.uint64) * np.uint64(_BASE))
    codes[0] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        x = np.full(n + 1, base, np.uint64)
        x[0] = 1
        return np.multiply.accumulate(x)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


#: Longer words are to be hashed one by one: sums modulo 2**64 repeat for some long patterns.
SUMMED = 64


class RunHashes:
    """Hashes of any runs within a sequence of 64-bit codes, wherever they start.

    Runs of over ``SUMMED`` codes that alternate in certain patterns can have
    the same hash, however unlike they are.
    """

    def __init__(self, codes: np.ndarray):
        size = BLOCK_BYTES
        while size < len(codes):
            size *= 2
        power, self.inverse = _powers(size)
        self.total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts])


def _hash_words(data: np.ndarray, table: np.ndarray, firsts: np.ndarray):
    """Hash, start and end of each word; a word never crosses ``firsts``."""
    b = table[data]
    inside = b != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = firsts[(firsts > 0) & (firsts < len(b))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = RunHashes(byte_codes()[b]).of(starts, ends)
    for k in np.flatnonzero(ends - starts > SUMMED).tolist():
        hashes[k] = xxhash.xxh3_64_intdigest(b[starts[k] : ends[k]].tobytes())
    return hashes, starts, ends


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words, the rows' word offsets, and word spans.

    ``offsets`` start at 0 and bound the rows in ``data``.  A row longer than
    a block is hashed in parts that end at separators.
    """
    n, parts, at = len(data), [], 0
    while at < n:
        end = min(at + BLOCK_BYTES, n)
        while end < n:
            gap = np.flatnonzero(table[data[max(at, end - 4096) : end]] == 0)
            if len(gap):
                end = max(at, end - 4096) + int(gap[-1]) + 1
                break
            end = min(end + 4096, n)
        lo, hi = np.searchsorted(offsets, (at, end))
        h, s, e = _hash_words(data[at:end], table, offsets[lo:hi] - at)
        parts.append((h, s + at, e + at))
        at = end
    if not parts:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none
    h, s, e = (np.concatenate(x) if len(parts) > 1 else x[0] for x in zip(*parts, strict=True))
    return h, np.searchsorted(s, offsets).astype(np.int64), s, e


def fold(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring words, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    x = hashes[:n].copy()
    for k in range(1, width):
        x = x * np.uint64(_BASE) + hashes[k : k + n]
    return mix(x)
