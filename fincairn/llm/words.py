"""Words of Arrow text columns as NumPy arrays: where they lie and a 64-bit hash of each.

Hashes are equal on every machine and in every run.  Work goes block by block,
so memory beyond the result does not depend on text lengths.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 17
GAP = 255


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed 64-bit random numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt))


def word_table(separators: bytes) -> np.ndarray:
    """For each byte 255 (in no UTF-8 text) if it separates words, else the byte with A-Z in lower case."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[list(separators)] = GAP
    return table


# Words between white space; words of letters, digits and non-ASCII characters.
SPACED = word_table(b" \t\n\v\f\r")
ALPHANUMERIC = word_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the n texts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def return_memory() -> None:
    """Give freed memory back to the system, where the C library can.

    A Python worker serves one task after another and would else keep what the
    largest batch of each needed.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def row_slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows that hold about ``size`` bytes (one longer text makes a run), with their first row's number."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // size
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)] if len(texts) else []
    for a, b in zip(starts, starts[1:]):
        yield int(a), texts.slice(a, b - a)
    return_memory()


@dataclass
class Words:
    """Words of consecutive texts."""

    start: np.ndarray  # byte positions in the joined texts
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    base = 0x2545F4914F6CDD1D
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(n, base, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each span of a row of 64-bit values, equal where the spans' values are."""
    up, down = powers(1 << max(17, len(values).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)])))
    return mix((sums[end] - sums[start]) * down[start])


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    """All words of the texts under a table made by ``word_table``."""
    data, offsets = joined_bytes(texts)
    first_bytes = offsets[:-1][offsets[:-1] < offsets[1:]]
    values = seeds(256)
    found = []
    at = 0
    while at < len(data):
        until = min(at + BLOCK, len(data))
        step = BLOCK
        while until < len(data) and table[data[until]] != GAP:  # end a block between words
            gaps = np.flatnonzero(table[data[at:until]] == GAP)
            if len(gaps):
                until = at + int(gaps[-1]) + 1
                break
            step *= 2
            until = min(at + step, len(data))
        block = table[data[at:until]]
        inside = block != GAP
        before = np.concatenate(([False], inside[:-1]))
        low, high = np.searchsorted(first_bytes, (at, until))
        before[first_bytes[low:high] - at] = False
        start = np.flatnonzero(inside & ~before)
        # A word ends where the next byte is no part of it.
        after = np.concatenate((inside[1:] & before[1:], [False]))
        end = np.flatnonzero(inside & ~after) + 1
        found.append((start + at, end + at, span_hashes(values[block], start, end)))
        at = until
    start, end, hashed = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(start, end, hashed, np.searchsorted(start, offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive entries."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(out)
