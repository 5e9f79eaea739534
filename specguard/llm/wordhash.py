"""Vectorised word splitting and hashing over Arrow text columns.

A batch of texts is read as the bytes of its Arrow buffer, so that splitting, lower-casing
and hashing are a few numpy passes per megabyte instead of Python work per word. Characters
beyond ASCII are whole words' bytes in every splitting rule used here, so bytes decide alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_RATE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20260).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_table(is_word) -> np.ndarray:
    """Lower-cased byte for each byte of a word, 0 for separators. A NUL in a word reads as 255, which UTF-8 lacks."""
    return np.array([(b + 32 if 65 <= b <= 90 else b or 255) if is_word(b) else 0 for b in range(256)], np.uint8)


#: Words are everything between ASCII white space.
SPACED = byte_table(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: Words are ASCII letters and digits and everything beyond ASCII.
ALNUM = byte_table(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash's odd rate and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @staticmethod
    def _of(rate: int, size: int) -> np.ndarray:
        factors = np.full(size, rate, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = cls._of(_RATE, size), cls._of(pow(_RATE, -1, 2**64), size)
        return cls.up, cls.down


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``run_hashes`` gets the hash of any run of bytes."""
    up, _ = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return total


def run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end, wherever they stand."""
    return mix((sums[end] - sums[start]) * _Powers.upto(len(sums))[1][start])


@dataclass
class Words:
    """The words of consecutive rows: byte positions in ``data``, hashes, and each row's first word."""

    first_row: int
    data: np.ndarray
    row_bytes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row_words: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.row_words) - 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes: first row, their UTF-8 bytes, and row boundaries in them.

    Nulls count as empty texts. A text longer than the limit is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def hashed_words(texts: pa.Array, table: np.ndarray, limit: int = SLICE_BYTES, ideographs: bool = False) -> Iterator[Words]:
    """Split and hash the words of all texts, run by run.

    With ``ideographs`` every Chinese or Japanese character begins a word, as these languages write no spaces.
    """
    for row, data, bounds in text_slices(texts, limit):
        low = table[data]
        inside = np.zeros(len(low) + 2, bool)
        inside[1:-1] = low != 0
        fresh = np.zeros(len(low) + 1, bool)
        fresh[bounds] = True
        if ideographs:
            # First bytes of U+3000 to U+9FFF in UTF-8.
            fresh[:-1] |= (data >= 0xE3) & (data <= 0xE9)
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:])) + 1
        hashes = run_hashes(prefix_hashes(low), start, end)
        yield Words(row, data, bounds, start, end, hashes, np.searchsorted(start, bounds))


_SHINGLE_KEYS = np.random.default_rng(51).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; fewer words make one run, none make none."""
    n = min(width, len(words))
    if n == 0:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _SHINGLE_KEYS[k]
    return mix(total)
