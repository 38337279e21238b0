"""Vectorised text work on Arrow columns, inside Python tasks.

Texts of a batch are handled as one byte buffer with offsets. Batches are cut
at whole texts into pieces of about 128 KB, so the work arrays stay small
however many rows a batch has; a single longer text is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 17

# An odd multiplier and its inverse modulo 2**64: the hash of bytes s..e is
# (sum of byte[i] * BASE**i) / BASE**s, so all words come from one running sum.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of consecutive pieces of a string column; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def is_space(b: np.ndarray) -> np.ndarray:
    """ASCII white space: space and the controls 9 to 13."""
    return (b == 32) | ((b >= 9) & (b <= 13))


def lower(b: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return b + (((b >= 65) & (b <= 90)).view(np.uint8) << np.uint8(5))


def words(b: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (one entry more than texts)."""
    inside = np.zeros(len(b) + 2, bool)
    inside[1:-1] = ~is_space(b)
    first = np.zeros(len(b) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    return _powers(int(base), max(2 * PIECE_BYTES, 1 << n.bit_length()))[:n]


def span_hashes(b: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes."""
    total = np.zeros(len(b) + 1, np.uint64)
    np.cumsum((b.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(b)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(b) + 1)[starts])


def shingles(b: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs of ``width`` lower-cased words, and each text's first run.

    A text with fewer words has its whole word sequence as one run; a text
    without words has none. Repeats are kept.
    """
    b = lower(b)
    starts, ends, first = words(b, offsets)
    w = span_hashes(b, starts, ends)
    n = np.diff(first)
    runs = np.where(n >= width, n - width + 1, (n > 0).astype(n.dtype))
    out_first = np.concatenate([[0], np.cumsum(runs)])
    # The place of every run's first word: runs of a text are consecutive.
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], runs)
    length = np.minimum(np.repeat(n, runs), width)
    h = length.astype(np.uint64)
    for k in range(width):
        here = np.minimum(at + k, max(len(w) - 1, 0))
        h = mix(h * BASE + np.where(k < length, w[here], np.uint64(0))) if len(w) else h
    return h, out_first
