"""Byte-level BPE encoding and decoding by tree reduction.

A text is encoded by halves: short pieces are encoded on their own, and
neighbours are joined up the tree. Joining only re-encodes a window around the
seam. The window grows on both sides until it starts and ends where white
space follows another character. The split pattern puts a boundary at every
such place, whatever surrounds it, and no merge crosses a boundary, so the
tokens outside the window are those of the joined text. The join is therefore
associative, and the result equals encoding the whole text at once. Decoding
concatenates the tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 16_384
WINDOW_CHARS = 64

# White space of the split pattern. Python's \s also has U+001C to U+001F,
# which the pattern does not treat as white space.
SPACE = r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEAM = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
# The library's pattern matcher runs out of stack on a very long run of white
# space before another character. The pattern always puts a boundary before
# the run's last character, so such runs can be cut there.
LONG_SPACE = re.compile(f"[{SPACE}]{{4096,}}(?=[^{SPACE}])")


class BytePairCodec:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.pieces[rank] = token

    def encode(self, text: str, leaf: int = LEAF_CHARS) -> list[int]:
        """Token ids of ``text``."""
        return self._encode(text, 0, len(text), max(1, leaf))

    def _plain(self, text: str) -> list[int]:
        ids, start = [], 0
        if len(text) > 4096:
            for run in LONG_SPACE.finditer(text):
                ids += self.encoding.encode_ordinary(text[start : run.end() - 1])
                start = run.end() - 1
        return ids + self.encoding.encode_ordinary(text[start:])

    def _encode(self, text: str, start: int, end: int, leaf: int) -> list[int]:
        if end - start <= leaf:
            return self._plain(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle, leaf), self._encode(text, middle, end, leaf)
        a, b = _seam_before(text, start, middle), _seam_after(text, middle, end)
        # What the two halves made of their parts of the window gives way to its encoding as a whole.
        keep = len(left) - len(self._plain(text[a:middle]))
        skip = len(self._plain(text[middle:b]))
        return left[:keep] + self._plain(text[a:b]) + right[skip:]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a token sequence."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def _seam_before(text: str, start: int, middle: int) -> int:
    """The last safe boundary before ``middle``, or ``start``."""
    size = WINDOW_CHARS
    while True:
        low = max(start, middle - size)
        last = None
        for last in SEAM.finditer(text, low, middle):
            pass
        # A boundary needs the character before it, which must belong to this half.
        if last is not None and last.start() > start:
            return last.start()
        if low == start:
            return start
        size *= 2


def _seam_after(text: str, middle: int, end: int) -> int:
    """The first safe boundary after ``middle``, or ``end``."""
    size = WINDOW_CHARS
    while True:
        high = min(end, middle + size)
        found = SEAM.search(text, middle + 1, high)
        if found:
            return found.start()
        if high == end:
            return end
        size *= 2


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> BytePairCodec:
    return BytePairCodec(rank_lines)


def read_ranks(path: str) -> bytes:
    """A rank file's content: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return lines.read()


def encode_column(text: Column, ranks: bytes) -> Column:
    """Token ids (array of int) of a text column; a null text counts as empty.

    ``ranks`` is a rank file's content. It travels with the function, so
    executors need no copy of the file.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks)
        for texts in batches:
            rows = [np.array(codec.encode(t.as_py() or ""), np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *rows]))

    return encode(text)


def encode_to_bytes(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column as binary, two little-endian bytes for each; needs ranks below 65,536."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks)
        if len(codec.pieces) > 1 << 16:
            raise ValueError("ranks do not fit in two bytes")
        for texts in batches:
            yield pa.array([np.array(codec.encode(t.as_py() or ""), "<u2").tobytes() for t in texts], pa.binary())

    return encode(text)


def decode_column(ids: Column, ranks: bytes) -> Column:
    """Bytes of an array column of token ids; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks)
        for rows in batches:
            yield pa.array([codec.decode(r.values.to_numpy()) if r.is_valid else b"" for r in rows], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with column ``token_ids``; one of that name is replaced. Empty texts have no ids."""
    return docs.withColumn("token_ids", encode_column(F.col(text), ranks))


def decode_documents(docs: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """``docs`` with column ``decoded``, the bytes of its ids; one of that name is replaced."""
    return docs.withColumn("decoded", decode_column(F.col(ids), ranks))
