"""Document fingerprints that are sensitive to order: Order MinHash.

MinHash compares texts as sets, so moving a passage changes nothing. Order
MinHash (Marçais et al., 2019) compares them closer to edit distance: of all
runs of k characters, each numbered by its occurrence, a slot of the
fingerprint takes the few with the smallest hashes, keeps them in text order,
and hashes that sequence. Two texts agree in a slot only if they share the
runs and their order.

One hash deals the runs out to the slots and ranks them there, so a text is
hashed once, not once per slot. A slot that no run falls into says nothing
and is left out of comparisons, unless the other text fills it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlens.llm.textbytes import mix, pieces

RUN = 5
SLOTS = 64
KEPT = 2
SLOT_DIGITS = 6
EMPTY = "-" * SLOT_DIGITS


def _character_hashes(b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the characters of UTF-8 bytes."""
    at = np.flatnonzero((b & 0xC0) != 0x80)
    code = b[at].astype(np.uint64)
    width = np.diff(np.append(at, len(b)))
    for k in range(1, 4):
        more = np.flatnonzero(width > k)
        code[more] = (code[more] << np.uint64(8)) | b[at[more] + k]
    return at, mix(code)


def _runs(characters: np.ndarray, run: int) -> np.ndarray:
    """Hashes of all runs of ``run`` characters."""
    n = len(characters) - run + 1
    h = characters[:n].copy()
    for k in range(1, run):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += characters[k : k + n]
    return mix(h)


def _fingerprint(h: np.ndarray, slot_bits: int, kept: int) -> str:
    """Fingerprint from the hashes of a text's runs, in text order."""
    n = len(h)
    # Sorting (hash, place) puts equal runs together in text order, which numbers them.
    place_bits = np.uint64(max(1, n.bit_length()))
    packed = np.sort((h >> place_bits << place_bits) | np.arange(n, dtype=np.uint64))
    place = (packed & ((np.uint64(1) << place_bits) - np.uint64(1))).view(np.int64)
    group = packed >> place_bits
    again = np.flatnonzero(group[1:] == group[:-1]) + 1
    rank = h[place]
    if len(again):
        # Consecutive places in ``again`` continue the same run's count.
        new = np.ones(len(again), bool)
        new[1:] = np.diff(again) > 1
        count = np.arange(len(again))
        number = count - np.maximum.accumulate(np.where(new, count, 0)) + 1
        rank[again] = mix(rank[again] + number.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    # A rank's first bits are its slot, the others its order there. Ranks too large to be among a
    # slot's smallest are dropped before sorting; the bound rises until no slot can miss one.
    slots, shift = 1 << slot_bits, np.uint64(64 - slot_bits)
    within = rank << np.uint64(slot_bits)
    bound = 6.0 * kept * slots / n
    while True:
        near = np.flatnonzero(within <= np.uint64(bound * 2.0**64)) if bound < 0.9 else np.arange(n)
        some = rank[near]
        order = np.argsort(some)
        some, where = some[order], place[near[order]]
        slot = (some >> shift).view(np.int64)
        first = np.searchsorted(slot, np.arange(slots + 1))
        if len(near) == n or np.diff(first).min() >= kept:
            break
        bound *= 4
    chosen = np.arange(len(slot)) - first[slot] < kept
    some, where, slot = some[chosen], where[chosen], slot[chosen]
    some = some[np.lexsort((where, slot))]
    first = np.searchsorted(slot, np.arange(slots + 1))
    value = np.zeros(slots, np.uint64)
    for k in range(kept):
        has = np.flatnonzero(first[:-1] + k < first[1:])
        value[has] = mix(value[has] * np.uint64(31) + some[first[has] + k])
    digits = f"{{:0{SLOT_DIGITS}x}}".format
    value >>= np.uint64(64 - 4 * SLOT_DIGITS)
    return "".join([digits(v) if some else EMPTY for v, some in zip(value.tolist(), np.diff(first).tolist())])


def fingerprint_piece(b: np.ndarray, offsets: np.ndarray, run: int = RUN, slots: int = SLOTS, kept: int = KEPT) -> list[str]:
    """Fingerprints of the texts of a piece; ``slots`` is a power of two."""
    at, characters = _character_hashes(b)
    first = np.searchsorted(at, offsets).tolist()
    runs = _runs(characters, run) if len(characters) >= run else characters[:0]
    bits = slots.bit_length() - 1
    out = []
    for lo, hi in zip(first, first[1:]):
        if lo == hi:
            out.append(EMPTY * slots)
        elif hi - lo < run:
            out.append(_fingerprint(_runs(characters[lo:hi], hi - lo), bits, kept))
        else:
            out.append(_fingerprint(runs[lo : hi - run + 1], bits, kept))
    return out


def fingerprint(text: Column, run: int = RUN, slots: int = SLOTS, kept: int = KEPT) -> Column:
    """Order MinHash fingerprint of a text column.

    Equal texts have equal fingerprints. Null and empty texts have the empty
    fingerprint, which is alike (1.0) only to itself. Every text is read in
    full; memory grows with the longest text, not with the batch.
    """

    @F.arrow_udf("string")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for _, b, offsets in pieces(texts):
                out += fingerprint_piece(b, offsets, run, slots, kept)
            yield pa.array(out, pa.string())

    return fingerprints(text)


def likeness(a: Column, b: Column, slots: int = SLOTS) -> Column:
    """Share of slots, among those filled in either fingerprint, in which two fingerprints agree."""
    places = F.sequence(F.lit(0), F.lit(slots - 1))

    def part(x: Column, i: Column) -> Column:
        return F.substring(x, i * SLOT_DIGITS + 1, F.lit(SLOT_DIGITS))

    filled = F.size(F.filter(places, lambda i: (part(a, i) != EMPTY) | (part(b, i) != EMPTY)))
    same = F.size(F.filter(places, lambda i: (part(a, i) != EMPTY) & (part(a, i) == part(b, i))))
    return F.when(a == b, 1.0).when(filled == 0, 0.0).otherwise(same / filled).cast("double")
