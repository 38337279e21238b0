"""Toxicity by a support vector machine over a subsequence string kernel.

Two words are alike as far as they share subsequences of three characters,
each weighted down for every character skipped (a gap-weighted subsequence
kernel). ``idxiot`` and ``i.d.i.o.t`` therefore still match ``idiot``. The
kernel is approximated by its values against landmark words (Nyström), and a
linear support vector machine learns on those.

The learnt function is linear in the subsequences of the landmarks, so all
landmarks fold into one table from subsequence to weight. Scoring a text adds
table entries over its bytes, however many landmarks there are. A text is as
toxic as its worst word.

Labels belong to whole texts, not to words. A word counts as an insult if it
occurs in many more different surroundings in toxic texts than in clean ones.
Counting surroundings rather than occurrences keeps the words of a toxic text
that was copied many times from looking like insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.textbytes import is_space, lower, mix, pieces, span_hashes
from chainlens.sources.workdir import cut_lineage

DECAY = 0.6
# Second and third character of a subsequence, counted from its first.
STEPS = [(a, b) for b in range(2, 6) for a in range(1, b)]
TABLE_BITS = 18
MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def plain_words(b: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of a piece, lower-cased, with one space around every word.

    Returns the bytes, the place of each word's leading space (and the end),
    and the text of each word. Punctuation is dropped, so ``i.d.i.o.t`` is one
    word, and single characters set apart, as in ``i d i o t``, are joined.
    """
    b = lower(b)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    space = is_space(b)
    keep = (b >= 128) | ((b >= 97) & (b <= 122)) | ((b >= 48) & (b <= 57))
    # A word starts at its first kept byte after white space or the start of its text.
    part = np.cumsum(space)[keep] + text[keep]
    letters, text = b[keep], text[keep]
    begins = np.ones(len(letters), bool)
    begins[1:] = part[1:] != part[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, np.int64)
    # Count a multi-byte character once by leaving out its continuation bytes.
    characters = np.add.reduceat(((letters & 0xC0) != 0x80).astype(np.int64), starts)
    owner = text[starts]
    joined = np.zeros(len(starts), bool)
    joined[1:] = (characters[1:] == 1) & (characters[:-1] == 1) & (owner[1:] == owner[:-1])
    # A character repeated over and over is noise, not a word set apart.
    tails = letters[np.append(starts[1:], len(letters)) - 1]
    joined[1:] &= tails[1:] != tails[:-1]
    starts, owner = starts[~joined], owner[~joined]
    lengths = np.diff(np.append(starts, len(letters)))
    heads = starts + np.arange(len(starts))
    out = np.full(len(letters) + len(starts) + 1, 32, np.uint8)
    place = np.arange(len(letters)) + np.repeat(np.arange(len(starts)), lengths) + 1
    out[place] = letters
    return out, np.append(heads, len(out) - 1), owner


def _subsequences(b: np.ndarray, heads: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For each pattern of steps: its weight, table places by first character, and which of them stay in the word."""
    wide = np.concatenate([b, np.full(8, 32, np.uint8)]).astype(np.uint32)
    one, two, three = (wide * m for m in MULTIPLIERS)
    n = len(b) - 1
    room = np.repeat(heads[1:], np.diff(heads)) - np.arange(n)
    two = [two[a : a + n] for a in range(6)]
    for a, last in STEPS:
        places = (one[:n] ^ two[a] ^ (three[last : last + n] >> np.uint32(3))) * MULTIPLIERS[0] >> np.uint32(32 - TABLE_BITS)
        yield DECAY ** (last - 2), places, room >= last


def _norms(heads: np.ndarray) -> np.ndarray:
    """Size of each word's subsequence vector, from its length."""
    length = np.diff(heads) + 1
    total = sum(DECAY ** (2 * last - 4) * np.maximum(length - last, 0) for _, last in STEPS)
    return np.sqrt(np.maximum(total, 1e-9))


@dataclass
class ToxicityModel:
    """Weight of every subsequence, and the line from a text's worst word to its chance."""

    table: np.ndarray
    slope: float
    shift: float

    def worst_words(self, b: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest word score of each text; the score of an unknown word (0) for texts without words."""
        out = np.zeros(len(offsets) - 1)
        clean, heads, owner = plain_words(b, offsets)
        if len(owner):
            total = np.zeros(len(clean) - 1, np.float32)
            for weight, places, inside in _subsequences(clean, heads):
                total += np.float32(weight) * self.table[places] * inside
            np.maximum.at(out, owner, np.add.reduceat(total, heads[:-1]) / _norms(heads))
        return out

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def _vectors(terms: list[bytes]) -> np.ndarray:
    """Normalised subsequence vectors of words, over the table's places that any of them uses."""
    rows, cols, values = [], [], []
    joined = b" " + b" ".join(terms) + b" "
    b = np.frombuffer(joined, np.uint8)
    heads = np.concatenate([[0], np.cumsum([len(t) + 1 for t in terms])])
    word = np.repeat(np.arange(len(terms)), np.diff(heads))
    for weight, places, inside in _subsequences(b, heads):
        rows.append(word[inside])
        cols.append(places[inside])
        values.append(np.full(inside.sum(), weight))
    return np.concatenate(rows), np.concatenate(cols).astype(np.int64), np.concatenate(values) / _norms(heads)[np.concatenate(rows)]


def fit_words(terms: list[bytes], bad: np.ndarray, landmarks: int = 256, ridge: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Table of subsequence weights from words marked insulting (true) or not.

    Landmarks are the first insults and clean words spread over the whole
    list. The machine is trained by gradient steps on the squared hinge loss, with both
    classes weighing the same.
    """
    table = np.zeros(1 << TABLE_BITS, np.float32)
    if not len(terms) or bad.all() or not bad.any():
        return table
    rows, cols, values = _vectors(terms)
    used, cols = np.unique(cols, return_inverse=True)
    yes, no = np.flatnonzero(bad)[: landmarks // 2], np.flatnonzero(~bad)
    no = no[:: max(1, -(-len(no) // (landmarks // 2)))]
    marks = np.concatenate([yes, no])
    # Kernel values of all words against each landmark, then Nyström features.
    kernel = np.empty((len(terms), len(marks)))
    dense = np.zeros((len(marks), len(used)), np.float32)
    for k, m in enumerate(marks):
        mine = rows == m
        np.add.at(dense[k], cols[mine], values[mine])
        kernel[:, k] = np.bincount(rows, values * dense[k][cols], len(terms))
    size, axes = np.linalg.eigh(kernel[marks])
    good = size > 1e-6 * size[-1]
    root = axes[:, good] / np.sqrt(size[good])
    x = np.hstack([kernel @ root, np.ones((len(terms), 1))])
    y = np.where(bad, 1.0, -1.0)
    weight = np.where(bad, 0.5 / bad.sum(), 0.5 / (~bad).sum())
    w, velocity = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 0.5 / (np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + ridge)
    for _ in range(steps):
        slack = np.maximum(0, 1 - y * (x @ w))
        velocity = 0.9 * velocity - rate * (ridge * w - x.T @ (weight * y * slack))
        w += velocity
    table[used] = (root @ w[:-1]) @ dense
    return table


def _word_pairs_udf():
    @F.arrow_udf("array<struct<word:binary,before:long>>")
    def word_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Every word of a text with a hash of the word before it."""
        for texts in batches:
            counts, found, before = [], [], []
            for _, b, offsets in pieces(texts):
                clean, heads, owner = plain_words(b, offsets)
                counts.append(np.bincount(owner, minlength=len(offsets) - 1))
                hashes = mix(span_hashes(clean, heads[:-1] + 1, heads[1:])).view(np.int64)
                follows = owner[1:] == owner[:-1]
                before.append(np.concatenate([np.zeros(min(1, len(owner)), np.int64), np.where(follows, hashes[:-1], 0)]))
                # Without the spaces around them, words lie end to end.
                ends = (heads - np.arange(len(heads))).astype(np.int32)
                found.append(pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(clean[clean != 32])]))
            rows = pa.StructArray.from_arrays(
                [pa.concat_arrays([pa.array([], pa.binary()), *found]), pa.array(np.concatenate([np.zeros(0, np.int64), *before]))],
                ["word", "before"],
            )
            yield pa.ListArray.from_arrays(np.cumsum(np.concatenate([[0], *counts])).astype(np.int32), rows)

    return word_pairs


def fit_toxicity(sample: DataFrame, max_words: int = 3000, rounds: int = 3) -> ToxicityModel:
    """Learn from ``text, label``, a bounded sample of labelled texts.

    ``max_words`` bounds the words of each class that reach the driver. After
    a first fit with the most usual clean words, each further round adds the
    clean words that the machine finds worst. A sample without insults gives a
    model that finds nothing toxic.
    """
    seen = sample.select(F.explode(_word_pairs_udf()("text")).alias("w"), "label").select("w.word", "w.before", "label").distinct()
    counts = cut_lineage(seen.groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")))
    totals = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    share = (totals["bad"] or 0) / max(1, (totals["bad"] or 0) + (totals["good"] or 0))
    n = F.col("bad") + F.col("good")

    def surprise(k: Column, p: float) -> Column:
        return F.when(k > 0, k * F.log(k / (n * max(p, 1e-9)))).otherwise(0.0)

    # Twice the log-likelihood ratio of a word's own share of toxic surroundings against the overall share.
    ratio = 2 * (surprise(F.col("bad"), share) + surprise(F.col("good"), 1 - share))
    scored = counts.withColumn("ratio", ratio).withColumn("purity", F.col("bad") / n)
    insulting = (F.col("ratio") > 15) & (F.col("purity") > 0.9)
    worst = [bytes(r["word"]) for r in scored.filter(insulting).orderBy(F.desc("ratio"), "word").limit(max_words).collect()]
    clean = scored.filter(~insulting & (F.col("good") > 0))
    order: Column = F.desc("good")
    usual: dict[bytes, None] = {}
    for _ in range(rounds):
        usual |= dict.fromkeys(bytes(r["word"]) for r in clean.orderBy(order, "word").limit(max_words // rounds).collect())
        terms = [*worst, *usual]
        table = fit_words(terms, np.arange(len(terms)) < len(worst))
        order = F.desc(_worst_udf(ToxicityModel(table, 1.0, 0.0))(F.col("word").cast("string")))
    found = sample.select(_worst_udf(ToxicityModel(table, 1.0, 0.0))("text").alias("x"), "label").toArrow()
    return ToxicityModel(table, *_fit_line(np.array(found["x"].to_pylist(), float), np.array(found["label"].to_pylist(), float)))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, with both classes weighing the same; never falling with ``x``."""
    if not len(x) or y.min() == y.max():
        return 1.0, -10.0
    weight = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    inputs, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + np.eye(2) * 1e-4
        w -= np.linalg.solve(curve, inputs.T @ (weight * (p - y)) + 1e-4 * w)
    return max(0.0, float(w[0])), float(w[1])


def _worst_udf(model: ToxicityModel):
    @F.arrow_udf("double")
    def worst(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.worst_words(b, o) for _, b, o in pieces(texts)]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return worst


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a text is toxic; null and empty texts score as texts without insults."""
    worst = _worst_udf(model)(text)
    return 1 / (1 + F.exp(-(F.lit(model.slope) * worst + F.lit(model.shift))))
