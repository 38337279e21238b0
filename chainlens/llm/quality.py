"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a dozen shares and means (symbols, capitals, repeated
words and the like). Every feature has a table that maps its value's bin to a
number, and so have a few pairs of features; a text's score is the sum of its
table entries. The tables are learnt by cyclic boosting: shallow trees on one
feature at a time, in turn, each fitting what the others leave over, then
trees on the pairs with the strongest interactions. Scoring is a lookup and an
addition per table for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.textbytes import mix, pieces, span_hashes, words

FEATURES = (
    "log_words", "word_length", "symbols", "marks", "capitals", "digits", "other_bytes",
    "wordless", "same_as_last", "repeated_pairs", "capital_words", "lines",
)


def _share(flags: np.ndarray, offsets: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Number of true flags in each span of ``offsets``, over ``of`` (0 where that is 0)."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(of, 1)


def text_features(b: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` for each text of a piece; a text without words has zeros."""
    n_bytes = np.diff(offsets)
    capital, digit, small = (b >= 65) & (b <= 90), (b >= 48) & (b <= 57), (b >= 97) & (b <= 122)
    mark = (b == 46) | (b == 44)
    symbol = (b > 32) & (b < 127) & ~(capital | digit | small | mark)
    starts, ends, first = words(b, offsets)
    n_words = np.diff(first)
    hashes = span_hashes(b, starts, ends)
    text = np.repeat(np.arange(len(n_words)), n_words)
    follows = np.zeros(len(starts), bool)
    follows[1:] = text[1:] == text[:-1]
    same = np.zeros(len(starts), bool)
    same[1:] = follows[1:] & (hashes[1:] == hashes[:-1])
    # A pair of words is repeated if an equal one sorts before it in the same text.
    pair = mix(hashes + np.roll(hashes, 1) * np.uint64(3))
    keys = np.sort((text[follows].astype(np.uint64) << np.uint64(40)) | (pair[follows] >> np.uint64(24)))
    again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    letters = np.concatenate([[0], np.cumsum(capital | digit | small | (b >= 128), dtype=np.int64)])
    capitals = np.concatenate([[0], np.cumsum(capital, dtype=np.int64)])
    in_word = letters[ends] - letters[starts]
    loud = (in_word > 1) & (capitals[ends] - capitals[starts] > 1)
    rows = [
        np.log1p(n_words),
        np.where(n_words > 0, _share(np.ones(len(b), bool), offsets, n_words), 0),
        _share(symbol, offsets, n_bytes), _share(mark, offsets, n_words), _share(capital, offsets, n_bytes),
        _share(digit, offsets, n_bytes), _share(b >= 128, offsets, n_bytes), _share(in_word == 0, first, n_words),
        _share(same, first, n_words), np.bincount(again.astype(np.int64), minlength=len(n_words)) / np.maximum(n_words, 1),
        _share(loud, first, n_words), _share(b == 10, offsets, n_words),
    ]
    return np.where((n_words > 0)[:, None], np.stack(rows, 1), 0.0)


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table for each feature, and a table for each chosen pair."""

    edges: list[np.ndarray]
    start: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)])

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.raw(self.bins(x)))

    def raw(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(bins.shape[1], self.start)
        for j, table in enumerate(self.single):
            out += table[bins[j]]
        for (i, j), table in self.pairs.items():
            out += table[bins[i], bins[j]]
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Values of a tree over the bins of one feature: the best split, then the best split of a part."""
    bounds = [0, len(g)]
    cg, ch = np.concatenate([[0], np.cumsum(g)]), np.concatenate([[0], np.cumsum(h)])
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for lo, hi in zip(bounds, bounds[1:]):
            cut = np.arange(lo + 1, hi)
            if len(cut):
                gain = _gain(cg[cut] - cg[lo], ch[cut] - ch[lo]) + _gain(cg[hi] - cg[cut], ch[hi] - ch[cut])
                gain -= _gain(cg[hi] - cg[lo], ch[hi] - ch[lo])
                k = int(np.argmax(gain))
                best = max(best, (float(gain[k]), int(cut[k])), key=lambda found: found[0])
        if best[1] is None:
            break
        bounds = sorted([*bounds, best[1]])
    out = np.zeros(len(g))
    for lo, hi in zip(bounds, bounds[1:]):
        out[lo:hi] = (cg[hi] - cg[lo]) / (ch[hi] - ch[lo] + 1.0)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of two features into four quadrants: its gain and values."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    corner = [cg[:-1, :-1], cg[:-1, -1:] - cg[:-1, :-1], cg[-1:, :-1] - cg[:-1, :-1]]
    weight = [ch[:-1, :-1], ch[:-1, -1:] - ch[:-1, :-1], ch[-1:, :-1] - ch[:-1, :-1]]
    corner.append(cg[-1, -1] - sum(corner))
    weight.append(ch[-1, -1] - sum(weight))
    gain = sum(_gain(a, b) for a, b in zip(corner, weight))
    out = np.zeros(g.shape)
    if not gain.size:
        return 0.0, out
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    for k, where in enumerate((np.s_[: i + 1, : j + 1], np.s_[: i + 1, j + 1 :], np.s_[i + 1 :, : j + 1], np.s_[i + 1 :, j + 1 :])):
        out[where] = corner[k][i, j] / (weight[k][i, j] + 1.0)
    return float(gain[i, j]), out


def fit_additive(
    x: np.ndarray, y: np.ndarray, max_bins: int = 32, cycles: int = 150, pair_cycles: int = 40, n_pairs: int = 6, rate: float = 0.15
) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1)."""
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(x) else np.zeros(0) for column in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    sizes = [len(e) + 1 for e in edges]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(n) for n in sizes], {})
    bins = model.bins(x)
    raw = model.raw(bins)
    for _ in range(cycles):
        for j, n in enumerate(sizes):
            p = _sigmoid(raw)
            step = rate * _tree(np.bincount(bins[j], y - p, n), np.bincount(bins[j], p * (1 - p), n), 3)
            model.single[j] += step
            raw += step[bins[j]]
    p = _sigmoid(raw)

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(bins[i] * sizes[j] + bins[j], values, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j])

    strength = {(i, j): _pair_tree(grid(i, j, y - p), grid(i, j, p * (1 - p)))[0] for i, j in combinations(range(len(sizes)), 2)}
    chosen = sorted(strength, key=strength.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in chosen}
    for _ in range(pair_cycles):
        for i, j in chosen:
            p = _sigmoid(raw)
            step = rate * _pair_tree(grid(i, j, y - p), grid(i, j, p * (1 - p)))[1]
            model.pairs[i, j] += step
            raw += step[bins[i], bins[j]]
    return model


def _features_udf():
    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [text_features(b, o) for _, b, o in pieces(texts)]
            flat = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
            yield pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(FEATURES), flat.ravel())

    return features


def fit_quality(sample: DataFrame) -> AdditiveModel:
    """Learn from ``text, label``, a sample small enough for its features to fit in the driver.

    Without any labelled text the model scores every text 0.5.
    """
    rows = sample.select(_features_udf()("text").alias("x"), "label").toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, np.array(rows["label"].to_pylist(), float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Chance from 0 to 1 that a text is of good quality; null and empty texts score as texts without words."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.probability(text_features(b, o)) for _, b, o in pieces(texts)]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)
