"""Shingle join, spelling variants and conversation trie against brute force, on small tables made up for these tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chainlens.llm import conversation_trie as trie
from chainlens.llm import shingle_join, spelling

DOCS = "doc_id long, text string, node string, n long"


def _sets(texts, width):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        out.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    return out


def _joined(texts, ids, width, percent):
    sets = _sets(texts, width)
    least = list(ids)
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    return sorted(zip(ids, map(len, sets), least))


def _edited(rng, text, changes):
    words = text.split()
    for place in rng.integers(0, len(words), changes):
        words[place] = f"new{rng.integers(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("percent, large", [(75, 10**6), (90, 10**6), (75, 4), (90, 4)])
def test_shingle_join_equals_brute_force(spark, monkeypatch, percent, large):
    monkeypatch.setattr(shingle_join, "LARGE_STAR", large)
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(percent)
    texts = [None, "", " \t", "one", "One", "one two", "a b c d e f g h i j k l", "a b c d e f g h i j k"]
    for size in (12, 60, 400):
        base = " ".join(f"w{i}" for i in rng.integers(0, 500, size))
        texts += [base, base.upper()] + [_edited(rng, base, k) for k in rng.integers(1, 2 + size // 25, 14)]
    ids = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids, texts)], DOCS)
    got = sorted(map(tuple, shingle_join.shingle_join(docs, percent=percent).collect()))
    assert got == _joined(texts, ids, 3, percent)


def test_copies_of_a_text_that_are_not_alike_themselves_meet_through_it(spark):
    rng = np.random.default_rng(5)
    base = " ".join(f"w{i}" for i in range(300))
    texts = [_edited(rng, base, 5) for _ in range(40)] + [base]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    got = sorted(map(tuple, shingle_join.shingle_join(docs).collect()))
    assert got == _joined(texts, range(len(texts)), 3, 90)
    assert {r[2] for r in got} == {0}


def test_documents_around_a_common_passage_are_not_linked(spark):
    passage = " ".join(f"p{i}" for i in range(200))
    texts = [passage + "".join(f" d{d}x{i}" for i in range(40)) for d in range(30)]
    texts += [texts[0] + " more", texts[7] + " more"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.shingle_join(docs).collect()}
    assert got == {i: i for i in range(30)} | {30: 0, 31: 7}


def test_shingle_join_of_repeated_ids_long_texts_and_no_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(3, long), (3, "a b c d"), (2, long + " end"), (3, long), (None, "a b c d"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, shingle_join.shingle_join(docs).collect()))
    assert got == {(3, 29_998, 2): 2, (2, 29_999, 2): 1, (3, 2, 3): 1, (None, 2, 3): 1, (9, 0, 9): 1}
    assert shingle_join.shingle_join(docs.limit(0)).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    bands = shingle_join.size_bands(5000, 90)
    for n in (9, 10, 19, 50, 333, 4000):
        for _ in range(40):
            a = np.unique(rng.integers(0, 2**64, n, np.uint64))
            lost = int(rng.integers(0, n // 19 + 1))
            b = np.unique(np.concatenate([a[rng.permutation(n)[lost:]], rng.integers(0, 2**64, lost, np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 100 * both >= 90 * (len(a) + len(b) - both) and lost:
                assert np.intersect1d(shingle_join.signatures(a, 90, bands), shingle_join.signatures(b, 90, bands)).size


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    counts = {"".join(rng.choice(list("abé"), rng.integers(1, 7))): int(10 ** rng.uniform(0, 6)) for _ in range(250)}
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 5, 1)], "word string, n long, form long")
    near = {w: sorted((v for v in counts if _one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 10 * counts[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[form[w]] for w in counts if form[w])
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Über-Maß 1ABCd éÉ",), (None,), ("",)], "text string")
    got = [r[0] for r in texts.select(spelling.letter_runs(texts["text"], 2)).collect()]
    assert got == [["Über", "maß", "abcd", "éÉ"], None, []]


def _nodes(convs):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in convs:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns) == depth))
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def leaves(path):
        return sum(map(leaves, children[path])) or 1

    def saved(path):
        return (len(members[path]) - 1) * len(path[-1][1] if path else "") + sum(map(saved, children[path]))

    return sorted(
        (min(m)[0], len(p), min(members[p[:-1]])[0] if p else -1, len(m), len(children[p]), leaves(p), saved(p), sorted(c for c, ends in m if ends))
        for p, m in members.items()
    )


@pytest.mark.parametrize("cells", [trie.MATRIX_CELLS, 1])
def test_trie_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(trie, "MATRIX_CELLS", cells)
    rng = np.random.default_rng(4)
    # Invented chat turns; a third of the conversations are the same.
    same = (("user", "hello"), ("bot", "hello, how can I help?"))
    convs = [(i, same if i % 3 == 0 else tuple(("user", "x" * int(t)) for t in rng.integers(1, 4, rng.integers(1, 6)))) for i in range(300)]
    convs.append((300, tuple(("user", str(i)) for i in range(150))))
    rows = [(c, t, role, text) for c, turns in convs for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = trie.conversation_trie(trie.turn_sequences(turns)).collect()
    want = _nodes(convs)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == want


def test_trie_of_odd_conversations(spark):
    # Invented chat turns with missing values, repeated numbers and a conversation without turns.
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "a"), (2, 0, "", ""), (2, 1, "user", "a")]
    sequences = trie.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    none = spark.createDataFrame([(7, None), (3, [])], "conv_id long, turns array<struct<id:long,chars:long>>")
    got = sorted((r["depth"], r["conv_id"], r["n_convs"], r["saved"], r["ends"]) for r in trie.conversation_trie(sequences.union(none)).collect())
    assert got == [(0, 1, 4, 1, [3, 7]), (1, 1, 2, 1, []), (2, 1, 2, 1, [2]), (3, 1, 1, 0, [1])]
    assert trie.conversation_trie(sequences.limit(0)).count() == 0
