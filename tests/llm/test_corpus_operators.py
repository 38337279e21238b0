"""Corpus operators on small tables made up for these tests, odd rows included."""

import os
import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainlens.llm import byte_bpe, mixing, near_duplicates, order_minhash, page_wrappers, quality, top_k, toxicity, training_order, url_filter
from chainlens.llm.textbytes import pieces

DOCS = "doc_id long, text string, source string, size string"
WORDS = [f"word{i}" for i in range(40)]


def test_longest_rule_decides_and_odd_urls_pass(spark):
    urls = [
        (1, "http://WWW.Example.com/en/1", "www.example.com/en/", "allow"),
        (2, "https://a.example.com/en/?q", "example.com/en/", "block"),
        (3, "https://example.com.evil.net/es/x", "net/es/", "block"),
        (4, "https://notexample.com/en/", "com/", "allow"),
        (5, "example.com/en/", None, "allow"),
        (6, None, None, "allow"),
        (7, "http://example.com", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u, _, _ in urls], "page_id long, url string, verdict string")
    listed = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    rules = spark.createDataFrame(listed, "rule string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: (rule, verdict) for i, _, rule, verdict in urls}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.filter(F.col("key") % 37 == 0)
    levels = url_filter.build_cascade(listed, universe)
    judged = url_filter.with_filters(universe, levels, "w").withColumn("found", url_filter.is_member(F.col("key"), levels, "w"))
    assert judged.filter(F.col("found") != (F.col("key") % 37 == 0)).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, 60)) for _ in range(6)]
    texts = [None, "", " \t", "one", "One", "one two", *base, *base]
    for text in base:
        for changes in (1, 2, 3):
            words = text.split()
            for place in rng.integers(0, 60, changes):
                words[place] = "other"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    sets = [_shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_return_each_row_of_a_repeated_id_once(spark):
    text = " ".join(WORDS)
    rows = [(5, text), (5, "something else entirely written here"), (7, text), (8, "something else entirely written here"), (5, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == [(5, 1, 5), (5, 36, 5), (5, 36, 5), (7, 36, 5), (8, 1, 5)]


def test_mix_of_documents_with_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", 1, 2) for i in range(5)], "doc_id long, text string, source string, whole int, missing int")
    mix = mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.lit(1)).collect()
    assert sum(r["taken"] for r in mix) == 15 and {(r["whole"], r["missing"]) for r in mix} == {(1, 2)}


def test_large_groups_are_compared_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 20)
    most = []
    compare = near_duplicates._compare_groups

    def counted(keyed, *rest):
        most.append(keyed.groupBy("key").count().agg(F.max("count")).first()[0] or 0)
        return compare(keyed, *rest)

    monkeypatch.setattr(near_duplicates, "_compare_groups", counted)
    # Texts share a passage that makes up 70% of the union; every text has one close partner.
    passage = [f"common{i}" for i in range(104)]
    texts = [" ".join([*passage, *(f"own{i // 2}x{k}" for k in range(20)), *[f"end{i}"] * (i % 2)]) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(300)}
    assert 20 < most[0] < 80


def test_pairs_with_one_common_band_are_found_in_large_groups(spark):
    n, base = 9000, " ".join(WORDS)
    same = np.zeros(near_duplicates.REGISTERS, np.uint16)
    other = same.copy()
    # One register differs in every band but the first.
    other[near_duplicates.BAND_REGISTERS :: near_duplicates.BAND_REGISTERS] = 1
    pairs = [(n + i, f"{base} end" if i % 2 else base, 37 if i % 2 else 36, (other if i % 2 else same).tobytes()) for i in range(8)]
    few = spark.range(n).select("id", F.lit("one").alias("text"), F.lit(1).cast("long").alias("n"), F.lit(same.tobytes()).alias("registers"))
    rows = few.union(spark.createDataFrame(pairs, "doc_id long, text string, n long, registers binary")).withColumnRenamed("id", "doc_id")
    own = F.transform(F.sequence(F.lit(1), F.lit(near_duplicates.BANDS - 1)), lambda b: F.xxhash64("doc_id", b))
    signed = rows.withColumn("bands", F.concat(F.array(F.lit(7).cast("long")), own)).localCheckpoint()
    members = signed.select("doc_id", F.lit(7).cast("long").alias("band"), F.lit(0).cast("long").alias("a"))
    components = signed.select("doc_id", F.when(F.col("doc_id") < n, 0).otherwise(F.col("doc_id")).alias("component_id"))
    found = near_duplicates._untested_links(members, components, signed, signed.select("doc_id", "text")).collect()
    assert {(r["a"], r["b"]) for r in found} >= {(n + i, n + j) for i in range(8) for j in range(i + 1, 8) if i % 2 != j % 2}


def _read_back(order, dtype):
    """Token ids of each document, put together from the shards by the index."""
    files = {int(n[5:10]): os.path.join(order.path, n) for n in os.listdir(order.path) if n.startswith("part-")}
    shards = {k: np.fromfile(f, np.uint8).reshape(-1, order.stride) for k, f in files.items()}
    parts = {}
    for r in order.index.collect():
        record = shards[r["shard"]][r["row"]][: order.stride - 1].copy().view(dtype)
        assert not record[r["n_ids"] :].any()
        parts[r["doc_id"], r["part"]] = record[: r["n_ids"]].tolist()
    return {d: sum((parts[k] for k in sorted(parts) if k[0] == d), []) for d, _ in parts}


def test_token_ids_are_read_back_from_shards(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = ["The open meadow, again and again.", "", None, "漢字 é", "word " * 20_000, "!"]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "order")
    ids = byte_bpe.encode_to_bytes(F.col("text"), ranks)
    order = training_order.write_training_order(docs, ids, path, 16, most_ids=F.octet_length("text"), shard_bytes=1 << 16)
    codec = byte_bpe.BytePairCodec(ranks)
    assert _read_back(order, "<u2") == {i: codec.encode(t) for i, t in enumerate(texts) if t}
    assert len({r["shard"] for r in order.index.collect()}) > 1
    none = training_order.write_training_order(docs.filter("text = ''"), ids, f"{path}-none", 16)
    assert none.index.count() == 0


def test_training_order_is_a_round_trip(spark):
    texts = ["a" * 25, "", None, "bcd", "ß" * 17]
    docs = spark.createDataFrame([(i * 7, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "order")
    order = training_order.write_training_order(docs, F.col("text").cast("binary"), path, 8, width=1, shard_bytes=24)
    shards = {int(n[5:10]): np.fromfile(os.path.join(order.path, n), np.uint8).reshape(-1, order.stride) for n in os.listdir(order.path) if n.startswith("part-")}
    parts = {}
    index = order.index.collect()
    for r in index:
        parts[r["doc_id"], r["part"]] = bytes(shards[r["shard"]][r["row"]][: r["n_ids"]])
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    joined = {d: b"".join(parts[k] for k in sorted(parts) if k[0] == d) for d, _ in parts}
    assert joined == {i * 7: t.encode() for i, t in enumerate(texts) if t}


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(training_order.permute(np.arange(size), size, 5)) == list(range(size))


def test_kernel_finds_gapped_insults():
    # Made-up clean words and mild insults.
    clean = [w.encode() for w in "the and riding idea photo meadow motor crowd clean open table stone idle union".split()]
    terms = [b"idiot", b"moron", b"clown", *clean]
    model = toxicity.ToxicityModel(toxicity.fit_words(terms, np.arange(len(terms)) < 3), 10.0, -5.0)
    texts = pa.array(["the idea", "you idxiot", "you i.d.i.o.t now", "an i d i o t", None, "", "the open meadow"])
    worst = np.concatenate([model.worst_words(b, o) for _, b, o in pieces(texts)])
    assert worst[1:4].min() > worst[[0, 4, 5, 6]].max()


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == (y[3000:] > 0.5)).mean() > 0.9
    assert quality.fit_additive(np.zeros((0, 3)), np.zeros(0)).probability(np.zeros((1, 3)))[0] == 0.5


@pytest.mark.parametrize("leaf", [1, 3, 10_000])
def test_tree_encoding_equals_encoding_at_once(leaf):
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    for text in ["", "It's  the end\n\n of 12345 ...", "a" * 500, " \t\n" * 50, "漢字 é x", "they'll 're\x1c ok"]:
        ids = codec.encode(text, leaf)
        assert ids == codec.encoding.encode_ordinary(text)
        assert codec.decode(np.array(ids, np.int64)) == text.encode()


def test_main_text_leaves_out_other_parts(spark):
    page = (
        "<body><nav><a href=x>Menu</a></nav><div class='cookie notice'>We use cookies</div><article><h1>T &amp; U</h1><p>One  <b>two</b>"
        "<br>three<p>Four<ul><li>a<li>b</ul><form>Mail</form><section id=comments><p>First!</p></section></article><footer>F</footer>"
    )
    rows = [(1, "http://a.b/1", page, "x"), (2, "http://a.b/2", None, "x"), (3, None, "", "x"), (4, None, "just <b>text", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in page_wrappers.main_text(pages).collect()}
    assert got == {1: "T & U\n\nOne two three\n\nFour\n\na\n\nb", 2: "", 3: "", 4: "just text"}


def _alone(page):
    return page_wrappers.extract(page, None)


@pytest.mark.parametrize(
    "page",
    [
        "<body class='no-sidebar'>{}</body>",
        "<body><p>Short</p><div class='content with-comments'>{}</div></body>",
        "<body><div class='page header-fixed'><div class='content with-comments'>{}</div></div></body>",
        "<body><div class=ad>Buy</div><article class='sponsored'>{}</article></body>",
        "<body><article><div class='entry share-enabled'>{}</div></article></body>",
        "<body><form id=page><main>{}</main></form></body>",
    ],
)
def test_names_around_the_main_text_do_not_remove_it(page):
    text = "<h1>Title</h1><p>One long paragraph</p><div id=comments><p>First!</p><p>Second, and longer than all of the text above it</p></div>"
    got = _alone(page.format(text))
    assert got.removeprefix("Short\n\n") == "Title\n\nOne long paragraph"


def test_page_without_article_stays_empty():
    assert _alone("<body><nav>Menu</nav><div class='cookie notice'><p>We use cookies</p></div><div class=ad>Buy</div></body>") == ""


def test_text_beside_the_longest_branch_stays():
    long = "<p>A long paragraph of many words</p>" * 5
    menu = "<div class=links><a href=x>Home</a></div>"
    body = ["A long paragraph of many words"] * 5
    assert _alone(f"<body>{menu}<div><h1><a href=x>Title</a></h1><p>Lead</p><div>{long}</div></div></body>").split("\n\n") == ["Title", "Lead", *body]
    rows = "<li>An item of the long list</li>" * 9
    assert _alone(f"<body><p>Before</p><ul>{rows}</ul><p>After</p></body>").split("\n\n") == ["Before", *["An item of the long list"] * 9, "After"]


@pytest.mark.parametrize("pages", [1, 9, 10, 30])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_text_shared_by_all_articles_stays(pages, tag):
    html = [f"<body><nav>Menu</nav><{tag}><h1>Summary</h1><p>Text {i}</p><div>Shared</div></{tag}></body>" for i in range(pages)]
    wrapper = page_wrappers.wrap(page_wrappers.parse(html[0]))
    for page in html[1:]:
        wrapper = page_wrappers.merge(wrapper, page_wrappers.wrap(page_wrappers.parse(page)))
    place = page_wrappers.article_place(wrapper)
    assert [page_wrappers.extract(page, place) for page in html] == [f"Summary\n\nText {i}\n\nShared" for i in range(pages)]


def test_single_names_do_not_remove_article_text():
    page = (
        "<body><article><header><h1>Title</h1></header><p class='share-price'>It rose</p><div class='widget text'>Body</div>"
        "<div class='share box'><a href=x>Send</a></div><div class='comment-list'><p>First!</p></div><div class=ad>Buy</div></article></body>"
    )
    assert _alone(page) == "Title\n\nIt rose\n\nBody"


def test_wrapper_tells_template_parts_from_article_text(spark):
    page = "<article><p>Story number {0}</p><div class='widget box'><p>{1}</p></div><p>End {0}</p></article>"
    hosts = {"same": "Rate this story", "own": "Figures of {0}"}
    rows = [(f"http://{host}/{i}", page.format(i, box.format(i)), 1) for host, box in hosts.items() for i in range(4)]
    pages = spark.createDataFrame(rows + rows[:1], "url string, html string, _extra int").repartition(3)
    got = {r["url"]: r["text"] for r in page_wrappers.main_text(pages).collect()}
    assert got == {f"http://same/{i}": f"Story number {i}\n\nEnd {i}" for i in range(4)} | {
        f"http://own/{i}": f"Story number {i}\n\nFigures of {i}\n\nEnd {i}" for i in range(4)
    }
    assert page_wrappers.extract(rows[0][1], None) == "Story number 0\n\nRate this story\n\nEnd 0"


def test_very_long_page_keeps_its_whole_text():
    words = [f"Paragraph {i}" for i in range(60_000)]
    page = "<body><nav>Menu</nav><article>" + "".join(f"<p>{w}" for w in words) + "</article></body>"
    assert _alone(page) == "\n\n".join(words)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 8)) / 4
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", top_k.quantised(F.col("v")).alias("terms"))
    got = {}
    for r in top_k.top_k(table.filter("vec_id % 50 = 0"), table, 5, query_block=4).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(vectors * 1024).astype(int)
    for q in range(0, 300, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:5]]
    assert len(got) == 6


@pytest.mark.parametrize("shard", [None, 40])
def test_top_k_counts_repeated_rows_and_matches_lengths(spark, shard):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-2000, 2000, 6 if i % 4 else 3).tolist()) for i in range(400)]
    rows += [(7, rows[7][1])] * 150 + [(1000, []), (1001, [2**40] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>").repartition(5)
    stated = table.filter("vec_id % 20 = 0 or vec_id in (7, 1001)")
    got = {}
    for r in top_k.top_k(stated, table, 12, query_block=10, shard=shard).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    asked = {i: v for i, v in rows if v and (i % 20 == 0 or i in (7, 1001))}
    assert got.keys() == asked.keys()
    for q, own in asked.items():
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows if i != q and len(v) == len(own))
        assert got[q] == [(i, -s) for s, i in scores[:12]]
    assert top_k.top_k(stated.limit(0), table, 12).count() == top_k.top_k(stated, table.limit(0), 12).count() == 0


def test_fingerprints_follow_edits_and_order():
    a, b = " ".join(WORDS), " ".join(WORDS[20:] + WORDS[:20])
    prints = [f for _, x, o in pieces(pa.array([a, a, a + " end", b, "", None, "é"])) for f in order_minhash.fingerprint_piece(x, o)]
    slots = [[p[i : i + 6] for i in range(0, len(p), 6)] for p in prints]
    same = [sum(x == y != order_minhash.EMPTY for x, y in zip(slots[0], other)) for other in slots]
    assert same[0] == same[1] == order_minhash.SLOTS - slots[0].count(order_minhash.EMPTY)
    assert same[2] > same[3] > same[4] == 0
    assert prints[4] == prints[5] == order_minhash.EMPTY * order_minhash.SLOTS != prints[6]


def test_mix_meets_capped_targets(spark):
    rows = [(i, "w " * (i % 9), "a" if i % 10 else "b", "x") for i in range(600)] + [(None, "w w", None, "x"), (7000, None, "c", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.col("place") % 3 + 1)
    sums = mix.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 1 and r["target"] <= 3 * r["source_size"] + 1e-6 for r in sums)
    assert abs(sum(r["target"] for r in sums) - sum(r["source_size"] for r in sums)) < 1e-6
    assert mix.filter("taken > 3 * size").count() == 0 and mix.count() == len(rows)
    words = mixing.mixed_documents(mix).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(r["taken"] for r in sums)
