"""Main text of web pages from wrappers inferred per host.

Pages of one host come from the same templates. Their element streams are
aligned one after another, and every mismatch is resolved without a choice
between alternatives (a union-free regular expression): an element that some
pages lack becomes optional, and one or several elements that recur in a row
become a repeated group. What is left is the host's wrapper.

The wrapper tells where the article is: in the element marked as one, or else
in the smallest element that holds all text outside links. Menus, headers, footers,
sidebars, notices, adverts, forms and reader comments are known by their
element and class names. An element around the main text may have such a name
as well ("with-comments"): names never remove the text that they surround.

Inside the article a name that only suggests another part ("share-price",
"widget text") decides nothing by itself. Such an element is left out if the
wrapper shows that it belongs to the template: its text is the same on all
pages that have it, or it consists mostly of links. Other text that all pages
of a host share stays if it stands in the article.

Each task folds the pages it reads into one wrapper per host, and a host's
partial wrappers are merged afterwards, so a host with most of the pages never
has to fit in one task. Wrappers grow with a template, not with its pages.
"""

from __future__ import annotations

import html as entities
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.url_filter import url_parts
from chainlens.sources.workdir import fresh_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|select|title|object)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# Elements that a start tag of the same group closes when it was left open.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BARRIER = frozenset("article main section div ul ol dl table body html aside nav header footer form blockquote".split())
ENDS_PARAGRAPH = BARRIER | frozenset("p h1 h2 h3 h4 h5 h6 pre hr li figure details fieldset address".split())

# Names of these elements describe the page, not a part of it.
WHOLE_PAGE = frozenset({"html", "body"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OTHER_TAGS = frozenset("nav header footer aside form button head dialog menu".split())
# Words in class, id and role names of parts that are not the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices pagination popup promo related"
    " replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# The names that tell by themselves of reader comments and adverts, whose text differs from page to page.
TELLING_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus replies respond sponsor sponsored".split()
)
TEXT_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre td th".split())
ARTICLE_NAMES = frozenset({"article", "articlebody", "main"})
MAX_PERIOD = 4


def parse(page: str) -> list:
    """A page's block elements as nested ``[label, children]``; text stands between them as ``(text, linked)``."""
    root: list = ["", []]
    stack, tags, links, at = [root], [""], 0, 0

    def close(depth: int) -> None:
        del stack[depth:], tags[depth:]

    def add(text: str) -> None:
        if text:
            stack[-1][1].append((text, links > 0))

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if token["end"] else 1
        elif tag == "br":
            add("\n")
        elif token["end"]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
                links = 0
        elif tag not in VOID:
            closed = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
            for depth in range(len(tags) - 1, 0, -1):
                if tags[depth] in closed:
                    close(depth)
                    links = 0
                    break
                if tags[depth] in BARRIER:
                    break
            named = "=" in token["more"] and tag not in WHOLE_PAGE
            names = " ".join(filter(None, (x for found in NAMES.findall(token["more"]) for x in found))).lower() if named else ""
            node = [f"{tag}.{'.'.join(sorted(set(WORD.findall(names))))}" if names else tag, []]
            stack[-1][1].append(node)
            stack.append(node)
            tags.append(tag)
        elif tag == "hr":
            stack[-1][1].append(["hr", []])
    add(page[at:])
    return root


def is_other(label: str) -> bool:
    """Whether an element holds something else than the article, by its names."""
    tag, *names = label.split(".")
    return tag in OTHER_TAGS or not OTHER_NAMES.isdisjoint(names)


def is_other_inside(label: str, in_article: bool) -> bool:
    """Whether names alone show that an element among the main text is not part of it; an article's own header is."""
    tag, *names = label.split(".")
    if tag in OTHER_TAGS:
        return not (in_article and tag == "header")
    return bool(names) and (OTHER_NAMES.issuperset(names) or tag not in TEXT_TAGS and not TELLING_NAMES.isdisjoint(names))


def is_article(label: str) -> bool:
    return not ARTICLE_NAMES.isdisjoint(label.split("."))


# A wrapper is [label, repeated, optional, children, characters, linked characters, pages, text],
# where text is the checksum of the element's own text, or None for a slot that pages fill differently.
def wrap(node: list) -> list:
    """The wrapper of a single page."""
    children, own, linked, words = [], 0, 0, []
    for child in node[1]:
        if isinstance(child, tuple):
            size = len(child[0].strip())
            own += size
            linked += size * child[1]
            words += child[0].split()
        else:
            children.append(wrap(child))
    return [node[0], False, False, fold(children), own, linked, 1, zlib.crc32(" ".join(words).encode("utf-8", "replace"))]


def same_shape(a: list, b: list) -> bool:
    return len(a) == len(b) and all(x[0] == y[0] for x, y in zip(a, b))


def fold(children: list) -> list:
    """Turn elements, or short sequences of them, that recur in a row into repeated groups."""
    for period in range(1, MAX_PERIOD + 1):
        out: list = []
        for child in children:
            out.append(child)
            if len(out) >= 2 * period and same_shape(out[-period:], out[-2 * period : -period]):
                merged = [merge(x, y, False) for x, y in zip(out[-2 * period : -period], out[-period:])]
                out[-2 * period :] = [[m[0], True, *m[2:]] for m in merged]
        children = out
    return children


def merge(a: list, b: list, other_pages: bool = True) -> list:
    """One wrapper for what two wrappers of the same element describe, on different pages or in a row on the same ones."""
    pages = a[6] + b[6] if other_pages else max(a[6], b[6])
    text = a[7] if a[7] == b[7] else None
    return [a[0], a[1] or b[1], a[2] or b[2], align(a[3], b[3], other_pages), a[4] + b[4], a[5] + b[5], pages, text]


def align(a: list, b: list, other_pages: bool = True) -> list:
    """Align two sequences of elements on their longest common part; the rest becomes optional."""
    if same_shape(a, b):
        return [merge(x, y, other_pages) for x, y in zip(a, b)]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append(merge(a[i], b[j], other_pages))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            out.append([*a[i][:2], True, *a[i][3:]])
            i += 1
        else:
            out.append([*b[j][:2], True, *b[j][3:]])
            j += 1
    return fold(out)


def _free_text(w: list, path: str = "", holders: frozenset[str] = frozenset()) -> int:
    """Characters of an element outside links and outside parts in it that are not the article; headings may be links."""
    inner = ((child, f"{path}/{child[0]}") for child in w[3])
    linked = 0 if w[0].split(".")[0] in HEADINGS else w[5]
    return w[4] - linked + sum(_free_text(child, at, holders) for child, at in inner if at in holders or not is_other(child[0]))


def _has_headline(w: list) -> bool:
    return w[0].split(".")[0] == "h1" or is_article(w[0]) or any(map(_has_headline, w[3]))


def text_holders(wrapper: list, path: str) -> frozenset[str]:
    """Paths of elements in ``wrapper`` that surround its main text, though their names tell of other parts.

    Such an element occurs once and has more text than all that is left
    without it. If it has no other names, it also needs a headline or an
    element marked as the article.
    """
    holders: frozenset[str] = frozenset()
    while True:
        found: list[tuple[int, list[str]]] = []

        def look(w: list, at: str, around: list[str]) -> None:
            for child in w[3]:
                tag, *names = child[0].split(".")
                inner, outer = f"{at}/{child[0]}", around
                if is_other(child[0]) and inner not in holders:
                    if child[1] or tag in OTHER_TAGS and tag != "form":
                        continue
                    outer = [*around, inner]
                    if not OTHER_NAMES.issuperset(names) or _has_headline(child):
                        found.append((_free_text(child, inner, holders), outer))
                look(child, inner, outer)

        look(wrapper, path, [])
        most, around = max(found, default=(0, []))
        if most <= _free_text(wrapper, path, holders):
            return holders
        holders |= frozenset(around)


def article_place(wrapper: list) -> str:
    """Where a wrapper has the article, as a path of labels."""
    found: list[tuple[int, str]] = []
    holders = text_holders(wrapper, f"/{wrapper[0]}")

    def free(w: list, path: str) -> int:
        return 0 if is_other(w[0]) and path not in holders else _free_text(w, path, holders)

    def look(w: list, path: str) -> None:
        path = f"{path}/{w[0]}"
        other = is_other(w[0]) and path not in holders
        # Other names of an article element that stands alone tell its kind, as in "sponsored".
        if is_article(w[0]) and (not other or w[0].split(".")[0] in ARTICLE_NAMES and not w[1]):
            found.append((_free_text(w, path, text_holders(w, path)), path))
        elif not other:
            for child in w[3]:
                look(child, path)

    look(wrapper, "")
    if found and max(found)[0]:
        return max(found)[1]
    node, path = wrapper, f"/{wrapper[0]}"
    # Go down while one branch holds all of the text; what is left beside it are links and known other parts.
    while node[3]:
        texts = [free(child, f"{path}/{child[0]}") for child in node[3]]
        best = node[3][texts.index(max(texts))]
        if not best[3] or max(texts) < _free_text(node, path, holders):
            break
        node, path = best, f"{path}/{best[0]}"
    return path


def template_parts(wrapper: list, place: str) -> frozenset[str]:
    """Paths in the article of elements whose names suggest another part and which the pages show to be one."""
    votes: dict[str, bool] = {}

    def constant(w: list) -> bool:
        return w[7] is not None and all(map(constant, w[3]))

    def sizes(w: list) -> tuple[int, int]:
        inner = [sizes(child) for child in w[3]]
        return w[4] + sum(x[0] for x in inner), w[5] + sum(x[1] for x in inner)

    def look(w: list, path: str) -> None:
        path = f"{path}/{w[0]}"
        if path.startswith(f"{place}/") and is_other(w[0]):
            size, linked = sizes(w)
            votes[path] = votes.get(path, True) and (2 * linked > size or w[6] > 1 and constant(w))
        if path.startswith(f"{place}/") or f"{place}/".startswith(f"{path}/"):
            for child in w[3]:
                look(child, path)

    look(wrapper, "")
    return frozenset(path for path, agreed in votes.items() if agreed)


def _has_other_names(node: list) -> bool:
    return any(is_other(child[0]) or _has_other_names(child) for child in node[1] if isinstance(child, list))


def article_text(page: list, place: str, template: frozenset[str] = frozenset()) -> str:
    """Text blocks of a parsed page at an article's place, without ``template`` parts, joined by blank lines."""
    blocks: list[str] = []
    in_article = is_article(place.rpartition("/")[2])

    def is_left_out(label: str, path: str) -> bool:
        return is_other_inside(label, in_article) or path in template and not (in_article and label.split(".")[0] == "header")

    def visit(node: list, path: str, inside: bool, holders: frozenset[str] = frozenset()) -> None:
        path = f"{path}/{node[0]}"
        if path == place:
            inside = True
            holders = text_holders(wrap(node), path) if _has_other_names(node) else holders
        elif not inside and not place.startswith(f"{path}/"):
            return
        elif inside and path not in holders and is_left_out(node[0], path):
            return
        run: list[str] = []
        for child in [*node[1], None]:
            if isinstance(child, tuple):
                run.append(child[0])
                continue
            if run and inside and (text := " ".join(entities.unescape("".join(run)).split())):
                blocks.append(text)
            run = []
            if child is not None:
                visit(child, path, inside, holders)

    visit(page, "", False)
    return "\n\n".join(blocks)


def extract(page: str, place: str | None, template: frozenset[str] = frozenset()) -> str:
    """Main text of a page; a page without text at its host's article place is judged on its own."""
    parsed = parse(page)
    text = article_text(parsed, place, template) if place else ""
    if text:
        return text
    alone = wrap(parsed)
    place = article_place(alone)
    return article_text(parsed, place, template_parts(alone, place))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, pages, wrapper`` (as JSON) for every host, from columns ``host, html``."""

    def fold_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                new = wrap(parse(page or ""))
                old = found.get(host)
                found[host] = [1, new] if old is None else [old[0] + 1, merge(old[1], new)]
            if len(found) > 10_000:
                yield _wrapper_rows(found)
                found = {}
        if found:
            yield _wrapper_rows(found)

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        total = None
        for wrapper in parts["wrapper"]:
            total = json.loads(wrapper) if total is None else merge(total, json.loads(wrapper))
        return _wrapper_rows({parts["host"].iloc[0]: [int(parts["pages"].sum()), total]})

    schema = "host string, pages long, wrapper string"
    return pages.select("host", "html").mapInPandas(fold_pages, schema).groupBy("host").applyInPandas(join, schema)


def _wrapper_rows(found: dict[str, list]) -> pd.DataFrame:
    return pd.DataFrame([(h, n, json.dumps(w)) for h, (n, w) in found.items()], columns=["host", "pages", "wrapper"])


MAX_BROADCAST_HOSTS = 20_000


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with column ``text``, the main text of each page ("" if it has none).

    Null pages count as empty, and pages without a host share one wrapper. A
    column named ``text`` is replaced. The hosts' article places are broadcast
    when they are counted to be few; beyond that Spark joins on the host,
    splitting hosts with many pages.
    """
    host = url_parts(F.col(url))[0]
    wrappers = infer_wrappers(pages.select(host.alias("host"), F.col(html).alias("html")))

    @F.pandas_udf("place string, template array<string>")
    def rules(wrapper: pd.Series) -> pd.DataFrame:
        found = [(w, article_place(w)) for w in map(json.loads, wrapper)]
        return pd.DataFrame({"place": [at for _, at in found], "template": [sorted(template_parts(w, at)) for w, at in found]})

    spark = pages.sparkSession
    path = fresh_dir(spark, "article-places")
    wrappers.select(F.col("host").alias("_host"), rules("wrapper").alias("_rules")).write.parquet(path)
    places = spark.read.parquet(path)
    if places.count() <= MAX_BROADCAST_HOSTS:
        places = F.broadcast(places)
    return pages.drop("text").join(places, host == F.col("_host"), "left").withColumn("text", _extract(F.col(html), F.col("_rules"))).drop("_host", "_rules")


def _extract(html: Column, rules: Column) -> Column:
    @F.pandas_udf("string")
    def texts(html: pd.Series, place: pd.Series, template: pd.Series) -> pd.Series:
        parts = (frozenset(()) if paths is None else frozenset(paths) for paths in template)
        return pd.Series([extract(page or "", where, left_out) for page, where, left_out in zip(html, place, parts)], dtype=object)

    return texts(html, rules["place"], rules["template"])
