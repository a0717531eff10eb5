"""Main text of web pages, told by boosted trees over the elements of the page.

Each element is described by its own and its ancestors' tags and attribute
words, how much text and how many links its subtree holds, its depth and its
share among its siblings.  Boosted trees give the odds that it belongs to the
article.  Choices are then made for the whole page at once: going down from the
root, elements are outside the article, then in it, then possibly cut out of it
again, and never the other way, so no element contradicts its ancestors.

The trees learn from pages that mark their article with the ``article`` or
``main`` tag.  Each is also shown with that tag taken away, with foreign blocks
put into the article, which are not part of it, and with captions, author lines
and the like, which are, so that the trees do not rely on the tag alone.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm.boosting import BoostedTrees, fit

#: Tags whose content is never shown as text.
HIDDEN = frozenset("head script style noscript template svg iframe object canvas audio video textarea select option button".split())
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags of page parts around an article.
AROUND = frozenset("nav footer aside header form menu dialog fieldset".split())
#: Tags that run within a line of text; all others start a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in class, id and role attributes of page parts around an article.
AROUND_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner bar breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disclaimer discussion disqus feedback footer form gdpr header login menu modal nav navbar navigation newsletter
    notice notification pager pagination popup privacy promo promotion recommended related replies reply search share sharing
    sidebar signup skip social sponsor sponsored subscribe teaser toolbar warning widget""".split()
)
#: Short parts that articles have besides their paragraphs; training pages show them as text to keep.
OWN_PARTS = (
    ("p", "author"), ("p", "byline"), ("figcaption", "caption"), ("p", "tags"), ("div", "article-meta"), ("ul", "facts"),
    ("section", "reviews"), ("span", "date"), ("table", "figures"), ("math", "formula"), ("div", "x"), ("p", "x"),
)
#: Words in the same attributes of articles.
ARTICLE_WORDS = frozenset("article articlebody body content entry main post story text".split())
#: Tags that can stand in a page's head; any other ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: A start tag ends an open element of these, if none of the boundary tags is in between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOUNDARIES = frozenset("ul ol dl table article section div main aside nav form body html".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?。、！？]")


class _Page(HTMLParser):
    """Elements of a page in document order, and its text in runs, each with the element it is in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.marks = ["#page"], [-1], [frozenset()], [None]
        self.runs: list[tuple[int, str]] = []
        self.open, self.hidden = [0], 0
        self.feed(html)
        self.close()

    def _end_head(self, tag: str = "") -> None:
        """Close an open head, whose end tag may be left out, and start the body unless ``tag`` does."""
        for i, element in enumerate(self.open[1:3], 1):
            if self.tags[element] == "head" and "template" not in (self.tags[x] for x in self.open[i:]):
                del self.open[i:]
                if tag != "body":
                    self.handle_starttag("body", [])
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and tag != "head":
            self._end_head(tag)
        if tag not in INLINE:
            self.runs.append((self.open[-1], " "))
            ends = CLOSES.get(tag, {"p"})
            for i in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[i]]
                if name in ends:
                    del self.open[i:]
                    break
                if name in BOUNDARIES:
                    break
        if tag in VOID:
            return
        named = [v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "aria-label")]
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.words.append(frozenset(w.lower() for v in named for w in _WORD.findall(v)))
        self.marks.append(next((v for k, v in attrs if k == _MARK), None))
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "span"):  # a slash doesn't close these
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.runs.append((self.open[-1], " "))
        for i in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[i]] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.tags[self.open[i]] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self._end_head()
        self.runs.append((self.open[-1], data))


#: Attribute that training pages carry: what an element is labelled as.
_MARK = "data-label"


def _describe(page: _Page) -> tuple[np.ndarray, list[bool]]:
    """Features of each element, and whether it is hidden."""
    n = len(page.tags)
    chars, marks, links, kids = [0] * n, [0] * n, [0] * n, [0] * n
    for i, text in page.runs:
        size = len(text) - text.count(" ")
        chars[i] += size
        marks[i] += len(_MARKS.findall(text)) if size else 0
    hidden, depth, around, within, near = [False] * n, [0] * n, [0] * n, [0] * n, [0] * n
    anchor = [False] * n
    for i in range(1, n):
        up, tag, words = page.parents[i], page.tags[i], page.words[i]
        depth[i] = depth[up] + 1
        hidden[i] = hidden[up] or tag in HIDDEN
        anchor[i] = anchor[up] or tag == "a"
        own = tag in AROUND or not words.isdisjoint(AROUND_WORDS)
        around[i] = around[up] + own
        within[i] = within[up] + (tag in ("article", "main") or not words.isdisjoint(ARTICLE_WORDS))
        near[i] = 0 if own else near[up] + 1
        kids[up] += 1
        if hidden[i]:
            chars[i] = marks[i] = 0
        if anchor[i]:
            links[i] = chars[i]
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        chars[up] += chars[i]
        marks[up] += marks[i]
        links[up] += links[i]
    c, up = np.array(chars, float), np.maximum(np.array(page.parents), 0)
    prose = [tag in ("p", "h1", "h2", "h3", "h4", "pre", "blockquote") for tag in page.tags]
    columns = [
        np.log1p(c),
        np.array(links) / np.maximum(c, 1),
        np.array(marks) / np.maximum(c, 1),
        c / max(chars[0], 1),
        c / np.maximum(c[up], 1),
        depth,
        kids,
        np.array(kids)[up],
        c / np.maximum(kids, 1),
        np.array(around) > 0,
        np.minimum(near, 9),
        np.array(within) > 0,
        prose,
        np.array(around) - np.array(around)[up],
    ]
    return np.stack([np.asarray(x, float) for x in columns], 1), hidden


def _in_article(page: _Page, hidden: list[bool], odds: list[float]) -> list[bool]:
    """The best consistent choice: outside, then in the article, then cut out of it, going down."""
    n = len(odds)
    outside, inside, cut = [-x for x in odds], list(odds), [-x for x in odds]
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        if hidden[i]:
            continue
        outside[up] += max(outside[i], inside[i])
        inside[up] += max(inside[i], cut[i])
        cut[up] += cut[i]
    state = ["outside"] * n
    for i in range(1, n):
        above = state[page.parents[i]]
        if hidden[i] or above == "cut":
            state[i] = "cut"
        elif above == "inside":
            state[i] = "inside" if inside[i] >= cut[i] else "cut"
        else:
            state[i] = "inside" if inside[i] > outside[i] else "outside"
    return [s == "inside" for s in state]


def article_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page: white space as single spaces, none at the ends, blocks apart by a space."""
    parsed = [_Page(html) for html in pages]
    described = [_describe(page) for page in parsed]
    odds = trees.log_odds(np.concatenate([x for x, _ in described])) if parsed else np.zeros(0)
    out, start = [], 0
    for page, (x, hidden) in zip(parsed, described, strict=True):
        chosen = _in_article(page, hidden, odds[start : start + len(x)].tolist())
        start += len(x)
        out.append(" ".join("".join(text if chosen[i] else " " for i, text in page.runs).split()))
    return out


_ARTICLE = re.compile(r"<(/?)(article|main)\b", re.IGNORECASE)


def _lessons(html: str, foreign: str, rng: random.Random) -> list[str]:
    """A page with a marked article as it is, and changed: with foreign blocks inside, and without the telling tag."""
    marked = _ARTICLE.sub(lambda m: m[0] if m[1] else f'{m[0]} {_MARK}="in"', html)
    words, tags = sorted(AROUND_WORDS), sorted(AROUND)

    def block(_: re.Match) -> str:
        chance = rng.random()
        if chance > 0.5:
            return "</p>"
        if chance > 0.3:
            tag, name = rng.choice(OWN_PARTS)
            text = " ".join(foreign.split()[: rng.randrange(1, 30)])
            text = text if chance > 0.36 else f"<a href=x>{text}</a>"
            return f'</p><{tag} class="{name}" {_MARK}="in">{text}</{tag}>'
        tag, name = rng.choice([("div", rng.choice(words)), ("section", rng.choice(words)), (rng.choice(tags), "x")])
        return f'</p><{tag} class="{name}" {_MARK}="out"><p>{foreign}</p></{tag}>'

    filled = re.sub("</p>", block, marked)
    plain = lambda text: _ARTICLE.sub(r"<\1div", text)
    return [marked, filled, plain(filled), plain(marked)]


def fit_pages(texts: list[str]) -> BoostedTrees:
    """Trees from pages that mark their article; without any, all shown text counts as the article."""
    if not texts:
        return BoostedTrees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 1.0)
    rng, x, y = random.Random(1), [], []
    for text in texts:
        other = rng.choice(texts)
        start = rng.randrange(max(len(other) - 200, 1))
        foreign = re.sub(r"<[^>]*>?|^[^<]*>", " ", other[start : start + rng.randrange(20, 400)])
        for lesson in _lessons(text, foreign.replace("<", " "), rng):
            page = _Page(lesson)
            features, hidden = _describe(page)
            label = [0.0]
            for i in range(1, len(page.tags)):
                above = label[page.parents[i]]
                mark = page.marks[i]
                around = page.tags[i] in AROUND or not page.words[i].isdisjoint(AROUND_WORDS)
                label.append(1.0 if mark == "in" else 0.0 if mark == "out" or around else above)
            shown = ~np.array(hidden)
            x.append(features[shown])
            y.append(np.array(label)[shown])
    return fit(np.concatenate(x), np.concatenate(y))


def train(pages: DataFrame, html: str, key: str, sample: int = 400) -> BoostedTrees:
    """Fit the trees on about ``sample`` pages that mark their article, chosen by a hash of ``key``."""
    marked = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, sample / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    return fit_pages(sorted(r[0] for r in chosen.select(html).toLocalIterator()))


def main_text(spark: SparkSession, trees: BoostedTrees, html: str) -> Column:
    """The main text of the pages in a column; empty where there is none, null counts as an empty page."""
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for low in range(0, len(column), 200):
            out += article_texts([x or "" for x in column.slice(low, 200).to_pylist()], shared.value)
        return pa.array(out, pa.string())

    return extract.asNondeterministic()(F.col(html))
