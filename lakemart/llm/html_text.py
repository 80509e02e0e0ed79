"""Main text of web pages, found by the consensus of each host's pages.

Pages of one host share a template. Each page's containers are scored by the prose
they hold, each page votes for the generalised path (tags and classes) of its best
one, and all pages of the host are then read at the path that won. A page's best
container is widened to the article around it, with its headline and lead.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.memo import Memo
from lakemart.llm.shipping import ship_package
from lakemart.sources.workspace import cut_lineage

#: Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "aside audio button canvas dialog embed fieldset footer form head iframe input menu nav noscript object "
    "script select style svg template textarea title video".split())
#: Words of a class, id or role that mark a part of the page around the article.
DROPPED_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer discussion disqus footer gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice notification notifications pager pagination popup promo promotion "
    "promotions recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget widgets".split())
#: Names of an element that holds content, whatever else it is called.
CONTENT_NAMES = frozenset("article content entry entry-content hentry post post-content story".split())
#: Score of prose for which a page that would lose all its text is read whole.
LEAST_PROSE = 200
#: Hosts whose paths are sent to all tasks at most; the pages of more are dealt by host and SALTS.
SENT_HOSTS = 100_000
SALTS = 32
#: Elements within a line of text; every other one ends a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a start tag ends if it is still open: an element of these names.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Where the search for such an element stops.
SCOPES = frozenset("article aside blockquote body div dl footer form header main nav ol section table ul".split())
#: How much a block counts for the elements around it, innermost first.
SHARES = (1.0, 0.6, 0.36, 0.2)
_END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")


def _unwanted(token: str) -> bool:
    """Whether one class, id or role names a part around the article.

    ``has-sidebar`` or ``no-comments`` say what an element has, not what it is, and
    ``content-sidebar-wrap`` is the content with a sidebar.
    """
    words = [w for w in re.split(r"[^a-z]+", token) if w]
    return bool(words) and words[0] not in ("has", "no", "with", "without", "content") and not DROPPED_WORDS.isdisjoint(words)


def _judge(element: tuple[str, tuple]) -> tuple[bool, bool, str]:
    """Whether an element is dropped for its tag or state, or for its names, and its step in a generalised path.

    One that is also called a post or the like isn't dropped for its other names.
    """
    tag, attrs = element
    tokens = [x for k, v in attrs if v and k in ("class", "id", "role") for x in v.lower().split()]
    named = (tag not in ("html", "body", "main", "article") and CONTENT_NAMES.isdisjoint(tokens) and any(map(_unwanted, tokens)))
    never = tag in DROPPED_TAGS or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
    classes = sorted({re.sub(r"\d+", "0", c) for k, v in attrs if k == "class" and v for c in v.lower().split()})
    return never, named, ".".join([tag, *classes])


class _Element:
    """An open or closed element; ``first`` and ``end`` bound its blocks in the page's list."""

    __slots__ = ("tag", "step", "around", "place", "first", "end", "in_article")

    def __init__(self, tag: str, step: str, around: _Element | None, first: int):
        self.tag, self.step, self.around, self.first, self.end = tag, step, around, first, None
        self.in_article = tag == "article" or around is not None and around.in_article
        # Stands for the whole path, which is spelt out for the winner only.
        self.place = hash((around and around.place, step))

    def path(self) -> str:
        steps, element = [], self
        while element is not None:
            steps.append(element.step)
            element = element.around
        return "/".join(reversed(steps))


def _place(path: str) -> int | None:
    place = None
    for step in path.split("/"):
        place = hash((place, step))
    return place


class _Page(HTMLParser):
    """Blocks of text outside the dropped parts, each with the innermost element around it."""

    #: Tags repeat from page to page: what start tags were parsed to (kept below), and how elements were judged.
    parsed = Memo(lambda source: None, 50_000)
    judged = Memo(_judge, 50_000)

    def __init__(self, html: str, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.stack: list[tuple[str, _Element | None]] = []  # tag, and the innermost element that isn't inline
        self.open: Counter[str] = Counter()
        self.dropping: int | None = None  # depth of the dropped element
        self.blocks: list[tuple[str, int, _Element | None]] = []  # text, characters in links, element
        self.elements: list[_Element] = []
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.flush()
        self.cut(0)

    def flush(self) -> None:
        if not self.parts:
            return
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((text, self.linked, self.stack[-1][1] if self.stack else None))
        self.parts, self.linked = [], 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def parse_starttag(self, i: int) -> int:
        source = self.rawdata[i:self.rawdata.find(">", i) + 1]
        if known := self.parsed.get(source):
            self.handle_starttag(*known)
            return i + len(source)
        self.started = None
        end = super().parse_starttag(i)
        # Not for scripts and the like, which change how the text after them is parsed.
        if self.started and end == i + len(source) and self.cdata_elem is None and len(source) <= 200:
            self.parsed.keep(source, self.started)
        return end

    def parse_endtag(self, i: int) -> int:
        if self.cdata_elem is None and (plain := _END_TAG.match(self.rawdata, i)):
            self.handle_endtag(plain[1].lower())
            return plain.end()
        return super().parse_endtag(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.started = tag, attrs
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE_TAGS:
            self.flush()
            self.end_open(ENDED_BY.get(tag, set()) | {"p"})
        if tag in VOID_TAGS:
            return
        never, named, step = self.judged[tag, tuple(attrs)]
        around = self.stack[-1][1] if self.stack else None
        dropped = never or named and self.by_name or tag == "header" and not (around and around.in_article)
        if tag not in INLINE_TAGS:
            around = _Element(tag, step, around, len(self.blocks))
            self.elements.append(around)
        self.stack.append((tag, around))
        self.open[tag] += 1
        if dropped and self.dropping is None:
            self.dropping = len(self.stack)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def end_open(self, tags: set[str]) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] in tags:
                return self.cut(depth)
            if self.stack[depth][0] in SCOPES:
                return None

    def cut(self, depth: int) -> None:
        for tag, element in self.stack[depth:]:
            self.open[tag] -= 1
            if tag not in INLINE_TAGS:
                element.end = len(self.blocks)
        del self.stack[depth:]
        if self.dropping is not None and len(self.stack) < self.dropping:
            self.dropping = None

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.flush()
        if not self.open[tag]:
            return
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                return self.cut(depth)
            if tag in INLINE_TAGS and self.stack[depth][0] not in INLINE_TAGS:
                return None

    def handle_data(self, data: str) -> None:
        if self.dropping is None:
            self.parts.append(data)
            if self.open["a"]:
                self.linked += len(data)

    def best(self) -> tuple[_Element | None, float]:
        """The container with the most prose: text outside links, counting less the deeper it lies."""
        found: dict[_Element, float] = defaultdict(float)
        for text, linked, element in self.blocks:
            shares = iter(SHARES)
            while element is not None:
                if element.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "html"):
                    if (share := next(shares, None)) is None:
                        break
                    found[element] += share * max(0, len(text) - 2 * linked) * (1.5 if element.tag in ("article", "main") else 1)
                element = element.around
        if not found:
            return None, 0.0
        return max(found.items(), key=lambda x: (x[1], -x[0].first))

    def best_path(self) -> tuple[str, float]:
        best, score = self.best()
        return (self.widened(best).path(), score) if best else ("", 0.0)

    def widened(self, best: _Element) -> _Element:
        """The innermost article or main around a container, or else the outermost one that adds only prose."""
        around, element = [], best
        while element is not None:
            if element.tag in ("article", "main"):
                return element
            if element.tag not in ("html", "body"):
                around.append(element)
            element = element.around
        # Blocks that are mostly links, up to each place in the page.
        listed = [0, *accumulate(2 * linked >= len(text) for text, linked, _ in self.blocks)]
        links = lambda x: listed[x.end] - listed[x.first]
        return next((x for x in reversed(around) if links(x) == links(best)), best)

    def text_at(self, path: str) -> str:
        """All blocks inside elements of the path, or of the whole page if it is empty, in page order, one to a line."""
        if not path:
            return "\n".join(text for text, _, _ in self.blocks)
        place, done, found = _place(path), 0, []
        for element in self.elements:
            if element.place == place:
                found += [text for text, _, _ in self.blocks[max(done, element.first):element.end]]
                done = max(done, element.end)
        return "\n".join(found)


def _page(html: str) -> _Page:
    """A page without its unwanted parts. If their names leave it without any text but it has prose, names don't count."""
    page = _Page(html)
    if not page.blocks:
        whole = _Page(html, by_name=False)
        if whole.best()[1] >= LEAST_PROSE:
            return whole
    return page


def best_container(html: str | None) -> tuple[str, float]:
    """The generalised path of the page's best container and its score."""
    return _page(html).best_path() if html else ("", 0.0)


def main_text(html: str | None, path: str | None = None) -> str:
    """The text at the path, or, if the page has none there, in the page's own best container."""
    if not html:
        return ""
    page = _page(html)
    return (path and page.text_at(path)) or page.text_at(page.best_path()[0])


def with_main_text(pages: DataFrame, html: str = "html", url: str = "url", text: str = "main_text") -> DataFrame:
    """Add the main text of every page; the page's other columns stay.

    A page without html, or without text outside the dropped parts, gets an empty
    text. Pages without a url vote together, as one host. Columns named _host, _path or _salt are lost.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("path string, score double")
    def vote(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_container(x) for x in html], columns=["path", "score"])

    vote = vote.asNondeterministic()  # else the filter below has every page parsed twice

    @F.pandas_udf("string")
    def read(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, y) for x, y in zip(html, path)], dtype=object)

    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    votes = (pages.select(host.alias("_host"), vote(F.col(f"`{html}`")).alias("vote"))
             .where("vote.path <> ''").groupBy("_host", "vote.path").agg(F.count("*").alias("pages"), F.sum(F.round("vote.score")).alias("score")))
    winners = cut_lineage(votes.groupBy("_host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("_path")))
    placed = pages.drop("_host", "_path", "_salt").withColumn("_host", host)
    if winners.count() <= SENT_HOSTS:
        placed = placed.join(F.broadcast(winners), "_host", "left")
    else:  # a host may have many of the pages
        salted = winners.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        placed = placed.withColumn("_salt", F.pmod(F.xxhash64(html), F.lit(SALTS)).cast("int")).join(salted, ["_host", "_salt"], "left").drop("_salt")
    return placed.withColumn(text, read(F.col(f"`{html}`"), F.col("_path"))).drop("_host", "_path")
