"""Main text of web pages, without what a site repeats on its pages.

Elements made for menus and the like go at once, and so do those whose whole
class or id says advert, sidebar or similar, unless they hold the page's main
text.  What remains is hashed subtree by subtree; Spark counts on how many pages
of a host each subtree occurs, and those that recur are deleted as part of the
site's template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

# A subtree on this many distinct pages of a host is template, however large the host.
MIN_PAGES = 10

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_DROPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "audio video dialog menu".split()
)
# A class, id or role that is one of these marks an element beside the main text, also where its text never recurs.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comments disqus navbar navigation newsletter sidebar sponsored "
    "toolbar".split()
)
# Where an article stands elsewhere, an element so named needs this many characters to be the page's main text.
MAIN_CHARS = 200
# Parts of names that make a text block inside an article count as template if it recurs.
_TELLING_PARTS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices popup promo related respond share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr figcaption".split())
_CLOSES_PARAGRAPH = _TEXT_BLOCKS - {"li", "dt", "dd", "td", "th", "tr", "figcaption"} | frozenset(
    "article section main div ul ol dl table hr header figure address".split()
)
_WHOLE = frozenset(("html", "body", "article", "main"))
_NAME_PARTS = re.compile(r"[^a-z]+")


class PageParser(HTMLParser):
    """Splits a page into text blocks, each with the hashes of the subtrees that hold it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[int, ...], bool]] = []  # text, element numbers of its holders, whether in an article
        self.hashes: dict[int, int] = {}
        self._elements: list[tuple[str, list[str | int]]] = []  # tag, text and element numbers for its hash
        self._counted: set[int] = set()  # elements that can be template
        self._aside: set[int] = set()  # elements named as standing beside the main text
        self._telling: set[int] = set()
        self._open: list[tuple[str, int]] = []
        self._text: list[str] = []
        self._dropped = 0  # depth of the outermost dropped element, 0 if none
        self._articles = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._dropped:
            outer = self._open[self._dropped - 1][0]
            if outer == "p" and tag in _CLOSES_PARAGRAPH or outer == "li" == tag or outer == "head" and tag == "body":
                self._close(outer)  # its end tag was left out
        if self._dropped:
            if tag not in _VOID:
                self._start(tag)
            return
        if tag in _VOID:
            self._text.append(" ") if tag == "br" else None
            if tag == "hr":
                self._end_block()
            return
        aside, telling = self._named(tag, attrs)
        if tag not in _INLINE or aside:
            self._end_block()
            if tag in _CLOSES_PARAGRAPH:
                self._close("p", stop=("article", "main", "div", "td", "li", "section", "blockquote"))
            elif tag in ("li", "dt", "dd", "tr", "td", "th"):
                self._close(tag, stop=("ul", "ol", "dl", "table"))
        self._start(tag)
        if aside:
            self._aside.add(self._open[-1][1])
        if telling:
            self._telling.add(self._open[-1][1])
        if self._is_chrome(tag, attrs):
            self._dropped = len(self._open)

    def _start(self, tag: str) -> None:
        self._open.append((tag, len(self._elements)))
        self._elements.append((tag, []))
        self._articles += tag in ("article", "main")

    def _is_chrome(self, tag: str, attrs: list) -> bool:
        if tag in _DROPPED or tag == "header" and not self._articles:
            return True
        return tag not in ("html", "body", "main") and any(name == "hidden" for name, _ in attrs)

    def _named(self, tag: str, attrs: list) -> tuple[bool, bool]:
        """Whether a whole name tells that the element stands beside the main text, and whether part of one hints at it."""
        if tag in _WHOLE:
            return False, False
        names = [value.lower() for name, value in attrs if name in ("class", "id", "role") and value]
        return (
            any(not _ASIDE_NAMES.isdisjoint(name.split()) for name in names),
            any(not _TELLING_PARTS.isdisjoint(_NAME_PARTS.split(name)) for name in names),
        )

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        self._close(tag)

    def _close(self, tag: str, stop: tuple = ()) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                while len(self._open) > depth:
                    self._pop()
                return
            if self._open[depth][0] in stop:
                return

    def _pop(self) -> None:
        if self._open[-1][1] in self._aside:
            self._end_block()
        tag, number = self._open.pop()
        self._articles -= tag in ("article", "main")
        if self._dropped:
            if len(self._open) < self._dropped:
                self._dropped = 0
            return
        if self._open:
            self._elements[self._open[-1][1]][1].append(number)
        # Text set down in an article is content, however often a site quotes it.
        content = self._articles and tag in _TEXT_BLOCKS and number not in self._telling
        if tag not in _INLINE and not content and tag not in _WHOLE:
            self._counted.add(number)

    def handle_data(self, data: str) -> None:
        if not self._dropped:
            self._text.append(data)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.blocks.append((text, tuple(number for _, number in self._open), self._articles > 0))
            if self._open:
                self._elements[self._open[-1][1]][1].append(text)

    def finish(self) -> "PageParser":
        self.close()
        self._end_block()
        while self._open:
            self._pop()
        beside = self._beside_main_text()
        self.blocks = [block for block in self.blocks if beside.isdisjoint(block[1])]
        digests: dict[int, int] = {}
        for number in range(len(self._elements) - 1, -1, -1):  # an element's number is below those of all it holds
            tag, content = self._elements[number]
            parts = [part if isinstance(part, str) else f"<{digests[part]:x}>" for part in content if part not in beside]
            digests[number] = xxhash.xxh64_intdigest(f"{tag} {' '.join(parts)}")
        self.hashes = {number: digests[number] - (1 << 63) for number in self._counted}
        return self

    def _beside_main_text(self) -> set[int]:
        """The elements named so, without those that hold half of the page's text.

        If an article stands elsewhere, half does not count when it is only a few words.
        """
        held, articles = Counter(), Counter()
        for text, holders, in_article in self.blocks:
            for number in {None, *self._aside.intersection(holders)}:  # None stands for the page
                held[number] += len(text)
                articles[number] += in_article
        return {
            number for number in self._aside
            if 2 * held[number] < held[None] or held[number] < MAIN_CHARS and articles[number] < articles[None]
        }

    def main_blocks(self) -> list[tuple[str, list[int]]]:
        """The page's text blocks with the hashes of their holders."""
        return [(text, [self.hashes[n] for n in holders if n in self.hashes]) for text, holders, _ in self.blocks]


def parse(html: str | None) -> PageParser:
    page = PageParser()
    page.feed(html or "")
    return page.finish()


def parsed_pages(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """(id, url, host, content, blocks) for each page; ``content`` is equal for copies of a page."""
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^(?:[a-z]+:)?//([^/?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.xxhash64(html_col).alias("content"), F.col(html_col).alias("html"))
    same = ["id", "url", "host", "content"]
    blocks = pa.list_(pa.struct([("text", pa.string()), ("holders", pa.list_(pa.int64()))]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"text": t, "holders": h} for t, h in parse(html.as_py()).main_blocks()] for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in same), pa.array(found, blocks)], [*same, "blocks"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        each, f"id {id_type}, url string, host string, content long, blocks array<struct<text: string, holders: array<long>>>"
    )


def template_subtrees(parsed: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, content, template): the subtrees of a page that recur on its host.

    Copies of a page count once, so a page that is served under many addresses
    does not turn into template.
    """
    held = parsed.select("host", "content", F.array_distinct(F.flatten("blocks.holders")).alias("subtrees")).distinct()
    each_subtree = held.select("host", "content", F.explode("subtrees").alias("subtree"))
    times = each_subtree.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("times"))
    recurring = times.filter(F.col("times") >= min_pages).select("host", "subtree")
    return each_subtree.join(recurring, ["host", "subtree"]).groupBy("host", "content").agg(F.collect_set("subtree").alias("template"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """(id, url, text) for each row of ``pages``; text is empty where nothing is left.

    Blocks are in page order, two line feeds apart, with white space inside
    them as single spaces.  Null html counts as empty; broken markup is read
    as far as it goes.  Pages without a url count as one host.  Ids only label
    rows.
    """
    parsed = materialize(parsed_pages(pages, id_col, url_col, html_col), compression="zstd")
    template = materialize(template_subtrees(parsed, min_pages))
    known = F.coalesce("template", F.array().cast("array<long>"))
    kept = F.filter("blocks", lambda block: ~F.arrays_overlap(block["holders"], known))
    return parsed.join(template, ["host", "content"], "left").select(
        "id", "url", F.concat_ws("\n\n", F.transform(kept, lambda block: block["text"])).alias("text")
    )
