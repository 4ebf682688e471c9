"""Main text of web pages, by their markup and by what neighbouring pages share.

A page's markup settles most of its lines: an article is main text, while menus,
forms, adverts, comments and the like are not.  An article counts even if a form or
something named like a sidebar is around it.  Lines that markup leaves open, on
pages that mark no article, are compared with the page of the same host whose URL
path is nearest.  Lines that both have, in the same order, belong to the site and go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import chain, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wayfarer.llm.storage import read_documents

#: Elements whose text is never main text.
FURNITURE = set("head nav aside footer script style noscript template button select textarea iframe object svg menu dialog".split())
#: Words in an element's class, id or role that mark adverts, comments and other pages' articles; nothing inside is main text.
FOREIGN_WORDS = set(
    "ad ads adv advert adverts advertisement advertising comment comments disqus promo promotion recommended related replies reply respond"
    " sponsor sponsored teaser".split())
#: Words that mark other furniture.  Some pages name a wrapper around their article like this.
FURNITURE_WORDS = FOREIGN_WORDS | set(
    "alert banner breadcrumb breadcrumbs consent cookie cookies discussion footer header login masthead menu modal nav navbar navigation"
    " newsletter notice notification overlay pager pagination popup search share sharing sidebar signup skip social subscribe toolbar widget"
    " complementary contentinfo dialog".split())
#: Words that may stand beside them in a name: "site-footer" is furniture, while "has-sidebar" and "related-work" are not.
PLAIN_WORDS = set(
    "area article articles bar block blog body bottom box button buttons container content desktop div entry form global inner item items left"
    " link links list main media mobile news outer page panel post posts primary right row secondary section site slot stories top unit user"
    " wrap wrapper".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that begin and end a line of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
#: Elements that may hold a page's parts; only these are tracked while open.
PARTS = (BLOCKS | FURNITURE) - set("hr li option p tr td th dd dt".split())
VOID = set("hr br img input meta link".split())

#: Text in an article; in an article whose wrapper is named like furniture; and outside of both.
ARTICLE, WRAPPED, OPEN = "article", "wrapped", "open"
#: Text that is left out, though an article inside counts: in a form, and in furniture by name.
FORM, FRAME = "form", "frame"


@dataclass
class Page:
    """Lines of a page that may be main text, each marked as settled (in an article, wrapped or not) or open."""

    path: str
    rest: tuple
    lines: list[tuple[str, str]] = field(default_factory=list)

    def finished(self) -> Page:
        """Where an article is marked outside furniture, only that counts."""
        if any(kind == ARTICLE for kind, _ in self.lines):
            self.lines = [line for line in self.lines if line[0] == ARTICLE]
        return self


def furniture_words(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> set[str]:
    """Words that mark an element as furniture, from names made up of such words and plain ones only.

    Ids of headings, and of sections in an article, are mostly their titles.
    """
    found: set[str] = set()
    for key, value in attrs:
        if not value or key not in ("class", "id", "role") or (key == "id" and tag in HEADINGS):
            continue
        for name in value.lower().split():
            words = set(re.findall("[a-z]+", name))
            if key == "id" and tag == "section" and in_article:
                found |= {name} & FOREIGN_WORDS
            elif words <= FURNITURE_WORDS | PLAIN_WORDS:
                found |= words & FURNITURE_WORDS
    return found - {"header"} if in_article else found


class _Reader(HTMLParser):
    """Collects the lines of one page."""

    def __init__(self, page: Page):
        super().__init__(convert_charrefs=True)
        self.page, self.text = page, []
        self.stack: list[tuple[str, str | None]] = [("", OPEN)]  # open parts; None: furniture throughout

    def _end_line(self) -> None:
        if self.text:
            line, kind = " ".join("".join(self.text).split()), self.stack[-1][1]
            self.text = []
            if line and kind in (ARTICLE, WRAPPED, OPEN):
                self.page.lines.append((kind, line))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in FURNITURE:
            self._end_line()
        elif tag == "br":
            self.text.append(" ")
        named = any(v and k in ("class", "id", "role") for k, v in attrs)
        if tag not in PARTS and not (named and tag not in VOID and tag not in BLOCKS):
            return
        around = kind = self.stack[-1][1]
        in_article = around in (ARTICLE, WRAPPED)
        words = furniture_words(tag, attrs, in_article) if named and tag not in ("html", "body") else set()
        if around is None or tag in FURNITURE or (tag == "header" and not in_article) or any(k == "hidden" for k, _ in attrs) or words & FOREIGN_WORDS:
            kind = None
        elif words or tag == "form":
            kind = FRAME if words or around in (FRAME, WRAPPED) else FORM
        elif tag == "article":
            kind = WRAPPED if around in (FRAME, WRAPPED) else ARTICLE
        elif around in (FORM, FRAME) and (tag == "main" or ("role", "main") in attrs):
            kind = OPEN
        if kind != around:
            self._end_line()
        self.stack.append((tag, kind))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag == "br":
            self.text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in FURNITURE:
            self._end_line()
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] == tag:
                if self.stack[at][1] != self.stack[at - 1][1]:
                    self._end_line()
                del self.stack[at:]
                break
            if self.stack[at][0] in PARTS and tag not in PARTS:
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def read_page(html: str, path: str = "", rest: tuple = ()) -> Page:
    page = Page(path, rest)
    reader = _Reader(page)
    reader.feed(html)
    reader.close()
    return page.finished()


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in `a` of a longest common subsequence of lines with `b`."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends: list[int] = []  # least place in b at which a subsequence of each length ends
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(page: Page, neighbours: list[Page]) -> str:
    """The page's lines without open ones that it shares with the neighbour nearest by path; one line each."""
    lines = [text for _, text in page.lines]
    if neighbours and any(kind == OPEN for kind, _ in page.lines):
        nearest = max(neighbours, key=lambda other: len(commonprefix([page.path, other.path])))
        shared = shared_lines(lines, [text for _, text in nearest.lines])
        lines = [text for i, (kind, text) in enumerate(page.lines) if kind != OPEN or i not in shared]
    return "\n".join(lines)


def with_neighbours(pages: Iterable[Page]) -> Iterator[tuple[Page, list[Page]]]:
    """Each of the sorted pages with the nearest pages of its host before and after it that have other lines.

    Copies share their lines, so a long run of them takes little memory.
    """
    near = lambda a, b: bool(b and a.rest[2] and a.rest[2] == b.rest[2])
    before, copies = None, []
    for page in chain(pages, [None]):
        if copies and page and page.rest[2] == copies[0].rest[2] and page.lines == copies[0].lines:
            page.lines = copies[0].lines
        elif copies:
            for copy in copies:
                yield copy, [x for x in (before, page) if near(copy, x)]
            before, copies = copies[-1], []
        copies.append(page)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """For every page its id, url and main `text`, one line for each block.

    Character references are decoded and white space in a line becomes one space.
    Pages are sorted by host and path over the whole cluster, so a large host is
    spread over many tasks; a page is compared with the nearest pages before and after
    it in its task that have other lines, so copies of a page keep their text.  A null
    page, or one without main text, gives an empty text.  Pages with the same URL but
    other lines are neighbours like any other; pages without a URL have none.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    part = lambda n: F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)([^?#]*)", n)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        F.lower(part(1)).alias("host"), part(2).alias("path"))
    kind = dict(rows.dtypes)["page_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, host, path = (c[i].as_py() for c in batch.columns)
                yield read_page(html, path, (page_id, url, host))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = ((*page.rest[:2], main_text(page, neighbours)) for page, neighbours in with_neighbours(read(batches)))
        while some := list(islice(done, 500)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), (id_type, pa.string(), pa.string()))], names=["page_id", "url", "text"])

    id_type = to_arrow_type(rows.schema["page_id"].dataType)
    ordered = rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumnsRenamed({"page_id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_documents(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
