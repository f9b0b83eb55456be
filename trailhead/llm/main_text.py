"""Main text of web pages by line-block distribution.

Markup is stripped to lines of text; the text in each few neighbouring lines is summed, and where
that sum surges from nothing an article begins, where it last dives to nothing it ends. Elements
that hold page furniture leave blank lines, so they always cause a dive; short text between two of
them belongs to the article. So do headings and paragraphs before the surge and after the dive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.shared_files import table

#: Neighbouring lines whose text is summed.
BLOCK_LINES = 3
#: Characters in a block that mark a surge.
SURGE_CHARS = 80

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>)""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VALUE = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.I)
NOT_SHOWN = re.compile(r"""display\s*:\s*none""", re.I)
#: A class that shows an element on some screens, whatever hides it on others.
SHOWN_ON_SOME = re.compile(r"""\S+:(?:block|flex|grid|contents|inline\S*|table\S*)""")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is never text to read.
RAW = frozenset("script style noscript template svg iframe object textarea select button title".split())
#: Their content is code: without an end tag it goes on to the end of the page.
CODE = frozenset("script style".split())
#: One of these can't hold another, so a second start tag shows that the first has no end.
UNNESTED = frozenset("button select".split())
#: Any other element ends the head of a page, whose end tag may be left out.
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
FURNITURE = frozenset("nav header footer aside form dialog menu".split())
ARTICLE = frozenset("article main".split())
#: Their text is part of the article however short it is.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote li dt dd pre td th caption figcaption".split())
#: Words in class, id or role of elements around the article.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: These also name parts of an article, as in "article-header".
PART_WORDS = frozenset("banner footer header masthead".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
#: These are also subjects to write about: beside other names, as in "social history", they say nothing.
SUBJECT_WORDS = frozenset("notice notices related search share sharing social".split())
#: "has-sidebar" tells what stands beside the element, not what it is.
BESIDE_WORDS = frozenset("has no with without".split())
REMARK_WORDS = frozenset("comment comments disqus replies".split())


def names_furniture(name: str, alone: bool) -> bool:
    """True if one class, id or role names something other than the article; ``alone`` if its attribute has no other."""
    words = [word for word in re.split(r"[^a-z]+", name) if word]
    if not words or words[0] in BESIDE_WORDS:
        return False
    found = FURNITURE_WORDS.intersection(words)
    if found <= PART_WORDS and ARTICLE_WORDS.intersection(words):
        return False
    return bool(found) and (alone or len(words) > 1 or not found <= SUBJECT_WORDS)


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """True for elements that hold something other than the article."""
    if name in RAW or (name in FURNITURE and not (name == "header" and in_article)):
        return True
    if not attributes or name in ("html", "body"):
        return False
    if HIDDEN.search(VALUE.sub('""', attributes)) or NOT_SHOWN.search(attributes):
        return True
    for attribute in ATTRIBUTE.finditer(attributes):
        names = (attribute[2] or attribute[3] or attribute[4] or "").lower().split()
        if "hidden" in names and not any(map(SHOWN_ON_SOME.fullmatch, names)):
            return True
        if name not in ARTICLE and any(names_furniture(each, len(names) == 1) for each in names):
            return True
        if any(word in REMARK_WORDS for each in names for word in re.split(r"[^a-z]+", each)):
            return True
    return False


class ElementEnds:
    """Where the elements of a page end. The tags of each name are read once, however many of them have no end."""

    def __init__(self, html: str):
        self.html = html
        self.found: dict[str, tuple[list[int], list[int | None]]] = {}

    def _read(self, name: str) -> tuple[list[int], list[int | None]]:
        """Where each start tag of ``name`` begins, and where its element ends."""
        tags = list(re.compile(rf"<(/?){re.escape(name)}(?![\w:-])[^>]*>", re.I).finditer(self.html))
        starts, ends = [], []
        if name in RAW:
            # Such content holds no elements, so the next end tag ends it.
            after, next_end = None, None
            for tag in reversed(tags):
                if tag[1]:
                    after = next_end = tag.end()
                else:
                    starts.append(tag.start())
                    ends.append(after if name in UNNESTED else next_end)
                    after = None
            return starts[::-1], ends[::-1]
        open_ = []
        for tag in tags:
            if not tag[1]:
                open_.append(len(starts))
                starts.append(tag.start())
                ends.append(None)
            elif open_:
                ends[open_.pop()] = tag.end()
        return starts, ends

    def end(self, name: str, start: int) -> int | None:
        """Where the element whose start tag begins at ``start`` ends; None when nothing closes it."""
        if name not in self.found:
            self.found[name] = self._read(name)
        starts, ends = self.found[name]
        at = bisect_left(starts, start)
        return ends[at] if at < len(starts) and starts[at] == start else None


def text_lines(html: str) -> tuple[list[str], list[bool], list[bool]]:
    """Lines of text between block elements, whether an article element holds each, and whether it is a heading or paragraph."""
    lines, inside, prose, parts = [], [], [], []
    ends = ElementEnds(html)
    depth = at = 0
    in_head = in_prose = False

    def close_line(blanks: int = 0) -> None:
        line = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append(line)
            inside.append(depth > 0)
            prose.append(in_prose)
        lines.extend([""] * blanks)
        inside.extend([False] * blanks)
        prose.extend([False] * blanks)

    while tag := TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if in_head:
            parts.clear()
            in_head = name != "head" if tag[1] else not name or name in HEAD_CONTENT
        if not name:
            continue
        if name == "head":
            close_line()
            in_head = not tag[1]
            continue
        if not tag[1] and name not in VOID and is_furniture(name, tag[3], depth > 0):
            close_line(BLOCK_LINES)
            end = ends.end(name, tag.start())
            # Of other elements without an end only the tag is left out, not the page after it.
            at = end or (len(html) if name in CODE else at)
            continue
        if name not in INLINE:
            close_line()
            if name not in VOID:
                in_prose = not tag[1] and name in PROSE
        if name in ARTICLE:
            depth = max(0, depth + (-1 if tag[1] else 1))
    if not in_head:
        parts.append(html[at:])
    close_line()
    return lines, inside, prose


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty when there is none."""
    lines, inside, prose = text_lines(html or "")
    marked = any(inside)
    lengths = np.array([len(line) if held or not marked else 0 for line, held in zip(lines, inside, strict=True)], np.int64)
    if not lengths.any():
        return ""
    sums = np.convolve(lengths, np.ones(BLOCK_LINES, np.int64))
    # A block ends at each line; text runs from a surge to the dive where a whole block is blank.
    running = np.concatenate([[False], sums > 0, [False]])
    edges = np.flatnonzero(running[1:] != running[:-1])
    least = min(SURGE_CHARS, int(sums.max()))
    surges = [(surge, dive) for surge, dive in zip(edges[::2], edges[1::2], strict=True) if sums[surge:dive].max() >= least]
    sure = np.flatnonzero(np.array(prose) & (lengths > 0))
    begin, end = min([surges[0][0], *sure[:1]]), max([surges[-1][1], *(sure[-1:] + 1)])
    return " ".join(line for line, length in zip(lines[begin:end], lengths[begin:end], strict=False) if length)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``id_col, url_col, text, n_chars``.

    Null, empty and textless pages give an empty text. Repeated rows and null ids are kept as they
    are; other columns are ignored; an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.record_batch(
                {"id": batch["id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            )

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    found = rows.mapInArrow(extract, "id long, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_text(table(spark, folder, "pages"))
