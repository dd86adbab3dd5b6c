"""Main text of a web page by the distribution of text over its lines.

Markup is stripped so that each block becomes a line. The text lengths of
neighbouring lines are summed over a sliding window; a surge of the sums marks
where the article begins and a dive to nothing where it ends, and the lines in
between are kept. Lines of page furniture count as empty, and so does link text
outside the element that a page declares as its main one.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.text import annotate
from meteomart.session import ensure_on_executors
from meteomart.tables import read_table

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
                  r"|<(/?)([a-zA-Z][^\s/>]*)([^<>]*)(?:>|\Z|(?=<))", re.S)
#: Elements whose content is never text of the page.
_RAW = frozenset("script style title noscript template svg math iframe object textarea select canvas video audio".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside form button dialog menu label".split())
_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu".split())
#: Words in an element's class or id that mark page furniture.
_MARKS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent "
                   "notice notices popup modal newsletter subscribe signup nav navbar navigation menu breadcrumb "
                   "breadcrumbs sidebar footer copyright share sharing social related recommended pagination pager "
                   "widget comment comments disqus replies login search".split())
_CONTENT_MARKS = frozenset("article content main post entry story body".split())
_MAIN = frozenset(("article", "main"))
_NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I | re.S)


def _is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in _FURNITURE or tag == "header" and not in_main:
        return True
    if not attributes:
        return False
    marks: set[str] = set()
    for name, *values in _NAMES.findall(attributes):
        value = next(filter(None, values), "").lower()
        if name.lower() == "hidden" or name.lower() == "role" and value in _ROLES:
            return True
        marks.update(re.findall(r"[a-z]+", value))
    if tag in ("html", "body", "main"):
        return False
    if tag == "article":
        return bool(marks & {"comment", "comments", "ad", "ads", "advert", "sponsored"})
    return bool(marks & _MARKS) and not marks & _CONTENT_MARKS


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """The blocks of a page in order: text, length, inside a main element.

    Furniture has no text: it stands as an empty line, or as none inside a main
    element, where it doesn't end the article. Links count only towards the
    length of lines inside a main element.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # tag, furniture, main
    at, links = 0, 0
    marked = {"li": False, "p": False}  # these often stay unclosed, so they are not among the open tags

    def state() -> tuple[bool, bool]:
        furniture, main = open_tags[-1][1:] if open_tags else (False, False)
        return furniture or marked["li"] or marked["p"], main

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        furniture, main = state()
        if furniture and not main:
            if text or not any(marked.values()):
                lines.append(("", 0, False))
        elif text and not furniture:
            links_only = 0 if main else len(" ".join(unescape("".join(linked)).split()))
            lines.append((text, max(len(text) - links_only, 0), main))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if links:
            linked.append(text)

    while at < len(html):
        start = html.find("<", at)
        match = _TAG.match(html, start) if start >= 0 else None
        if start < 0 or match is None:
            add(html[at:] if start < 0 else html[at:start + 1])
            at = len(html) if start < 0 else start + 1
            continue
        add(html[at:start])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        closing, attributes = match[1] or match[4], match[3] or match[6] or ""
        if not tag:
            continue
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in _INLINE:
            continue
        end_line()
        links = 0
        if tag in _VOID:
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
            marked["p"] = False
            if tag != "p":
                marked["li"] = False
        elif tag in marked:
            marked["p"] = False
            if tag == "li":
                marked["li"] = False
            marked[tag] = _is_furniture(tag, attributes, state()[1])
        elif tag not in ("html", "body"):
            marked["p"] = False  # a new block ends a paragraph, but lies inside its list item
            furniture, main = state()
            marked["li"] = False
            own = _is_furniture(tag, attributes, main)
            if tag in _MAIN and not own and not main:
                furniture = False  # an unclosed menu ends where the article begins
            open_tags.append((tag, furniture or own, main or tag in _MAIN))
    end_line()
    return lines


def main_text(html: str, window: int = 3, surge: int = 80) -> str:
    """The lines between the surges and dives of the summed text lengths, joined by one space.

    A stretch of text counts if its lengths over some ``window`` of lines reach
    ``surge`` characters; in a page without one, the longest stretch counts.
    Where the page declares its main element, text outside it counts as empty.
    Lines of links alone stay if they lie within a stretch.
    """
    lines = page_lines(html)
    length = np.array([n for _, n, _ in lines], np.int64)
    inside = np.array([main for _, _, main in lines], bool)
    declared = bool((length * inside).any())
    if declared:
        length = length * inside
    if not length.any():
        return ""
    padded = np.concatenate([np.zeros(window, np.int64), np.cumsum(np.concatenate([[0], length, np.zeros(window, np.int64)]))])
    sums = padded[window:] - padded[:-window]  # sums[i]: the window that ends before line i
    filled = np.flatnonzero(length)
    breaks = np.flatnonzero(np.diff(filled) > window) + 1  # between them, a whole window is empty: a dive
    stretches = np.split(filled, breaks)
    peaks = [sums[s[0] + 1:s[-1] + window + 1].max() for s in stretches]
    kept = [s for s, peak in zip(stretches, peaks, strict=True) if peak >= surge] or \
        [max(stretches, key=lambda s: length[s].sum())]
    return " ".join(lines[i][0] for s in kept for i in range(s[0], s[-1] + 1) if lines[i][0] and (length[i] or not declared))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``row`` (the input row) and ``found.text``, the main text of its page; empty for null or no text."""
    ensure_on_executors(pages.sparkSession)
    return annotate(pages, html, "text string", lambda raw: {"text": [main_text(h.decode()) for h in raw]})


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page with its number of characters."""
    found = extract_text(read_table(spark, root, "pages"))
    return found.select("row.page_id", "row.url", F.col("found.text").alias("text"),
                        F.char_length("found.text").cast("long").alias("n_chars"))
