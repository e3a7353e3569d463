"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that every block element gives one line, without what the
page itself says is something else: menus, forms, adverts and the like. A label
that covers most of the page's text is not believed. A line weighs as much as its
text that is not links; where the page marks its article, lines outside weigh
nothing and those inside count in full. The weights are summed over a few lines at
a time. Where the sums surge the main text begins, where they dive to nothing it
ends, and the lines between that have weight are kept whatever their own length.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache, partial
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barkeep.llm.rows import map_texts

#: Lines summed at a time.
WINDOW = 3

#: A surge is a sum of this many characters, or a quarter of the page's largest sum if that is less.
SURGE = 80

#: Elements whose content is never text.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "title", "textarea", "select", "math"}

#: Elements that are not part of an article, wherever they stand.
ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}

#: Elements that begin a new line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Words in an element's class, id or role that mark it as something else than the article.
LABELS = set(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "promotion recommended related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Words after which a label speaks of the page's layout and not of the element.
MODIFIERS = {"has", "with", "without", "no"}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: A quotation mark only opens a value right after the equals sign.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)", re.DOTALL)
_LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _labelled(name: str, attributes: str) -> bool:
    for kind, *values in _LABEL.findall(attributes):
        if name in HEADINGS and kind.lower() == "id":
            continue  # made from the heading's own words
        for label in "".join(values).split():
            words = (word.lower() for word in _WORD.findall(label))
            if any(word in LABELS for word in takewhile(lambda word: word not in MODIFIERS, words)):
                return True
    return False


class Line(NamedTuple):
    """A block's text, how much of it is not links, whether it is a heading or in the page's article, and the labelled blocks around it."""

    text: str
    own: int
    heading: bool
    article: bool
    inside: tuple[int, ...]


def _closed(html: str, name: str) -> set[int]:
    """Where the elements of one name begin that are closed later on."""
    begun, closed = [], set()
    for tag in re.finditer(rf"<(/?){re.escape(name)}(?=[\s/>])", html, re.IGNORECASE):
        if not tag[1]:
            begun.append(tag.start())
        elif begun:
            closed.add(begun.pop())
    return closed


def lines_of(html: str) -> list[Line]:
    """The page's blocks in order, without those that are something else than text."""
    lines: list[Line] = []
    pieces: list[str] = []
    linked = articles = 0
    in_link = False
    skipped, depth, begun = "", 0, 0  # the element that is being left out, how many of its kind are open, and where it began
    labelled: list[list] = []  # open blocks with a label: their number, name, how many of that name are open in them, and where they began
    blocks = 0
    heading = False
    closed = cache(partial(_closed, html))

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            lines.append(Line(text, max(0, len(text) - linked), heading, articles > 0, tuple(block[0] for block in labelled)))
        pieces.clear()
        linked = 0

    at = 0
    while at < len(html):
        match = _MARKUP.search(html, at)
        text = html[at : match.start() if match else len(html)]
        if text and not skipped:
            pieces.append(text)
            linked += len(text) if in_link else 0
        if not match:
            break
        at = match.end()
        closing, name, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not name:
            continue
        if name in SILENT and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if (skipped or labelled) and name in ("article", "main") and not closing:
            end_line()
            # An element that is never closed does not hide the article.
            if skipped and begun not in closed(skipped):
                skipped = ""
            labelled = [block for block in labelled if block[3] in closed(block[1])]
        if skipped:
            depth += (name == skipped) * (-1 if closing else 1)
            if depth <= 0:
                skipped = ""
            continue
        if name in BLOCKS:
            end_line()
            heading = name in HEADINGS and not closing
        elif name == "br":
            pieces.append(" ")
        for i, block in enumerate(labelled):
            block[2] += (name == block[1]) * (-1 if closing else 1)
            if block[2] == 0:
                del labelled[i:]
                break
        if name == "a":
            in_link = not closing
        if name in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
        if not closing and name not in VOID | {"html", "body"}:
            label = bool(attributes) and _labelled(name, attributes)
            if name in ASIDE or (name == "header" and not articles) or (label and name not in BLOCKS):
                skipped, depth, begun = name, 1, match.start()
            elif label:
                blocks += 1
                labelled.append([blocks, name, 1, match.start()])
    end_line()
    held = Counter()
    for line in lines:
        held.update(dict.fromkeys(line.inside, line.own))
    most = sum(line.own for line in lines) / 2
    return [line for line in lines if all(held[number] > most for number in line.inside)]


def main_text(html: str, window: int = WINDOW, surge: int = SURGE) -> str:
    """The lines of a page between surge and dive, joined by line breaks.

    A heading that is a link has no weight, but stays with the text below it.
    """
    lines = lines_of(html)
    marked = any(line.article and line.own for line in lines)
    weights = np.array([len(line.text) * line.article if marked else line.own for line in lines])
    if not weights.any():
        return ""
    sums = np.convolve(weights, np.ones(window, np.int64))[window - 1 :]  # of each line and those after it
    high = sums >= min(surge, sums.max() / 4)
    kept, start = set(), 0
    while start < len(lines):
        if weights[start] == 0:
            start += 1
            continue
        end = start
        while end < len(lines) and sums[end] > 0:
            end += 1
        if high[start:end].any():
            kept.update(i for i in range(start, end) if weights[i])
        start = end
    if not marked:
        kept.update([i for i, line in enumerate(lines) if line.heading and i + 1 in kept])
    return "\n".join(lines[i].text for i in sorted(kept))


def extract_pages(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """The main text of each page.

    Columns: ``row`` (the columns in ``keep``) and ``text``, which is empty if
    the page is null, empty or has no main text.
    """

    def start():
        return lambda pages: [pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())]

    return map_texts(pages, html_column, keep, start, "text string")
