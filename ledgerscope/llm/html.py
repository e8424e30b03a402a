"""Main text of web pages: the contiguous region with the greatest score.

A page is a sequence of words and tags. Each word scores by the elements around it, with weights that
a logistic regression learns from labelled pages, and each tag costs a little. One linear scan finds
the region with the greatest sum. Blocks that score below zero, such as adverts between paragraphs,
cost their tags only, so a long one doesn't part an article, and are left out of the text.

Character references are decoded. White space inside a block becomes one space, and blocks are joined
by a line feed in page order. A line break element counts as white space.

Defined cases: a null or empty page, or one without main text, gives an empty text. Elements that are
never closed end with their parent. Repeated rows are extracted each. Columns besides `page_id`,
`url` and `html` are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscope.llm.labelled_pages import PAGES

COMMENT, TEXT = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>", r"[^<]+|<"
NAME, QUOTED = r"<(/?)([a-zA-Z][^\s/>]*)", r"""(?:"[^"]*+"|'[^']*+'|[^'">])*+"""
TOKEN = re.compile(rf"{COMMENT}|{NAME}({QUOTED})>|{TEXT}", re.S)
#: For the rest of a page with a quote that is never closed: tags end at the next `>`.
LENIENT = re.compile(rf"{COMMENT}|{NAME}([^>]*)>|{TEXT}", re.S)
#: For what follows the last `>`: no tags.
REST = re.compile(rf"()()()(?!)|{TEXT}", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
MARK = re.compile(r'data-main="([01])"')
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "svg", "object", "select", "textarea", "button"}
RAW = {"script", "style", "textarea", "title", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open one of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
TAG_COST = 0.25


class Block:
    """Text between block borders, with the names of the elements around it."""

    def __init__(self, names: frozenset[str], tags: int):
        self.names, self.tags, self.parts, self.linked, self.main = names, tags, [], 0, None


class Element(NamedTuple):
    """An open element, with what it and those around it mean for the text inside."""

    tag: str = ""
    names: frozenset[str] = frozenset()
    main: str | None = None
    hidden: bool = False
    linked: bool = False
    #: Place of the nearest open element that is not inline: this one or one around it.
    outer: int = 0


def blocks(html: str, known: Container[str] | None = None) -> Iterator[Block]:
    """All blocks of a page, with those of their names that are `known` (all by default).

    The work grows with the length of the page, however its tags are nested or broken.
    """
    stack, n_open = [Element()], Counter()
    block, tags, at, token, last = None, 0, 0, TOKEN, html.rfind(">")

    def close(depth: int) -> None:
        n_open.subtract(x.tag for x in stack[depth:])
        del stack[depth:]

    while match := token.match(html, at):
        if match[0] == "<" and token is not REST and (at > last or html[at + 1:at + 2] in {*"/!?"} or html[at + 1:at + 2].isalpha()):
            token = REST if at > last else LENIENT if token is TOKEN else token
            if token is LENIENT:
                match = token.match(html, at)
        at = match.end()
        closing, tag, attributes = match.groups()
        inside = stack[-1]
        if tag is None:
            if match[0][0] == "<" and len(match[0]) > 1 or inside.hidden:
                continue
            if block is None:
                block, tags = Block(inside.names, tags), 0
                block.main = inside.main
            block.parts.append(match[0])
            block.linked += len(match[0]) * inside.linked
            continue
        tag = tag.lower()
        tags += 1
        if tag not in INLINE and block:
            yield block
            block = None
        if tag == "br" and block:
            block.parts.append(" ")
        if closing:
            if n_open[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            ended, i = CLOSES.get(tag, ()), inside.outer
            while i and stack[i].tag in ended:
                i = stack[i - 1].outer
            if i != inside.outer:  # an inline element that is still open ends with its paragraph
                close(i + 1)
            stack.append(opened(tag, attributes, stack[-1], len(stack), known))
            n_open[tag] += 1
    if block:
        yield block


def opened(tag: str, attributes: str, around: Element, place: int, known: Container[str] | None) -> Element:
    names = set()
    if tag not in INLINE:
        found = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower()
        names = {n for n in (f"<{tag}", *re.findall("[a-z]+", found)) if known is None or n in known}
    marked = MARK.search(attributes)
    return Element(tag, around.names if names <= around.names else around.names | names, marked[1] if marked else around.main,
                   around.hidden or tag in HIDDEN, around.linked or tag == "a", around.outer if tag in INLINE else place)


def names_of(block: Block) -> set[str]:
    return block.names | ({"linked"} if 2 * block.linked > sum(map(len, block.parts)) else set())


@cache
def weights() -> dict[str, float]:
    """What each element name adds to a word's score; the empty name is in every block."""
    found = [b for page in PAGES for b in blocks(page) if "".join(b.parts).strip()]
    names = sorted(set().union(*map(names_of, found)))
    known = np.array([[1.0, *(n in names_of(b) for n in names)] for b in found])
    main = np.array([b.main == "1" for b in found], float)
    weight = np.zeros(len(names) + 1)
    for _ in range(3000):
        error = 1 / (1 + np.exp(-known @ weight)) - main
        weight -= 0.5 * (known.T @ error / len(main) + 0.001 * weight)
    return dict(zip(["", *names], weight.tolist()))


def main_text(html: str | None) -> str:
    learned = weights()
    found = []
    for block in blocks(html or "", learned):
        words = unescape("".join(block.parts)).split()
        if words:
            score = learned[""] + sum(learned.get(n, 0.0) for n in names_of(block))
            found.append((" ".join(words), score, len(words) * max(0.0, min(3.0, score)) - TAG_COST * block.tags))
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    for i, (_, _, gain) in enumerate(found):
        if total <= 0:
            total, start = 0.0, i
        total += gain
        if total > best:
            best, begin, end = total, start, i + 1
    return "\n".join(text for text, score, _ in found[begin:end] if score > 0)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page."""
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
