"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text.  A linear classifier rates each block by
the elements around it, the share of its text in links and its length.  A clear
mark, such as a menu or an advert, outweighs the rest; where there is none,
length and links decide.  The rating becomes the block's capacity to the content or the boilerplate
terminal.  Smoothness edges join blocks that follow each other and blocks of
one parent element, so weakly rated blocks side with their surroundings.
Maximum flow finds the cheapest separation; the blocks on the content side,
in page order, are the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.storage import read_texts

TAG = re.compile(r"<(?:(?P<comment>!--)|[!?]|(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*))")
ATTRIBUTES = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
#: What is left of a tag that never ends.
BROKEN_TAG = re.compile(r"([^<>]*+)>?")
#: Elements whose content isn't text of the page, and how each of them ends.
RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style noscript template svg title textarea iframe select".split()}
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr img br object "
                   # Formulas run on in their sentence.
                   "math semantics annotation maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
                   "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split())
OUTSIDE_TAGS = frozenset("nav footer aside button dialog menu head".split())
OUTSIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright "
                          "disclaimer dialog disqus feedback footer login menu modal nav navbar navigation newsletter notice notices popup promo "
                          "promoted promotion related recommended replies respond search share sharing sidebar signup skip social sponsor sponsored "
                          "subscribe toolbar widget".split())
#: Comments read like content and are often marked as articles.
COMMENTS_NAMES = frozenset(("comment", "comments", "disqus", "related", "replies"))
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_NAMES = frozenset("article content main post entry story".split())

#: What an element marked as content adds to the rating of its blocks, and what one marked as other matter does.
CONTENT, OUTSIDE = 4.0, -12.0
#: Marks of an element: none, content, other matter, and other matter unless it wraps the page's text.
PLAIN, INSIDE, NEVER, UNLESS_WRAPPER = range(4)
#: Share of the page's text that makes an element a wrapper: with marked content in it, and without any on the page.
WRAPS_CONTENT, WRAPS_PAGE = 0.5, 0.8
#: What text adds: this much per word up to a limit, less a little, or the cost of links if they hold most of it.
PER_WORD, LENGTH_LIMIT, SHORT, LINKS = 0.15, 7.0, 0.5, -5.5
LINK_SHARE_LIMIT = 0.5
NEXT_TO, SAME_PARENT = 1.0, 2.0


@dataclass
class Element:
    tag: str
    parent: int
    #: The element whose parts belong together: paragraphs and list items count as part of their parent.
    unit: int
    mark: int
    #: Header of a page, or of an article if that surrounds it.
    header: bool = False


@dataclass
class Block:
    text: str
    element: int
    linked: int


def tags_of(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of everything in a page that is not text.

    Comments and elements without text have no name.  Every character is read
    a fixed number of times, also in broken pages.
    """
    at, whole = 0, True
    while found := TAG.search(page, at):
        start, tag = found.start(), (found["tag"] or "").lower()
        if not tag:
            end = page.find("-->" if found["comment"] else ">", found.end())
            if end < 0 and not found["comment"]:
                return
            at = len(page) if end < 0 else end + (3 if found["comment"] else 1)
            yield start, at, "", False, ""
            continue
        rest = ATTRIBUTES.match(page, found.end()) if whole else None
        if not rest:
            # No tag from here on ends outside quotes, so quotes are no longer looked at.
            rest, whole = BROKEN_TAG.match(page, found.end()), False
        at, close = rest.end(), bool(found["close"])
        if tag in RAW and not close:
            if not (tag == "svg" and rest[1].endswith("/")):
                end = RAW[tag].search(page, at)
                at = end.end() if end else len(page)
            tag = ""
        yield start, at, tag, close, rest[1]


def blocks_of(page: str) -> tuple[list[Block], list[Element]]:
    """The non-empty blocks of a page and its elements; references are decoded and white space is joined."""
    elements, stack, is_open = [Element("", 0, 0, PLAIN)], [0], Counter()
    blocks, texts, linked, in_link = [], [], 0, False

    def finish() -> None:
        nonlocal texts, linked, in_link
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append(Block(text, stack[-1], linked))
        texts, linked, in_link = [], 0, False

    def add(text: str) -> None:
        nonlocal linked
        texts.append(text)
        if in_link:
            linked += len(text)

    def leave() -> str:
        tag = elements[stack.pop()].tag
        is_open[tag] -= 1
        return tag

    at = 0
    for start, end, tag, close, attributes in tags_of(page):
        if start > at:
            add(page[at:start])
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not close
            elif tag == "br":
                texts.append(" ")
            continue
        finish()
        if close:
            while is_open[tag] and leave() != tag:
                pass
            continue
        around = elements[stack[-1]].tag
        if tag in ENDS_PARAGRAPH and around == "p" or tag == "li" and around == "li":
            leave()
        if tag not in VOID:
            elements.append(describe(tag, attributes, stack[-1], len(elements), elements[stack[-1]].unit))
            stack.append(len(elements) - 1)
            is_open[tag] += 1
    add(page[at:])
    finish()
    return blocks, elements


def describe(tag: str, attributes: str, parent: int, number: int, parent_unit: int) -> Element:
    """An element with what its tag and names say about the text in it."""
    unit = parent_unit if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else number
    if tag in ("html", "body"):
        return Element(tag, parent, unit, PLAIN)
    names = {w for found in NAMES.findall(attributes) for w in WORD.findall("".join(found).lower())} if "=" in attributes else set()
    if tag in OUTSIDE_TAGS or names & COMMENTS_NAMES:
        mark = NEVER
    elif tag == "form" or names & OUTSIDE_NAMES:
        mark = UNLESS_WRAPPER
    elif tag in CONTENT_TAGS or names & CONTENT_NAMES:
        mark = INSIDE
    else:
        mark = PLAIN
    return Element(tag, parent, unit, mark, mark != NEVER and (tag == "header" or "header" in names))


def marks_of(blocks: list[Block], elements: list[Element]) -> list[float]:
    """What the elements around it add to the rating of each element's text.

    Text in a menu or an advert is no content, whatever lies around or within.
    But forms and names such as ``widget`` often stand around a whole page: an
    element that holds most of the text is taken for what surrounds it.
    """
    held, content = [0] * len(elements), [e.mark == INSIDE for e in elements]
    for block in blocks:
        held[block.element] += len(block.text)
    # Elements are listed before those within them.
    for i in range(len(elements) - 1, 0, -1):
        if elements[i].mark != NEVER:
            held[elements[i].parent] += held[i]
            content[elements[i].parent] |= content[i]
    marks = [0.0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        around = marks[e.parent]
        wraps = held[i] >= held[0] * (WRAPS_CONTENT if content[i] else WRAPS_PAGE) and (content[i] or not content[0])
        if around == OUTSIDE or e.mark == NEVER or (e.mark == UNLESS_WRAPPER or e.header and around != CONTENT) and not wraps:
            marks[i] = OUTSIDE
        else:
            marks[i] = CONTENT if e.mark == INSIDE else around
    return marks


def rate(mark: float, text: str, linked: int) -> float:
    """How much a block looks like content (above zero) or boilerplate (below)."""
    if linked > LINK_SHARE_LIMIT * len(text):
        return mark + LINKS
    return mark + min(LENGTH_LIMIT, PER_WORD * (text.count(" ") + 1)) - SHORT


def content_side(ratings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut between content and boilerplate; true for nodes on the content side.

    Flow starts at nodes rated above zero, ends at nodes rated below, and
    crosses edges in either direction up to their capacity.  Each round finds
    how far nodes are from the start and fills all shortest paths at once,
    never trying a used-up edge twice.
    """
    # In whole thousandths, so that used-up capacities are exactly zero.
    left = [round(1000 * x) for x in ratings]
    room: list[dict[int, int]] = [{} for _ in ratings]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + round(1000 * capacity)
        room[b][a] = room[b].get(a, 0) + round(1000 * capacity)
    while True:
        depth = {i: 0 for i, x in enumerate(left) if x > 0}
        queue, reached = list(depth), False
        for node in queue:
            reached |= left[node] < 0
            for other, capacity in room[node].items():
                if capacity > 0 and other not in depth:
                    depth[other] = depth[node] + 1
                    queue.append(other)
        if not reached:
            return [i in depth for i in range(len(left))]
        ways = {node: iter(list(room[node])) for node in depth}
        for start in [i for i in depth if depth[i] == 0]:
            path = [start]
            while path and left[start] > 0:
                node = path[-1]
                if left[node] < 0:
                    steps = list(zip(path, path[1:]))
                    flow = min(left[start], -left[node], *(room[a][b] for a, b in steps))
                    left[start] -= flow
                    left[node] += flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    full = next((i for i, (a, b) in enumerate(steps) if not room[a][b]), len(steps))
                    del path[full + 1 :]
                    continue
                ahead = next((o for o in ways[node] if room[node][o] > 0 and depth.get(o) == depth[node] + 1), None)
                if ahead is None:
                    path.pop()
                else:
                    path.append(ahead)


def main_text(page: str | None) -> str:
    """The content blocks of a page joined by line ends; empty if there are none."""
    blocks, elements = blocks_of(page or "")
    marks = marks_of(blocks, elements)
    edges = [(i, i + 1, NEXT_TO) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        unit = elements[block.element].unit
        if unit in last:
            edges.append((last[unit], i, SAME_PARENT))
        last[unit] = i
    kept = content_side([rate(marks[b.element], b.text, b.linked) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(page: Column) -> Column:
    """The main text of an HTML page; null pages count as empty."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text).astype(object)

    return extract(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = read_texts(spark, folder, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))
