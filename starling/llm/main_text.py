"""Extracting the main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A linear classifier looks at the elements around
a block, their class names and the block's links and length, and gives each block a
cost for being called content and one for being called boilerplate. Blocks next to
each other, on the page or under the same parent, pay when their labels differ, unless
an element that tells what it holds, such as "nav", ends between them. The cheapest
labelling is a minimum cut, found with a maximum flow.

On a page that marks its article by an element, text elsewhere needs more to speak for it
than on a page without such an element, where plain text counts as content.

Names such as "sidebar" and forms are weak evidence, because layouts put whole pages
into elements called so. They count the less, the more of the page's text is in them.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to the ">" that ends a tag: a quote opens a value only right after "=". Never reads a character twice.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)|=)*+"""
NAME_END = r"(?![^\s/>])"
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?:svg|math){NAME_END}{ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|noscript|template|svg|math|title|textarea|iframe){NAME_END}{ATTRIBUTES}(?:>.*?(?:</\1{NAME_END}[^>]*+(?:>|\Z)|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SUBJECTS = re.compile(r"(?<!\S)(?:tag|category|has|no|with)-\S+")  # what a post is about or a layout has, not what the element is
WORDS = re.compile(r"[a-z]+|(?<=[a-z])[A-Z][a-z]+", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

# What surrounds a block speaks for content (above zero) or boilerplate (below).
TAG_WEIGHTS = {"article": 6.0, "main": 4.0, "nav": -30.0, "footer": -30.0, "aside": -30.0, "header": -8.0,
               "button": -30.0, "select": -30.0, "head": -30.0, "dialog": -30.0, "menu": -30.0}
NAME_WEIGHTS = {"article": 2.0, "content": 1.5, "post": 1.0, "entry": 1.0, "story": 1.5, "body": 0.5}
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ASIDE_WEIGHT = -20.0  # of an element with such a name, or a form, that holds next to nothing of the page's text
HEADING_WEIGHT, LENGTH_WEIGHT, LINK_WEIGHT = 0.5, 1.0, -4.0
MARKED_BIAS, UNMARKED_BIAS = -0.6, 0.3  # of all blocks, on pages that mark their article by an element and on others
NEXT_TO, SAME_PARENT = 0.8, 0.6
LEAST = 1e-9  # smaller amounts of flow are rounding errors


@dataclass
class Element:
    """A block element; ``aside`` if its name, or being a form, speaks for boilerplate."""

    parent: int
    tag: str
    weight: float
    aside: bool
    region: int  # the nearest element, itself included, whose tag or name tells what it holds
    held: float = 0.0  # characters of unlinked text in it


@dataclass
class Block:
    """A run of text without a block element's border in it."""

    parent: int
    tag: str
    weight: float = 0.0
    region: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _element(place: int, parent: int, region: int, tag: str, attributes: str) -> Element:
    weight, aside = TAG_WEIGHTS.get(tag, 0.0), tag == "form"
    if "=" in attributes and tag not in ("body", "html"):
        for found in NAMES.findall(attributes):
            for name in map(str.lower, WORDS.findall(SUBJECTS.sub("", "".join(found)))):
                weight += NAME_WEIGHTS.get(name, 0.0)
                aside = aside or name in ASIDE_NAMES
    return Element(parent, tag, weight, aside, place if aside or tag in TAG_WEIGHTS else region)


def _weigh(elements: list[Element], blocks: list[Block]) -> None:
    """Give every block the weight of all elements around it. Elements come after their parents."""
    sure = [False] * len(elements)  # in an element that is boilerplate by its tag
    for k, element in enumerate(elements[1:], 1):
        sure[k] = sure[element.parent] or TAG_WEIGHTS.get(element.tag, 0.0) <= -30
    for block in blocks:
        if not sure[block.parent]:
            elements[block.parent].held += len(block.text) * (1 - min(1.0, block.linked / len(block.text)))
    for element in reversed(elements[1:]):
        elements[element.parent].held += element.held
    page = max(elements[0].held, 1.0)
    for element in elements[1:]:
        around = elements[element.parent].weight
        if element.tag == "header" and around > 3:
            element.weight -= TAG_WEIGHTS["header"]  # an article's own heading
        element.weight += around + (ASIDE_WEIGHT * (1 - element.held / page) if element.aside else 0.0)
    marked = any(element.tag in ("article", "main") and element.held for element in elements)
    for block in blocks:
        block.weight = elements[block.parent].weight + (MARKED_BIAS if marked else UNMARKED_BIAS)
        block.region = elements[block.parent].region


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without scripts, styles and comments."""
    blocks: list[Block] = []
    elements = [Element(0, "", 0.0, False, 0)]
    stack = [("", 0)]  # open block elements: name, place in ``elements``
    links = place = 0
    block: Block | None = None
    for token in TOKEN.finditer(page):
        if token.start() > place:
            block = _add(blocks, block, stack[-1], page[place : token.start()], links)
        place = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if tag == "a" else links
            continue
        if tag == "br":
            if block:
                block.parts.append(" ")
            continue
        block, links = None, 0
        if token[2]:
            at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if at:
                del stack[at:]
        elif tag not in EMPTY and not token[4].endswith("/"):
            if tag in CLOSED_BY_NEXT and stack[-1][0] == tag:
                stack.pop()
            parent = stack[-1][1]
            elements.append(_element(len(elements), parent, elements[parent].region, tag, token[4]))
            stack.append((tag, len(elements) - 1))
    if place < len(page):
        _add(blocks, block, stack[-1], page[place:], links)
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    blocks = [block for block in blocks if block.text]
    _weigh(elements, blocks)
    return blocks


def _add(blocks: list[Block], block: Block | None, around: tuple[str, int], text: str, links: int) -> Block:
    if block is None:
        block = Block(around[1], around[0])
        blocks.append(block)
    block.parts.append(text)
    block.linked += len(text) if links else 0
    return block


def _leaning(block: Block) -> float:
    """Above zero if the classifier takes the block for content."""
    size = len(block.text)
    heading = HEADING_WEIGHT * (block.tag in ("h1", "h2", "h3", "h4"))
    return block.weight + heading + LENGTH_WEIGHT * min(size / 80, 2.0) + LINK_WEIGHT * min(1.0, block.linked / size)


def minimum_cut(leanings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes True or False at the least total cost.

    A node pays the size of its leaning if its label is against it, an edge pays its
    weight if its ends differ. The flow runs from nodes that lean to True to nodes that
    lean to False. Every round measures distances from the former once and then fills
    all shortest paths.
    """
    left = list(leanings)
    ends: list[int] = []  # arc 2k and arc 2k + 1 are the two directions of edge k
    room: list[float] = []
    arcs: list[list[int]] = [[] for _ in leanings]
    for a, b, weight in edges:
        arcs[a].append(len(ends))
        arcs[b].append(len(ends) + 1)
        ends += b, a
        room += weight, weight
    while True:
        distance = [0 if x > LEAST else -1 for x in left]
        queue = deque(k for k, x in enumerate(left) if x > LEAST)
        givers, open_ended = list(queue), False
        while queue:
            here = queue.popleft()
            open_ended = open_ended or left[here] < -LEAST
            for arc in arcs[here]:
                if room[arc] > LEAST and distance[ends[arc]] < 0:
                    distance[ends[arc]] = distance[here] + 1
                    queue.append(ends[arc])
        if not open_ended:
            return [steps >= 0 for steps in distance]
        tried = [0] * len(left)
        for giver in givers:
            _fill_paths(giver, left, ends, room, arcs, distance, tried)


def _fill_paths(
    giver: int, left: list[float], ends: list[int], room: list[float], arcs: list[list[int]], distance: list[int], tried: list[int]
) -> None:
    """Send what a node has left along shortest paths, until it has nothing or no path is open."""
    path: list[int] = []
    here = giver
    while left[giver] > LEAST:
        if left[here] < -LEAST:
            amount = min(left[giver], -left[here], *(room[arc] for arc in path))
            left[giver] -= amount
            left[here] += amount
            for arc in path:
                room[arc] -= amount
                room[arc ^ 1] += amount
            path, here = [], giver
        elif tried[here] < len(arcs[here]):
            arc = arcs[here][tried[here]]
            if room[arc] > LEAST and distance[ends[arc]] == distance[here] + 1:
                path.append(arc)
                here = ends[arc]
            else:
                tried[here] += 1
        elif path:
            here = ends[path.pop() ^ 1]
            tried[here] += 1
        else:
            return


def main_text(page: str | None) -> str:
    """The article of a page: its content blocks in page order, joined by one space."""
    blocks = page_blocks(page or "")
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k and blocks[k - 1].region == block.region:
            edges.append((k - 1, k, NEXT_TO))
        if block.parent in last and last[block.parent] < k - 1:
            edges.append((last[block.parent], k, SAME_PARENT))
        last[block.parent] = k
    labels = minimum_cut([_leaning(block) for block in blocks], edges)
    return " ".join(block.text for block, content in zip(blocks, labels, strict=True) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, one row per input row, repeated
    ones too. A page that is null, empty or has no content block has the empty text. Pages
    are read whole, however long; the time grows with their length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
