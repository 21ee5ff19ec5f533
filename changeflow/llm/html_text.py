"""The main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of tags from the root to it.  For each path, the text length and the
punctuation per block are added up: running text has much of both, while menus and notices have little.  These ratios
are smoothed over neighbouring blocks, fused into one score per path, and paths above a threshold are content.
The element that holds most of the scored text decides the region: the article or main element around it, whatever other such elements the page has,
or else the smallest part of the page with all content outside such elements.  Headings, linked references and short lines of the region belong to it too.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never running text.
SKIPPED = "script style title textarea noscript template svg math iframe object select button canvas audio video"
#: Elements that hold page furniture or reader comments, and class or id words that say the same.
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside cookie cookies consent notice notices banner popup modal newsletter subscribe signup "
    "login comment comments disqus replies pagination toolbar".split())
#: Class or id words of furniture that articles use as well; such elements are furniture unless they hold running text.
DOUBTFUL_WORDS = frozenset("share sharing social related recommended".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can hold a whole article.
CONTAINERS = frozenset("article main body html div section center td".split())
#: An opening tag ends these open elements, up to the nearest element of the second set.
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])), "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}
#: An article or main element is the article if it holds more than this share of the scored text.
MOST = 0.5
#: Mostly linked lines of up to so many words are menu entries, outside article and main elements.
MENU_WORDS = 3

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{'|'.join(SKIPPED.split())})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、،؟]")


class Element(NamedTuple):
    parent: int  # its place among the elements; -1 for the page itself
    tag: str
    path: int  # equal for elements with equal names from the root down
    heading: bool
    doubtful: bool


class Block(NamedTuple):
    element: int
    text: str
    linked: int


def _class_words(attributes: str) -> set[str]:
    return {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}


def page_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, parents first, and its blocks of text outside furniture, with character references decoded and white space made single.

    The headings in an article's own header are part of the article; the rest of that header is not.
    """
    elements = [Element(-1, "", 0, False, False)]
    paths: dict[tuple[int, str], int] = {}
    blocks: list[Block] = []
    stack: list[tuple[str, int, int, int]] = []  # tag, element, what it adds to ``furniture``, place of the closest block other than p
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open
    parts: list[str] = []
    furniture = own_headers = linked = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(stack[-1][1] if stack else 0, text, linked))
            parts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal furniture, own_headers
        while len(stack) > depth:
            tag, _, skipped, _ = stack.pop()
            places[tag].pop()
            furniture -= skipped
            own_headers -= tag == "header" and bool(places["article"] or places["main"])

    def last(tags: frozenset[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=-1)

    for token in TOKEN.finditer(page):
        if token.start() > at and not furniture:
            parts.append(page[at:token.start()])
            linked += token.start() - at if places["a"] else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            flush()
        elif tag == "br" and not furniture:
            parts.append(" ")
        if token["end"]:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag in IMPLIED_ENDS:
            ends, limit = IMPLIED_ENDS[tag]
            if last(ends) > last(limit):
                close(last(ends))
        elif tag in BLOCK_TAGS and places["p"] and places["p"][-1] > stack[-1][3]:
            close(places["p"][-1])
        if tag in EMPTY_TAGS:
            continue
        attributes, in_article = token["attributes"], bool(places["article"] or places["main"])
        described = "" if tag in ("html", "body", "article", "main") else attributes
        words = _class_words(described) if described else set()
        skipped = int(tag in FURNITURE_TAGS or bool(words & FURNITURE_WORDS - ({"header"} if in_article else set())) or bool(HIDDEN.search(described)))
        if tag == "header" and in_article:
            own_headers += 1
        elif tag in HEADINGS and not skipped and furniture == own_headers:
            skipped = -furniture
        above = stack[-1][1] if stack else 0
        kind = NAMES.search(attributes) if attributes else None
        name = f"{tag}.{(kind[1] or kind[2] or kind[3] or '').lower()}" if kind else tag
        path = paths.setdefault((elements[above].path, name), len(paths) + 1)
        elements.append(Element(above, tag, path, elements[above].heading or tag in HEADINGS, elements[above].doubtful or bool(words & DOUBTFUL_WORDS)))
        closest = len(stack) if tag in BLOCK_TAGS and tag != "p" else stack[-1][3] if stack else -1
        places[tag].append(len(stack))
        stack.append((tag, len(elements) - 1, skipped, closest))
        furniture += skipped
    if at < len(page) and not furniture:
        parts.append(page[at:])
    flush()
    return elements, blocks


def path_scores(elements: list[Element], blocks: list[Block]) -> tuple[dict[int, float], float]:
    """The smoothed and fused ratio of text and punctuation per block of each path, and the score from which a path is content."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    of = [elements[b.element].path for b in blocks]
    for path, block in zip(of, blocks):
        count[path] += 1
        length[path] += len(block.text) - min(len(block.text), block.linked)
        marks[path] += len(PUNCTUATION.findall(block.text))
    own = [math.log1p(length[p] / count[p]) * math.log1p(marks[p] / count[p]) for p in of]
    fused, weight = defaultdict(float), defaultdict(float)
    for i, (path, block) in enumerate(zip(of, blocks)):
        near = own[max(0, i - 1):i + 2]
        fused[path] += (2 * own[i] + sum(near)) / (2 + len(near)) * len(block.text)
        weight[path] += len(block.text)
    return {path: fused[path] / weight[path] for path in fused}, 0.5 * sum(fused.values()) / max(1.0, sum(weight.values()))


def _article(elements: list[Element], blocks: list[Block], scores: dict[int, float], threshold: float) -> tuple[int, list[Block]]:
    """The element that holds the article, by the scored text in each, and the article's blocks."""
    held, apart = [0.0] * len(elements), [False] * len(elements)
    content = [b for b in blocks if scores[elements[b.element].path] >= threshold]
    for block in content:
        held[block.element] += (scores[elements[block.element].path] + 0.01) * len(block.text)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    # Elements with more than half of the text lie within each other, so the last one is the innermost.
    i, named = max(i for i, h in enumerate(held) if i == 0 or h > MOST * held[0]), {}
    while i >= 0:
        named[elements[i].tag] = i
        i = elements[i].parent
    region = named.get("article", named.get("main"))
    if region is None:
        for i, element in enumerate(elements[1:], 1):
            apart[i] = apart[element.parent] or element.tag in ("article", "main")
        elsewhere = sum(held[i] for i, e in enumerate(elements) if apart[i] and not apart[e.parent])
        if elsewhere < MOST * held[0]:
            blocks, content = ([b for b in some if not apart[b.element]] for some in (blocks, content))
        region = _closest_container(elements, content)
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = i == region or element.parent >= 0 and inside[element.parent]
    return region, [b for b in blocks if inside[b.element]]


def _closest_container(elements: list[Element], blocks: list[Block]) -> int:
    """The smallest element with all these blocks that can hold an article."""
    count = [0] * len(elements)
    for block in blocks:
        count[block.element] += 1
    for i in range(len(elements) - 1, 0, -1):
        count[elements[i].parent] += count[i]
    region = max(i for i, n in enumerate(count) if n == len(blocks))
    while region and elements[region].tag not in CONTAINERS:
        region = elements[region].parent
    return region


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block."""
    elements, blocks = page_blocks(page or "")
    if not blocks:
        return ""
    scores, threshold = path_scores(elements, blocks)
    region, blocks = _article(elements, blocks, scores, threshold)
    whole = elements[region].tag in ("article", "main")

    def belongs(block: Block) -> bool:
        element = elements[block.element]
        mostly_linked = 2 * block.linked > len(block.text)
        if element.doubtful and (mostly_linked or not PUNCTUATION.search(block.text)):
            return False
        return whole or element.heading or not mostly_linked or scores[element.path] >= threshold or block.text.count(" ") >= MENU_WORDS
    return "\n".join(b.text for b in blocks if belongs(b))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of pages (page_id, url, html): its main text, empty if there is none.

    White space inside a block becomes one blank, and blocks are joined in page order by one line break.  A null or empty
    page has no text, an empty table gives an empty one, and time grows in proportion to a page's length.  Null ids and urls stay null, repeated rows each get a row, and further columns are ignored.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(_extract, "page_id long, url string, text string")
