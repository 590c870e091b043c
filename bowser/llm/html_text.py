"""Main text of web pages by composite text density.

Navigation, advertisements, forms and the like are left out by tag and by class or
id, unless the article is inside them.  For the rest of the tree, each element gets a density: its characters per tag,
corrected for the share that stands in links.  The element whose children's
densities add up highest holds the article; the lowest density on the way from it
up to the body is the threshold, and every other element that reaches it adds its
own best part, so articles in several sections stay whole.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bowser.llm.text import read

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|template|noscript|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*))>"
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)(?P<attrs2>[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = set("head nav header footer aside form button select menu dialog".split())
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that can hold an article, rather than a piece of one.
CONTAINERS = set("article body blockquote dd details div li main section td".split())
#: Words in a class, id or role that name something other than the article.
BOILERPLATE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer header masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those without changing what is named, as in "ad-slot" but not in "no-sidebar".
FRAMES = set("bar box button buttons container icons links list site slot unit wrapper".split())
#: A new element closes an open one of these kinds.
CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
HOLDS = {"li": {"ul", "ol"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "dt": {"dl"}, "dd": {"dl"}}


class Element:
    __slots__ = ("tag", "left_out", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total", "best")

    def __init__(self, tag: str, left_out: bool = False):
        self.tag, self.left_out, self.parts = tag, left_out, []


def _named_boilerplate(attrs: str) -> bool:
    """Whether a whole class, id or role names boilerplate, rather than a part of it, or readers' comments of any kind."""
    for name in " ".join("".join(m) for m in NAMES.findall(attrs)).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - FRAMES
        if words and (words <= BOILERPLATE or "comments" in words):
            return True
    return False


def parse(html: str) -> Element:
    """The tree of elements and texts under the body, without what is left out by name.

    What is left out is parsed like the rest, so that it ends where its end tag is implied.
    """
    body = Element("body")
    stack, at = [body], 0
    opened: Counter = Counter()  # elements on the stack by tag, so that nothing is searched for in vain
    blocks = [0]  # where blocks stand on the stack

    def text(upto: int) -> None:
        if upto > at:
            stack[-1].parts.append(unescape(html[at:upto]))

    def close(names: set[str], within: set[str] = frozenset()) -> None:
        """Ends the innermost element of ``names``, unless one of ``within`` lies further in."""
        if not any(opened[n] for n in names):
            return
        places = reversed(blocks) if names <= BLOCKS else range(len(stack) - 1, 0, -1)
        for i in places:
            if stack[i].tag in names:
                opened.subtract(el.tag for el in stack[i:])
                del stack[i:]
                while blocks[-1] >= i:
                    blocks.pop()
                return
            if stack[i].tag in within:
                return

    for m in TOKEN.finditer(html):
        text(m.start())
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if tag == "body":
            close({"head"})
        if not tag or tag in ("html", "body"):
            continue
        if m["end"] or m["end2"]:
            close({tag})
            continue
        if tag in BLOCKS:  # a block ends an open paragraph
            close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            close(CLOSES[tag], HOLDS[tag])
        attrs = m["attrs"] or m["attrs2"] or ""
        element = Element(tag, tag in LEFT_OUT or tag not in HEADINGS and _named_boilerplate(attrs))
        stack[-1].parts.append(element)
        if tag not in VOID:
            if tag in BLOCKS:
                blocks.append(len(stack))
            opened[tag] += 1
            stack.append(element)
    text(len(html))
    _drop_left_out(_elements(body))
    return body


def _drop_left_out(elements: list[Element]) -> None:
    """Takes out what is left out by name, but nothing around the article.

    The article is the ``article`` or ``main`` with the most text.  If that is itself inside something left
    out, or the page has none, the part with the highest density counts if it has more text.
    """
    if not any(el.left_out for el in elements):
        return
    _measure(elements)
    parent = {id(p): el for el in elements for p in el.parts if isinstance(p, Element)}

    def around(el: Element | None) -> list[Element]:
        found = []
        while el is not None:
            found.append(el)
            el = parent.get(id(el))
        return found

    def plain(el: Element) -> int:
        return el.chars - el.link_chars

    article = max((el for el in elements if el.tag in ("article", "main")), key=plain, default=None)
    if article is None or not plain(article) or any(el.left_out for el in around(article)):
        article = max(filter(None, (article, elements[0].best)), key=plain)
    for el in around(article):
        el.left_out = False
    for el in elements:
        el.parts = [p for p in el.parts if isinstance(p, str) or not p.left_out]


def _elements(root: Element) -> list[Element]:
    """All elements, parents before children."""
    found = [root]
    for element in found:
        found.extend(p for p in element.parts if isinstance(p, Element))
    return found


def _measure(elements: list[Element]) -> None:
    for el in reversed(elements):
        el.chars = el.tags = el.link_chars = el.link_tags = 0
        for p in el.parts:
            if isinstance(p, str):
                el.chars += len("".join(p.split()))
            else:
                el.chars += p.chars
                el.tags += p.tags + 1
                el.link_chars += p.link_chars
                el.link_tags += p.link_tags + (p.tag == "a")
        if el.tag == "a":
            el.link_chars, el.link_tags = el.chars, el.tags
    body = elements[0]
    body_links = body.link_chars / max(1, body.chars)
    for el in reversed(elements):
        own = sum(len("".join(p.split())) for p in el.parts if isinstance(p, str))
        base = el.chars / max(1, el.tags)
        plain = max(1, el.chars - el.link_chars)
        ratio = (el.chars / max(1, el.link_chars)) * (max(1, el.tags) / max(1, el.link_tags))
        links = log(el.chars / plain * el.link_chars + body_links * el.chars + e)
        el.density = base * log(max(1.0, ratio), 1 + links)
        children = [p for p in el.parts if isinstance(p, Element)]
        el.total = own + sum(c.density for c in children)
        holders = [c.best for c in children if c.best] + [el] * (el.tag in CONTAINERS)
        el.best = max(holders, key=lambda x: x.total, default=None)


def main_parts(body: Element) -> set[int]:
    """The elements (by identity) whose subtrees are the article."""
    elements = _elements(body)
    _measure(elements)
    parent = {id(p): el for el in elements for p in el.parts if isinstance(p, Element)}
    top = at = body.best
    while at is not body:
        at = parent[id(at)]
        if at.tag in ("article", "main"):  # the page itself says where the article begins and ends
            top = at
    at = top
    threshold = top.density
    while at is not body:
        at = parent[id(at)]
        threshold = min(threshold, at.density)
    chosen, left = {id(top)}, [body]
    while left:
        el = left.pop()
        if id(el) in chosen:
            continue
        if el is not body and el.density >= threshold:
            chosen.add(id(el.best or el))
        left.extend(p for p in el.parts if isinstance(p, Element))
    return chosen


def main_text(html: str | None) -> str:
    """The article's text: one line per block, white space inside a block as one space."""
    body = parse(html or "")
    chosen = main_parts(body)
    blocks: list[list[str]] = [[]]
    left: list[tuple[Element | str, bool, bool]] = [(body, False, False)]
    while left:
        part, inside, leaving = left.pop()
        if isinstance(part, str):
            if inside:
                blocks[-1].append(part)
            continue
        if part.tag in BLOCKS:
            blocks.append([])
        elif part.tag == "br":
            blocks[-1].append(" ")
        if leaving:
            continue
        inside = inside or id(part) in chosen
        left.append((part, inside, True))
        left.extend((p, inside, False) for p in reversed(part.parts))
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


@F.arrow_udf(StringType())
def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extracted_text(html: Column) -> Column:
    """The main text of a column of pages; NULL and pages without text give the empty text."""
    return _extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
