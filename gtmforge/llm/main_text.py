"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, adjusted for
the share that lies in links.  Text is dense and menus are not.  The element
whose children's densities add up to the most lies in the article.  The article
is the part of the page around it: its article or main element, or else the
outermost element below the body.  All of that part counts, however short,
unless most of it is linked.  On pages without an article element, other parts
count if they are as dense as the least dense element on the path from the body.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gtmforge.llm.documents import table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_SPACE = re.compile(r"\s+")
_LABEL = re.compile(
    r"\b(?P<key>class|id|role)\s*=\s*(?:\"(?P<double>[^\"]*)\"|'(?P<single>[^']*)'|(?P<bare>[^\s\"'>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end a run of text; all others stand within it.
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# What an opening tag closes when it is still open, up to the nearest of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
# Elements and labels of page furniture, none of which is part of an article.
FURNITURE = set("nav footer aside form button select dialog menu head".split())
FURNITURE_LABELS = set("""ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
comments complementary contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation
newsletter notice notices pagination popup promo promoted related replies reply responses share sharing sidebar
signup skip social sponsor sponsored subscribe toolbar widget""".split())
# Parts of a class name that mark what readers wrote, within an article too.
READER_LABELS = set("comment comments disqus replies responses".split())


class Element:
    __slots__ = ("name", "parent", "children", "chars", "link_chars", "tags", "link_tags", "density", "total",
                 "headed", "doubtful")

    def __init__(self, name: str, parent: Element | None):
        self.name, self.parent, self.children = name, parent, []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0
        self.headed, self.doubtful = name in HEADINGS, False


def is_furniture(name: str, attributes: str, inside_article: bool) -> bool | None:
    """Whether an element is page furniture; None if that depends on what it holds.

    Labels within an article also speak of its topics and parts: ids made from
    headings, or an entry's header.  There only a whole label counts by itself.
    """
    if name in FURNITURE or (name == "header" and not inside_article):
        return True
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    labels = [(m["key"].lower(), (m["double"] or m["single"] or m["bare"] or "").lower()) for m in _LABEL.finditer(attributes)]
    if FURNITURE_LABELS.isdisjoint(re.split(r"[^a-z]+", " ".join(value for _, value in labels))):
        return False
    if not inside_article and name not in HEADINGS:
        return True
    whole = {v for key, value in labels if key != "id" or name not in HEADINGS for v in value.split()}
    classes = re.split(r"[^a-z]+", " ".join(value for key, value in labels if key == "class"))
    if not FURNITURE_LABELS.isdisjoint(whole - {"header"}) or not READER_LABELS.isdisjoint(classes):
        return True
    return None if name in BLOCKS and name not in HEADINGS else False


def parse(html: str) -> Element:
    """The page's elements and texts without scripts, styles, comments and furniture.

    Children are elements or strings.  Missing end tags are supplied: a block
    ends an open paragraph, an end tag ends all that is open within its element,
    and the end of the page ends everything.
    """
    root = at = Element("body", None)
    skipped, position, still_open = None, 0, Counter()

    def text(part: str) -> None:
        if part and skipped is None:
            at.children.append(unescape(part))

    def close(names: set[str], barrier: set[str]) -> None:
        nonlocal at, skipped
        if not any(still_open[n] for n in names):
            return
        node = at
        while node is not root and node.name not in names:
            if node.name in barrier:
                return
            node = node.parent
        if node is not root:
            inner = at
            while inner is not node.parent:
                still_open[inner.name] -= 1
                if inner is skipped:
                    skipped = None
                inner = inner.parent
            at = node.parent

    for token in _TOKEN.finditer(html):
        text(html[position:token.start()])
        position = token.end()
        if not (name := (token["name"] or "").lower()):
            continue
        if token["end"]:
            close({name}, {"table"} - {name} if name not in BLOCKS else set())
            continue
        if name in BLOCKS:
            close({"p"}, {"button", "table", "td", "th"})
        if name in CLOSES:
            close(*CLOSES[name])
        if name in ("html", "body"):
            continue
        element = Element(name, at)
        if skipped is None:
            at.children.append(element)
        if name in VOID:
            continue
        at = element
        still_open[name] += 1
        if skipped is None:
            furniture = is_furniture(name, token["attributes"], still_open["article"] + still_open["main"] > 0)
            element.doubtful = furniture is None
            if furniture:
                skipped = element
                element.parent.children.pop()
    text(html[position:])
    return root


def in_order(root: Element) -> list[Element]:
    """All elements, parents before children; deep pages need no recursion."""
    found, open_ = [], [root]
    while open_:
        element = open_.pop()
        found.append(element)
        open_ += [c for c in reversed(element.children) if isinstance(c, Element)]
    return found


def count(elements: list[Element]) -> None:
    """Sum characters and tags over every subtree, in all and within links; parents come first in ``elements``."""
    for element in elements:
        element.tags = element.link_tags = element.link_chars = 0
        element.chars = sum(len(c.strip()) for c in element.children if isinstance(c, str))
    for element in reversed(elements):
        if element.name == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if element.parent is not None:
            above = element.parent
            above.chars += element.chars
            above.link_chars += element.link_chars
            above.tags += element.tags + 1
            above.link_tags += element.link_tags
            above.headed |= element.headed


def measure(root: Element) -> list[Element]:
    """Set each element's density and the sum of its children's.

    Doubtful elements are furniture and taken out if most of their text is
    linked, or if they have no heading and less text per tag than the page.
    """
    elements = in_order(root)
    count(elements)
    removed = {x for x in elements if x.doubtful and (2 * x.link_chars >= x.chars or (
        not x.headed and x.chars * max(root.tags, 1) < root.chars * max(x.tags, 1)))}
    if removed:
        for outer in {x.parent for x in removed}:
            outer.children = [c for c in outer.children if c not in removed]
        elements = in_order(root)
        count(elements)
    share = root.link_chars / max(root.chars, 1)
    for element in reversed(elements):
        chars, links = element.chars, max(element.link_chars, 1)
        tags, link_tags = max(element.tags, 1), max(element.link_tags, 1)
        if chars:
            # The more of the text is linked, the larger the base and the smaller the factor.
            base = log(chars / max(chars - element.link_chars, 1) * element.link_chars + share * chars + e)
            element.density = chars / tags * log(chars / links * tags / link_tags + 1) / log(base + 1)
        if element.parent is not None:
            element.parent.total += element.density
    return elements


def article(root: Element) -> Element:
    """The page cut down to its article; see the module's description."""
    elements = measure(root)
    holders = {x.parent for x in elements if x.name in BLOCKS and x.parent is not None} or {root}
    path = [max((x for x in elements if x in holders), key=lambda x: x.total)]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    path.reverse()
    threshold, on_path = min(x.density for x in path), set(path)
    marked = next((x for x in path if x.name in ("article", "main")), None)
    whole = marked or path[min(1, len(path) - 1)]

    def block(child: Element | str) -> Element | None:
        """The child if it stands alone; texts and elements within a line are judged together."""
        alone = isinstance(child, Element) and (child.name in BLOCKS or child in holders or child in on_path)
        return child if alone else None

    def belongs(element: Element | None, part: list[Element | str], inside: bool) -> bool:
        if element is not None and element.name in HEADINGS and (inside or marked is None):
            return True
        chars = sum(len(c.strip()) if isinstance(c, str) else c.chars for c in part)
        linked = sum(c.link_chars for c in part if isinstance(c, Element))
        if 2 * linked >= chars:
            return False
        # An article without an element of its own may be divided into sections side by side.
        return inside or marked is None and element is not None and (
            element.density >= threshold or element.name == whole.name == "section")

    start = path.index(whole)
    for place, outer in enumerate(path):
        inside = place >= start
        parts = [(element, list(part)) for element, part in groupby(outer.children, block)]
        outer.children = [c for element, part in parts
                          if element in on_path or outer is path[-1] and inside or belongs(element, part, inside) for c in part]
    return root


def blocks(element: Element) -> Iterator[str]:
    """The element's runs of text between block borders, white space made even."""
    run, steps = [], [element]
    while steps:
        step = steps.pop()
        if isinstance(step, str):
            run.append(step)
        elif step is None or step.name in BLOCKS:
            if line := _SPACE.sub(" ", "".join(run)).strip():
                yield line
            run = []
            if step is not None:
                steps += [None, *reversed(step.children)]
        elif step.name == "br":
            run.append(" ")
        else:
            steps += reversed(step.children)
    if line := _SPACE.sub(" ", "".join(run)).strip():
        yield line


def main_text(html: str | None) -> str:
    """The article of a page, its blocks parted by an empty line; empty for null and for pages without one."""
    return "\n\n".join(blocks(article(parse(html or ""))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    ``n_chars`` counts code points.  Rows repeat as given; other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(read, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(table(spark, folder, "pages"))
