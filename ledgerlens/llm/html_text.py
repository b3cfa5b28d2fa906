"""Main text of web pages by scoring the page's tree.

Every paragraph earns points for its length and its commas, less the part of
it that is links, and passes them to the elements around it, half as many at
each step.  The element with the most points lies in the article.  All that the
article's own element holds belongs to it, however short, except for page
furniture and lists of links.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: Elements that never hold article text.
NEVER = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "noscript", "template", "svg",
               "canvas", "object", "audio", "video", "dialog", "map", "math"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "img"}
#: Elements that an opening tag of the same set closes, up to the given container.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "pre", "li", "td", "dd", "blockquote"}
#: Names in class, id and role that mean page furniture: furniture words, and words that only say which or where.
FURNITURE = re.compile(
    r"(?:(?:site|page|post|entry|article|main|global|primary|secondary|top|bottom|left|right|sticky|mobile)[_-]+)*"
    r"(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
    r"nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|side|rail|widget|footer|masthead|toolbar|"
    r"share|sharing|social|follow|subscribe|newsletter|signup|login|search|related|recommend\w*|trending|popular|"
    r"comments?|commentlist|disqus|replies|respond|skip|hidden|contentinfo|complementary)(?:[_-]*\d+)?(?:[_-]+|$))+"
    r"(?:(?:area|bar|block|box|buttons?|container|content|form|inner|items?|left|links?|list|posts?|right|section|slot|"
    r"stories|text|thread|top|bottom|unit|wrap|wrapper|\d+)(?:[_-]+|$))*", re.I)


@dataclass
class Element:
    tag: str
    parent: "Element | None"
    furniture: bool = False
    dropped: bool = False
    prose: int = 0
    points: float = 0.0
    chars: int = 0
    linked: int = 0
    children: list["Element"] = field(default_factory=list)

    def above(self):
        node = self.parent
        while node:
            yield node
            node = node.parent


def _is_furniture(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in NEVER or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                return True
        elif name in ("class", "id", "role") and any(map(FURNITURE.fullmatch, value.split())):
            return True
    return False


def _blocks(page: str) -> tuple[Element, list[tuple[Element, str, int]]]:
    """The page's tree and its blocks of text, each with the element that holds it and its characters in links."""
    root = node = Element("#page", None)
    blocks: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    links = linked = position = 0

    def end_block():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((node, text, min(linked, len(text))))
        linked = 0

    def add(text: str):
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if links else 0

    def leave(tags: set[str], within: set[str]):
        nonlocal node
        found, at = None, node
        while at.parent and at.tag not in within:
            found = at if at.tag in tags else found
            at = at.parent
        if found:
            node = found.parent

    while match := _MARKUP.search(page, position):
        add(page[position:match.start()])
        position = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            add(" ")
        if tag in INLINE or tag in VOID and tag != "hr":
            continue
        end_block()
        if closing:
            at = node
            while at.parent and at.tag != tag:
                at = at.parent
            if at.parent:
                node = at.parent
            continue
        leave({"p"}, {"td", "th", "li", "button", "object"})
        if tag in CLOSES:
            leave(*CLOSES[tag])
        if tag in VOID:
            continue
        inside = any(e.tag in ("article", "main") for e in (node, *node.above()))
        child = Element(tag, node, _is_furniture(tag, attributes or "", inside))
        node.children.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, position)
            position = end.end() if end else len(page)
        else:
            node = child
    add(page[position:])
    end_block()
    return root, blocks


def _elements(root: Element):
    """All elements below ``root``, each after the one that holds it."""
    queue = [root]
    for element in queue:
        queue += element.children
    return queue[1:]


def _drop_furniture(root: Element, blocks: list[tuple[Element, str, int]]) -> None:
    """Mark page furniture as dropped, but nothing that holds the article or, without one, most of the page's prose."""
    for node, text, linked in blocks:
        if node.tag not in HEADINGS and node.tag not in RAW:
            for element in (node, *node.above()):
                element.prose += len(text) - linked
    elements = _elements(root)
    within = {id(root): False}
    for element in elements:
        within[id(element)] = element.furniture or within[id(element.parent)]
    articles = [e for e in elements if e.tag in ("article", "main") and e.prose]
    # Comments and teasers can be articles too, so one outside of furniture comes first.
    article = max([e for e in articles if not within[id(e)]] or articles, key=lambda e: e.prose, default=None)
    spared = ({id(e) for e in article.above()} if article else {id(e) for e in elements if 2 * e.prose > root.prose})
    for element in elements:
        element.dropped = element.parent.dropped or element.furniture and (id(element) not in spared or element.tag in RAW)


def _container(best: Element) -> Element:
    """The element around ``best`` that holds the whole article."""
    around = (best, *best.above())
    for tag in ("article", "main"):
        if found := next((e for e in around if e.tag == tag), None):
            return found
    # Without such an element, the article reaches as far as headings and paragraphs stand beside it.
    whole = best
    for inner, outer in zip(around, around[1:]):
        if any(e.tag in HEADINGS | {"p"} and e is not inner and not e.dropped and 2 * e.linked < e.chars for e in outer.children):
            whole = outer
    return whole


def main_text(page: str | None) -> str:
    """The article of a page, blocks in page order joined by a space; empty if there is none."""
    root, blocks = _blocks(page or "")
    _drop_furniture(root, blocks)
    blocks = [b for b in blocks if not b[0].dropped]
    for node, text, linked in blocks:
        points = 0.0 if node.tag in HEADINGS else (
            (1 + min(len(text) / 80, 5) + text.count(",")) * (1 - linked / len(text)))
        for element in (node, *node.above()):
            element.chars += len(text)
            element.linked += linked
            element.points += points
            # A paragraph passes all on to the element that holds it; from there on it halves.
            points /= 1 if element.tag in PARAGRAPHS else 2
    best = root
    for element in _elements(root):
        if element.chars and element.tag not in PARAGRAPHS:
            element.points *= (2 if element.tag in ("article", "main") else 1) * (1 - element.linked / element.chars)
            if best is root or element.points > best.points:
                best = element
    whole = _container(best)
    marked = whole.tag in ("article", "main")
    out, title = [], None
    for element, text, _ in blocks:
        around = (element, *element.above())
        inside = any(e is whole for e in around)
        if element.tag == "h1":
            # A title above the article belongs to it, unless it has one of its own.
            title = "" if inside else text if not out else title
        # What a marked article lists, sources for example, is part of it; elsewhere a list of mere links is a menu.
        menu = None if marked else next((e for e in around if e.tag in ("ul", "ol", "table", "div") and e is not whole), None)
        if inside and not (menu and menu.linked > 0.7 * menu.chars and len(menu.children) > 2):
            out.append(text)
    return " ".join([title, *out] if title else out)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, which replaces one of that name; null pages have an empty text."""
    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn("text", texts(F.col(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
