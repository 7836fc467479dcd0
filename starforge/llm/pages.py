"""Main text of web pages by scoring the page's tree.

Each paragraph passes points for its length and commas to the elements around it: all to the parent, half to
the next, a third to the one above, each reduced by the share of text in links.  The element with most points
holds the article; siblings with a fair share of points or prose of their own are kept with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template svg math object xmp noembed noframes".split())
#: Elements that never belong to an article.
ASIDE = frozenset("nav header footer aside form button select dialog menu label head fieldset".split()) | RAW
#: Elements within a line; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup td th time tt u var wbr".split())
#: Start tags that end an open element of the given kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that such an implied end does not reach beyond.
SCOPES = frozenset("table ul ol dl div section article main body".split())
#: Words in class, id or role that mark what surrounds an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu menubar breadcrumb "
    "breadcrumbs sidebar aside complementary footer footnav header masthead topbar contentinfo comment comments commentlist disqus replies "
    "respond cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login share "
    "sharing social related recommended pager pagination toolbar skip search widget copyright disclaimer".split())

#: Those of them for what readers write, which may be longer than the article.
TALK = frozenset("comment comments commentlist disqus replies respond".split())
#: After these words, a name says what an element has or lacks, not what it is.
HAVING = frozenset("has no with without".split())

#: What a box within an article is called beside such a mark, as in "related-posts"; "related-work" is a part of the article.
BOXES = frozenset(
    "area articles bar block box boxes btn button buttons container content form group icon icons inner item items label link links list "
    "module news outer panel post posts row section slot space stories text title top bottom unit wrap wrapper".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
_NAMED = re.compile(r"""\b(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMAS = re.compile("[,،、,]")


Names = frozenset[frozenset[str]]  # each as its words


class Element:
    __slots__ = ("tag", "parent", "children", "aside", "marks", "points", "chars", "linked", "size", "commas", "within")

    def __init__(self, tag: str, parent: Element | None, aside: bool, marks: Names = frozenset()):
        self.tag, self.parent, self.aside, self.marks = tag, parent, aside, marks
        self.children: list[Element | str] = []
        self.points = 0.0
        self.chars = self.linked = self.size = self.commas = 0
        self.within = tag == "article" or parent is not None and parent.within  # whether it is part of an article element


def _marks(attributes: str, tag: str, within: bool) -> tuple[bool, Names]:
    """Whether the attributes hide an element, and their names that mark it as surrounding the article.

    Within an article a name needs to be one of a box as a whole, and the id of anything but a div is a place to link to.
    """
    marks: Names = frozenset()
    for name, value in _NAMED.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True, marks
        if name in ("class", "id", "role"):
            for part in value.split():
                words = [w.lower() for w in _WORD.findall(part)]
                if within and not TALK.intersection(words) and (name == "id" and tag != "div" or not MARKS.union(BOXES).issuperset(words)):
                    continue
                if MARKS.intersection(takewhile(lambda w: w not in HAVING, words)):
                    marks |= {frozenset(words)}
    return False, marks


def _free_wrappers(root: Element) -> None:
    """Marked elements around the article are no asides, such as a layout named after its sidebar.

    The article is below a main element, the longest article element or a marked element with most of the page's text.
    The last needs a name with other words too: what is called just "ad" is one, however long.
    """
    texts: dict[Element | None, int] = {}
    articles: dict[Element, int] = {}
    homes: list[Element] = []
    stack: list[tuple[Element, Element | None, Element | None]] = [(root, None, None)]
    while stack:
        element, marked, article = stack.pop()
        if element.marks:
            marked = element
        if element.tag == "main":
            homes.append(element)
        elif element.tag == "article" and not article and not element.marks:
            article = element
        for child in element.children:
            if isinstance(child, str):
                size = len(child.strip())
                texts[marked] = texts.get(marked, 0) + size
                if article:
                    articles[article] = articles.get(article, 0) + size
            elif child.tag != "a" and (child.marks or not child.aside):
                stack.append((child, marked, article))
    if articles:
        homes.append(max(articles, key=lambda a: articles[a]))
    homes += [e for e, size in texts.items() if e and size > sum(texts.values()) / 2 and all(name - MARKS and not name & TALK for name in e.marks)]
    for home in homes:
        above: Element | None = home
        while above:
            if above.marks:
                above.aside = False
            above = above.parent


def parse(html: str) -> Element:
    """The page as a tree; unclosed, misnested and cut-off markup is taken as browsers mostly do."""
    root = here = Element("", None, False)
    at, wrapped, end_of_tags = 0, False, html.rfind(">") + 1
    opened: Counter[str] = Counter()  # kinds of the open elements
    endless: set[str] = set()  # kinds whose end tag does not come any more

    def leave(element: Element) -> Element:
        """Close all open elements up to this one."""
        last = here
        while last is not element:
            opened[last.tag] -= 1
            last = last.parent
        opened[element.tag] -= 1
        return element.parent

    while match := _TAG.search(html, at, end_of_tags):
        if match.start() > at:
            here.children.append(html[at : match.start()])
        at = match.end()
        if not match[2]:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(html)
                break
            continue
        tag = match[2].lower()
        if match[1]:
            if opened[tag] > 0:
                open_ = here
                while open_.tag != tag:
                    open_ = open_.parent
                here = leave(open_)
            continue
        if tag in RAW:
            if tag in ("svg", "math") and match[3].endswith("/"):
                continue  # it ends itself
            end = None if tag in endless else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            if not end:
                endless.add(tag)
            at = end.end() if end else len(html) if tag in ("script", "style") else at
            continue
        ends = CLOSES.get(tag, set()) | ({"p"} if tag not in INLINE else set())
        if any(opened[kind] > 0 for kind in ends):
            open_, last = here, None
            while open_.parent and open_.tag not in SCOPES:
                if open_.tag in ends:
                    last = open_
                open_ = open_.parent
            here = leave(last) if last else here
        hidden, marks = _marks(match[3], tag, here.within) if match[3] and tag not in ASIDE and tag not in ("html", "body", "main") else (False, frozenset())
        if tag == "article":
            hidden = False
        element = Element(tag, here, tag in ASIDE or hidden or bool(marks) and tag != "article", frozenset() if hidden else marks)
        wrapped = wrapped or bool(element.marks)
        here.children.append(element)
        if tag not in VOID:
            here = element
            opened[tag] += 1
    if at < len(html):
        here.children.append(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html[at:]))  # a tag cut off by the end
    if wrapped:
        _free_wrappers(root)
    return root


def _score(root: Element) -> list[Element]:
    """Fill in text lengths and points; returns all elements outside of asides."""
    elements, stack = [], [root]
    while stack:
        element = stack.pop()
        if not element.aside:
            elements.append(element)
            stack += [c for c in element.children if isinstance(c, Element)]
    for element in reversed(elements):
        own = "".join(c for c in element.children if isinstance(c, str))
        element.chars += len(own.strip())
        element.size += len(own)
        element.commas += len(_COMMAS.findall(own))
        if element.tag == "a":
            element.linked = element.chars
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
            element.parent.size += element.size
            element.parent.commas += element.commas
    for element in elements:
        if element.tag in ("p", "pre", "blockquote", "td", "li") or element.tag in ("div", "section", "article", "main") and any(isinstance(c, str) and c.strip() for c in element.children):
            points = (1 + element.commas + min(3.0, element.size / 100)) * (element.size > 0)
            above = element.parent if element.tag in ("p", "pre", "blockquote", "td", "li") else element
            for share in (1, 2, 3):
                if above is None:
                    break
                above.points += points / share
                above = above.parent
    for element in elements:
        element.points *= 1 - element.linked / max(1, element.chars)
    return elements


def _lines(element: Element) -> list[str]:
    """Text pieces below an element without asides; a line feed stands where a block starts or ends."""
    out: list[str] = []
    stack: list[Element | str] = [element]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif not item.aside:
            edge = " " if item.tag in ("br", "td", "th") else "" if item.tag in INLINE else "\0"
            out.append(edge)
            stack.append(edge)
            stack += reversed(item.children)
    return out


def _belongs(element: Element, best: Element) -> bool:
    """Whether what stands beside the best element is part of the article: prose or a heading, however short, but no links."""
    if element is best or element.points >= max(10, best.points / 5):
        return True
    if not element.chars or element.linked >= element.chars / 4:
        return False
    stack = [element]
    while stack:
        item = stack.pop()
        if item.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"):
            return True
        stack += [c for c in item.children if isinstance(c, Element) and not c.aside]
    return False


def main_text(html: str | None) -> str:
    """The article's blocks, one on each line; empty for null, empty and markup without text."""
    if not html:
        return ""
    elements = _score(parse(html.replace("\0", " ")))
    best = max(elements, key=lambda e: e.points)
    if not best.points:  # no prose at all: headings or bare text may remain
        best = next((e for tag in ("article", "main", "body") for e in elements if e.tag == tag), elements[0])
    above: Element | None = best
    while above and above.tag not in ("article", "main"):
        above = above.parent
    if above:
        chosen = [above]
    else:
        chosen = [best]
        if best.parent and best.tag != "body":
            chosen = [s for s in best.parent.children if isinstance(s, Element) and not s.aside and _belongs(s, best)]
    blocks = "\0".join("".join(_lines(e)) for e in chosen).split("\0")
    return "\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page.

    pages needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns one row for each input row:
    page_id, url, text (empty where there is none) and n_chars (its code points).  Repeated rows are judged each by
    itself, and of equally good containers the first one holds the article.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = [main_text(h.as_py()) for h in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
