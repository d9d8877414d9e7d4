"""Main text of web pages, found by scoring the page's tree.

Each paragraph gives points for its length and its commas to the elements around it,
fewer the more of it is link text. The element with the most points holds the article, whatever its
tag. If it stands in an article element, that is kept whole, with neighbouring articles that have a fair share
of its points; if in a main element, all of that but parts that are mostly links.

On a page with neither, parts beside the best element are kept if they are not mostly links and either have a
fair share of its points or read as parts of one text: headings, what follows a heading, paragraphs
and sections. So an unmarked box beside the text goes. Menus, headers, footers, notices, adverts, forms, comments
and the like never take part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import map_arrow
from fxstar.llm.text import slices

#: Elements whose content is never part of the text.
HIDDEN = frozenset("script style noscript template svg annotation annotation-xml iframe object canvas head title select option textarea button".split())
ASIDE = frozenset("nav header footer aside form menu dialog".split())
#: Names in a class, id or role that mark furniture around the article.
FURNITURE = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies
    disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that such names may carry besides: site-footer is furniture, share-price is not.
PLACES = frozenset("""area bar block bottom box buttons container global inner left links list main outer page primary right
    secondary section site slot top unit wrap wrapper""".split())
#: Elements that belong to a text by themselves, also beside its main part.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p section blockquote pre figure table ul ol dl".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow
    ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
#: An element that opens ends these, if they are still open in the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*)(?:>|$)|[^<]+|<""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNSEEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none", re.I)
_RAW_END = {name: re.compile(rf"</{name}\b[^>]*(?:>|$)", re.I) for name in ("script", "style", "textarea", "title")}


class Element:
    __slots__ = ("name", "parent", "hidden", "points")

    def __init__(self, name: str, parent: Element | None, hidden: bool):
        self.name, self.parent, self.hidden, self.points = name, parent, hidden, 0.0

    def within(self, other: Element) -> bool:
        at = self
        while at is not None and at is not other:
            at = at.parent
        return at is other


def _is_furniture(name: str, attributes: str) -> bool:
    if name in HIDDEN or name in ASIDE:
        return True
    if name in ("html", "body", "article", "main") or not attributes:
        return False
    if _UNSEEN.search(attributes):
        return True
    names = (re.split(r"[-_]+", name) for marks in _MARKS.findall(attributes) for name in "".join(marks).lower().split())
    return any(FURNITURE & set(words) and set(words) <= FURNITURE | PLACES for words in names)


def text_blocks(html: str) -> list[tuple[Element, str, float]]:
    """The visible blocks of text in page order: container, text and share of link text."""
    root = Element("html", None, False)
    blocks, at, parts, linked, links, position = [], root, [], 0, 0, 0
    muted = []  # the open inline element that is furniture, with those of its name inside it

    def end_block() -> None:
        nonlocal linked
        muted.clear()
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((at, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while position < len(html):
        token = _TOKEN.match(html, position)
        position = token.end()
        name = token[2]
        if name is None:
            text = token[0]
            if not at.hidden and not muted and not text.startswith(("<!", "<?")):
                text = unescape(text)
                parts.append(text)
                linked += len(text) * (links > 0)
            continue
        name = name.lower()
        if name in INLINE:
            if token[1] and muted and name == muted[-1]:
                muted.pop()
            elif not token[1] and name not in VOID and (name in muted if muted else _is_furniture(name, token[3])):
                muted.append(name)
            links = max(0, links + (-1 if token[1] else 1)) if name == "a" else links
            if name == "br":
                parts.append(" ")
            continue
        end_block()
        if token[1]:
            open_one = at
            while open_one is not None and open_one.name != name:
                open_one = open_one.parent
            if open_one is not None and open_one.parent is not None:
                at, links = open_one.parent, 0
            continue
        if at.name == "p":
            at = at.parent
        while at.name in ENDS.get(name, ()) and at.parent is not None:
            at = at.parent
        if name not in VOID and not token[0].endswith("/>"):
            hidden = at.hidden or _is_furniture(name, token[3])
            if name in _RAW_END:
                close = _RAW_END[name].search(html, position)
                position = close.end() if close else len(html)
            elif name not in ("html", "body"):
                at = Element(name, at, hidden)
    end_block()
    return blocks


def _parts_beside(blocks: list[tuple[Element, str, float]], best: Element, region: Element | None) -> list[str]:
    """The texts in ``best``, and of the parts beside it and its ancestors those that belong to the
    text: within ``region`` (a main element) all that are not mostly links, on a page without
    one also only those with points or a form that speak for them."""
    around, at = set(), best.parent
    while at is not None:
        around.add(at)
        at = at.parent
    parts, chars, linked, headed, heading = [], Counter(), Counter(), set(), None
    for number, (holder, text, link_share) in enumerate(blocks):
        at = holder
        while at is not best and at not in around and at.parent not in around:
            at = at.parent
        # Text that stands directly in an element around the best one is a part of its own.
        part = number if at in around else at
        if heading is not None and part is not heading and part not in chars:
            headed.add(part)
        heading = part if isinstance(part, Element) and re.fullmatch("h[1-6]", part.name) else heading if part in headed and part in chars else None
        parts.append(part)
        chars[part] += len(text)
        linked[part] += len(text) * link_share

    def belongs(part: Element | int) -> bool:
        if part is best:
            return True
        if 2 * linked[part] > chars[part]:
            return False
        return bool(region or isinstance(part, int) or part.name in PROSE or part in headed or part.points >= 0.2 * best.points)

    return [text for part, (holder, text, _) in zip(parts, blocks) if (region is None or holder.within(region)) and belongs(part)]


def main_text(html: str | None) -> str:
    """The text of the article in ``html``, one block a line; empty if there is none."""
    blocks, holders = text_blocks(html or ""), {}
    for holder, text, link_share in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - link_share)
        at, share = (holder.parent if holder.name == "p" or re.fullmatch(r"h[1-6]", holder.name) else holder) or holder, 1.0
        while at is not None:
            at.points += points * share
            holders[id(at)] = at
            at, share = at.parent, share / 2
    if not holders:
        return ""
    best = at = max(holders.values(), key=lambda x: x.points)
    inside = {}
    while at is not None:
        inside[at.name] = at
        at = at.parent
    if "main" in inside or "article" not in inside:
        return "\n".join(_parts_beside(blocks, best, inside.get("main")))
    article = inside["article"]
    kept = [article] + [x for x in holders.values() if x.parent is article.parent and x is not article
                        and x.name == "article" and x.points >= 0.2 * article.points]
    return "\n".join(text for holder, text, _ in blocks if any(holder.within(x) for x in kept))


def extract(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every page with ``text``, the article in ``html``, and
    ``n_chars``. A page that is null, or has no article, has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in slices(batches, "_html"):
            texts = [main_text(html) for html in rows.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*keep, "text", "n_chars"])

    fields = pages.select(*keep).schema.simpleString()[len("struct<"):-1]
    return map_arrow(pages.select(*keep, F.col("html").alias("_html")), run, f"{fields}, text string, n_chars long")
