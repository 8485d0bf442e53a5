"""Main text of web pages, with wrappers learned from pages of the same host.

A page is read as a row of text blocks, each with the path of elements it is in.
The pages of a host are aligned one after another into a wrapper, a regular
expression without alternatives: a block that some pages lack becomes optional,
one that comes several times in a row becomes repeated, and one whose text
differs becomes a slot. The wrapper then says which blocks hold the main text: text
that never changes belongs to the template only if several pages have it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from difflib import SequenceMatcher
from functools import reduce
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

#: Elements whose content is never text of the page.
SILENT = ["script", "style", "noscript", "template", "svg", "iframe", "object", "title", "textarea"]
#: Elements whose end is often left out, and which tell nothing about their text.
FRAME = ["html", "head", "body"]
#: Elements that are part of a line of text.
INLINE = ["a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "math", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"]
#: Elements that end when the next of their kind begins, so their end may be missing.
LOOSE = ["p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "option", "hr", "meta", "link",
         "input", "source", "col", "base", "embed", "area", "track", "param"]
#: Elements around a page's text, and words in class, id or role that mark such parts.
AROUND = ["nav", "footer", "aside", "form", "button", "select", "dialog", "menu"]
AROUND_WORDS = ["ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
                "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
                "sponsor", "sponsored", "subscribe", "toolbar"]
MAIN = ["article", "main"]
#: Different pages that make a constant text part of the template, if not all pages have it.
SEVERAL = 3
#: Most items of a repeated group; longer rows of items stay as they are.
LONGEST_GROUP = 16

_PART = re.compile(
    rf"(?is)<!--.*?(?:-->|\Z)|<({'|'.join(SILENT)})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?][^>]*>")
_NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


def _role(tag: str, attributes: str, path: tuple[str, ...]) -> str:
    """Name of an element in a path: what it is to the page, if that is known. Within
    the main text only whole names mark other parts, as styles have names of several words."""
    inside = bool(set(path) & set(MAIN))
    words = {w for m in _NAMES.findall(attributes) for w in re.split(r"\s+" if inside else r"[^a-z0-9]+", "".join(m).lower())}
    if tag in AROUND or tag == "header" and not inside:
        return "around"
    if words & set(AROUND_WORDS) and tag not in MAIN:
        return "named around"
    return tag if tag in MAIN or "main" not in words else "main"


def blocks(html: str) -> list[tuple[str, str]]:
    """(path, text) of every block of text of a page, in order."""
    found: list[tuple[str, str]] = []
    open_: list[tuple[str, str]] = []  # element and role
    texts: list[str] = []
    loose, at = "", 0

    def close() -> None:
        text = " ".join(unescape("".join(texts)).split())
        if text:
            found.append(("/".join([*(r for _, r in open_), loose]), text))
        texts.clear()

    for part in _PART.finditer(html):
        texts.append(html[at:part.start()])
        at = part.end()
        ends, tag = part[2], (part[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                texts.append(" ")
            continue
        close()
        if tag in FRAME:
            loose = ""
        elif tag in LOOSE:
            loose = "" if ends else tag
        elif not ends:
            if not part[4].rstrip().endswith("/"):
                open_.append((tag, _role(tag, part[4], tuple(r for _, r in open_))))
            loose = ""
        elif any(t == tag for t, _ in open_):
            while open_.pop()[0] != tag:
                pass
            loose = ""
    texts.append(html[at:])
    close()
    return found


@dataclass
class Item:
    """An element of a wrapper: blocks at a path. text: hash of their text if it is
    always the same, else -1 for a slot. repeated: how many items, this one among them,
    come again and again together; 0 if it doesn't repeat. pages: hashes of up to SEVERAL different pages
    that have it, so copies of a page count once."""

    path: str
    text: int
    optional: bool = False
    repeated: int = 0
    pages: tuple[int, ...] = ()

    def of_template(self) -> bool:
        return self.text >= 0 and (len(self.pages) >= SEVERAL or len(self.pages) > 1 and not self.optional)


def _hash(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def _both(a: tuple[int, ...], b: tuple[int, ...]) -> tuple[int, ...]:
    return a if len(a) == SEVERAL or a == b else tuple(sorted({*a, *b})[:SEVERAL])


def _merge(a: Item, b: Item, repeated: int, optional: bool) -> Item:
    return Item(a.path, a.text if a.text == b.text else -1, optional, repeated, _both(a.pages, b.pages))


def fold(items: list[Item]) -> list[Item]:
    """Turn items that come several times in a row into one repeated item, then rows of
    two items into a repeated group, and so on: h3 p p h3 p becomes (h3 p+)+."""
    for size in range(1, LONGEST_GROUP + 1):
        folded: list[Item] = []
        alike = 0  # items up to here that are like those `size` before them
        for item in items:
            folded.append(item)
            alike = alike + 1 if len(folded) > size and folded[-1 - size].path == item.path else 0
            if alike == size:
                folded[-2 * size:] = [_merge(x, y, x.repeated or y.repeated or size, x.optional and y.optional)
                                      for x, y in zip(folded[-2 * size:-size], folded[-size:])]
                alike = 0
        items = folded
    return items


def page_wrapper(html: str) -> list[Item]:
    """The wrapper that fits a single page. Repeated texts are slots."""
    page = (_hash(html),)
    items = fold([Item(path, _hash(text), pages=page) for path, text in blocks(html)])
    return [Item(x.path, -1 if x.repeated else x.text, x.optional, x.repeated, x.pages) for x in items]


def align(a: list[Item], b: list[Item]) -> list[Item]:
    """The wrapper that fits all that either of two wrappers fits."""
    merged: list[Item] = []
    matcher = SequenceMatcher(None, [x.path for x in a], [x.path for x in b], autojunk=False)
    for step, a1, a2, b1, b2 in matcher.get_opcodes():
        if step == "equal":
            merged += [_merge(x, y, x.repeated or y.repeated, x.optional or y.optional) for x, y in zip(a[a1:a2], b[b1:b2])]
        else:
            merged += [Item(x.path, x.text, True, x.repeated, x.pages) for x in (*a[a1:a2], *b[b1:b2])]
    return fold(merged)


def main_blocks(wrapper: list[Item]) -> set[str | tuple[str, int]]:
    """Paths of a wrapper that hold the main text: those in an article or main element
    if there is one, else the slots, and single texts (path and hash) that aren't of the
    template; or all paths if there are none of these. Never those around the text."""
    inner = [x for x in wrapper if not {"around", "named around"} & set(x.path.split("/"))]
    marked = [x for x in inner if set(x.path.split("/")) & set(MAIN)]
    own = {x.path if x.text < 0 else (x.path, x.text) for x in inner if not x.of_template()}
    return {x.path for x in marked} or own or {x.path for x in inner}


def page_text(html: str, main: set[str | tuple[str, int]]) -> str:
    """Text of a page's main blocks, a line for each. A page that has none of them is
    judged by a wrapper of its own; before it is left without text, names of classes
    and the like count for nothing."""
    own = blocks(html)
    kept = [text for path, text in own if path in main or (path, _hash(text)) in main]
    if not kept:
        main = main_blocks([Item(path, -1) for path, _ in own])
        kept = [text for path, text in own if path in main] \
            or [text for path, text in own if "around" not in path.split("/")]
    return "\n".join(kept)


def _rows(found: dict[str, list[Item]]) -> pd.DataFrame:
    return pd.DataFrame({"host": list(found), "wrapper": [json.dumps([astuple(i) for i in own]) for own in found.values()]},
                        dtype="object")


def _items(wrapper: str) -> list[Item]:
    return [Item(*values, tuple(pages)) for *values, pages in json.loads(wrapper)]


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): the wrapper of each host as JSON, from all its pages.

    Each task aligns its own pages first, so few wrappers meet for any host.
    """
    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[Item]] = {}
        for rows in batches:
            for host, html in zip(rows.host, rows.html):
                new = page_wrapper(html)
                if new:
                    found[host] = align(found[host], new) if host in found else new
        yield _rows(found)

    def together(host: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _rows({host[0]: reduce(align, map(_items, sorted(rows.wrapper)))})

    return pages.select("host", "html").mapInPandas(own, "host string, wrapper string") \
        .groupBy("host").applyInPandas(together, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page: the main text, a line for each block.

    White space within a block becomes one space, character references are
    decoded. A null or empty html gives an empty text. Pages without a url form
    a host of their own. Repeated rows come out as often as they came in.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hosts in batches:
            yield pd.DataFrame({"host": hosts.host, "main": [
                json.dumps(sorted(main_blocks(_items(w)), key=str)) for w in hosts.wrapper]}, dtype="object")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str | None, set[str | tuple[str, int]]] = {None: set()}
        for part in batches:
            texts = []
            for html, main in zip(part.html, part.main):
                if main not in known:
                    known[main] = {x if isinstance(x, str) else tuple(x) for x in json.loads(main)}
                texts.append(page_text(html, known[main]))
            yield pd.DataFrame({"page_id": part.page_id, "url": part.url, "text": texts})

    # As a table of known size, the chosen paths reach the pages by broadcast while they are few.
    main = cut_lineage(learn_wrappers(rows).mapInPandas(choose, "host string, main string"), "page-wrappers")
    return rows.join(main, "host", "left").mapInPandas(read, "page_id long, url string, text string")
