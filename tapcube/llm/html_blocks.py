"""Text blocks of a web page in page order, each with the elements around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|textarea|iframe|svg|title|select"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>|"  # a drawing closed at once has no content
    rf"<({_SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds, unless one of the last kind lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
#: Elements around a block that are looked at, from the inside out.
DEPTH = 8


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: int  # characters inside links


def _element(name: str, attributes: str) -> str:
    """The element's name followed by its class, id and role names."""
    if "=" not in attributes:
        return name
    return " ".join([name, *(a or b or c for a, b, c in _NAMES.findall(attributes))])


def blocks(page: str | None) -> list[Block]:
    """Splits a page at its block elements.

    Character references are decoded and white space becomes single spaces;
    blocks without text are left out.  Missing end tags, stray ones and
    unfinished markup are tolerated.
    """
    page = page or ""
    out: list[Block] = []
    names: list[str] = []
    elements: list[str] = []
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(text, tuple(elements[: -DEPTH - 1 : -1]), min(linked, len(text))))
        parts.clear()
        linked = 0

    def cut(length: int) -> None:
        nonlocal links
        links -= names[length:].count("a")
        del names[length:], elements[length:]

    for match in _TOKEN.finditer(page):
        if match.start() > at:
            text = html.unescape(page[at : match.start()])
            parts.append(text)
            linked += len(text) if links else 0
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            flush()
        elif name == "br":
            parts.append(" ")
        if match[2]:
            window = names[-200:]
            if name in window:
                cut(len(names) - 1 - window[::-1].index(name))
            continue
        if name not in _INLINE and "p" in names[-20:]:
            # a paragraph ends where any other block starts
            cut(len(names) - 1 - names[::-1].index("p"))
        if name in _ENDS:
            ended, barrier = _ENDS[name]
            for back, other in enumerate(reversed(names[-50:]), 1):
                if other in barrier:
                    break
                if other in ended:
                    cut(len(names) - back)
                    break
        if name not in _EMPTY and not match[4].endswith("/"):
            names.append(name)
            elements.append(_element(name, match[4]))
            links += name == "a"
    parts.append(html.unescape(page[at:]))
    flush()
    return out
