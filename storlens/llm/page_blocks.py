"""Text blocks of a web page with the elements that hold them.

A block is the text between two block-level tags. Every block knows its tag
path: the names of its open elements and the words of their classes and ids.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements whose content is no text of the page. One that closes itself has none, and the page goes on behind it.
HIDDEN = "script|style|title|textarea|noscript|template|iframe|object|svg|math|select|datalist|canvas|audio|video"
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that starts ends an open element of these, unless one of the second set lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])(?:/>|[^>]*(?<=[\s\"'])/>|[^>]*>.*?(?:</\1\s*>|\Z))|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int
    """How many characters of the text stand in links."""


def name_words(attributes: str) -> tuple[str, ...]:
    """The words of an element's class, id and role, in lower case."""
    values = " ".join("".join(found) for found in _NAMED.findall(attributes)) if "=" in attributes else ""
    return tuple(word.lower() for word in _WORD.findall(values))


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, character references decoded and white space made single."""
    page, found = html or "", []
    open_elements: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if not pieces:
            return
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(tuple(word for _, words in open_elements for word in words), text, linked))
        pieces.clear()
        linked = 0

    def close(names: set[str], walls: set[str] | frozenset[str]) -> None:
        for at in range(len(open_elements) - 1, -1, -1):
            if open_elements[at][0] in names:
                del open_elements[at:]
                return
            if open_elements[at][0] in walls:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            pieces.append(text)
            if any(name == "a" for name, _ in open_elements[-4:]):
                linked += len(text.strip())

    at = 0
    for markup in _MARKUP.finditer(page):
        add(page[at : markup.start()])
        at = markup.end()
        name = (markup[3] or "").lower()
        if not name:
            if markup[1]:
                pieces.append(" ")
            continue
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                close({"a"}, frozenset())
                if not markup[2]:
                    open_elements.append(("a", ("a", *name_words(markup[4]))))
            continue
        end_block()
        if markup[2]:
            close({name}, frozenset())
            continue
        close({"p"}, frozenset({"td", "th", "li", "button"}))
        if name in CLOSES:
            close(*CLOSES[name])
        if name not in VOID:
            open_elements.append((name, (name, *name_words(markup[4]))))
    add(page[at:])
    end_block()
    return found
