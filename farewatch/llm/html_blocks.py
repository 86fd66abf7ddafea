"""Text blocks of HTML pages in reading order, with the elements they lie in."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
_SILENT = frozenset("script style title noscript template".split())
#: Elements that end where another of the list begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
#: Elements that such an end does not reach beyond.
_HOLDS = frozenset("ul ol dl table select".split())
_NAME = re.compile(r"[a-z]+", re.IGNORECASE)


class Block(NamedTuple):
    """White space in ``text`` is single spaces.

    ``path`` has the names of the elements around it, without inline ones, and
    after a dot the words of their classes, ids and roles.
    """

    text: str
    path: frozenset[str]
    linked: float


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.count: dict[str, int] = {}
        self.parts: list[str] = []
        self.path: frozenset[str] = frozenset()
        self.in_links = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.path, min(1.0, self.in_links / len(text))))
            self.parts, self.in_links = [], 0

    def pop(self) -> str:
        tag, _ = self.open.pop()
        self.count[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
            if self.count.get("p"):
                while self.pop() != "p":
                    pass
            for place in range(len(self.open) - 1, 0, -1) if tag in _ENDS else ():
                if self.open[place][0] in _HOLDS:
                    break
                if self.open[place][0] in _ENDS[tag]:
                    while len(self.open) > place:
                        self.pop()
        if tag in _VOID:
            return
        names = set() if tag in _INLINE else {tag}
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names.update("." + name.lower() for name in _NAME.findall(value))
        around = self.open[-1][1]
        self.open.append((tag, around if names <= around else around | names))
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        if self.count.get(tag):
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] in _SILENT:
            return
        if not self.parts:
            self.path = self.open[-1][1]
        self.parts.append(data)
        if self.count.get("a"):
            self.in_links += len(data)


def blocks_of(html: str | None) -> list[Block]:
    """All text blocks of a page; inline elements don't end a block, line breaks and other elements do."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
