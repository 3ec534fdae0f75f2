"""Read HTML as a stream of block elements and their texts."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

#: Elements that set their text apart from what stands around them.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol option p pre search section select summary table tbody td tfoot th thead tr "
    "ul".split())

#: Open elements that a new one ends, and the elements that they are not looked for beyond.
_ENDS = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

#: Words of class, id and role attributes that tell what an element is for.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising advertorial banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer gdpr hidden masthead menu modal nav navbar "
    "navigation newsletter notice overlay pagination popup promo promoted promotion recommended "
    "related replies reply respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe toolbar".split())
MAIN_WORDS = frozenset("article articlebody main".split())
LAYOUT_WORDS = frozenset("container has layout no page with without wrapper".split())
_TELLING = ASIDE_WORDS | MAIN_WORDS | LAYOUT_WORDS | {"header"}

#: Comments, and elements whose content is not text of the page.
_OUT = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|object|svg|math"
    r"|canvas|audio|video)\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))", re.I | re.S)
_TOKENS = re.compile(
    r"<(/?)([a-z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>|([^<]+|<)",
    re.I | re.S)
_ATTRIBUTES = re.compile(
    r"\b(class|id|role|itemprop|aria-hidden|hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?",
    re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements nested deeper than this count as part of the one around them.
DEPTH = 60

START, TEXT, END = range(3)


@lru_cache(1 << 14)
def _symbol(name: str, attributes: str) -> str:
    """An element's name with the telling words of its attributes."""
    words = set()
    for key, value in _ATTRIBUTES.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "style":
            hidden = re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I)
            words |= {"hidden"} if hidden else set()
        elif key in ("hidden", "aria-hidden"):
            words |= {"hidden"} if value.lower() != "false" else set()
        else:
            words |= {w.lower() for w in _WORDS.findall(value)} | {value.lower()}
    return ".".join([name, *sorted(words & _TELLING)])


def blocks(page: str) -> Iterator[tuple[int, str, int]]:
    """(START, symbol, 0), (TEXT, text, characters in links) and (END, "", 0) in page order.

    Every start has its end: missing end tags are put in and stray ones are left out. A text
    is all that stands between two tags of block elements, with character references decoded
    and white space turned into single spaces; inline elements do not part it.
    """
    open_: list[str] = []
    text: list[str] = []
    linked, in_link = 0, False

    def flush() -> Iterator[tuple[int, str, int]]:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined:
                yield TEXT, joined, min(linked, len(joined))

    def close(down_to: int) -> Iterator[tuple[int, str, int]]:
        for depth in range(len(open_), down_to, -1):
            if depth <= DEPTH:
                yield END, "", 0
        del open_[down_to:]

    for end, name, attributes, chars in _TOKENS.findall(_OUT.sub("", page)):
        if chars:
            text.append(chars)
            if in_link:
                linked += len(chars)
            continue
        name = name.lower()
        if name not in BLOCKS:
            if name == "a":
                in_link = not end
            elif name == "br":
                text.append(" ")
            continue
        yield from flush()
        linked = 0
        if end:
            if name in open_:
                yield from close(len(open_) - 1 - open_[::-1].index(name))
            continue
        ended, bounds = _ENDS.get(name, ({"p"}, {"td", "th", "li", "div"}))
        for i in range(len(open_) - 1, -1, -1):
            if open_[i] in ended:
                yield from close(i)
                break
            if open_[i] in bounds:
                break
        if name != "hr":
            open_.append(name)
            if len(open_) <= DEPTH:
                yield START, _symbol(name, attributes), 0
    yield from flush()
    yield from close(0)
