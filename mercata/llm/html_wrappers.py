"""Extract the main text of web pages with wrappers inferred from the pages of each host.

The pages of a host are aligned one after another into a wrapper, a regular expression
without unions over block elements. Where a page and the wrapper disagree, the element that
only one of them has becomes optional; elements that come again, or in another order, form
a repeated group; texts become slots. Each slot gathers how much text it held, how much of
that in links, and whether it was always the same. That tells the article's slots from
menus, notices and other parts that come with the site, and so the main text of each page.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from mercata.llm.html_blocks import (ASIDE_WORDS, END, LAYOUT_WORDS, MAIN_WORDS, START, TEXT,
                                     blocks)
from mercata.llm.rows import slices, stored

#: The symbol of a text.
SLOT = "#"
#: Elements that never hold main text, and those that may hold a whole article.
ASIDE = frozenset("aside button dialog footer head menu nav option search select".split())
CONTAINERS = frozenset("body center div form html section table tbody td tr".split())
#: A text that is the same in at least so many places, and in all of its slot, is part of the site.
SAME = 10

#: Hosts whose wrappers a task keeps before it hands them on.
_HELD = 1_000


class Part:
    """One element of a wrapper, or a text slot, with what was seen of it."""

    def __init__(self):
        self.seen = 0  # occurrences
        self.order: list[list[str]] = []  # groups of symbols, in order; several form a repeated one
        self.parts: dict[str, Part] = {}
        self.within: dict[str, int] = {}  # occurrences of this part that have the symbol
        self.repeated: set[str] = set()
        self.chars = self.linked = 0
        self.low = self.high = ""  # smallest and largest hash of a slot's texts
        self._known: set[tuple[str, ...]] = set()

    def part(self, symbol: str) -> Part:
        found = self.parts.get(symbol)
        if found is None:
            found = self.parts[symbol] = Part()
        return found

    def add_text(self, text: str, linked: int) -> None:
        number = xxh64_hexdigest(text.encode("utf-8", "replace"))
        self.low = min(self.low, number) if self.seen else number
        self.high = max(self.high, number)
        self.seen += 1
        self.chars += len(text)
        self.linked += linked

    def add_content(self, symbols: list[str]) -> None:
        """Align one more occurrence, whose elements and texts are ``symbols``."""
        self.seen += 1
        distinct = dict.fromkeys(symbols)
        for symbol in distinct:
            self.within[symbol] = self.within.get(symbol, 0) + 1
        if len(distinct) < len(symbols):
            self.repeated |= {s for s, n in Counter(symbols).items() if n > 1}
        content = tuple(symbol for symbol, _ in groupby(symbols))
        if content not in self._known:
            if len(self._known) < 100:
                self._known.add(content)
            self.order = align(self.order, folded([[s] for s in content]))

    def merge(self, other: Part) -> None:
        """Align a wrapper that was inferred from other pages."""
        if other.chars:
            self.low = min(self.low, other.low) if self.chars else other.low
            self.high = max(self.high, other.high)
        self.seen += other.seen
        self.chars += other.chars
        self.linked += other.linked
        self.order = align(self.order, other.order)
        self.repeated |= other.repeated
        for symbol, n in other.within.items():
            self.within[symbol] = self.within.get(symbol, 0) + n
        for symbol, part in other.parts.items():
            self.part(symbol).merge(part)

    def dump(self) -> list:
        return [self.seen, self.order, self.within, sorted(self.repeated), self.chars, self.linked,
                self.low, self.high, {s: p.dump() for s, p in self.parts.items()}]

    @classmethod
    def load(cls, data: list) -> Part:
        part = cls()
        (part.seen, part.order, part.within, repeated, part.chars, part.linked, part.low, part.high,
         parts) = data
        part.repeated = set(repeated)
        part.parts = {s: cls.load(p) for s, p in parts.items()}
        return part

    def expression(self) -> str:
        """The content as a regular expression: ``?`` optional, ``+`` repeated, ``*`` both."""
        groups = []
        for group in self.order:
            written = []
            for symbol in group:
                inner = self.parts[symbol].expression() if symbol in self.parts else ""
                optional = self.within[symbol] < self.seen or len(group) > 1
                again = symbol in self.repeated and len(group) == 1
                written.append(symbol + (f"({inner})" if inner else "")
                               + {(0, 0): "", (1, 0): "?", (0, 1): "+", (1, 1): "*"}[optional, again])
            groups.append(" ".join(written) if len(group) == 1 else f"({' '.join(written)})+")
        return " ".join(groups)


def folded(groups: list[list[str]]) -> list[list[str]]:
    """Groups in which no symbol occurs twice: what lies between two of a kind is one group."""
    out: list[list[str]] = []
    for group in groups:
        again = next((i for i, g in enumerate(out) if not set(g).isdisjoint(group)), len(out))
        out[again:] = [list(dict.fromkeys(s for g in [*out[again:], group] for s in g))]
    return out


def align(a: list[list[str]], b: list[list[str]]) -> list[list[str]]:
    """One sequence of groups that covers two."""
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        later_a, later_b = ({s for g in rest for s in g} for rest in (a[i:], b[j:]))
        if later_b.isdisjoint(a[i]):  # only in a: optional
            out.append(a[i])
            i += 1
        elif later_a.isdisjoint(b[j]):
            out.append(b[j])
            j += 1
        else:  # in both, here or in another order: one place, or a repeated group
            out.append(list(dict.fromkeys([*a[i], *b[j]])))
            i, j = i + 1, j + 1
    return folded(out + a[i:] + b[j:])


def add_page(wrapper: Part, page: str) -> None:
    """Align the element stream of one page with a host's wrapper."""
    stack = [(wrapper, [])]
    for kind, value, linked in blocks(page):
        part, content = stack[-1]
        if kind == START:
            content.append(value)
            stack.append((part.part(value), []))
        elif kind == TEXT:
            content.append(SLOT)
            part.part(SLOT).add_text(value, linked)
        else:
            stack.pop()
            part.add_content(content)
    wrapper.add_content(stack[0][1])


def _is_aside(symbol: str, part: Part, in_article: bool) -> bool:
    name, *words = symbol.split(".")
    if name in ASIDE or "hidden" in words:
        return True
    if name == "header" or (name == "div" and "header" in words):
        return not in_article and not _holds(part, {"article", "main"})
    if name == "form" or (name != "body" and name != "html" and ASIDE_WORDS.intersection(words)
                          and LAYOUT_WORDS.isdisjoint(words)):
        return not _holds(part, {"h1", "main"})
    return False


def _holds(part: Part, names: set[str]) -> bool:
    return any(symbol.split(".")[0] in names or _holds(inner, names)
               for symbol, inner in part.parts.items())


def main_slots(wrapper: Part) -> dict[str, int]:
    """The text slots of a host's pages by path: 2 for main text, 1 for what may stand in for it.

    Main text is what lies in article elements, else in main ones, else in the innermost
    container that has most of the text outside links. Parts for other purposes are left
    out, and so are texts that never change. Pages without any main text, because they are
    made in another way than the rest, give the texts of their other slots.
    """
    slots: list[tuple[str, Part, bool, bool]] = []

    def visit(part: Part, path: str, in_article: bool, in_main: bool) -> int:
        """Collect the slots below a part; returns their characters outside links."""
        total = 0
        for symbol, inner in part.parts.items():
            if symbol == SLOT:
                heading = path.rpartition("/")[2][:1] == "h" and path[-1:].isdigit()
                if inner.seen < SAME or inner.low != inner.high or heading:
                    slots.append((path, inner, in_article, in_main))
                    total += inner.chars - inner.linked
            elif not _is_aside(symbol, inner, in_article or in_main):
                name, *words = symbol.split(".")
                below = f"{path}/{symbol}"
                weights[below] = visit(
                    inner, below, in_article or name == "article" or "articlebody" in words,
                    in_main or name == "main" or not MAIN_WORDS.isdisjoint(words))
                total += weights[below]
        return total

    weights: dict[str, int] = {}
    weights[""] = visit(wrapper, "", False, False)
    for place in (2, 3):
        if any(slot[place] for slot in slots):
            return {path: 2 if flags[place - 2] else 1 for path, _, *flags in slots}

    part, path = wrapper, ""
    while True:
        inner = [(s, p) for s, p in part.parts.items()
                 if s.split(".")[0] in CONTAINERS and 5 * weights.get(f"{path}/{s}", 0)
                 >= 4 * weights[path] > 0 and (_holds(p, {"h1"}) or not _holds(part, {"h1"}))]
        if not inner:
            break
        path, part = f"{path}/{inner[0][0]}", inner[0][1]
    return {slot: 2 if f"{slot}/".startswith(f"{path}/") and 2 * p.linked < p.chars else 1
            for slot, p, *_ in slots}


def main_text(page: str, slots: dict[str, int]) -> str:
    """The texts of a page in its host's main slots, joined by spaces."""
    found: dict[int, list[str]] = {1: [], 2: []}
    paths = [""]
    for kind, value, _ in blocks(page):
        if kind == START:
            paths.append(f"{paths[-1]}/{value}")
        elif kind == END:
            paths.pop()
        elif paths[-1] in slots:
            found[slots[paths[-1]]].append(value)
    return " ".join(found[2] or found[1])


def _merged(wrappers: DataFrame, *keys: str) -> DataFrame:
    """One wrapper for each value of ``keys``, merged from a sorted stream of them."""
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array([host]), pa.array([json.dumps(wrapper.dump())])],
                                   names=["host", "wrapper"])

        current, host, wrapper = None, None, None
        for batch in slices(batches, 1 << 20):
            for row in batch.to_pylist():
                key = [row[k] for k in keys]
                if key != current:
                    if current:
                        yield out()
                    current, host, wrapper = key, row["host"], Part()
                wrapper.merge(Part.load(json.loads(row["wrapper"])))
        if current:
            yield out()

    return (wrappers.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(merge, "host string, wrapper string"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for every host of ``pages`` (columns ``host`` and ``html``).

    ``wrapper`` is JSON for :meth:`Part.load`. Each task aligns the pages that it reads; a
    host's wrappers are then merged in two steps, so that no task meets those of all tasks.
    """
    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Part] = {}

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(held, pa.string()), pa.array(
                [json.dumps(w.dump()) for w in held.values()], pa.string())],
                names=["host", "wrapper"])
            held.clear()
            return batch

        for batch in slices(batches):
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                if host not in held:
                    held[host] = Part()
                add_page(held[host], page)
            if len(held) >= _HELD:
                yield flush()
        if held:
            yield flush()

    learnt = pages.select("host", "html").mapInArrow(learn, "host string, wrapper string")
    shares = learnt.withColumn("share", F.spark_partition_id() % 64)
    return _merged(_merged(shares, "host", "share"), "host")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    ``text`` holds the article's texts in page order, joined by single spaces: without
    menus, headers, footers, sidebars, notices, adverts, forms, comments and scripts. It is
    empty for a page without text, and for NULL ``html``. ``n_chars`` counts code points.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. The host is
    taken from ``url``; pages without one share a wrapper. Repeated rows each get a row.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")),
                                    r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", host.alias("host"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            slots = [json.dumps(main_slots(Part.load(json.loads(wrapper))))
                     for wrapper in batch["wrapper"].to_pylist()]
            yield pa.record_batch([batch["host"], pa.array(slots, pa.string())],
                                  names=["host", "slots"])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[str, int]] = {}
        for batch in slices(batches):
            texts = []
            for page, slots in zip(batch["html"].to_pylist(), batch["slots"].to_pylist()):
                if slots not in known:
                    if len(known) >= _HELD:
                        known.clear()
                    known[slots] = json.loads(slots)
                texts.append(main_text(page, known[slots]))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    slots = stored(infer_wrappers(pages).mapInArrow(choose, "host string, slots string"),
                   "page-slots")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.join(slots, "host").select("page_id", "url", "html", "slots")
            .mapInArrow(extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
