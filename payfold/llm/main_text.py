"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of the page becomes a line. Menus, headers, footers,
sidebars, notices, adverts, forms and reader comments leave empty lines, as do blocks outside
the article if the page marks one. The characters outside links are summed over sliding windows
of lines: the main text begins where the sums surge and ends where they dive. Short lines beside
it stay if they share its box (a div or a table cell) or read on from it, such as a heading or a
last sentence; boxes of other short lines fall out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payfold.llm.words import slices

WINDOW = 4
# Characters in a window at which text surges.
SURGE = 80

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"']+)*)>?""",
                  re.DOTALL)
_HINTS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

# Elements whose content is not text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select"}
# Elements around the main text.
AROUND = {"nav", "footer", "aside", "menu", "dialog", "button"}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end an open paragraph.
ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "header", "hr", "li", "main", "menu", "nav", "ol",
          "p", "pre", "section", "table", "ul", *HEADINGS}
CELLS = ("td", "th")
ROWS = {"tr", "tbody", "thead", "tfoot", *CELLS}
# Elements that end at the next of their kind, and the elements that they do not end across.
SIBLINGS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "td": (CELLS, ("table",)), "th": (CELLS, ("table",)), "tr": (("tr",), ("table",))}
# Words that name something other than the main text. A class, id or role counts if it has one of them
# and no others than these and words for the place or shape of a part.
_WORD = (r"(?:ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|banner|cookies?|consent|notices?|alert|popup|modal|"
         r"newsletter|subscribe|comments?|replies|disqus|sidebar|side-bar|complementary|nav[^\W_]*|menu[^\W_]*|"
         r"breadcrumbs?|footer|header|masthead|contentinfo|search|share|sharing|social|related|login|signup)")
_SHAPE = (r"(?:site|page|global|main|user|top|bottom|left|right|list|items?|slot|container|wrapper|wrap|box|bar|block|"
          r"area|unit|widget|panel|inner|outer|group|links?|[0-9]+)")
NAMES = re.compile(rf"(?:{_SHAPE}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_SHAPE}))*", re.IGNORECASE)
# Names that tell what a part holds. Others only tell its place, and a page may misuse them for its text.
TELLING = re.compile(r"comment|replies|disqus|\bads?\b|advert|sponsor|promo|cookie|consent|subscribe|newsletter", re.IGNORECASE)
# Names of elements whose articles are not the page's own, such as readers' comments.
OTHERS = re.compile(r"comment|replies|disqus|side-?bar|complementary|related|nav|footer|contentinfo", re.IGNORECASE)
# Elements that set parts of a page apart.
BOXES = {"div", "table", "form", "fieldset", "center", *CELLS}
_SENTENCE = re.compile(r"""[.!?…。！？]["'”’»)\]]*\Z""")
_OWNER = re.compile(r"©|\(c\)", re.IGNORECASE)
# Where a line lies: outside of articles, in one of the page's own, or in one among comments or the like.
OUTSIDE, OWN, OTHER = range(3)


class State(NamedTuple):
    """What holds for the text at one place of a page."""

    place: int = OUTSIDE
    noise: bool = False
    others: bool = False
    link: bool = False
    box: int = 0
    named: int = 0


class Line(NamedTuple):
    """A block of a page: its text, the characters outside links, and the elements it lies in."""

    text: str
    free: int
    place: int
    box: int
    heading: str


class Box(NamedTuple):
    """An element that sets a part of the page apart, with the number of lines before it."""

    name: str
    parent: int
    start: int


class Elements:
    """The open elements of a page; those without an end tag end as browsers end them."""

    def __init__(self):
        self.state = State()
        self.open: list[tuple[str, State]] = []
        self.at: dict[str, list[int]] = defaultdict(list)

    def _last(self, names: Iterable[str]) -> int:
        return max((self.at[n][-1] for n in names if self.at[n]), default=-1)

    def start(self, name: str, state: State) -> None:
        self.at[name].append(len(self.open))
        self.open.append((name, self.state))
        self.state = state

    def end(self, names: Iterable[str], within: Iterable[str]) -> None:
        """End the last open element of ``names`` and all in it, unless one of ``within`` is opened in it."""
        last = self._last(names)
        if last >= 0 and last >= self._last(within):
            while len(self.open) > last:
                name, self.state = self.open.pop()
                self.at[name].pop()

    def end_tag(self, name: str) -> None:
        self.end((name,), ("table",) if name in ROWS or name == "table" else ("table", *CELLS))

    def end_before(self, name: str) -> None:
        """End what the start of an element ends."""
        if name in ENDS_P:
            self.end(("p",), ("table", "button", *CELLS))
        if name in SIBLINGS:
            self.end(*SIBLINGS[name])


class Named(NamedTuple):
    """An element that is noise by its name alone: where it starts in the page, and the one around it."""

    at: int
    parent: int


def page_lines(html: str) -> tuple[list[Line], list[Box]]:
    """The page's blocks as lines, and its boxes; the first box is the page.

    Text that is not main text leaves an empty line. If next to nothing remains, elements that hold
    most of the page's text are no longer taken for noise by names such as ``related`` or ``search``.
    """
    lines, boxes, named, held = _lines(html, frozenset())
    if len(named) > 1 and sum(x.free for x in lines) < SURGE:
        for k in range(len(named) - 1, 0, -1):
            held[named[k].parent] += held[k]
        spared = frozenset(named[k].at for k in range(1, len(named)) if 2 * held[k] > held[0] and held[k] >= SURGE)
        if spared:
            return _lines(html, spared)[:2]
    return lines, boxes


def _lines(html: str, spared: frozenset[int]) -> tuple[list[Line], list[Box], list[Named], Counter]:
    """Lines and boxes of a page, the elements that are noise by name, and the characters outside
    links in each of these alone (the first stands for the page)."""
    lines, boxes, text, free = [], [Box("", 0, 0)], [], []
    named, held = [Named(0, 0)], Counter()
    elements, at = Elements(), 0

    def add(part: str) -> None:
        text.append(part)
        if not elements.state.link:
            free.append(part)

    def end_line() -> None:
        line = " ".join(unescape("".join(text)).split())
        own = line if len(free) == len(text) else " ".join(unescape("".join(free)).split())
        text.clear()
        free.clear()
        if line:
            state = elements.state
            held[state.named] += len(own)
            heading = next((n for n, _ in reversed(elements.open[-3:]) if n in HEADINGS), "")
            lines.append(Line("", 0, state.place, state.box, "") if state.noise else
                         Line(line, len(own), state.place, state.box, heading))

    while m := _TAG.search(html, at):
        add(html[at:m.start()])
        at = m.end()
        closing, name = m[1], (m[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_line()
        if name in RAW:
            at = at if closing else _after(html, name, at)
        elif name in VOID:
            if name == "br":
                add(" ")
            elif name == "hr":
                elements.end_before(name)
        elif closing:
            if elements.state.noise:
                end_line()
            elements.end_tag(name)
        elif name not in ROWS or elements.at["table"]:
            elements.end_before(name)
            names = _noise_names(name, m[3], elements.state) if m.start() not in spared else []
            state = _state(name, m[3], elements.state, bool(names))
            if names and not any(map(TELLING.search, names)):
                named.append(Named(m.start(), state.named))
                state = state._replace(named=len(named) - 1)
            if any(map(OTHERS.search, names)):
                state = state._replace(others=True)
            if state[:2] != elements.state[:2]:
                end_line()
            if name in BOXES:
                boxes.append(Box(name, state.box, len(lines)))
                state = state._replace(box=len(boxes) - 1)
            elements.start(name, state)
    add(html[at:])
    end_line()
    return lines, boxes, named, held


def _noise_names(name: str, attributes: str, around: State) -> list[str]:
    """The names of an element that stand for something other than the main text."""
    if "=" not in attributes or name in MAIN or name in ("html", "body"):
        return []
    names = [x for hint in _HINTS.findall(attributes) for x in "".join(hint).split() if NAMES.fullmatch(x)]
    if around.place or name in HEADINGS:
        # Articles have headers of their own.
        names = [x for x in names if x.lower() != "header"]
    return names


def _state(name: str, attributes: str, around: State, named: bool) -> State:
    """What holds in an element. Articles are never noise, whatever they or the elements around them are called."""
    if name in MAIN:
        return around._replace(place=OTHER if around.others else OWN, noise=False)
    if name in ("html", "body"):
        return around
    noise = named or name in AROUND or name == ("form" if around.place else "header")
    others = name in ("nav", "footer", "aside")
    return around._replace(noise=around.noise or noise, others=around.others or others,
                           link=around.link or name == "a" and "href" in attributes.lower())


def _after(html: str, name: str, at: int) -> int:
    """The position behind the element's end tag, or the page's end."""
    end = re.compile(rf"</{re.escape(name)}[^>]*>?", re.IGNORECASE).search(html, at)
    return end.end() if end else len(html)


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    lines, boxes = page_lines(html or "")
    found = {x.place for x in lines if x.text}
    outside = sum(len(x.text) for x in lines if x.place == OUTSIDE)
    place = OWN if OWN in found else OTHER if OTHER in found and outside < SURGE else OUTSIDE
    lines = [x if x.place == place else x._replace(text="", free=0) for x in lines]
    sums = np.convolve([x.free for x in lines] or [0], np.ones(WINDOW, np.int64))
    # A line lies between a surge and a dive if the windows that end and begin with it are full.
    full = (sums[:len(lines)] >= SURGE) & (sums[WINDOW - 1:][:len(lines)] >= SURGE)
    full &= np.array([bool(x.text) for x in lines], dtype=bool)
    keep = _with_short_lines(lines, boxes, full.tolist()) if full.any() else [True] * len(lines)
    return "\n".join(x.text for x, k in zip(lines, keep) if x.text and k)


def _with_short_lines(lines: list[Line], boxes: list[Box], full: list[bool]) -> list[bool]:
    """``full``, the lines between surges and dives, with the short lines that belong to them."""
    size = Counter(x.box for x in lines if x.text)
    first, last = {}, {}
    for i, line in enumerate(lines):
        if full[i]:
            # A div with a single line is a paragraph of the box around it.
            single = boxes[line.box].name == "div" and size[line.box] == 1
            for box in {line.box, boxes[line.box].parent} if single else {line.box}:
                first.setdefault(box, i)
                last[box] = i
    holds = {line.box for line, f in zip(lines, full) if f}
    around = set(holds)
    for i in range(len(boxes) - 1, 0, -1):
        if i in around:
            around.add(boxes[i].parent)
    # Boxes amid the text of a box around them, and tables without text, which are part of the box around them.
    amid, home = [False], [0]
    for i, (name, parent, start) in enumerate(boxes[1:], 1):
        amid.append(amid[parent] or first.get(parent, start) < start <= last[parent])
        data = name == "table" and i not in around or name in CELLS and home[parent] != parent
        home.append(home[parent] if data and home[parent] in holds else i)
    keep = [f or home[x.box] in holds or amid[x.box] or x.box in around and x.free > 0 for x, f in zip(lines, full)]

    runs = [list(run) for _, run in groupby((i for i, x in enumerate(lines) if x.text), lambda i: home[lines[i].box])]
    for order in (runs, runs[::-1]):
        beside = False
        for run in order:
            own = [lines[i] for i in run]
            reads_on = any(x.free and _SENTENCE.search(x.text) for x in own) and not any(
                _OWNER.search(x.text) for x in own)
            leads = order is not runs and (own[-1].heading or any(x.heading == "h1" for x in own))
            if beside and (reads_on or leads):
                for i in run:
                    keep[i] = True
            beside = keep[run[0 if order is not runs else -1]]
    return keep


def extract(pages: DataFrame, id_col: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """``(id_col, url, text, n_chars)`` of every page.

    White space inside a block becomes one space, and blocks are joined by line ends in page
    order. A null or empty page has an empty text. Repeated rows give repeated results, an empty
    table an empty one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], [id_col, url, "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url, html).mapInArrow(
        rows, f"`{id_col}` {kind}, `{url}` string, text string, n_chars bigint")
