"""Text of web pages as a reader sees it: a tree with implied tags, visibility rules, and a plain-text layout."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterable, Iterator
from html.parser import HTMLParser
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are never shown.
HIDDEN = frozenset("area base datalist head link meta noembed noframes noscript param script style template title".split())
# Elements that start on a line of their own; those in SPACED also have an empty line around them.
BLOCK = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                  "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# A start tag that ends open elements: which ones, and the elements beyond which it does not reach.
CELLS, ROWS = frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
IMPLIED_END = {
    "li": (frozenset(("li",)), frozenset(("ol", "ul", "menu", "dir"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))), "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (CELLS, frozenset(("tr", "table"))), "th": (CELLS, frozenset(("tr", "table"))),
    "tr": (frozenset(("tr",)), frozenset(("table",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))), "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",))),
} | dict.fromkeys(ROWS, (ROWS | {"tr", "caption", "colgroup"}, frozenset(("table",))))
ENDS_PARAGRAPH = BLOCK - {"html", "body", "legend", "summary", "figcaption"}
PARAGRAPH_SCOPE = frozenset(("td", "th", "button", "caption", "object", "table"))
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
# Lists nested deeper than this are indented no further, and tables have each cell on a line of its own:
# indentation alone would otherwise grow with the square of the depth.
DEEPEST = 250
SPACES = re.compile(r"[ \t\n\f\r]+")
# Yields the layouts it waits for, is sent their lines, and returns its own.
Layout = Generator["Layout", list[str], list[str]]


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def shown(self) -> bool:
        a = self.attributes
        return not (self.tag in HIDDEN or "hidden" in a or self.tag == "input" and (a.get("type") or "").lower() == "hidden"
                    or NOT_DISPLAYED.search(a.get("style") or "") or self.tag == "dialog" and "open" not in a)

    def seen(self, around: bool) -> bool:
        """Whether text in here is visible; elements take that from those around them unless they set it."""
        given = VISIBILITY.findall(self.attributes.get("style") or "")
        return given[-1].lower() == "visible" if given else around


class TreeBuilder(HTMLParser):
    """Builds the element tree; start tags end what they imply, stray end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.count = Counter()

    def _close_from(self, i: int) -> None:
        self.count.subtract(e.tag for e in self.open[i:])
        del self.open[i:]

    def _end(self, tags: frozenset[str], scope: frozenset[str]) -> None:
        """Ends the outermost open element of `tags` within the nearest element of `scope`."""
        if not any(self.count[t] for t in tags):
            return
        found = 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in scope:
                break
            if self.open[i].tag in tags:
                found = i
        if found:
            self._close_from(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._end(frozenset(("head",)), frozenset())
            self.root.attributes |= dict(attrs) if tag == "body" else {}
            return
        if tag in BLOCK and self.open[-1].tag == "head":
            self._close_from(len(self.open) - 1)
        if tag in ENDS_PARAGRAPH:
            self._end(frozenset(("p",)), PARAGRAPH_SCOPE)
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML reads <div/> as <div>

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            scope = frozenset(("table",)) if tag != "table" else frozenset()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    self._close_from(i)
                    return
                if self.open[i].tag in scope:
                    return

    def handle_data(self, data: str) -> None:
        inside = self.open[-1]
        if inside.tag in ("pre", "textarea") and not inside.children:
            data = data.removeprefix("\n")
        inside.children.append(data)


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(2 if east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Lines of text, with pending spaces and line ends that collapse as on a rendered page."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = self.space = False

    def text(self, data: str, keep_spaces: bool) -> None:
        if keep_spaces:
            first, *more = data.replace("\r\n", "\n").split("\n")
            self.word(first)
            for line in more:
                self.end_line(always=True)
                self.word(line)
            return
        flat = SPACES.sub(" ", data)
        self.space |= flat[:1] == " "
        if body := flat.strip(" "):
            self.word(body)
            self.space = flat[-1] == " "

    def word(self, text: str) -> None:
        if not text:
            return
        if self.gap and not self.line and self.lines:
            self.lines.append("")
        self.gap = False
        self.line.append(" " + text if self.space and self.line else text)
        self.space = False

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append("".join(self.line).rstrip())
        self.line, self.space = [], False

    def block(self, lines: list[str]) -> None:
        """Adds finished lines as they are."""
        self.end_line()
        if lines and self.gap and self.lines:
            self.lines.append("")
        if lines:
            self.gap = False
        self.lines += lines


def span_of(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell takes; 0 means all that are left."""
    number = re.match(r"\s*([0-9]{1,9})", cell.attributes.get(name) or "1")
    return min(int(number[1]) or most, most) if number else 1


def table_lines(table: Element, depth: int, seen: bool) -> Layout:
    """The rows of a table as lines with aligned columns; a cell of many lines takes as many rows.

    The text of a cell that spans rows stands in the first of them.
    """
    lines: list[str] = []
    rows: list[list[tuple[int, int, list[str]]]] = []  # column, columns taken and lines of each cell
    taken: dict[int, int] = {}  # the row from which on a column is free again
    parts = [(c, seen) for c in reversed(table.children)]
    while parts:
        part, seen = parts.pop()
        if isinstance(part, str) or part.tag not in ROWS | CELLS | {"tr"}:
            outside = Element("div", {})  # captions and text outside cells come before the rows
            outside.children = [part]
            lines += yield layout(outside, depth, seen)
        elif part.shown() and part.tag in ROWS:
            taken.clear()
            parts += [(c, part.seen(seen)) for c in reversed(part.children)]
        elif part.shown():
            cells = [part] if part.tag in CELLS else [c for c in part.children if not isinstance(c, str) or c.strip()]
            row, column = [], 0
            for cell in sorted(cells, key=lambda c: isinstance(c, str)):  # text outside cells comes last
                if not isinstance(cell, str) and not cell.shown():
                    continue
                while taken.get(column, 0) > len(rows):
                    column += 1
                if isinstance(cell, str):
                    row.append((column, 1, [cell.strip()] if part.seen(seen) else []))
                    column += 1
                    continue
                across, down = span_of(cell, "colspan", 1000), span_of(cell, "rowspan", 65_534)
                row.append((column, across, (yield layout(cell, depth, part.seen(seen)))))
                if down > 1:
                    taken |= dict.fromkeys(range(column, column + across), len(rows) + down)
                column += across
            rows.append(row)
    widths: dict[int, int] = {}  # only of columns in which a cell starts
    for column, across, cell in (c for row in rows for c in row):
        widths[column] = max([widths.get(column, 0), *map(width, cell if across == 1 else [])])
    for column, across, cell in (c for row in rows for c in row if c[1] > 1):
        inside = [c for c in range(column, column + across) if c in widths]
        room = sum(widths[c] + 2 for c in inside) - 2
        widths[inside[-1]] += max([0, *(width(x) - room for x in cell)])
    starts, end = {}, 0
    for column in sorted(widths):
        starts[column], end = end, end + widths[column] + 2
    for row in rows:
        for k in range(max((len(cell) for _, _, cell in row), default=0)):
            line, end = [], 0
            for column, _, cell in row:
                if k < len(cell):
                    line.append(" " * (starts[column] - end) + cell[k])
                    end = starts[column] + width(cell[k])
            lines.append("".join(line).rstrip())
    return lines


def layout(root: Element, depth: int = 0, seen: bool = True) -> Layout:
    """The lines of an element's visible text; `seen` tells whether the elements around it are visible."""
    page, seen = Page(), root.seen(seen)
    # Steps still to take: a child to lay out within its parent, or a function to call.
    steps: list = [(c, root.tag in ("pre", "textarea"), [0], seen) for c in reversed(root.children)]
    while steps:
        step = steps.pop()
        if callable(step):
            step()
            continue
        node, keep_spaces, counter, seen = step
        if isinstance(node, str):
            if seen:
                page.text(node, keep_spaces)
            continue
        if not node.shown():
            continue
        around, seen = seen, node.seen(seen)
        if node.tag == "br":
            if seen:
                page.end_line(always=True)
            continue
        if node.tag in ("img", "input"):
            if seen:
                page.text(node.attributes.get("alt" if node.tag == "img" else "value") or "", False)
            continue
        if node.tag == "table" and depth < DEEPEST:
            page.end_line()
            page.gap = True
            page.block((yield table_lines(node, depth + 1, seen)))
            page.gap = True
            continue
        marker = ""
        if node.tag == "li":
            counter[0] += 1
            marker = f"{counter[0]}. " if counter[1:] else "- "
        if marker and seen and depth < DEEPEST:
            page.end_line()
            inner = yield layout_item(node, depth + 1, around)
            page.block([(marker if i == 0 else " " * len(marker)) + line if line else "" for i, line in enumerate(inner or [""])])
            continue
        block, spaced = node.tag in BLOCK or node.tag in CELLS, node.tag in SPACED

        def edge(block: bool = block, spaced: bool = spaced) -> None:
            if block:
                page.end_line()
            page.gap |= spaced

        edge()
        if marker and seen:
            page.text(marker, False)
        steps.append(edge)
        numbering = counter
        if node.tag in ("ol", "ul", "menu", "dir"):
            start = node.attributes.get("start") or "1"
            numbering = [int(start) - 1 if re.fullmatch(r"-?[0-9]{1,9}", start) else 0, True] if node.tag == "ol" else [0]
        steps += [(c, keep_spaces or node.tag in ("pre", "textarea"), numbering, seen) for c in reversed(node.children)]
    page.end_line()
    return page.lines


def layout_item(item: Element, depth: int, seen: bool) -> Layout:
    """A list item's lines; nested lists follow without an empty line."""
    lines = yield layout(item, depth, seen)
    return [x for i, x in enumerate(lines) if x or not re.match(r"\s*(?:- |-?\d+\. )", lines[i + 1] if i + 1 < len(lines) else "")]


def finished(waiting: Layout) -> list[str]:
    """The lines of a layout. Layouts yield those they wait for, which keeps nested ones off Python's call stack."""
    stack, lines = [waiting], None
    while stack:
        try:
            inner = stack[-1].send(lines)
        except StopIteration as done:
            stack.pop()
            lines = done.value
        else:
            stack.append(inner)
            lines = None
    return lines


def visible_text(html: str | None) -> str:
    """All visible text of a page; '' for a null or empty one."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(finished(layout(builder.root))).strip("\n") if builder.root.shown() else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """`id_col` and the visible `text` of every page, nothing cut.

    Block elements start new lines, paragraphs, lists and tables are set off by
    empty lines, list items carry their marker, and table columns are aligned,
    also around cells that span columns or rows. Lists within over `DEEPEST`
    others are indented no further, and tables so deep are not aligned.
    A null page gives an empty text; rows that repeat are all kept.
    """
    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(h.as_py()) for h in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=[id_col, "text"])

    rows = pages.select(F.col(id_col), F.col(html_col))
    return rows.mapInArrow(extracted, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, text string")
