"""The text a reader of a web page would see, laid out as on the page.

A tree builder opens and closes elements as HTML's rules for implied tags say
and drops what is never shown.  An element is rendered when it closes: blocks
stand on lines of their own, list items get their marks and the cells of a
table line up.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</([a-zA-Z][^\s/>]*)[^>]*>?"
    r"|<([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>?",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*))?")
_UNSHOWN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")

# Elements with a blank line around them, and those that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset hr".split())
BLOCKS = SPACED | set(
    "address article aside body caption center dd details dialog div dt figcaption footer form header "
    "hgroup html legend li main menu nav option search section summary".split()
)
UNSHOWN = set("head script style title template noscript iframe object audio video canvas datalist noembed noframes".split())
# Parts of diagrams and formulas that aren't shown, and those on lines of their own.
UNSHOWN_DRAWN = set("annotation annotation-xml defs desc metadata".split())
DRAWN_BLOCKS = set("foreignobject mtr text".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea xmp iframe noembed noframes".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title head html".split())
# What an opening tag closes, looking up to the nearest of the elements behind the bar.
CLOSES = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select datalist"),
    "optgroup": ("option optgroup", "select"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tr": ("tr caption", "table"),
    "tbody": ("tbody thead tfoot caption", "table"),
    "thead": ("tbody thead tfoot caption", "table"),
    "tfoot": ("tbody thead tfoot caption", "table"),
}
CLOSES = {tag: (set(a.split()), set(b.split())) for tag, (a, b) in CLOSES.items()}
TABLE_PARTS = set("table caption thead tbody tfoot tr td th".split())
#: Wider cells don't widen their column, so that one long cell pads no other row.
MAX_COLUMN = 60


class _Laid(str):
    """Text whose spaces and line ends stay as they are."""


class _Element:
    __slots__ = ("tag", "parts", "shown", "rows", "number")

    def __init__(self, tag: str, shown: bool):
        self.tag, self.shown = tag, shown
        self.parts: list = []
        self.rows: list[list[str]] = []
        self.number = 0


def _layout(parts: list) -> str:
    """Join texts; numbers are the least line ends between what is around them.

    A list stands for its parts, to any depth.
    """
    out: list[str] = []
    gap, after_space, ahead = 0, True, [iter(parts)]
    while ahead:
        part = next(ahead[-1], None)
        if part is None:
            ahead.pop()
            continue
        if isinstance(part, list):
            ahead.append(iter(part))
            continue
        if isinstance(part, int):
            gap = max(gap, part)
            continue
        laid = isinstance(part, _Laid)
        if not laid and (gap or after_space):
            part = part.lstrip(" ")
        if not part:
            continue
        if gap and out:
            out[-1] = out[-1].rstrip(" ")
            out.append("\n" * gap)
        gap, after_space = 0, part[-1] in " \n"
        out.append(part)
    return "".join(out).rstrip(" \n")


def _table(rows: list[list[str]]) -> str:
    grid = [[cell.split("\n") for cell in row] for row in rows]
    widths = [0] * max(map(len, grid), default=0)
    for row in grid:
        for k, cell in enumerate(row):
            widths[k] = max([widths[k], *(len(line) for line in cell if len(line) <= MAX_COLUMN)])
    lines = (zip_longest(*row, fillvalue="") for row in grid)
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for row in lines for line in row)


class _Page:
    def __init__(self) -> None:
        self.open = [_Element("", True)]
        self.depth: Counter[str] = Counter()

    def push(self, tag: str, shown: bool) -> None:
        self.open.append(_Element(tag, shown))
        self.depth[tag] += 1

    def drawn(self) -> bool:
        """Whether a diagram or formula is open, where any tag may close itself."""
        return bool(self.depth["svg"] or self.depth["math"])

    def close(self) -> None:
        """Render the innermost element into the one around it."""
        element = self.open.pop()
        self.depth[element.tag] -= 1
        parent, tag, parts = self.open[-1], element.tag, element.parts
        if not element.shown:
            return
        if tag in ("td", "th") and self.depth["tr"] and self.depth["table"]:
            row = next(e for e in reversed(self.open) if e.tag == "tr")
            row.rows.append([_layout(parts)])
        elif tag == "tr" and self.depth["table"]:
            table = next(e for e in reversed(self.open) if e.tag == "table")
            table.rows.append([cell for cells in element.rows for cell in cells])
            parent.parts.append(parts)
        elif tag == "tr":
            parent.parts += [parts, *(cell for cells in element.rows for cell in cells)]
        elif tag == "table":
            parent.parts += [2, parts, 1, _Laid(_table(element.rows)), 2]
        elif tag == "li":
            around = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), parent)
            around.number += 1
            mark = f"{around.number}. " if around.tag == "ol" else "- "
            text = _layout(parts)
            parent.parts += [1, _Laid(mark + text.replace("\n", "\n" + " " * len(mark))), 1] if text else []
        elif tag in BLOCKS:
            inner = tag in ("ul", "ol") and self.depth["li"]
            gap = 2 if tag in SPACED and not inner else 1
            parent.parts += [gap, parts, gap]
        elif tag in DRAWN_BLOCKS and self.drawn():
            parent.parts += [1, parts, 1]
        elif parts:
            parent.parts.append(parts)

    def close_to(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost of ``tags`` and all inside, unless one of ``within`` is nearer."""
        if not any(self.depth[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                while len(self.open) > k:
                    self.close()
                return
            if self.open[k].tag in within:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.close_to({"head"}, set())
        if tag in CLOSES:
            self.close_to(*CLOSES[tag])
        elif tag in BLOCKS:
            self.close_to({"p"}, {"td", "th", "table", "button", "caption"})
        inner = self.open[-1]
        if tag == "br":
            inner.parts.append(_Laid("\n"))
        if tag == "hr":
            inner.parts.append(2)
        if tag in VOID or attributes.endswith("/") and (self.drawn() or tag in ("svg", "math")):
            return
        if tag in ("td", "th") and inner.tag in ("table", "tbody", "thead", "tfoot"):
            self.push("tr", inner.shown)
        shown = inner.shown and tag not in UNSHOWN and not (tag in UNSHOWN_DRAWN and self.drawn())
        low = attributes.lower() if shown else ""
        if "hidden" in low or "style" in low or tag == "dialog":
            found = {a[1].lower(): (a[2] or "").strip("\"'") for a in _ATTRIBUTE.finditer(attributes)}
            shown = "hidden" not in found and not _UNSHOWN_STYLE.search(found.get("style", ""))
            shown &= tag != "dialog" or "open" in found
        self.push(tag, shown)

    def text(self, text: str) -> None:
        inner = self.open[-1]
        if inner.tag == "head" and text.strip():
            self.close_to({"head"}, set())
            inner = self.open[-1]
        if not inner.shown or inner.tag in ("table", "tr", "tbody", "thead", "tfoot") and not text.strip():
            return
        text = unescape(text)
        if self.depth["pre"] or self.depth["textarea"]:
            inner.parts.append(_Laid(text.replace("\r\n", "\n")))
        else:
            inner.parts.append(_SPACES.sub(" ", text))


def visible_text(html: str) -> str:
    """The laid-out text of one page; broken markup is read as browsers do."""
    page, at, size = _Page(), 0, len(html)
    while at < size:
        begin = html.find("<", at)
        begin = size if begin < 0 else begin
        tag = _TAG.match(html, begin)
        while tag is None and begin < size:  # a bare less-than sign is text
            begin = html.find("<", begin + 1)
            begin = size if begin < 0 else begin
            tag = _TAG.match(html, begin)
        if begin > at:
            page.text(html[at:begin])
        if tag is None:
            break
        at = tag.end()
        if tag[2]:
            name = tag[2].lower()
            page.start(name, tag[3])
            if name in RAW and page.open[-1].tag == name:
                end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                stop = end.start() if end else size
                if page.open[-1].shown:
                    page.text(html[at:stop])
                at = stop
        elif tag[1]:
            name = tag[1].lower()
            if name == "br":
                page.start("br", "")
            else:
                page.close_to({name}, {"table"} if name in TABLE_PARTS else {"td", "th", "table"})
    while len(page.open) > 1:
        page.close()
    return _layout(page.open[0].parts)


def extract_text(html: Column) -> Column:
    """Laid-out visible text of each page; null stays null, an empty page is empty."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array((visible_text(x.as_py()) if x.is_valid else None for x in column), pa.string())

    return extract(html)
