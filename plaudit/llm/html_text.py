"""Extract the visible text of web pages, preserving their rendered layout.

Block elements start new lines and paragraphs are separated by a blank line. List items get markers and indentation,
preformatted text keeps its whitespace, and table cells are aligned in columns.
"""

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.llm.html_styles import apply_styles
from plaudit.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUPS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)
from plaudit.llm.texts import add_computed_columns

# Tags grouped by their default browser rendering.
HIDDEN_TAGS = set(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video".split()
)
PARAGRAPH_TAGS = (
    {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
    | HEADING_TAGS
    | LIST_TAGS
)
LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}
PREFORMATTED_TAGS = {"pre", "textarea", "xmp"}
INDENTED_TAGS = {"blockquote", "dd"}

SPACES = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
# Maps an ordered list's `type` attribute to its CSS list style.
LIST_TYPES = {
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
BULLET, INDENT, COLUMN_GAP = "- ", "    ", 2
# Cells are not aligned beyond these limits, so padding cannot grow to many times the size of the text.
WIDEST_COLUMN, MOST_COLUMNS = 80, 64


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace a `text` column with the visible text of each page's `html`. No rows are shuffled or dropped.

    Null or empty HTML yields an empty string, and malformed HTML of any length or depth is repaired. Content hidden by
    its tag, a `hidden` attribute or the page's own CSS is omitted; external stylesheets are not fetched.
    A page that hides its entire body, as some do until a script runs, is still rendered.
    """

    def render_batch(html_batch: pa.Array) -> list:
        return [
            pa.array(
                [render_visible_text(html or "") for html in html_batch.to_pylist()],
                pa.string(),
            )
        ]

    return add_computed_columns(pages, "html", render_batch, "text string")


def render_visible_text(html: str) -> str:
    root = parse_html(html)
    apply_styles(root)
    return "\n".join(_render_lines(root, _InheritedStyle()))


class _InheritedStyle(NamedTuple):
    """Style properties inherited by an element's descendants."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    list_style: str = "disc"


class _LineBuffer:
    """Accumulates rendered text into lines, collapsing adjacent margins."""

    def __init__(self):
        self.lines: list[str] = []
        self.open_line: list[str] = []
        self.margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.open_line.append(line)
                self.end_line()
        else:
            if "  " in text or not text.isprintable():
                text = SPACES.sub(" ", text)
            if not self.open_line or self.open_line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.open_line.append(text)

    def end_line(self) -> None:
        line, self.open_line = (
            "".join(self.open_line)
            .replace("\xa0", " ")
            .replace("\xad", "")
            .rstrip(" "),
            [],
        )
        if line or self.lines and not self.margin:
            self.add([line])

    def end_block(self, margin: bool = False) -> None:
        if self.open_line:
            self.end_line()
        self.margin |= margin

    def add(self, lines: list[str], marker: str = "") -> None:
        """Append complete lines, prefixing the first with `marker` and indenting the rest to match."""
        if lines:
            if self.margin and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += [
                marker + lines[0],
                *(line and " " * len(marker) + line for line in lines[1:]),
            ]
            self.margin = False


def _iter_displayed_children(
    parent: Element, inherited: _InheritedStyle
) -> Iterator[tuple[Element | str, _InheritedStyle, str]]:
    """Yield each child that participates in layout, with its computed style and declared `display` value."""
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    for child in children:
        if isinstance(child, str):
            if inherited.visible:
                yield child, inherited, ""
            continue
        attributes, style = child.attributes, inherited
        declared = {} if child.tag in ("body", "html") else child.style
        is_hidden = (
            "hidden" in attributes or child.tag == "dialog" and "open" not in attributes
        )
        display = declared.get("display", "none" if is_hidden else "")
        if child.tag in HIDDEN_TAGS or display == "none":
            continue
        if "visibility" in declared and declared["visibility"] != "inherit":
            style = style._replace(
                visible=declared["visibility"] not in ("hidden", "collapse")
            )
        if "white-space" in declared or child.tag in PREFORMATTED_TAGS:
            style = style._replace(
                preformatted=declared.get("white-space", "pre").startswith(
                    ("pre", "break")
                )
            )
        if "list-style" in declared or child.tag in LIST_TAGS:
            default_list_style = (
                LIST_TYPES.get(attributes.get("type"), "decimal")
                if child.tag == "ol"
                else "disc"
            )
            style = style._replace(
                list_style=declared.get("list-style", default_list_style)
            )
        yield child, style, display


def _render_lines(element: Element, style: _InheritedStyle) -> list[str]:
    buffer = _LineBuffer()
    _render_children(element, style, buffer)
    buffer.end_block()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?\d{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_list_marker(list_style: str, number: int | None) -> str:
    """Format a list item's marker. Numbers outside the alphabetic or Roman range fall back to decimal."""
    case, _, system = list_style.partition("-")
    if list_style == "none":
        return ""
    if number is None or case not in ("decimal", "lower", "upper"):
        return BULLET
    label, remaining = "", number
    if system in ("alpha", "latin"):
        while remaining > 0:
            remaining, letter_index = divmod(remaining - 1, 26)
            label = string.ascii_lowercase[letter_index] + label
    elif system == "roman" and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            label = label + numeral * (remaining // value)
            remaining = remaining % value
    return f"{(label.upper() if case == 'upper' else label) or number}. "


def _render_children(
    parent: Element, inherited: _InheritedStyle, buffer: _LineBuffer
) -> None:
    children = list(_iter_displayed_children(parent, inherited))
    if parent.tag not in LIST_TAGS:
        for child, style, display in children:
            _place(child, style, display, buffer)
        return
    item_mask = [
        isinstance(child, Element) and child.tag == "li" for child, _, _ in children
    ]
    step = -1 if "reversed" in parent.attributes else 1
    number = (
        _parse_int_attribute(parent, "start", sum(item_mask) if step < 0 else 1) - step
    )
    for (child, style, display), is_item in zip(children, item_mask, strict=True):
        number = (
            _parse_int_attribute(child, "value", number + step) if is_item else number
        )
        _place(child, style, display, buffer, number)


def _place(
    node: Element | str,
    style: _InheritedStyle,
    display: str,
    buffer: _LineBuffer,
    number: int | None = None,
) -> None:
    if isinstance(node, str):
        buffer.write(node, style.preformatted)
    elif node.tag == "br":
        buffer.end_line()
    elif (
        display.startswith(("inline", "contents"))
        and node.tag != "table"
        or not (display or node.tag in LINE_BREAKING_TAGS)
    ):
        _render_children(node, style, buffer)
    else:
        margin = node.tag in PARAGRAPH_TAGS and not (
            node.tag in LIST_TAGS and style.in_list
        )
        buffer.end_block(margin)
        if node.tag == "li":
            buffer.add(
                _render_lines(node, style._replace(in_list=True)),
                _format_list_marker(style.list_style, number),
            )
        elif node.tag in INDENTED_TAGS:
            buffer.add(_render_lines(node, style), INDENT)
        elif node.tag == "table":
            rows: list[list[_Cell]] = []
            _collect_table_rows(node, style, rows, buffer)
            buffer.end_block()
            buffer.add(_render_table_rows(rows))
        else:
            _render_children(node, style, buffer)
        buffer.end_block(margin)


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _collect_table_rows(
    parent: Element,
    inherited: _InheritedStyle,
    rows: list[list[_Cell]],
    buffer: _LineBuffer,
) -> None:
    """Collect a table's cells into `rows`. The caption and any content outside cells are rendered above the table."""
    section_order = {"thead": 0, "tfoot": 2}
    for node, style, display in sorted(
        _iter_displayed_children(parent, inherited),
        key=lambda entry: section_order.get(_tag(entry[0]), 1),
    ):
        if _tag(node) == "tr":
            rows.append([])
        if _tag(node) in ROW_GROUPS or _tag(node) in ("form", "tr"):
            _collect_table_rows(node, style, rows, buffer)
        elif _tag(node) in CELLS and rows:
            spans = (
                max(1, _parse_int_attribute(node, attribute, 1))
                for attribute in ("colspan", "rowspan")
            )
            rows[-1].append(_Cell(_render_lines(node, style), *spans))
        else:
            _place(node, style, display, buffer)


def _tag(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        (unicodedata.east_asian_width(char) in "WF") + 1
        for char in line
        if not unicodedata.combining(char)
    )


def _render_table_rows(rows: list[list[_Cell]]) -> list[str]:
    next_free_row = [0] * MOST_COLUMNS
    span_widths = defaultdict(int)
    positioned_rows = []
    for row_index, row in enumerate(rows):
        column = 0
        positioned_rows.append([])
        for cell in row:
            while column < MOST_COLUMNS and next_free_row[column] > row_index:
                column += 1
            end = min(column + cell.columns, MOST_COLUMNS)
            next_free_row[column:end] = [row_index + cell.rows] * (end - column)
            if cell.lines:
                width = min(max(map(_display_width, cell.lines)), WIDEST_COLUMN)
                span_widths[end, column] = max(
                    span_widths[end, column], width + COLUMN_GAP if end > column else 0
                )
                positioned_rows[-1].append((column, cell.lines))
            column = end

    offsets = [0] * (MOST_COLUMNS + 1)
    for (end, column), width in sorted(span_widths.items()):
        offsets[end:] = [max(offsets[end], offsets[column] + width)] * (
            MOST_COLUMNS + 1 - end
        )
    return [
        line
        for row in positioned_rows
        for line in _render_row([(offsets[column], lines) for column, lines in row])
    ]


def _render_row(cells: list[tuple[int, list[str]]]) -> list[str]:
    height = max((len(lines) for _, lines in cells), default=0)
    parts = [[] for _ in range(height)]
    widths = [0] * height
    for offset, lines in cells:
        for line_index, line in enumerate(lines):
            if line:
                padding = max(
                    offset - widths[line_index], COLUMN_GAP if parts[line_index] else 0
                )
                parts[line_index].append(" " * padding + line)
                widths[line_index] += padding + _display_width(line)
    return ["".join(line) for line in parts]
