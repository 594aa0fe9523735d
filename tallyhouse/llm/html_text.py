"""Render the visible content of HTML pages as plain text, preserving layout.

Block elements start new lines and paragraphs are separated by blank lines. List items get bullets
or numbers with hanging indents, and table cells are aligned in columns.
"""

import re
import unicodedata
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm.frames import rowwise, with_computed_columns
from tallyhouse.llm.html_lists import ListCounter
from tallyhouse.llm.html_styles import StyleSheet
from tallyhouse.llm.html_tree import (
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_html,
)

# Cap padding so pathological tables cannot inflate the output. Wider content overflows its column.
_MAX_COLUMN_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 100
_GUTTER = 2

_MARGIN_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLLAPSIBLE = re.compile(r"[ \t\n\f]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def with_visible_text(pages: DataFrame) -> DataFrame:
    """Render the ``html`` column into a ``text`` column, replacing any existing one.

    All visible content is kept, including navigation. Null or empty HTML yields an empty string,
    and malformed markup is repaired as in a browser. Every row is kept and rendered independently.
    """
    return with_computed_columns(
        pages, "text string", rowwise(lambda html: (render_html(html),)), "html"
    )


def render_html(html: str) -> str:
    """Return the visible text of an HTML page."""
    root, css = parse_html(html)
    return "\n".join(_Renderer(StyleSheet(css)).lines_of(root, _Context()))


class _Context(NamedTuple):
    """Rendering state inherited from ancestors. ``numbering`` is set inside an ordered list."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbering: ListCounter | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    align: str
    lines: list[str]


class _TextFlow:
    """A line buffer that collapses adjacent block margins into the largest one."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._wants_blank = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.break_line()
        else:
            if "\n" in text or "  " in text or "\t" in text or "\f" in text:
                text = _COLLAPSIBLE.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._parts.append(text)

    def break_line(self) -> None:
        self.add_lines(["".join(self._parts).replace("\xa0", " ").rstrip(" ")])
        self._parts = []

    def break_block(self, has_margin: bool) -> None:
        if self._parts:
            self.break_line()
        self._wants_blank |= has_margin

    def add_lines(self, lines: list[str]) -> None:
        if lines and (self._lines or any(lines)):
            if self._wants_blank and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._wants_blank = False

    def finish(self) -> list[str]:
        self.break_block(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _Renderer:
    def __init__(self, styles: StyleSheet):
        self._styles = styles

    def lines_of(self, element: Element, context: _Context) -> list[str]:
        flow = _TextFlow()
        self._fill(flow, element, context)
        return flow.finish()

    def _shown(self, parent: Element, context: _Context) -> list[tuple]:
        """Return ``(child, style, context)`` for each child that participates in layout."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        displayed = []
        for child in parent.children:
            if isinstance(child, str):
                if context.visible and not is_collapsed:
                    displayed.append((child, None, context))
            elif not is_collapsed or child.tag == "summary":
                style = self._styles.of(child)
                child_context = context
                if style.get("visibility") in ("visible", "hidden", "collapse"):
                    child_context = child_context._replace(
                        visible=style["visibility"] == "visible"
                    )
                if "white-space" in style:
                    child_context = child_context._replace(
                        preformatted=style["white-space"].startswith("pre")
                    )
                if style.get("display") != "none":
                    displayed.append((child, style, child_context))
        return displayed

    def _fill(self, flow: _TextFlow, parent: Element, parent_context: _Context) -> None:
        for child, style, context in self._shown(parent, parent_context):
            if style is None:
                flow.write(child, context.preformatted)
            elif child.tag == "br":
                flow.break_line()
            elif style.get("display", "inline").startswith(("inline", "contents")):
                self._fill(flow, child, context)
            else:
                has_margin = child.tag in _MARGIN_TAGS and not (
                    context.in_list and child.tag in LISTS
                )
                flow.break_block(has_margin)
                self._block(flow, child, context)
                flow.break_block(has_margin)

    def _block(self, flow: _TextFlow, element: Element, context: _Context) -> None:
        if element.tag in LISTS:
            numbering = (
                self._numbering(element, context) if element.tag == "ol" else None
            )
            self._fill(
                flow, element, context._replace(in_list=True, numbering=numbering)
            )
        elif element.tag == "table":
            flow.add_lines(self._table(element, context))
        elif element.tag == "li" or element.tag in _INDENTS:
            marker = _INDENTS.get(element.tag, "* ")
            if element.tag == "li" and context.numbering:
                marker = context.numbering.mark(
                    _get_int_attribute(element, "value", context.numbering.next)
                )
            lines = self.lines_of(element, context)
            indented_lines = [line and " " * len(marker) + line for line in lines[1:]]
            flow.add_lines(lines and [marker + lines[0], *indented_lines])
        else:
            self._fill(flow, element, context)

    def _numbering(self, element: Element, context: _Context) -> ListCounter:
        start, step = 1, 1
        if "reversed" in element.attributes:
            children = (child for child, *_ in self._shown(element, context))
            start = sum(isinstance(c, Element) and c.tag == "li" for c in children)
            step = -1
        list_type = element.attributes.get("type", "1")
        return ListCounter(_get_int_attribute(element, "start", start), step, list_type)

    def _table(self, table: Element, context: _Context) -> list[str]:
        leading_lines: list[str] = []

        def select_children(
            parent: Element, parent_context: _Context, tags: frozenset[str]
        ) -> list[tuple]:
            """Return children matching ``tags``; render others (e.g. captions) above the table."""
            selected = []
            for child, style, child_context in self._shown(parent, parent_context):
                if style is None:
                    leading_lines.append(child)
                elif child.tag in tags:
                    selected.append((child, style, child_context))
                else:
                    leading_lines.extend(self.lines_of(child, child_context))
            return selected

        rows = []
        groups = select_children(table, context, ROW_GROUPS)
        groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group[0].tag))
        for group, _, group_context in groups:
            rowspan_ends: dict[int, int] = {}
            for row_index, (row, _, row_context) in enumerate(
                select_children(group, group_context, frozenset({"tr"}))
            ):
                cells, column = [], 0
                for cell, style, cell_context in select_children(
                    row, row_context, CELLS
                ):
                    while rowspan_ends.get(column, 0) > row_index:
                        column += 1
                    span = min(
                        max(_get_int_attribute(cell, "colspan", 1), 1),
                        _MAX_ALIGNED_COLUMNS - column,
                    )
                    align = style.get("text-align", "left")
                    cells.append(
                        _Cell(column, span, align, self.lines_of(cell, cell_context))
                    )
                    end_row = row_index + _get_int_attribute(cell, "rowspan", 1)
                    rowspan_ends |= dict.fromkeys(range(column, column + span), end_row)
                    column += span
                rows.append(cells)
        return leading_lines + _align_table(rows)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _align_table(rows: list[list[_Cell]]) -> list[str]:
    """Render table rows as aligned lines. A spanning cell widens its last column if needed."""
    nonempty_cells = [cell for row in rows for cell in row if cell.lines and cell.span]
    widths = [0] * _MAX_ALIGNED_COLUMNS
    for cell in sorted(nonempty_cells, key=lambda cell: cell.span):
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _GUTTER
        )
        extra_width = required_width - sum(
            widths[cell.column : cell.column + cell.span]
        )
        widths[cell.column + cell.span - 1] += max(extra_width, 0)
    column_offsets = [0, *accumulate(widths)]

    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for i, text in enumerate(cell.lines):
                left = column_offsets[cell.column]
                width = _display_width(text)
                slack = max(
                    column_offsets[cell.column + cell.span] - left - _GUTTER - width, 0
                )
                left += {"right": slack, "center": slack // 2}.get(cell.align, 0)
                padding = max(left - line_widths[i], _GUTTER if line_widths[i] else 0)
                line_parts[i].append(" " * padding + text)
                line_widths[i] += padding + width
        lines += ["".join(parts).rstrip(" ") for parts in line_parts]
    return lines
