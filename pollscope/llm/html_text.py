"""Render HTML as plain text, preserving block spacing, lists and table alignment."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pollscope.llm.batches import make_batch_udf, sanitize_utf8
from pollscope.llm.corpus import with_struct_fields
from pollscope.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    parse,
)

CELL_SEPARATOR = " | "
# Cap cell padding at this width so one long cell does not inflate every other row. Cells are never truncated.
MAX_COLUMN_WIDTH = 80
# Maximum factor by which filler cells and padding may grow a table. Beyond this, its text is rendered unaligned.
MAX_TABLE_GROWTH = 32

_MAX_COLUMN_SPAN = 50
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "textarea", "tr"}
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_SPACES = re.compile(" {2,}")

# One (start column, exclusive end column, text lines) tuple per cell.
_Row = list[tuple[int, int, list[str]]]


class _InheritedStyle(NamedTuple):
    is_visible: bool = True
    white_space: str = "normal"
    in_list: bool = False


class _TextBuffer:
    """Output buffer that defers spaces and line breaks until the next write, emitting only the largest separator."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._owed_breaks = self._written_breaks = 0
        self._owes_space = False
        self.next_number: int | None = None
        self.number_step = 1

    def separate(self, num_breaks: int) -> None:
        self._owed_breaks = max(self._owed_breaks, num_breaks)

    def write(self, text: str) -> None:
        if not text:
            return
        if self._owed_breaks:
            self._parts.append("\n" * (self._owed_breaks - self._written_breaks))
        elif (
            self._owes_space
            and self._parts
            and not self._written_breaks
            and text[0] != "\n"
        ):
            self._parts.append(" ")
        self._parts.append(text)
        trailing_breaks = len(text) - len(text.rstrip("\n"))
        prior_breaks = (
            max(self._written_breaks, self._owed_breaks)
            if trailing_breaks == len(text)
            else 0
        )
        self._written_breaks, self._owed_breaks, self._owes_space = (
            prior_breaks + trailing_breaks,
            0,
            False,
        )

    def write_collapsed(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        self._owes_space |= text.startswith(" ")
        self.write((_SPACES.sub(" ", text) if "  " in text else text).strip(" "))
        self._owes_space |= text.endswith(" ")

    def text(self) -> str:
        return "".join(self._parts).strip("\n")


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in line
    )


def _inherit_style(element: Element, inherited: _InheritedStyle) -> _InheritedStyle:
    if not (element.style or element.tag in PREFORMATTED):
        return inherited
    visibility = element.style.get("visibility")
    is_visible = (
        visibility == "visible"
        or inherited.is_visible
        and visibility not in ("collapse", "hidden")
    )
    white_space = element.style.get(
        "white-space", "pre" if element.tag in PREFORMATTED else inherited.white_space
    )
    return _InheritedStyle(is_visible, white_space, inherited.in_list)


def _render_children(
    element: Element, flow: _TextBuffer, inherited: _InheritedStyle
) -> _TextBuffer:
    for index, child in enumerate(element.children):
        if not isinstance(child, str):
            _render(child, flow, inherited)
        elif not inherited.is_visible:
            flow.write_collapsed(" ")
        elif inherited.white_space in ("pre", "pre-wrap", "break-spaces"):
            flow.write(
                child.removeprefix("\n")
                if index == 0 and element.tag in PREFORMATTED
                else child
            )
        elif inherited.white_space == "pre-line":
            for line in re.split("(\n)", child):
                (flow.write if line == "\n" else flow.write_collapsed)(line)
        else:
            flow.write_collapsed(child)
    return flow


def _render_list(
    element: Element, flow: _TextBuffer, inherited: _InheritedStyle
) -> None:
    buffer = _TextBuffer()
    if element.tag == "ol":
        buffer.number_step = -1 if "reversed" in element.attributes else 1
        num_items = sum(
            not isinstance(child, str) and child.tag == "li"
            for child in element.children
        )
        buffer.next_number = _parse_int_attribute(
            element, "start", 1 if buffer.number_step > 0 else num_items
        )
    flow.write(
        _render_children(element, buffer, inherited._replace(in_list=True)).text()
    )


def _render_item(
    element: Element, flow: _TextBuffer, inherited: _InheritedStyle
) -> None:
    marker = "- "
    if flow.next_number is not None:
        number = _parse_int_attribute(element, "value", flow.next_number)
        marker, flow.next_number = f"{number}. ", number + flow.number_step
    if text := _render_children(element, _TextBuffer(), inherited).text():
        flow.write(
            marker
            + (
                re.sub("\n(?=.)", "\n" + " " * len(marker), text)
                if "\n" in text
                else text
            )
        )


def _iter_visible_table_parts(
    element: Element,
    inherited: _InheritedStyle,
    flow: _TextBuffer,
    tags: tuple[str, ...],
) -> Iterator[tuple]:
    """Yield displayed children matching ``tags`` with their styles. Others, such as captions, render above the table."""
    for child in element.children:
        if isinstance(child, str) or child.tag not in tags:
            _render_children(
                Element("div", children=[child]), flow, inherited
            ).separate(1)
        elif child.is_displayed() and child.tag in ROW_GROUPS:
            yield from _iter_visible_table_parts(
                child, _inherit_style(child, inherited), flow, tags
            )
        elif child.is_displayed():
            yield child, _inherit_style(child, inherited)


def _iter_table_rows(
    table: Element, flow: _TextBuffer, inherited: _InheritedStyle
) -> Iterator[_Row]:
    """Yield table rows, adding empty filler cells for rowspans, up to ``MAX_TABLE_GROWTH`` per real cell."""
    rowspan_ends: dict[int, int] = {}
    filler_budget, empty_lines = 0, [""]
    for row_index, (row, row_style) in enumerate(
        _iter_visible_table_parts(table, inherited, flow, ("tr", *ROW_GROUPS))
    ):
        cells, column = [], 0
        for cell, cell_style in _iter_visible_table_parts(
            row, row_style, flow, tuple(CELLS)
        ):
            filler_budget += MAX_TABLE_GROWTH
            while filler_budget and rowspan_ends.get(column, 0) > row_index:
                cells.append((column, column + 1, empty_lines))
                column = column + 1
                filler_budget = filler_budget - 1
            end = column + min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            if (rowspan := _parse_int_attribute(cell, "rowspan", 1)) > 1:
                rowspan_ends |= dict.fromkeys(range(column, end), row_index + rowspan)
            cells.append(
                (
                    column,
                    end,
                    _render_children(cell, _TextBuffer(), cell_style)
                    .text()
                    .split("\n"),
                )
            )
            column = end
        yield cells


def _is_mostly_padding(rows: list[_Row], column_offsets: list[int]) -> bool:
    """Return whether aligning the table would exceed ``MAX_TABLE_GROWTH`` times its content size.

    Padding in nested tables does not count as content, so nesting cannot compound the growth.
    """
    aligned_size = sum(
        column_offsets[row[-1][1]] * max(len(lines) for _, _, lines in row)
        for row in rows
    )
    texts = (line for row in rows for _, _, lines in row for line in lines if line)
    content_size = sum(
        len(text) - text.count(" ") - text.count("|") + len(CELL_SEPARATOR)
        for text in texts
    )
    return aligned_size > MAX_TABLE_GROWTH * content_size


def _render_table(
    table: Element, flow: _TextBuffer, inherited: _InheritedStyle
) -> None:
    rows = [
        row
        for row in _iter_table_rows(table, flow, inherited)
        if any(lines != [""] for _, _, lines in row)
    ]
    cells = sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell[1] - cell[0]
    )
    gap = len(CELL_SEPARATOR)
    widths = [gap] * max((end for _, end, _ in cells), default=0)
    for start, end, lines in cells:
        widths[end - 1] += max(
            min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH)
            + gap
            - sum(widths[start:end]),
            0,
        )
    column_offsets = list(accumulate(widths, initial=0))
    if _is_mostly_padding(rows, column_offsets):
        for row in rows:
            flow.write(
                CELL_SEPARATOR.join(
                    "\n".join(lines) for _, _, lines in row if lines != [""]
                )
                + "\n"
            )
        return
    for row in rows:
        cell_widths = [
            column_offsets[end] - column_offsets[start] - gap for start, end, _ in row
        ]
        for texts in zip_longest(*(lines for _, _, lines in row), fillvalue=""):
            padded = [
                text + " " * (w - _display_width(text))
                for text, w in zip(texts, cell_widths, strict=True)
            ]
            flow.write(CELL_SEPARATOR.join(padded).rstrip(" ") + "\n")


def _count_line_breaks(element: Element, inherited: _InheritedStyle) -> int:
    """Return the number of line breaks around an element: 0 for inline, 1 for its own line, 2 for a blank line."""
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in PARAGRAPHS and not (inherited.in_list and element.tag in LISTS):
        return 2
    return int(element.tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _render(element: Element, flow: _TextBuffer, inherited: _InheritedStyle) -> None:
    if not element.is_displayed():
        return
    tag = element.tag
    num_breaks = _count_line_breaks(element, inherited)
    renderer = (
        _render_list
        if tag in LISTS
        else {"li": _render_item, "table": _render_table}.get(tag, _render_children)
    )
    flow.separate(num_breaks)
    if tag == "br":
        flow.write("\n")
    (renderer if num_breaks else _render_children)(
        element, flow, _inherit_style(element, inherited)
    )
    flow.separate(num_breaks)


def render_page(page: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    body, title = parse(page)
    return title, _render_children(body, _TextBuffer(), _InheritedStyle()).text()


def with_page_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``title`` and ``text`` columns holding each page's title and full visible text.

    Excludes scripts, templates, comments, fallback content, and anything hidden by a ``hidden`` attribute, inline
    style or embedded stylesheet. Malformed markup is repaired. A null or empty page yields a null title and empty
    text. Rows are processed independently without a shuffle. Existing columns with the same names are replaced.
    """

    def render_batch(html_batch: pa.Array) -> list[tuple]:
        return list(zip(*map(render_page, html_batch.to_pylist()), strict=True))

    return with_struct_fields(
        pages_df,
        make_batch_udf(lambda: render_batch, "title string, text string")(
            sanitize_utf8(html_column)
        ),
    )
