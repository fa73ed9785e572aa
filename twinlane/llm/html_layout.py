"""Render an HTML element tree as plain text, with block spacing, list markers and column-aligned tables."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from twinlane.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

# Cap padding to keep the output size proportional to the input. A wider cell shifts the rest of its line right.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_WIDTH = 1000

_CELL_GAP = "  "
_MAX_SPAN = 100
_LIST_TAGS = frozenset(["ul", "ol", "menu", "dir"])
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | {"p", "blockquote", "dl", "figure", "hr", "pre", "listing", "xmp", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"option", "caption", "tr"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_MULTIPLE_SPACES = re.compile("  +")


def render(root: Element) -> str:
    buffer = _LineBuffer()
    buffer.add_children(root)
    return "\n".join(buffer.finish())


class _LineBuffer:
    """Accumulates output lines. Blank lines around blocks are collapsed and only emitted between lines of text."""

    def __init__(self):
        self._lines: list[str] = []
        self._line: list[str] = []
        self._wants_gap = self._wants_space = False
        # One margin per open list item or indented block. An item's margin is its marker until its first line is written.
        self._margins: list[str] = []
        self._numbers: list[Iterator[int | None]] = [repeat(None)]

    def finish(self) -> list[str]:
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def add_children(self, parent: Element) -> None:
        for child in parent.children:
            if not isinstance(child, str):
                self._add_element(child)
            elif parent.preformatted:
                self._add_lines(child.split("\n"))
            else:
                self._add_words(child)

    def _add_element(self, element: Element) -> None:
        tag, display = element.tag, element.display
        if tag == "br":
            self._add_lines(["", ""])
        elif tag != "table" and (
            display.startswith(("inline", "contents"))
            if display
            else tag not in _LINE_BREAK_TAGS
        ):
            self.add_children(element)
        else:
            needs_blank_line = tag in _BLANK_LINE_TAGS and not (
                tag in _LIST_TAGS and len(self._numbers) > 1
            )
            self._end_line(needs_blank_line)
            self._add_block(element)
            self._end_line(needs_blank_line)

    def _add_block(self, element: Element) -> None:
        if element.tag == "table":
            self._add_table(element)
        elif element.tag in _LIST_TAGS:
            self._numbers.append(
                count(_parse_int_attribute(element, "start", 1))
                if element.tag == "ol"
                else repeat(None)
            )
            self.add_children(element)
            self._numbers.pop()
        elif element.tag == "li" or element.tag in _INDENTS:
            self._margins.append(_INDENTS.get(element.tag) or self._marker(element))
            self.add_children(element)
            self._margins.pop()
        else:
            self.add_children(element)

    def _marker(self, item: Element) -> str:
        number = next(self._numbers[-1])
        if number is None:
            return "- "
        number = _parse_int_attribute(item, "value", number)
        self._numbers[-1] = count(number + 1)
        return f"{number}. "

    def _add_table(self, table: Element) -> None:
        rows, non_cell_content = [], Element("caption")
        _collect_table_rows(table, rows, non_cell_content)
        self.add_children(non_cell_content)
        self._end_line()
        self._add_lines(list(_render_aligned_rows(list(_place_cells(rows)))) or [""])

    def _add_words(self, text: str) -> None:
        text = _MULTIPLE_SPACES.sub(
            " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        )
        self._wants_space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words)
            self._wants_space = text.endswith(" ")

    def _add_lines(self, lines: list[str]) -> None:
        """Append the first of ``lines`` to the current line and start a new line for each of the rest."""
        self._write(lines[0])
        for line in lines[1:]:
            if self._lines and not self._line:
                self._lines.append("")
            self._end_line()
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if not self._line:
            if self._wants_gap and self._lines and self._lines[-1]:
                self._lines.append("")
            self._line = list(self._margins)
            self._margins = [" " * len(margin) for margin in self._margins]
        elif self._wants_space:
            self._line.append(" ")
        self._line.append(text)
        self._wants_gap = self._wants_space = False

    def _end_line(self, needs_blank_line: bool = False) -> None:
        if self._line:
            line = "".join(self._line).replace("\xa0", " ").rstrip()
            if line or self._lines:
                self._lines.append(line)
            self._line = []
        self._wants_gap |= needs_blank_line


class _Cell(NamedTuple):
    """A table cell spanning columns ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    lines: list[str]


def _collect_table_rows(
    parent: Element, rows: list[list[Element]], non_cell_content: Element
) -> None:
    section_order = {"thead": -1, "tfoot": 1}
    for child in sorted(
        parent.children, key=lambda node: section_order.get(getattr(node, "tag", ""), 0)
    ):
        tag = getattr(child, "tag", "")
        if tag in CELL_TAGS:
            rows[-1].append(child)
        elif tag == "tr" or tag in ROW_GROUP_TAGS:
            rows += [[]] if tag == "tr" else []
            _collect_table_rows(child, rows, non_cell_content)
        else:
            non_cell_content.children.append(child)


def _place_cells(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    next_free_row = defaultdict(int)
    for row_number, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while next_free_row.get(column, 0) > row_number:
                column += 1
            colspan, rowspan = (
                min(max(_parse_int_attribute(element, name, 1), 1), _MAX_SPAN)
                for name in ("colspan", "rowspan")
            )
            if rowspan > 1:
                next_free_row.update(
                    dict.fromkeys(range(column, column + colspan), row_number + rowspan)
                )
            cell_buffer = _LineBuffer()
            cell_buffer.add_children(element)
            cells.append(_Cell(column, column + colspan, cell_buffer.finish()))
            column += colspan
        yield cells


def _render_aligned_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    for row in rows:
        for line_index in count():
            row = [cell for cell in row if len(cell.lines) > line_index]
            if not row:
                break
            parts, width = [], 0
            for cell in row:
                if text := cell.lines[line_index]:
                    padding = max(
                        offsets[cell.first] - width, len(_CELL_GAP) if parts else 0
                    )
                    parts += [" " * padding, text]
                    width += padding + _display_width(text)
            yield "".join(parts)


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return each column's start offset: the leftmost position that clears the cells ending before it."""
    cells_by_end = defaultdict(list)
    for cell in cells:
        if cell.lines:
            cells_by_end[cell.end].append(cell)
    offsets, position = {}, 0
    for column in sorted({cell.first for cell in cells} | cells_by_end.keys()):
        for cell in cells_by_end[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            position = max(position, offsets[cell.first] + width + len(_CELL_GAP))
        offsets[column] = min(position, MAX_ALIGNED_WIDTH)
    return offsets


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        2 if east_asian_width(char) in ("W", "F") else 1
        for char in text
        if not combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
