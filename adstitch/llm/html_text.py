"""Render HTML pages as plain text, preserving their layout.

All visible text is extracted, including boilerplate. Paragraphs and headings are separated by a blank line
and other blocks by a line break. List items get markers and hanging indents, table cells are padded to
align their columns, and preformatted text keeps its whitespace.

Rendering is a narrow transformation: it runs in a single pass without a shuffle.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import count, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.llm.batches import apply_text_udf
from adstitch.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    parse,
)

_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_SECTION_ORDER = {"thead": -1, "tfoot": 1}
_INDENTED_TAGS = {"blockquote", "dd"}
_WHITESPACE_RE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_COLUMN_SEPARATOR = " | "
# Cap padding so that one long cell or large colspan cannot inflate the output size. Text is never truncated.
_MAX_PADDED_WIDTH = 80
_MAX_SPANNED_COLUMNS = 64
# Roman numerals and their values.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


def extract_text(pages: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a column containing all visible text from the `html` column.

    Null or empty HTML yields an empty string, and input without markup is still parsed as HTML. All rows
    (including duplicates) and columns are preserved, except that an existing `text_column` is overwritten.
    """
    text = apply_text_udf(
        lambda batch: pa.array(map(render, batch.to_pylist()), pa.string()),
        "string",
        F.col("html"),
    )
    return pages.withColumn(text_column, text)


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    return "\n".join(_render_lines([parse(html)]))


def _render_lines(
    nodes: Iterable[Element | str], preformatted: bool = False, in_list: bool = False
) -> list[str]:
    layout = _FlowLayout(in_list)
    layout.add(nodes, preformatted)
    layout.end_line()
    while layout.lines and not layout.lines[-1]:
        layout.lines.pop()
    return layout.lines


class _FlowLayout:
    """Lays out nodes as lines of text from top to bottom, collapsing the margins of adjacent blocks."""

    def __init__(self, in_list: bool):
        self.in_list = in_list
        self.lines: list[str] = []
        self.line: list[str] = []
        self.owes_space = self.owes_margin = False
        self.numbers: Iterator[int] | None = None
        self.numerals = "1"

    def add(self, nodes: Iterable[Element | str], preformatted: bool) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._add_text(node, preformatted)
            elif node.tag == "br":
                self._break_line()
            elif node.is_block or node.tag == "table":
                has_margin = node.tag in _PARAGRAPH_TAGS and not (
                    node.tag in LIST_TAGS and self.in_list
                )
                self.end_line(has_margin)
                self._add_block(node)
                self.end_line(has_margin)
            else:
                self.add(node.children, node.preformatted)

    def end_line(self, has_margin: bool = False) -> None:
        if self.line:
            self._add_lines(["".join(self.line)])
        self.line, self.owes_space = [], False
        self.owes_margin |= has_margin

    def _break_line(self) -> None:
        if self.lines and not self.line:
            self._add_lines([""])
        self.end_line()

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        if lines:
            if self.owes_margin and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += [
                marker + lines[0],
                *(line and " " * len(marker) + line for line in lines[1:]),
            ]
            self.owes_margin = False

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_idx, line in enumerate(text.split("\n")):
                if line_idx:
                    self._break_line()
                self._write(line)
        elif text := _WHITESPACE_RE.sub(" ", text):
            self.owes_space |= text[0] == " "
            self._write(text.strip(" "))
            self.owes_space = text[-1] == " "

    def _write(self, text: str) -> None:
        if text:
            self.line += [" ", text] if self.owes_space and self.line else [text]
            self.owes_space = False

    def _add_block(self, block: Element) -> None:
        if block.tag == "table":
            rows, non_cell_nodes = _extract_table_rows(block)
            self.add(non_cell_nodes, block.preformatted)
            self.end_line()
            self._add_lines(_render_table(rows))
        elif block.tag == "li":
            if self.numbers and "value" in block.attributes:
                self.numbers = count(_get_int_attribute(block, "value"))
            numbering_type = block.attributes.get("type", self.numerals)
            marker = (
                f"{_format_list_number(next(self.numbers), numbering_type)}. "
                if self.numbers
                else "- "
            )
            self._add_lines(
                _render_lines(block.children, block.preformatted, in_list=True), marker
            )
        elif block.tag in _INDENTED_TAGS:
            self._add_lines(_render_lines(block.children, block.preformatted), "  ")
        elif block.tag in LIST_TAGS:
            outer_numbering = self.numbers, self.numerals
            self.numbers, self.numerals = _make_list_counter(
                block
            ), block.attributes.get("type", "1")
            self.add(block.children, block.preformatted)
            self.numbers, self.numerals = outer_numbering
        else:
            self.add(block.children, block.preformatted)


def _get_tag(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag


def _get_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _make_list_counter(list_element: Element) -> Iterator[int] | None:
    if list_element.tag != "ol":
        return None
    if "reversed" not in list_element.attributes:
        return count(_get_int_attribute(list_element, "start"))
    return count(
        _get_int_attribute(
            list_element,
            "start",
            sum(_get_tag(child) == "li" for child in list_element.children),
        ),
        -1,
    )


def _format_list_number(number: int, numbering_type: str) -> str:
    """Format a number as letters (`a`, `A`) or Roman numerals (`i`, `I`). Other types and out-of-range numbers use digits."""
    label = ""
    if numbering_type in ("a", "A"):
        while number > 0:
            number, letter_idx = divmod(number - 1, 26)
            label = chr(ord("a") + letter_idx) + label
    elif numbering_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            repeats, number = divmod(number, value)
            label += symbol * repeats
    return (label.upper() if numbering_type.isupper() else label) or str(number)


def _extract_table_rows(
    table: Element,
) -> tuple[list[list[Element]], list[Element | str]]:
    """Return the cells of each row and the nodes to render above the table (its caption and any non-cell content)."""
    rows, non_cell_nodes = [], []

    def collect_rows(parent: Element) -> None:
        for child in sorted(
            parent.children, key=lambda node: _SECTION_ORDER.get(_get_tag(node), 0)
        ):
            tag = _get_tag(child)
            if tag == "tr":
                rows.append([])
            if tag == "tr" or tag in TABLE_SECTION_TAGS:
                collect_rows(child)
            else:
                (rows[-1] if tag in CELL_TAGS and rows else non_cell_nodes).append(
                    child
                )

    collect_rows(table)
    return rows, non_cell_nodes


def _render_table(rows: list[list[Element]]) -> list[str]:
    """Render rows with aligned columns. A spanning cell appears in its first row and column, leaving the rest empty."""
    grid, rowspan_ends, widths = [], {}, {}
    for row_idx, row in enumerate(rows):
        cells: list[list[str]] = []
        for cell in row:
            while rowspan_ends.get(len(cells), 0) > row_idx:
                cells.append([])
            column, lines = len(cells), _render_lines(cell.children, cell.preformatted)
            spanned_columns = range(
                column,
                min(column + _get_int_attribute(cell, "colspan"), _MAX_SPANNED_COLUMNS),
            )
            rowspan_ends |= dict.fromkeys(
                spanned_columns,
                row_idx + max(1, _get_int_attribute(cell, "rowspan") or len(rows)),
            )
            widths[column] = max([widths.get(column, 0), *map(_display_width, lines)])
            cells.append(lines)
        grid.append(cells)

    def pad_cell(column: int, text: str) -> str:
        return text + " " * (
            min(widths.get(column, 0), _MAX_PADDED_WIDTH) - _display_width(text)
        )

    def format_line(parts: tuple[str, ...]) -> str:
        last_column = max(
            (column for column, part in enumerate(parts) if part), default=0
        )
        return _COLUMN_SEPARATOR.join(
            [
                *(pad_cell(column, parts[column]) for column in range(last_column)),
                parts[last_column],
            ]
        )

    return [
        format_line(parts)
        for cells in grid
        for parts in zip_longest(*cells, fillvalue="")
    ]


def _display_width(text: str) -> int:
    """Return the display width of `text` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in text
    )
