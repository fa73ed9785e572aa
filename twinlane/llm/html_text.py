"""Extract the visible text of web pages, laid out as a browser would render it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from twinlane.llm.columns import with_struct_fields
from twinlane.llm.html_layout import render
from twinlane.llm.html_tree import build_tree
from twinlane.llm.tasks import map_values, to_valid_utf8


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, including navigation and footers.

    Paragraphs, headings, lists and tables are separated by blank lines, and other blocks by line breaks. List items
    get markers and indentation, table cells are aligned in columns, and preformatted text keeps its whitespace.
    Scripts, titles, comments and content hidden by attributes or simple CSS rules are excluded.

    Any string is accepted: malformed markup is repaired, and null or empty input yields an empty string. Very long
    or deeply nested pages are not truncated. No shuffle is needed. Duplicate rows are preserved, and an existing
    ``text`` column is overwritten.
    """
    return with_struct_fields(
        pages,
        struct(
            map_values(
                pages.sparkSession, page_text, to_valid_utf8(html), "string"
            ).alias("text")
        ),
    )


def page_text(html: bytes) -> str:
    return render(build_tree(html.decode()))
