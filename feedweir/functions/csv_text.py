"""Column expressions for parsing CSV text with an unknown number of columns.

Files are UTF-8 with an optional byte-order mark (BOM) and LF or CRLF line endings. Cells may be
double-quoted, with embedded quotes escaped by doubling. Multiline cells are not supported.
"""

import codecs
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

_BYTE_ORDER_MARK = codecs.BOM_UTF8.decode()

# Matches a cell and its trailing comma. Possessive quantifiers avoid backtracking on long cells.
_CELL = r'((?:"[^"]*+")++|[^,]*+),'


def split_lines(content: Column) -> Column:
    """Split a file's bytes into non-empty lines, stripping line endings and the BOM."""
    text = replace(content.cast("string"), lit("\r\n"), lit("\n"))
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(split(without_bom, "\n"), "")


def first_line(content: Column) -> Column:
    """Return the first line of ``split_lines`` without splitting the rest, or null if none."""
    pattern = rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]+?)(?:\r?\n|\z)"
    return nullif(regexp_extract(content.cast("string"), pattern, 1), lit(""))


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into cells, unquoting them but preserving whitespace."""
    cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def cell_at(cells: Column, index: Column | int) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or missing."""
    return nullif(get(cells, index), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
