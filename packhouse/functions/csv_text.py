"""Split raw CSV text into records and cells.

Spark's CSV reader applies one column count to all files and tolerates malformed quoting. Downloads
vary in column count, and a truncated one must not be billed, so they are parsed with regexes instead.
The quantifiers are possessive, so matching takes linear time and constant stack space for any file size.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.functions import ColumnOrName
from packhouse.functions.cells import clean

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_CELL = rf'(?<![^,\n])"{_INSIDE_QUOTES}"(?=,|\r?\n|\z)'
_WELL_FORMED = rf'\A[^"]*+(?:{_QUOTED_CELL}[^"]*+)*+\z'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_VALID_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_PREFIX = rf"\A\uFEFF?+(?:{_VALID_CELL}(?:,{_VALID_CELL})*+(?:\r?\n|\z))*+"
_CELL_AND_COMMA = rf'"?+((?<="){_INSIDE_QUOTES}|[^,]*+)"?+,'


def strip_bom(text: Column) -> Column:
    """Remove a single leading byte order mark, if present."""
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def is_well_formed(text: ColumnOrName) -> Column:
    """Check that quotes only enclose whole cells and that embedded quotes are escaped by doubling."""
    return F.regexp_like(text, F.lit(_WELL_FORMED))


def intact_records(text: ColumnOrName) -> Column:
    """Return the text before the first record with malformed quoting, or the full text if there is none."""
    return F.regexp_extract(text, _VALID_PREFIX, 0)


def split_records(text: ColumnOrName) -> Column:
    """Split well-formed CSV text into records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_cells(record: ColumnOrName) -> Column:
    """Split a record into unquoted, cleaned cells."""
    cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA), 1
    )
    # About 90% of cells are empty, so skip unquoting and cleaning for them.
    return F.transform(
        cells,
        lambda cell: F.when(
            cell != "", clean(F.replace(cell, F.lit('""'), F.lit('"')))
        ),
    )


def pad_or_truncate(cells: Column, width: ColumnOrName) -> Column:
    """Pad the cell array with nulls, or truncate it, to the given width."""
    return F.slice(
        F.concat(cells, F.array_repeat(F.lit(None).cast("string"), width)), 1, width
    )


def join_cells(*cells: Column) -> Column:
    """Join the non-null cells into a CSV record, quoting only those with a comma, a quote or a line break."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            reduce(operator.or_, map(cell.contains, ',"\r\n')), quoted
        ).otherwise(cell)

    return F.concat_ws(",", *map(quote_if_needed, cells))
