"""Expressions for parsing a column that holds entire CSV files.

Spark's CSV reader needs files on disk with a common schema, and ``from_csv`` parses a single record with a known field
count. Landed files are stored in a table, vary in field count and contain quoted line breaks, so they are parsed with
two regular expressions. Every quantifier is possessive, so matching takes linear time and cannot overflow the stack on
long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from indexpanel.functions.columns import ColumnOrName, as_column

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_FIELD_AFTER_COMMA = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*+)[^,]*+'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def csv_records(content: ColumnOrName) -> Column:
    """Split a file into an array of records, each an array of unquoted fields.

    A leading byte-order mark and blank lines are dropped. Records end with LF or CRLF.
    """
    return transform(regexp_extract_all(_strip_bom(content), lit(_RECORD), 0), _fields)


def csv_header(content: ColumnOrName) -> Column:
    """Return the fields of a file's first record without parsing the rest."""
    return _fields(regexp_extract(_strip_bom(content), _RECORD, 0))


def has_record(content: ColumnOrName, first_field_pattern: str) -> Column:
    """Check whether any record's first field fully matches a pattern, stopping at the first match.

    The pattern must not match the empty string, quotes, commas or line breaks.
    """
    target = rf'(?:"(?:{first_field_pattern})(?:"(?!")|\z)|(?:{first_field_pattern})(?![^,\r\n]))'
    return _strip_bom(content).rlike(
        rf"\A[\r\n]*+(?:(?!{target}){_RECORD}[\r\n]*+)*+{target}"
    )


def _strip_bom(content: ColumnOrName) -> Column:
    content = as_column(content)
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)


def _fields(record: Column) -> Column:
    fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1)
    return transform(fields, lambda text: replace(text, lit('""'), lit('"')))


def field(record: ColumnOrName, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range (including position 0)."""
    return nullif(get(record, position - 1), lit(""))
