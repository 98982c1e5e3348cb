"""Column expressions that parse the CSV dialect used by deliveries and exports.

Commas separate fields, and lines end in LF or CRLF. A quote opens a quoted field only at the start of a field;
anywhere else, as in `TV 32"`, it is a literal character. Inside a quoted field, a quote is escaped by doubling it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
# Atomic groups and possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:(?>[^"]+)|"")*+'
_OPENING_QUOTE_PATTERN = r'(?<![^,\n])"'
_LITERAL_QUOTE_PATTERN = r'(?<=[^,\n])"'
_UNQUOTED_TEXT_PATTERN = r'(?>[^"\n]+(?!(?<=\r)\n))'
_RECORD_PATTERN = rf'(?:{_UNQUOTED_TEXT_PATTERN}|{_OPENING_QUOTE_PATTERN}{_QUOTED_CONTENT_PATTERN}"?|{_LITERAL_QUOTE_PATTERN})++'
_BALANCED_QUOTES_PATTERN = rf'\A(?:[^"]++|{_OPENING_QUOTE_PATTERN}{_QUOTED_CONTENT_PATTERN}"|{_LITERAL_QUOTE_PATTERN})*+\z'
_WELL_FORMED_QUOTES_PATTERN = rf'\A(?:[^"]++|{_OPENING_QUOTE_PATTERN}{_QUOTED_CONTENT_PATTERN}"(?![^,])|{_LITERAL_QUOTE_PATTERN})*+\z'
# A quoted field is captured with its opening quote to distinguish it from an unquoted field.
_FIELD_PATTERN = rf'("{_QUOTED_CONTENT_PATTERN}|(?>[^,]*))(?>[^,]*),'


def extract_records(text: Column) -> Column:
    """Split a file's text into records, dropping the byte order mark and empty lines."""
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return regexp_extract_all(body, lit(_RECORD_PATTERN), 0)


def ends_inside_quotes(line: Column, starts_inside: bool = False) -> Column:
    """Return whether a quoted field is still open at the end of the line."""
    normalized_line = concat(lit('"'), line) if starts_inside else line
    return when(
        line.contains('"'), ~normalized_line.rlike(_BALANCED_QUOTES_PATTERN)
    ).otherwise(starts_inside)


def has_broken_quoting(record: Column) -> Column:
    """Return whether a quote is unclosed, or closes mid-field in a multiline record, so records may have merged."""
    return when(
        record.contains("\n"), ~record.rlike(_WELL_FORMED_QUOTES_PATTERN)
    ).otherwise(ends_inside_quotes(record))


def extract_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def with_positions(
    rows: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Add a `positions` array with the 1-based index of each column in the header, or 0 if it is missing."""
    positions = array(*(array_position("names", name) for name in columns)).cast(
        "array<int>"
    )
    header_names = transform(extract_fields(coalesce(header, lit(""))), _unquote)
    return (
        rows.withColumn("names", header_names)
        .withColumn("positions", positions)
        .drop("names")
    )


def has_complete_header() -> Column:
    """Return whether the header contains all expected columns, based on `positions`."""
    return ~array_contains("positions", 0)


def values_at_positions(fields: Column) -> Column:
    """Return the unquoted field value at each index in `positions`, or null where the field is missing."""
    return transform("positions", lambda position: _unquote(get(fields, position - 1)))
