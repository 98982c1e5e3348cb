"""Strict casting of exported text to its declared type. Unlike scraped text, values are not trimmed or cleaned."""

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit, when

from shelfline.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from shelfline.schema import Field

_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _matches_type_pattern(field: Field) -> Column:
    base_type = field.sql_type.partition("(")[0]
    return col(field.name).rlike(rf"\A{_TYPE_PATTERNS[base_type]}\z")


def strict_cast(field: Field) -> Column:
    """Cast the field's string column to its declared type, returning null for invalid values."""
    text = col(field.name)
    if field.sql_type == "string":
        return text
    return when(_matches_type_pattern(field), text.try_cast(field.sql_type))


def type_problem(field: Field) -> Column:
    """Return 'too_long', 'malformed' or 'out_of_range' if the value is invalid for the field, otherwise null."""
    text = col(field.name)
    if field.max_length is not None:
        return when(length(text) > field.max_length, "too_long")
    if field.sql_type == "string":
        return lit(None).cast("string")
    cast_error = "malformed" if field.sql_type == "date" else "out_of_range"
    return when(~_matches_type_pattern(field), "malformed").when(
        text.isNotNull() & text.try_cast(field.sql_type).isNull(), cast_error
    )
