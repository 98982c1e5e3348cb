"""Parsers for scraped text: missing values, prices, percentages, counts and ratings.

Patterns use the (?U) flag to match all Unicode whitespace, including no-break spaces.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    when,
    zeroifnull,
)

from shelfline.schema import PERCENT_TYPE, PRICE_TYPE, UNROUNDED_RATING_TYPE

# Placeholders that scrapers write for missing values.
MISSING_MARKERS = ("NA", "N/A", "null", "nan")
CURRENCY_SIGN = "₹"

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def is_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether the text is null, blank or an exact match for a missing-value marker."""
    return text.isNull() | text.rlike(
        rf"(?U)\A(?:\s*+|{'|'.join(map(re.escape, markers))})\z"
    )


def present(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing values with null, leaving other text unchanged."""
    return when(~is_missing(text, markers), text)


def _extract_numeric_text(text: Column, ignored_chars: str, pattern: str) -> Column:
    """Remove `ignored_chars` and return the remaining number as a string, or '' if it does not match `pattern`."""
    for char in ignored_chars:
        text = replace(text, lit(char))
    return regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)


def _parse_number(
    text: Column, ignored_chars: str, pattern: str, sql_type: str
) -> Column:
    """Parse a number; null if invalid or out of range. A plain cast would also accept '1e3', '4d' and 'NaN'."""
    return nullif(
        _extract_numeric_text(text, ignored_chars, pattern), lit("")
    ).try_cast(sql_type)


def parse_price(text: Column) -> Column:
    """Parse a price such as '₹1,24,999.50' as a decimal; null if missing or invalid."""
    return _parse_number(text, CURRENCY_SIGN + ",", DECIMAL_PATTERN, PRICE_TYPE)


def parse_percent(text: Column) -> Column:
    """Parse a percentage such as '56%' as the decimal 56.00; null if missing or invalid."""
    return _parse_number(text, "%,", DECIMAL_PATTERN, PERCENT_TYPE)


def parse_count(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Parse a count such as '12,345' as an integer; 0 if missing and null if invalid."""
    return coalesce(
        _parse_number(text, ",", INTEGER_PATTERN, "int"),
        when(is_missing(text, markers), 0),
    )


def parse_rating(text: Column) -> Column:
    """Parse a rating without rounding, so 5.004 still fails a range check. Return 0 (unrated) if not numeric."""
    return zeroifnull(parse_rating_number(text))


def parse_rating_number(text: Column) -> Column:
    """Parse a rating as a decimal; null if missing or not numeric.

    Values that exceed the type's precision are shortened without affecting range checks or rounding: excess
    decimal places collapse to a trailing 1 (a sticky digit), and an oversized integer part is clamped to the
    largest integer that fits.
    """
    truncated = regexp_replace(
        _extract_numeric_text(text, "", DECIMAL_PATTERN),
        r"(\.[0-9]{19})0*+[0-9]++",
        "$11",
    )
    return regexp_replace(truncated, r"\A(-?)0*+[0-9]{19}.*", "$1" + "9" * 18).try_cast(
        UNROUNDED_RATING_TYPE
    )
