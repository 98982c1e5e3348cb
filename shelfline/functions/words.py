"""Tokenization and normalisation of product names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    trim,
)

# Two or more letters in any script that are not part of a model number such as 'XR200B'.
WORD_PATTERN = r"(?<![\p{L}\p{M}\p{N}])[\p{L}\p{M}]{2,}+(?!\p{N})"


def words(name: Column) -> Column:
    """Tokenize a name into distinct lowercase words."""
    return array_distinct(regexp_extract_all(lower(name), lit(WORD_PATTERN), 0))


def stem(name: Column) -> Column:
    """Return the lowercase name before any parenthesized variant, with whitespace collapsed; null if empty."""
    normalised = regexp_replace(lower(substring_index(name, "(", 1)), r"(?U)\s+", " ")
    return nullif(trim(normalised), lit(""))


def extract_base_name_words(name: Column) -> Column:
    """Return the sorted, distinct, lowercase alphanumeric tokens of a name before any parenthesized variant."""
    tokens = regexp_extract_all(
        lower(substring_index(name, "(", 1)), lit(r"[\p{L}\p{M}\p{N}]++"), 0
    )
    return sort_array(array_distinct(tokens))
