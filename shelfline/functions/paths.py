"""Column expressions for category paths: pipe-delimited level names ordered from root to leaf."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    sequence,
    split,
    split_part,
    substring_index,
    transform,
    when,
)

from shelfline.functions.text import MISSING_MARKERS

SEPARATOR = "|"

_NORMALISED_PATH_PATTERN = r"(?U)\A(?:(?!\s)(?>[^|]+)(?<!\s)\|?+)++(?<!\|)\z"
_PADDED_SEPARATOR_PATTERN = r"(?U)(?<!\s)\s*+\|[\s|]*+"


def normalise_path(
    category: Column, missing_markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Normalise scraped category text by trimming levels and dropping empty ones. Return '' if none remain."""
    separator = lit(SEPARATOR)
    wrapped = concat(separator, category, separator)
    normalised = btrim(
        regexp_replace(wrapped, _PADDED_SEPARATOR_PATTERN, separator), separator
    )
    return (
        when(category.isNull() | category.isin(list(missing_markers)), "")
        # Fast path: nearly all values are already normalised, and the check costs a third as much as the rewrite.
        .when(category.rlike(_NORMALISED_PATH_PATTERN), category).otherwise(normalised)
    )


def pieces(path: Column) -> Column:
    """Split a path on pipes, without trimming."""
    return split(path, r"\|")


def depth(path: Column) -> Column:
    """Return the number of levels in a normalised path."""
    return when(path == "", 0).otherwise(array_size(pieces(path)))


def level(path: Column, position: int) -> Column:
    """Return the level at a 1-based position in a normalised path, or null if the path is shorter."""
    return nullif(split_part(path, lit(SEPARATOR), lit(position)), lit(""))


def leaf(path: Column) -> Column:
    """Return the last level of a normalised path, or null if the path is empty."""
    return when(path != "", substring_index(path, SEPARATOR, -1))


def repeat_leaf(path: Column) -> Column:
    """Append the leaf as an extra level to match the legacy report format: A|B|C becomes A|B|C|C."""
    return concat_ws(SEPARATOR, path, leaf(path))


def ancestor_paths(path: Column) -> Column:
    """Return every prefix of a path, from the main category down to the full path."""
    return transform(
        sequence(lit(1), array_size(pieces(path))),
        lambda length: array_join(F.slice(pieces(path), 1, length), SEPARATOR),
    )
