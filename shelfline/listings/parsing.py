"""Parsing of raw scraped listings into typed columns."""

from collections.abc import Sequence
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfline.functions import paths
from shelfline.functions.text import (
    MISSING_MARKERS,
    is_missing,
    parse_count,
    parse_percent,
    parse_price,
    parse_rating,
    present,
)
from shelfline.schema import LISTING_COLUMNS, MAX_LEVELS

# Non-numeric text in these columns is a parse error. A non-numeric rating just means unrated.
_STRICT_NUMERIC_COLUMNS = (
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "rating_count",
)
_DERIVED_COLUMNS = ("category_path", "cat_leaf", "cat_depth", "unreadable")
# Maps each listing column to the column that holds its raw text after parsing.
TEXT_COLUMNS = {name: f"{name}_text" for name in LISTING_COLUMNS}


def scraped(name: str) -> Column:
    """Return the raw text of a parsed listing column, aliased to its original name."""
    return col(TEXT_COLUMNS[name]).alias(name)


def parse_listings(
    listings: DataFrame, missing_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse the ten listing columns of a batch or streaming DataFrame. Other columns pass through.

    A value is missing if it is blank or exactly matches one of `missing_markers`.
    Missing IDs, names and links become null, and the five measures are parsed as numbers. `category` is replaced
    by `category_path`, `cat_leaf` and `cat_depth`. `unreadable` flags rows where a price, the discount or the
    review count is present but cannot be parsed into its numeric type. No rows are repaired or dropped, and the
    raw text is kept in `TEXT_COLUMNS`. Columns that a query does not use are pruned.
    """
    markers = tuple(missing_markers)
    return (
        listings.withColumns(_parsed_value_columns(markers))
        .withColumns(_derived_columns(markers))
        .drop("category")
    )


# Cached because building these expressions takes about a thousand JVM calls.
@cache
def _parsed_value_columns(markers: tuple[str, ...]) -> dict[str, Column]:
    parsers = {
        **dict.fromkeys(
            ("product_id", "product_name", "img_link", "product_link"),
            partial(present, markers=markers),
        ),
        **dict.fromkeys(("discounted_price", "actual_price"), parse_price),
        "discount_percentage": parse_percent,
        "rating": parse_rating,
        "rating_count": partial(parse_count, markers=markers),
    }
    # Only markers containing digits need to be nulled explicitly; the others never parse as numbers.
    numeric_markers = [marker for marker in markers if any(map(str.isdigit, marker))]
    input_cols = {
        name: (
            when(~col(name).isin(numeric_markers), col(name))
            if numeric_markers
            else col(name)
        )
        for name in parsers
    }
    return {
        **{name: parser(input_cols[name]) for name, parser in parsers.items()},
        "category_path": paths.normalise_path(col("category"), markers),
        **{text_col: col(name) for name, text_col in TEXT_COLUMNS.items()},
    }


@cache
def _derived_columns(markers: tuple[str, ...]) -> dict[str, Column]:
    path = col("category_path")
    parse_failures = (
        col(name).isNull() & ~is_missing(col(TEXT_COLUMNS[name]), markers)
        for name in _STRICT_NUMERIC_COLUMNS
    )
    return {
        "cat_leaf": paths.leaf(path),
        "cat_depth": paths.depth(path),
        "unreadable": reduce(or_, parse_failures),
    }


def restore_raw_listings(parsed: DataFrame) -> DataFrame:
    """Restore the raw listing columns, keeping any columns added after `parse_listings`."""
    parser_output_cols = {*LISTING_COLUMNS, *TEXT_COLUMNS.values(), *_DERIVED_COLUMNS}
    passthrough_cols = [
        name for name in parsed.columns if name not in parser_output_cols
    ]
    return parsed.select(*passthrough_cols, *map(scraped, LISTING_COLUMNS))


def add_level_columns(df: DataFrame, levels: int | None = MAX_LEVELS) -> DataFrame:
    """Split `category_path` into one column per level: `cat_l1`, `cat_l2` and so on.

    With `levels=None`, the number of columns is inferred from the deepest path, which requires an extra scan.
    """
    path = col("category_path")
    if levels is None:
        levels = df.agg(F.max(paths.depth(path))).first()[0] or 0
    return df.withColumns(
        {f"cat_l{level}": paths.level(path, level) for level in range(1, levels + 1)}
    )


def map_to_published_paths(parsed: DataFrame) -> DataFrame:
    """Return each category path with its listing count and the legacy path and depth used in earlier reports."""
    path = col("category_path")
    published_path = paths.repeat_leaf(path)
    path_counts = parsed.groupBy(path).agg(count("*").alias("listings"))
    return path_counts.select(
        path,
        paths.depth(path).alias("cat_depth"),
        published_path.alias("published_path"),
        paths.depth(published_path).alias("published_depth"),
        "listings",
    )
