"""Named queries over the listing feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.rounding import cast_decimals_to_double
from shelfline.listings import sketches
from shelfline.listings.dedupe import assert_unique_products, select_best_listings
from shelfline.listings.parsing import (
    parse_listings,
    map_to_published_paths,
    scraped,
    add_level_columns,
)
from shelfline.listings.repair import filter_and_repair_listings, split_by_identifiers
from shelfline.runtime.scratch import checkpoint, new_scratch_path
from shelfline.schema import LISTING_COLUMNS, MAX_LEVELS, MEASURES
from shelfline.sources.tables import DataFolder, overwrite_parquet


def _read_parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the listing feed in `data_dir`."""
    return parse_listings(DataFolder(spark, data_dir).listings)


def clean_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five measures as numbers, with a flag for unparseable values."""
    return cast_decimals_to_double(
        _read_parsed_feed(spark, data_dir).select("src_order", *MEASURES, "unreadable")
    )


def category_hierarchy(
    spark: SparkSession, data_dir: str, levels: int | None = MAX_LEVELS
) -> DataFrame:
    """Return each listing's category levels, leaf, depth and normalised path.

    With `levels=None`, the number of level columns is inferred from the deepest path.
    """
    category_cols = ("cat_leaf", "cat_depth", "category_path")
    with_levels = add_level_columns(
        _read_parsed_feed(spark, data_dir).select("src_order", *category_cols), levels
    )
    return with_levels.select(*with_levels.drop(*category_cols).columns, *category_cols)


def category_repeat_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category path to the legacy format used in earlier reports, which repeated the leaf."""
    return map_to_published_paths(_read_parsed_feed(spark, data_dir))


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reviewed listing for each product, without applying validation rules.

    Only the product ID and ranking columns are parsed; the others keep their raw values.
    """
    parsed_cols = ("product_id", "rating", "rating_count")
    columns = [
        name if name in parsed_cols else scraped(name) for name in LISTING_COLUMNS
    ]
    deduplicated = checkpoint(
        select_best_listings(
            _read_parsed_feed(spark, data_dir).select("src_order", *columns)
        )
    )
    assert_unique_products(deduplicated)
    return cast_decimals_to_double(deduplicated)


def drop_missing_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return listings that have an ID and a name, and write the rest to Parquet for the scraper's owner."""
    valid_df, dropped_df = split_by_identifiers(DataFolder(spark, data_dir).listings)
    output_dir = output_dir or new_scratch_path(spark, "identifiers")
    overwrite_parquet(dropped_df, f"{output_dir}/dropped_listings")
    return valid_df


def repair_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with negative prices and out-of-range discounts and ratings corrected."""
    columns = (
        "src_order",
        "discounted_price",
        "actual_price",
        "discount_percentage",
        "rating",
        "repaired",
    )
    return cast_decimals_to_double(
        filter_and_repair_listings(_read_parsed_feed(spark, data_dir)).select(*columns)
    )


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct products per top-level category and day, with totals merged from persisted sketches."""
    daily_sketches = sketches.reach_summaries(_read_parsed_feed(spark, data_dir))
    output_dir = output_dir or new_scratch_path(spark, "reach")
    return sketches.rollup_distinct_products(
        overwrite_parquet(daily_sketches, f"{output_dir}/reach_summaries")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's heavy hitters (promoted products) with their approximate listing counts."""
    return sketches.find_frequent_products(
        parse_listings(DataFolder(spark, data_dir).listings)
    )
