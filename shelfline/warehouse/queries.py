"""Named queries that model the listing feed of a data folder as a star schema."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.listings.dedupe import select_best_listings
from shelfline.listings.rules import parse_valid_listings
from shelfline.runtime.scratch import checkpoint
from shelfline.sources.tables import DataFolder
from shelfline.warehouse import star


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension, with surrogate keys, from the deduplicated feed."""
    return star.build_categories(
        select_best_listings(parse_valid_listings(DataFolder(spark, data_dir).listings))
    )


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the deduplicated feed."""
    return star.build_products(
        select_best_listings(parse_valid_listings(DataFolder(spark, data_dir).listings))
    )


def build_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from the deduplicated feed, mapping each product to a single category key."""
    deduped_listings = select_best_listings(
        parse_valid_listings(DataFolder(spark, data_dir).listings)
    )
    product_paths = checkpoint(deduped_listings.select("product_id", "category_path"))
    return star.build_bridge(product_paths, star.build_categories(product_paths))


def build_multi_category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to every category it was listed in, flagging one as primary."""
    return star.build_weighted_bridge(
        parse_valid_listings(DataFolder(spark, data_dir).listings)
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the feed and each table built from it, reconciling every input row."""
    return star.reconcile_row_counts(DataFolder(spark, data_dir).listings)
