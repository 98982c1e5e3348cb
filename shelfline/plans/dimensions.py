"""Incrementally update a single dimension table from the feed and report what each merge changed.

Versions are stored in a subfolder named after the dimension. A merge writes a new version and publishes it only
once it is complete, so an interrupted job never leaves a partially merged table.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.listings.intake import take_in
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import WAREHOUSE_RULES, parse_valid_listings
from shelfline.quality.star import assert_constraints
from shelfline.runtime.actions import run_concurrently
from shelfline.schema import CATEGORIES, PRODUCTS, Table
from shelfline.sources.tables import DataFolder, overwrite_parquet
from shelfline.sources.versions import Versions
from shelfline.warehouse.merge import merge_categories, merge_products

# A valid category path is stored even if its listing fails other validation rules.
_PATH_RULES = ("depth", "path", "level_length")


def _versions(spark: SparkSession, output_dir: str, table: Table) -> Versions:
    return Versions(spark, f"{output_dir}/{table.name}")


def import_dimension(table: Table, df: DataFrame, output_dir: str) -> None:
    """Publish an unmodified copy of a dimension as the base version for later merges."""
    with _versions(df.sparkSession, output_dir, table).publish() as version_dir:
        DataFolder(df.sparkSession, version_dir).write(table, df)


def read_dimension(spark: SparkSession, output_dir: str, table: Table) -> DataFrame:
    """Read the latest published version of a dimension."""
    return DataFolder(spark, _versions(spark, output_dir, table).latest()).read(table)


def refresh_categories(listings: DataFrame, output_dir: str) -> DataFrame:
    """Insert the listings' new paths into the category dimension, and return it with each row's `action`."""
    spark = listings.sparkSession
    existing = read_dimension(spark, output_dir, CATEGORIES)
    merged = merge_categories(existing, parse_valid_listings(listings, _PATH_RULES))
    with _versions(spark, output_dir, CATEGORIES).publish() as version_dir:
        written = overwrite_parquet(
            merged, DataFolder(spark, version_dir).path(CATEGORIES)
        )
        assert_constraints({CATEGORIES: written}, predecessor={CATEGORIES: existing})
    return written


def refresh_products(listings: DataFrame, output_dir: str) -> DataFrame:
    """Upsert valid, deduplicated listings into the product dimension, and return it with each row's `action`."""
    spark = listings.sparkSession
    existing = read_dimension(spark, output_dir, PRODUCTS)
    with (
        take_in(parse_listings(listings), WAREHOUSE_RULES) as intake,
        _versions(spark, output_dir, PRODUCTS).publish() as version_dir,
    ):
        written, _ = run_concurrently(
            spark,
            lambda: overwrite_parquet(
                merge_products(existing, intake.best),
                DataFolder(spark, version_dir).path(PRODUCTS),
            ),
            lambda: intake.quarantine(version_dir),
        )
    return written
