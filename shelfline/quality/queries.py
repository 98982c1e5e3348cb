"""Named data quality checks that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.rounding import cast_decimals_to_double
from shelfline.listings.dedupe import select_best_listings
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import parse_valid_listings
from shelfline.quality import drift, exports, feed, markers, star
from shelfline.quality.profile import profile_columns
from shelfline.schema import BRIDGE_EXPORT, CATEGORY_EXPORT, PRODUCT_EXPORT
from shelfline.sources.tables import DataFolder


def quality_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Count the violations of each quality rule across the feed. If `strict`, raise on the first failed rule."""
    report_df = feed.build_gate_report(
        parse_listings(DataFolder(spark, data_dir).listings)
    )
    if strict:
        feed.enforce_gate(report_df)
    return report_df


def check_listing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that violate a price, rating or category rule, with their raw values."""
    return feed.find_rule_violations(
        parse_listings(DataFolder(spark, data_dir).listings)
    )


def check_unique_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product IDs in the feed, with counts of their distinct names, paths and prices."""
    return feed.find_duplicate_products(
        parse_listings(DataFolder(spark, data_dir).listings)
    )


def stated_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose stated discount does not match the discount implied by their prices."""
    return cast_decimals_to_double(
        feed.find_discount_mismatches(
            parse_listings(DataFolder(spark, data_dir).listings)
        )
    )


def missing_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how more missing-value markers would affect listing acceptance, and which values remain unparseable."""
    return markers.audit_missing_markers(DataFolder(spark, data_dir).listings)


def feed_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift between the feed and the warehouse for each measure and main category."""
    data = DataFolder(spark, data_dir)
    return drift.detect_feed_drift(
        select_best_listings(parse_valid_listings(data.listings)),
        data.fact,
        data.categories,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing-value count and completeness of each feed column."""
    return cast_decimals_to_double(
        profile_columns(DataFolder(spark, data_dir).listings)
    )


def check_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported categories whose levels, depth and path are inconsistent."""
    return exports.find_hierarchy_violations(
        DataFolder(spark, data_dir).export(CATEGORY_EXPORT)
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary and unique key values in the exports."""
    keyed_tables = DataFolder(spark, data_dir).exports(
        PRODUCT_EXPORT, CATEGORY_EXPORT, BRIDGE_EXPORT
    )
    return exports.find_duplicate_keys(keyed_tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NOT NULL constraint violations in the exports."""
    return exports.find_not_null_violations(DataFolder(spark, data_dir).exports())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported bridge and fact rows that reference a missing product or category."""
    return exports.find_foreign_key_violations(DataFolder(spark, data_dir).exports())


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported values that violate the length, format or range of their warehouse column."""
    return exports.find_type_violations(DataFolder(spark, data_dir).exports())


def check_star_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that are inconsistent across warehouse tables, e.g. duplicate loads or stale leaf categories."""
    return star.find_inconsistent_products(DataFolder(spark, data_dir).warehouse)
