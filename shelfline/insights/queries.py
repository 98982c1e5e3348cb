"""Named report queries over the warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.rounding import cast_decimals_to_double
from shelfline.insights import categories, dashboard, platform, products
from shelfline.sources.tables import DataFolder


def platform_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return platform KPIs as a single row."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        platform.compute_overview(tables.fact, tables.categories)
    )


def best_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated leaf categories that meet the minimum product count."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        categories.get_best_rated(
            categories.build_scorecard(tables.fact, tables.categories)
        )
    )


def weak_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest-rated leaf categories that meet the minimum product count."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        categories.get_worst_rated(
            categories.build_scorecard(tables.fact, tables.categories)
        )
    )


def strongest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaf categories above the platform average on rating, discount and reviews, for marketing to target."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        categories.get_above_average_categories(tables.fact, tables.categories)
    )


def quality_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 leaf categories with the highest percentage of products rated excellent."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        categories.get_highest_quality(tables.fact, tables.categories)
    )


def popular_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 category paths with the most products."""
    tables = DataFolder(spark, data_dir)
    return categories.get_top_paths_by_product_count(tables.bridge, tables.categories)


def top_categories_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 leaf categories with the most reviews, for the engagement chart."""
    tables = DataFolder(spark, data_dir)
    return categories.get_most_reviewed_categories(tables.fact, tables.categories)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts per leaf category and whole-star rating, limited to the first 20 rows."""
    tables = DataFolder(spark, data_dir)
    return categories.rating_distribution(tables.fact, tables.categories)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active categories in the current snapshot, by path and by leaf name."""
    tables = DataFolder(spark, data_dir)
    return categories.compute_coverage(tables.fact, tables.categories)


def quality_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, average rating and average review count per category depth."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        categories.compute_quality_by_depth(tables.fact, tables.categories)
    )


def best_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 deals: products with a high rating, many reviews and a deep discount."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        products.best_deals(tables.fact, tables.products, tables.categories)
    )


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 hidden gems: products with an excellent rating, enough reviews and a modest price."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        products.hidden_gems(tables.fact, tables.products, tables.categories)
    )


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products with the most reviews."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        products.get_most_reviewed_products(tables.fact, tables.products)
    )


def discount_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average rating, review count and selling price for the low, medium and high discount ranges."""
    return cast_decimals_to_double(
        platform.discount_vs_rating(DataFolder(spark, data_dir).fact)
    )


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average rating, discount and review count for the four price segments."""
    return cast_decimals_to_double(
        platform.price_segments(DataFolder(spark, data_dir).fact)
    )


def rating_by_price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating per price segment, for the segment chart."""
    return price_segments(spark, data_dir).select("price_segment", "avg_rating")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts per half-star bin, for the rating chart."""
    return platform.compute_rating_histogram(DataFolder(spark, data_dir).fact)


def sliced_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated leaf categories per top-level category and price segment, for the dashboard."""
    tables = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        dashboard.get_best_categories_by_slice(tables.fact, tables.categories)
    )
