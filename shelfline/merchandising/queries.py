"""Named merchandising queries over the warehouse in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.rounding import cast_decimals_to_double
from shelfline.listings.rules import parse_valid_listings
from shelfline.merchandising import (
    alternatives,
    attention,
    benchmarks,
    bundles,
    merges,
    promotions,
    similar,
    taxonomy,
    variants,
)
from shelfline.sources.tables import DataFolder


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products, reviews and ratings at each category tree node, counting each product once per node."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        taxonomy.roll_up_category_tree(data.bridge, data.categories, data.fact)
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of categories that share products."""
    data = DataFolder(spark, data_dir)
    return taxonomy.category_overlap(data.bridge, data.categories)


def taxonomy_merge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest which similarly named categories should be merged and which only share a leaf name."""
    data = DataFolder(spark, data_dir)
    return merges.suggest_category_merges(data.categories, data.bridge, data.products)


def featured_deals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three deals for each category's featured section."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        promotions.select_featured_deals(data.fact, data.products, data.categories)
    )


def cross_sell_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three hidden gems from related categories for each product's cart page."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        promotions.recommend_cross_sell_gems(data.fact, data.categories)
    )


def promotion_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle deals with complementary hidden gems for banners and checkout pages."""
    return cast_decimals_to_double(
        bundles.build_promotion_bundles(DataFolder(spark, data_dir).warehouse)
    )


def upsell_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the best higher-rated alternative in its category at a moderately higher price."""
    return cast_decimals_to_double(
        alternatives.find_upsell_alternatives(DataFolder(spark, data_dir).fact)
    )


def price_rating_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products on each category's Pareto frontier of price, rating and review count."""
    return cast_decimals_to_double(
        alternatives.compute_price_rating_frontier(DataFolder(spark, data_dir).fact)
    )


def onboarding_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each newly scraped product with the median rating and price of its category."""
    data = DataFolder(spark, data_dir)
    medians = benchmarks.compute_category_benchmarks(data.fact, data.categories)
    return cast_decimals_to_double(
        benchmarks.benchmark_new_products(
            parse_valid_listings(data.listings), data.products, medians
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced far from their category's median, which suggests a scraping or categorization error."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        benchmarks.find_price_outliers(data.fact, data.categories)
    )


def weighted_rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rated products overall and per category by a Bayesian average that adjusts for low review counts."""
    return cast_decimals_to_double(
        benchmarks.rank_by_weighted_rating(DataFolder(spark, data_dir).fact)
    )


def review_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each main category's reviews are in its most-reviewed products."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        attention.compute_review_concentration(data.fact, data.categories)
    )


def discount_effect_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate discounts with ratings and review counts, per main category and price segment."""
    data = DataFolder(spark, data_dir)
    return attention.compute_discount_effect(data.fact, data.categories)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product page, recommend five similarly named products in the same main category, excluding variants."""
    data = DataFolder(spark, data_dir)
    return similar.similar_products(data.fact, data.products, data.categories)


def variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the colour and size variants of each product into families."""
    return variants.group_product_variants(DataFolder(spark, data_dir).products)
