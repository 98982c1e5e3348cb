"""Category-level reports.

Most reports group by leaf name, so paths with the same leaf are merged. Rankings sort on the rounded
metrics, treat null as the largest value, and use a final tie-breaker for deterministic results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    lit,
    lower,
    when,
    zeroifnull,
)

from shelfline.functions.retail import MIN_CATEGORY_SIZE, rating_bucket
from shelfline.insights.subtotals import (
    compute_category_subtotals,
    mean,
    percent_of_rows,
    row_count,
    total,
)
from shelfline.runtime.scratch import checkpoint


def _aggregate_by_leaf(
    fact: DataFrame, categories: DataFrame, *agg_exprs: Column
) -> DataFrame:
    return (
        compute_category_subtotals(fact, categories)
        .groupBy(col("cat_leaf").alias("category"))
        .agg(*agg_exprs)
    )


def _top_n_leaves(leaf_metrics: DataFrame, limit: int, *sort_cols: Column) -> DataFrame:
    return leaf_metrics.orderBy(*sort_cols, asc_nulls_last("category")).limit(limit)


def build_scorecard(
    fact: DataFrame, categories: DataFrame, min_products: int = MIN_CATEGORY_SIZE
) -> DataFrame:
    """Compute rating, discount, review and price metrics for leaf categories with at least `min_products` products."""
    return _aggregate_by_leaf(
        fact,
        categories,
        row_count().alias("product_count"),
        mean("rating").alias("avg_rating"),
        mean("discount_percentage").alias("avg_discount"),
        total("rating_count").alias("total_reviews"),
        mean("actual_price").alias("avg_actual_price"),
        mean("discounted_price").alias("avg_discounted_price"),
    ).filter(col("product_count") >= min_products)


def get_best_rated(scorecard: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-rated categories from `build_scorecard`, breaking ties by most reviews."""
    return _top_n_leaves(
        scorecard,
        limit,
        desc_nulls_first("avg_rating"),
        desc_nulls_first("total_reviews"),
    )


def get_worst_rated(scorecard: DataFrame, limit: int = 10) -> DataFrame:
    """Return the lowest-rated categories from `build_scorecard`, breaking ties by most reviews."""
    return _top_n_leaves(
        scorecard,
        limit,
        asc_nulls_last("avg_rating"),
        desc_nulls_first("total_reviews"),
    )


def get_above_average_categories(
    fact: DataFrame, categories: DataFrame, min_products: int = MIN_CATEGORY_SIZE
) -> DataFrame:
    """Return leaf categories whose average rating, discount and review count all exceed the platform averages."""
    measures_by_alias = {
        "avg_rating": "rating",
        "avg_discount": "discount_percentage",
        "avg_reviews": "rating_count",
    }
    avg_exprs = [
        mean(measure).alias(alias) for alias, measure in measures_by_alias.items()
    ]
    category_subtotals = checkpoint(compute_category_subtotals(fact, categories))
    platform_averages = category_subtotals.agg(*avg_exprs).first()

    leaf_metrics = category_subtotals.groupBy(col("cat_leaf").alias("category")).agg(
        row_count().alias("product_count"), *avg_exprs
    )
    for alias in measures_by_alias:
        leaf_metrics = leaf_metrics.filter(col(alias) > lit(platform_averages[alias]))
    return leaf_metrics.filter(col("product_count") >= min_products)


def get_highest_quality(
    fact: DataFrame,
    categories: DataFrame,
    min_products: int = MIN_CATEGORY_SIZE,
    limit: int = 10,
) -> DataFrame:
    """Return the leaf categories with the highest percentage of products rated excellent."""
    leaf_metrics = _aggregate_by_leaf(
        fact,
        categories,
        row_count().alias("total_products"),
        F.sum("excellent").alias("high_rated_products"),
        percent_of_rows("excellent").alias("pct_high_rated"),
        mean("rating").alias("avg_rating"),
        mean("discount_percentage").alias("avg_discount"),
        mean("rating_count").alias("avg_reviews"),
    ).filter(col("total_products") >= min_products)
    return _top_n_leaves(
        leaf_metrics,
        limit,
        desc_nulls_first("pct_high_rated"),
        desc_nulls_first("avg_rating"),
    )


def get_most_reviewed_categories(
    fact: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the leaf categories with the most reviews, regardless of product count."""
    leaf_metrics = _aggregate_by_leaf(
        fact, categories, zeroifnull(total("rating_count")).alias("total_reviews")
    )
    return _top_n_leaves(leaf_metrics, limit, desc("total_reviews"))


def get_top_paths_by_product_count(
    bridge: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the full category paths with the most products. A product is counted in each of its categories."""
    return (
        bridge.groupBy("category_key")
        .count()
        .join(categories, "category_key")
        .groupBy("category_path")
        .agg(F.sum("count").alias("total_products"))
        .orderBy(desc("total_products"), "category_path")
        .limit(limit)
    )


def rating_distribution(
    fact: DataFrame, categories: DataFrame, limit: int = 20
) -> DataFrame:
    """Count products per leaf category and whole-star rating.

    Returns the first `limit` rows in case-insensitive alphabetical order.
    """
    return (
        compute_category_subtotals(fact, categories, rating_bucket())
        .groupBy("cat_leaf", "rating_bucket")
        .agg(row_count().alias("product_count"))
        .orderBy(*map(asc_nulls_last, (lower("cat_leaf"), "cat_leaf", "rating_bucket")))
        .limit(limit)
    )


def compute_quality_by_depth(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute product count, average rating and average review count per category depth."""
    return (
        compute_category_subtotals(fact, categories)
        .groupBy("cat_depth")
        .agg(
            row_count().alias("product_count"),
            mean("rating").alias("avg_rating"),
            mean("rating_count").alias("avg_reviews"),
        )
    )


def compute_coverage(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Count the paths and leaf names in the category dimension, in total and with at least one fact row."""
    active_keys = fact.select("category_key").distinct().withColumn("active", lit(True))
    return categories.join(active_keys, "category_key", "left").agg(
        count("*").alias("total_paths"),
        count("active").alias("active_paths"),
        count_distinct("cat_leaf").alias("total_leaves"),
        count_distinct(when(col("active"), col("cat_leaf"))).alias("active_leaves"),
    )
