"""Review concentration, and the correlation of discounts with ratings and review counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from shelfline.functions.retail import MIN_CATEGORY_SIZE, price_segment
from shelfline.functions.rounding import integer_divide, rounded_percent
from shelfline.operators.joins import join_null_safe
from shelfline.operators.running import (
    with_running_aggregates,
    running_sum,
    value_counts,
)
from shelfline.runtime.scratch import checkpoint
from shelfline.warehouse.current import newest_facts, join_categories


def _ceil_divide(numerator: Column, denominator: Column) -> Column:
    return integer_divide(numerator + denominator - 1, denominator)


def compute_review_concentration(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute, per main category, the fewest products that account for 80% of reviews and the top decile's share.

    Products are bucketed by review count, and the buckets are accumulated in descending order of that count.
    """
    products = col("products")
    reviews_per_product = col("reviews_each")
    buckets = (
        join_categories(newest_facts(fact), categories, "cat_l1")
        .groupBy(
            "cat_l1",
            greatest("rating_count", lit(0)).cast("bigint").alias("reviews_each"),
        )
        .agg(count("*").alias("products"))
    )
    buckets = with_running_aggregates(
        buckets,
        ["cat_l1"],
        [reviews_per_product.desc()],
        products_before=running_sum(products),
        reviews_before=running_sum(products * reviews_per_product),
    )
    totals = buckets.groupBy("cat_l1").agg(
        F.sum(products).alias("product_count"),
        F.sum(products * reviews_per_product).alias("total_reviews"),
    )

    total_reviews = col("total_reviews")
    products_before = col("products_before")
    shortfall = _ceil_divide(4 * total_reviews, lit(5)) - col("reviews_before")
    products_for_80pct = when(
        shortfall.between(1, products * reviews_per_product),
        products_before + _ceil_divide(shortfall, reviews_per_product),
    )
    remaining_slots = _ceil_divide(col("product_count"), lit(10)) - products_before
    top_decile_count = least(products, greatest(remaining_slots, lit(0)))
    return (
        join_null_safe(buckets, totals.filter(total_reviews > 0), ["cat_l1"])
        .groupBy("cat_l1", "product_count", "total_reviews")
        .agg(
            F.max(products_for_80pct).alias("products_for_80pct"),
            rounded_percent(
                F.sum(top_decile_count * reviews_per_product), total_reviews
            ).alias("top_decile_pct"),
        )
    )


def _weighted_correlation(x_col: str, y_col: str) -> Column:
    """Return Pearson's r weighted by `products` and rounded to six decimals, or null if either column is constant."""
    weight = col("products")

    def co_moment(left: str, right: str) -> Column:
        weighted_left = weight * col(left)
        weighted_right = weight * col(right)
        cross_term = F.sum(weight) * F.sum(weighted_left * col(right))
        return (cross_term - F.sum(weighted_left) * F.sum(weighted_right)).cast(
            "double"
        )

    has_variance = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    denominator = sqrt(co_moment(x_col, x_col) * co_moment(y_col, y_col))
    return when(
        has_variance, F.round(try_divide(co_moment(x_col, y_col), denominator), 6)
    )


def compute_discount_effect(
    fact: DataFrame, categories: DataFrame, min_products: int = MIN_CATEGORY_SIZE
) -> DataFrame:
    """Correlate the discount with rating and with review count, per main category and price segment.

    Review counts span orders of magnitude, so they use Spearman's rank correlation.
    """
    group_cols = ["cat_l1", "price_segment"]
    ranked_measures = ["discount_percentage", "rating_count"]
    observations = checkpoint(
        join_categories(newest_facts(fact), categories, "cat_l1")
        .filter("discount_percentage IS NOT NULL AND rating > 0 AND rating_count >= 0")
        .groupBy("cat_l1", price_segment(), "rating", *ranked_measures)
        .agg(count("*").alias("products"))
    )
    unpivoted = observations.unpivot(
        [*group_cols, "products"], ranked_measures, "measure", "value"
    )
    counts = value_counts(
        unpivoted, [*group_cols, "measure"], "value", weight="products"
    )
    mean_rank = col("rows_before") + (col("occurrences") + 1) / 2
    for measure in ranked_measures:
        ranks = counts.filter(col("measure") == measure).select(
            *group_cols, col("value").alias(measure), mean_rank.alias(f"{measure}_rank")
        )
        observations = join_null_safe(observations, ranks, [*group_cols, measure])
    return (
        observations.groupBy(*group_cols)
        .agg(
            F.sum("products").alias("product_count"),
            _weighted_correlation("discount_percentage", "rating").alias("corr_rating"),
            _weighted_correlation(
                "discount_percentage_rank", "rating_count_rank"
            ).alias("corr_reviews"),
        )
        .filter(col("product_count") >= min_products)
    )
