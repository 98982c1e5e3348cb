"""Benchmark product prices and ratings against category statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when, zeroifnull

from shelfline.functions.retail import MIN_CATEGORY_SIZE
from shelfline.functions.rounding import rounded_ratio
from shelfline.listings.dedupe import select_best_listings
from shelfline.operators.joins import join_null_safe
from shelfline.operators.running import compute_exact_medians, value_counts
from shelfline.runtime.scratch import checkpoint
from shelfline.warehouse.current import newest_facts, join_categories


def compute_category_benchmarks(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Count each category path's rated and priced products (`peers`) and compute their median rating and sale price."""
    peers = join_categories(newest_facts(fact), categories, "category_path")
    unpivoted = peers.filter("rating > 0 AND discounted_price > 0").unpivot(
        "category_path", ["rating", "discounted_price"], "measure", "value"
    )
    measure = col("measure")
    median = col("median")
    return (
        compute_exact_medians(unpivoted, ["category_path", "measure"], "value")
        .groupBy("category_path")
        .agg(
            F.max("group_size").alias("peers"),
            F.max(when(measure == "rating", median)).alias("peer_rating"),
            F.max(when(measure == "discounted_price", median)).alias("peer_price"),
        )
    )


def benchmark_new_products(
    valid_listings: DataFrame,
    products: DataFrame,
    benchmarks: DataFrame,
    min_peers: int = MIN_CATEGORY_SIZE,
) -> DataFrame:
    """Compare scraped products that are not yet in the warehouse with the output of `compute_category_benchmarks`."""
    new_products = select_best_listings(valid_listings).join(
        products, "product_id", "left_anti"
    )
    new_products = new_products.select(
        "product_id", "category_path", "rating", "discounted_price"
    )
    peer_count = zeroifnull("peers")
    verdict = (
        when(peer_count < min_peers, "no_benchmark")
        .when(col("rating") == 0, "unrated")
        .when(col("rating") >= col("peer_rating"), "meets")
        .otherwise("below")
    )
    return join_null_safe(new_products, benchmarks, ["category_path"], "left").select(
        *new_products.columns,
        peer_count.alias("peers"),
        *(
            when(peer_count >= min_peers, col(name)).alias(name)
            for name in ("peer_rating", "peer_price")
        ),
        verdict.alias("verdict"),
    )


def find_price_outliers(
    fact: DataFrame,
    categories: DataFrame,
    factor: int = 5,
    min_products: int = MIN_CATEGORY_SIZE,
) -> DataFrame:
    """Return products priced above `factor` times their category's median, or below the median divided by `factor`."""
    price = col("discounted_price")
    median = col("median")
    priced = newest_facts(fact).filter(price.isNotNull())
    medians = compute_exact_medians(priced, ["category_key"], "discounted_price")
    medians = medians.filter((col("group_size") >= min_products) & (median > 0))
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    outliers = join_null_safe(priced, medians, ["category_key"]).filter(
        direction.isNotNull()
    )
    return join_categories(outliers, categories, "category_path").select(
        "product_id",
        "category_path",
        price,
        median.alias("median_price"),
        direction.alias("direction"),
    )


def rank_by_weighted_rating(fact: DataFrame, prior_reviews: int = 100) -> DataFrame:
    """Rank rated products by Bayesian average, with a prior of `prior_reviews` reviews at the category mean rating."""
    rated = newest_facts(fact).filter("rating > 0 AND rating_count > 0")
    category_means = rated.groupBy("category_key").agg(
        rounded_ratio(F.sum("rating"), count("*")).alias("category_mean")
    )
    review_count = col("rating_count").cast("bigint")
    weighted_sum = col("rating") * review_count + col("category_mean") * prior_reviews
    weighted_rating = rounded_ratio(
        weighted_sum, review_count + prior_reviews, places=4
    ).cast("decimal(7,4)")
    scored = checkpoint(
        join_null_safe(rated, category_means, ["category_key"]).select(
            "product_id",
            "category_key",
            "category_mean",
            weighted_rating.alias("weighted_rating"),
        )
    )

    # Rank each product twice: within its category, and across the whole catalog under a null category key.
    exploded = scored.withColumn(
        "category_key", explode(array("category_key", lit(None)))
    )
    ranks = value_counts(exploded, ["category_key"], "weighted_rating", descending=True)
    rank = col("rows_before") + 1
    is_overall = col("category_key").isNull()
    category_ranks = ranks.filter(~is_overall).select(
        "category_key", "weighted_rating", rank.alias("category_rank")
    )
    overall_ranks = ranks.filter(is_overall).select(
        "weighted_rating", rank.alias("overall_rank")
    )
    ranked = join_null_safe(scored, category_ranks, ["category_key", "weighted_rating"])
    return join_null_safe(ranked, overall_ranks, ["weighted_rating"])
