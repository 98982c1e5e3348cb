"""Platform-wide metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc_nulls_first,
    floor,
    least,
    lit,
    posexplode,
    zeroifnull,
)

from shelfline.functions.retail import DISCOUNT_RANGES, PRICE_SEGMENTS, Buckets
from shelfline.insights.subtotals import (
    compute_category_subtotals,
    mean,
    percent_of_rows,
    row_count,
    compute_subtotals,
    total,
)


def kpi_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute platform KPIs from category subtotals."""
    return [
        row_count().alias("total_products"),
        count_distinct("cat_leaf").alias("total_categories"),
        mean("rating").alias("platform_avg_rating"),
        mean("discount_percentage").alias("platform_avg_discount"),
        total("rating_count").alias("total_reviews"),
        mean("discounted_price").alias("avg_selling_price"),
        percent_of_rows("well_rated").alias("pct_high_rated"),
        percent_of_rows("deeply_discounted").alias("pct_high_discount"),
        percent_of_rows("popular").alias("pct_popular"),
    ]


def compute_overview(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute platform KPIs as a single row. Categories are counted by distinct leaf name."""
    return compute_category_subtotals(fact, categories).agg(*kpi_aggregates())


def _order_by_rating_desc(
    df: DataFrame, rating_col: str, label_col: str, buckets: Buckets
) -> DataFrame:
    # The limit drops no rows. It bounds the result size so Spark can skip the sampling pass of a global sort.
    return df.orderBy(desc_nulls_first(rating_col), label_col).limit(
        len(buckets.labels)
    )


def discount_vs_rating(fact: DataFrame, ranges: Buckets = DISCOUNT_RANGES) -> DataFrame:
    """Compute average rating, review count and selling price per discount range, highest rated first."""
    range_metrics = (
        compute_subtotals(
            fact, ranges.of(col("discount_percentage")).alias("discount_range")
        )
        .groupBy("discount_range")
        .agg(
            row_count().alias("product_count"),
            mean("rating").alias("average_rating"),
            mean("rating_count").alias("avg_reviews"),
            mean("discounted_price").alias("avg_final_price"),
        )
    )
    return _order_by_rating_desc(
        range_metrics, "average_rating", "discount_range", ranges
    )


def compute_segment_subtotals(
    fact: DataFrame, segments: Buckets = PRICE_SEGMENTS
) -> DataFrame:
    """Compute subtotals per `price_segment`."""
    return compute_subtotals(
        fact, segments.of(col("discounted_price")).alias("price_segment")
    )


def compute_segment_metrics(segment_subtotals: DataFrame) -> DataFrame:
    """Compute average rating, discount and review count from the output of `compute_segment_subtotals`."""
    return segment_subtotals.groupBy("price_segment").agg(
        row_count().alias("product_count"),
        mean("rating").alias("avg_rating"),
        mean("discount_percentage").alias("avg_discount"),
        mean("rating_count").alias("avg_reviews"),
    )


def price_segments(fact: DataFrame, segments: Buckets = PRICE_SEGMENTS) -> DataFrame:
    """Compute average rating, discount and review count per price segment, highest rated first."""
    segment_metrics = compute_segment_metrics(compute_segment_subtotals(fact, segments))
    return _order_by_rating_desc(
        segment_metrics, "avg_rating", "price_segment", segments
    )


def compute_rating_histogram(fact: DataFrame, bins_per_star: int = 2) -> DataFrame:
    """Count products per rating bin, including empty bins.

    Unrated products fall in the first bin, and a rating of 5.0 falls in the last.
    """
    num_bins = 5 * bins_per_star
    rating = zeroifnull("rating")
    binned = fact.filter(rating.between(0, 5)).select(
        least(floor(rating * bins_per_star), lit(num_bins - 1)).alias("bin")
    )
    bin_counts = array(*(count_if(col("bin") == index) for index in range(num_bins)))
    return (
        binned.agg(bin_counts.alias("counts"))
        .select(posexplode("counts").alias("bin", "product_count"))
        .select(
            (col("bin") / bins_per_star).alias("bin_start"),
            ((col("bin") + 1) / bins_per_star).alias("bin_end"),
            "product_count",
        )
    )
