"""Approximate feed statistics from fixed-size sketches, which avoid shuffling every product ID."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from shelfline.functions import paths
from shelfline.functions.clock import utc_day
from shelfline.operators.selection import filter_without_pushdown

# 2**14 registers give a standard error of 0.8% in about 8 KB.
DISTINCT_SKETCH_PRECISION = 14
# Frequency sketches are first merged into this many groups, so no task receives one sketch per input split.
_MERGE_GROUPS = 256


def reach_summaries(parsed: DataFrame) -> DataFrame:
    """Compute the `listings` count and a HyperLogLog `sketch` of product IDs per top-level category and UTC day."""
    scrape_events = parsed.select(
        "product_id",
        paths.level(col("category_path"), 1).alias("cat_l1"),
        utc_day(col("scraped_at")).alias("scrape_date"),
    )
    is_complete = (
        col("product_id").isNotNull()
        & col("cat_l1").isNotNull()
        & col("scrape_date").isNotNull()
    )
    return (
        filter_without_pushdown(scrape_events, is_complete)
        .groupBy("cat_l1", "scrape_date")
        .agg(
            count("*").alias("listings"),
            hll_sketch_agg("product_id", DISTINCT_SKETCH_PRECISION).alias("sketch"),
        )
    )


def rollup_distinct_products(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per category and day, per category, per day and overall.

    Rolled-up dimensions are null.
    """
    return daily_sketches.cube("cat_l1", "scrape_date").agg(
        F.sum("listings").alias("listings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_products"),
    )


def find_frequent_products(
    parsed: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find products that account for at least `min_share` of listings with a non-null ID, in a single pass.

    The estimation error is less than `max_error / 2` times the total, regardless of row order. Every product
    at or above `min_share` is therefore returned, and none below `min_share - max_error`.
    """
    # The frequent-items sketch has an error bound of 3.5 * rows / num_counters.
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_frequent_items = math.ceil(1 / (min_share - max_error))
    partial_sketches = (
        parsed.filter(col("product_id").isNotNull())
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("listings"),
            expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant key makes an empty feed produce no groups.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        F.sum("listings").alias("total_listings"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {max_frequent_items})"))
    return merged_sketch.select(
        estimates.alias("product_id", "approx_listings"), "total_listings"
    ).filter(
        col("approx_listings") >= (min_share - max_error / 2) * col("total_listings")
    )
