"""Aggregate tables for the dashboard, sliced by top-level category, price segment and rating."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, grouping_id, zeroifnull

from shelfline.functions.retail import (
    GOOD_RATING,
    MIN_CATEGORY_SIZE,
    price_segment,
    rated_at_least,
    rating_bucket,
)
from shelfline.insights.platform import kpi_aggregates
from shelfline.insights.subtotals import (
    compute_category_subtotals,
    mean,
    percent_of_rows,
    row_count,
    total,
)
from shelfline.operators.selection import top_n_per_group


def sliced_kpis(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute platform KPIs for every combination of slicer values.

    A rolled-up dimension is null and adds 4 (category), 2 (segment) or 1 (rating) to `grouping_id`. The cube
    runs on pre-aggregated data, so its 8x row expansion applies to subtotals rather than fact rows.
    """
    kpi_cube = (
        compute_category_subtotals(fact, categories, price_segment(), rating_bucket())
        .cube("cat_l1", "price_segment", "rating_bucket")
        .agg(*kpi_aggregates(), grouping_id().cast("int").alias("grouping_id"))
    )
    return kpi_cube.select("grouping_id", *kpi_cube.columns[:-1])


def get_best_categories_by_slice(
    fact: DataFrame,
    categories: DataFrame,
    min_rating: float = GOOD_RATING,
    min_products: int = MIN_CATEGORY_SIZE,
    limit: int = 10,
) -> DataFrame:
    """Return the highest-rated leaf categories per top-level category and price segment.

    Only products rated at least `min_rating` are included.
    """
    slicer_cols = ["cat_l1", "price_segment"]
    leaf_metrics = (
        compute_category_subtotals(
            fact.filter(rated_at_least(min_rating)), categories, price_segment()
        )
        .groupBy(*slicer_cols, col("cat_leaf").alias("category"))
        .agg(
            row_count().alias("product_count"),
            mean("rating").alias("avg_rating"),
            percent_of_rows("excellent").alias("pct_high_rated"),
            zeroifnull(total("rating_count")).alias("total_reviews"),
        )
        .filter(col("product_count") >= min_products)
    )
    sort_cols = [desc("avg_rating"), desc("total_reviews"), asc_nulls_last("category")]
    return top_n_per_group(leaf_metrics, slicer_cols, sort_cols, limit).select(
        *slicer_cols,
        "position",
        "category",
        "product_count",
        "avg_rating",
        "pct_high_rated",
        "total_reviews"
    )
