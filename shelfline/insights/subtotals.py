"""Additive subtotals of the five measures, and expressions that roll them up into metrics.

Reports pre-aggregate the fact table to a few rows per category key before joining or regrouping. This avoids
join skew from large categories, and averages stay exact because sums and counts are kept in separate columns.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from shelfline.functions.retail import (
    DEEP_DISCOUNT,
    EXCELLENT_RATING,
    GOOD_RATING,
    POPULAR_REVIEWS,
    rated_at_least,
)
from shelfline.functions.rounding import rounded_percent, rounded_ratio
from shelfline.schema import MEASURES


def compute_subtotals(fact: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute sums and counts per group. Spark prunes any aggregates that are not used downstream."""
    return fact.groupBy(*group_cols).agg(*_sum_and_count_aggregates())


@cache
def _sum_and_count_aggregates() -> tuple[Column, ...]:
    return (
        count("*").alias("rows"),
        *(expr(f"sum({measure}) AS {measure}_sum") for measure in MEASURES),
        *(expr(f"count({measure}) AS {measure}_rows") for measure in MEASURES),
        count_if(rated_at_least(GOOD_RATING)).alias("well_rated"),
        count_if(rated_at_least(EXCELLENT_RATING)).alias("excellent"),
        count_if(col("discount_percentage") > DEEP_DISCOUNT).alias("deeply_discounted"),
        count_if(col("rating_count") > POPULAR_REVIEWS).alias("popular"),
    )


def compute_category_subtotals(
    fact: DataFrame, categories: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute subtotals per category and `group_cols`, then inner join them to the category dimension."""
    return compute_subtotals(fact, "category_key", *group_cols).join(
        categories, "category_key"
    )


def row_count() -> Column:
    """Return the number of underlying fact rows."""
    return zeroifnull(F.sum("rows"))


def total(measure: str) -> Column:
    """Return the sum of a measure, or null if it has no non-null values."""
    return F.sum(f"{measure}_sum")


def mean(measure: str) -> Column:
    """Return the mean of a measure's non-null values, rounded to two decimal places."""
    return rounded_ratio(total(measure), F.sum(f"{measure}_rows"))


def percent_of_rows(count_col: str) -> Column:
    """Return `count_col` (well_rated, excellent, deeply_discounted or popular) as a percentage of all fact rows."""
    return rounded_percent(F.sum(count_col), F.sum("rows"))
