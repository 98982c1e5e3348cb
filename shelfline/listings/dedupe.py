"""Deduplication of listings by product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from shelfline.errors import DataQualityError
from shelfline.operators.selection import first_per_group

FEED_ORDER = ("src_order",)


def listing_rank(arrival: Sequence[str] = FEED_ORDER) -> Column:
    """Return an ascending sort key that ranks listings by most reviews, highest rating, then earliest `arrival`.

    Listings with a null (unparseable) review count rank last.
    """
    review_count = col("rating_count")
    return struct(
        review_count.isNull().alias("uncounted"),
        (-review_count.cast("bigint")).alias("negated_reviews"),
        (-col("rating")).alias("negated_rating"),
        *arrival,
    )


def select_best_listings(
    parsed: DataFrame, arrival: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Keep the top-ranked row for each product. Values from different listings are never merged."""
    return first_per_group(parsed, ["product_id"], [listing_rank(arrival)])


def assert_unique_products(df: DataFrame) -> None:
    """Raise `DataQualityError` if any `product_id` is duplicated."""
    duplicate = df.groupBy("product_id").count().filter(col("count") > 1).first()
    if duplicate:
        raise DataQualityError(
            f"Product {duplicate['product_id']!r} is on {duplicate['count']} rows."
        )
