"""Repair of invalid listings, for cases where rejecting them would lose too much data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions.retail import implied_discount
from shelfline.functions.text import is_missing
from shelfline.operators.selection import filter_without_pushdown
from shelfline.schema import PERCENT_TYPE

REQUIRED_COLUMNS = ("product_id", "product_name")


def split_by_identifiers(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw listings into those with both an ID and a name, and the rest with `missing_columns` added."""
    missing_conditions = {name: is_missing(col(name)) for name in REQUIRED_COLUMNS}
    is_incomplete = greatest(*missing_conditions.values())
    missing_columns = concat_ws(
        ",", *(when(condition, name) for name, condition in missing_conditions.items())
    )
    return listings.filter(~is_incomplete), listings.filter(is_incomplete).withColumn(
        "missing_columns", missing_columns
    )


def repair_values(parsed: DataFrame) -> DataFrame:
    """Correct the prices, discount and rating of parsed listings, and flag changed rows as `repaired`.

    A missing or negative price is filled from the other price, and the selling price is capped at the list
    price. A discount outside 0 to 100 is recomputed from the prices, and a rating outside 0 to 5 is set to 0
    (unrated). A listing with no valid price keeps null prices, so it still fails validation.
    """
    selling_price, list_price = (
        when(col(name) >= 0, col(name)) for name in ("discounted_price", "actual_price")
    )
    discount = col("discount_percentage")
    rating = col("rating")
    recomputed_discount = zeroifnull(
        implied_discount(col("discounted_price"), col("actual_price"))
    )
    repairable_values = struct("discounted_price", "actual_price", discount, rating)
    return (
        parsed.withColumns(
            {
                "_as_read": repairable_values,
                "discounted_price": least(selling_price, list_price),
                "actual_price": coalesce(list_price, selling_price),
                "rating": when(rating.between(0, 5), rating).otherwise(0),
                "unreadable": col("rating_count").isNull(),
            }
        )
        .withColumn(
            "discount_percentage",
            when(discount.between(0, 100), discount).otherwise(
                recomputed_discount.cast(PERCENT_TYPE)
            ),
        )
        .withColumn("repaired", repairable_values != col("_as_read"))
        .drop("_as_read")
    )


def filter_and_repair_listings(parsed: DataFrame) -> DataFrame:
    """Repair listings and drop those with no valid price."""
    return filter_without_pushdown(
        repair_values(parsed), col("actual_price").isNotNull()
    )
