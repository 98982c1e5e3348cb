"""Price history analysis."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    struct,
    unix_date,
    when,
)

from shelfline.functions.retail import DEEP_DISCOUNT, PRICE_SEGMENTS
from shelfline.history.observations import (
    SNAPSHOT_KEY,
    repartition_by_product,
    observations,
    product_date_window,
)
from shelfline.warehouse.current import join_categories

_PRICE_COLUMNS = ("discounted_price", "actual_price")


def build_price_periods(history_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which both of a product's prices were unchanged.

    `valid_to` is exclusive, and null for the latest period.
    """
    product_window = product_date_window()
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = struct(*_PRICE_COLUMNS)
    flagged_df = observations(history_df).withColumns(
        {
            "changed": ~prices.eqNullSafe(lag(prices).over(product_window)),
            "remaining": count("*").over(unbounded_window)
            - row_number().over(product_window)
            + 1,
        }
    )
    return flagged_df.filter("changed").select(
        "product_id",
        col("ingestion_date").alias("valid_from"),
        lead("ingestion_date").over(product_window).alias("valid_to"),
        *_PRICE_COLUMNS,
        (col("remaining") - lead("remaining", default=0).over(product_window)).alias(
            "observations"
        ),
    )


def inflated_discounts(
    history_df: DataFrame, lookback_days: int = 30, discount_above: int = DEEP_DISCOUNT
) -> DataFrame:
    """Find deep discounts where the list price exceeds its lookback high and the selling price is not a new low."""
    lookback_window = Window.partitionBy("product_id").orderBy(
        unix_date("ingestion_date")
    )
    lookback_window = lookback_window.rangeBetween(-lookback_days, -1)
    return (
        observations(repartition_by_product(history_df))
        .filter((col("discounted_price") > 0) & (col("actual_price") > 0))
        .select(
            *SNAPSHOT_KEY,
            *_PRICE_COLUMNS,
            "discount_percentage",
            F.min("discounted_price").over(lookback_window).alias("prior_low_price"),
            F.max("actual_price").over(lookback_window).alias("prior_high_list_price"),
        )
        .filter(
            (col("discount_percentage") > discount_above)
            & (col("actual_price") > col("prior_high_list_price"))
            & (col("discounted_price") >= col("prior_low_price"))
        )
    )


def compute_price_cut_uplift(
    history_df: DataFrame, min_change: Decimal = Decimal("0.1")
) -> DataFrame:
    """Compute reviews gained per day before and after a price cut, rise or steady price, per price segment.

    Each case is three consecutive observations of a product. The price change is measured between the first two.
    """
    observation = struct(
        col("discounted_price").alias("price"),
        col("rating_count").cast("bigint").alias("reviews"),
        unix_date("ingestion_date").alias("day"),
    )
    cases_df = (
        observations(history_df)
        .filter((col("discounted_price") > 0) & col("rating_count").isNotNull())
        .select(
            observation.alias("first"),
            lead(observation, 1).over(product_date_window()).alias("second"),
            lead(observation, 2).over(product_date_window()).alias("third"),
        )
        .filter(col("third").isNotNull())
    )
    first = col("first")
    second = col("second")
    third = col("third")
    direction = (
        when(second.price <= first.price * lit(1 - min_change), "cut")
        .when(second.price >= first.price * lit(1 + min_change), "rise")
        .otherwise("steady")
    )

    def review_rate(start: Column, end: Column) -> Column:
        return F.sum(end.reviews - start.reviews) / F.sum(end.day - start.day)

    return cases_df.groupBy(
        PRICE_SEGMENTS.of(first.price).alias("price_segment"),
        direction.alias("price_move"),
    ).agg(
        count("*").alias("cases"),
        review_rate(first, second).alias("rate_before"),
        review_rate(second, third).alias("rate_after"),
    )


def estimate_price_quantiles(
    history_df: DataFrame,
    categories_df: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate selling-price percentiles per main category and snapshot using mergeable quantile sketches.

    Each estimate is an observed price whose rank is off by at most `rank_error` times the group size.
    """
    price = col("discounted_price")
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        price.cast("double"), probabilities, round(1 / rank_error)
    )
    price_by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        join_categories(
            observations(history_df).filter(price.isNotNull()), categories_df, "cat_l1"
        )
        .groupBy("cat_l1", "ingestion_date")
        .agg(count("*").alias("observations"), price_by_percentile.alias("estimates"))
        .select("*", explode("estimates").alias("percentile", "price"))
        .select("cat_l1", "ingestion_date", "percentile", "observations", "price")
    )
