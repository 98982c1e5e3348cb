"""Forecast review counts from the snapshot history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    lag,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from shelfline.history.observations import observations, product_date_window
from shelfline.warehouse.current import newest_facts


def forecast_reviews(
    history: DataFrame, targets: DataFrame, half_life_days: float = 28
) -> DataFrame:
    """Add `last_count` and `forecast_count` to `targets`, which has one `product_id`, `target_date` row per product.

    Each product's count is extrapolated at its exponentially weighted daily growth rate, with a half-life of
    `half_life_days`. Decreases are excluded because they reflect review purges rather than a trend. Only
    observations before the target date are used, and products without any are dropped.
    """
    ingestion_date = col("ingestion_date")
    review_count = col("rating_count").cast("bigint")
    deltas = (
        observations(history)
        .join(targets, "product_id")
        .filter(review_count.isNotNull() & (ingestion_date < col("target_date")))
        .withColumns(
            {
                "gain": review_count - lag(review_count).over(product_date_window()),
                "days": datediff(
                    ingestion_date, lag(ingestion_date).over(product_date_window())
                ),
                "age": datediff("target_date", ingestion_date),
            }
        )
    )
    weight = when(col("gain") >= 0, 0.5 ** (col("age") / half_life_days))
    daily_rate = zeroifnull(
        try_divide(F.sum(weight * col("gain")), F.sum(weight * col("days")))
    )
    last_count = max_by("rating_count", ingestion_date)
    return deltas.groupBy(*targets.columns).agg(
        last_count.alias("last_count"),
        greatest(last_count + daily_rate * F.min("age"), lit(0.0)).alias(
            "forecast_count"
        ),
    )


def backtest(history: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the forecast for the date of each product's latest fact row, along with that row's `actual_count`."""
    targets = newest_facts(fact).select(
        "product_id",
        col("ingestion_date").alias("target_date"),
        col("rating_count").alias("actual_count"),
    )
    forecasts = forecast_reviews(
        history, targets.filter(col("actual_count").isNotNull())
    )
    return forecasts.select(
        "product_id", "target_date", "last_count", "actual_count", "forecast_count"
    )
