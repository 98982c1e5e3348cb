"""Named queries that fit a model to the warehouse tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.rounding import cast_decimals_to_double
from shelfline.models.category_classifier import classify_catalog
from shelfline.models.expectations import (
    predict_list_prices,
    predict_high_rating_probability,
)
from shelfline.models.price_tiers import fit_price_tiers
from shelfline.models.rating_regression import fit_rating_regression
from shelfline.models.review_forecast import backtest
from shelfline.models.segments import segment_products
from shelfline.runtime.scratch import new_scratch_path
from shelfline.sources.tables import DataFolder


def category_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each product's main category from its name, and save the model for scoring later feeds."""
    data = DataFolder(spark, data_dir)
    model_dir = model_dir or new_scratch_path(spark, "models")
    return classify_catalog(data.products, data.fact, data.categories, model_dir)


def list_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's list price from its name and category."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        predict_list_prices(data.products, data.fact, data.categories)
    )


def high_rating_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each product is rated 4 or higher, for screening unrated items."""
    data = DataFolder(spark, data_dir)
    model_dir = model_dir or new_scratch_path(spark, "models")
    return predict_high_rating_probability(
        data.products, data.fact, data.categories, model_dir
    )


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of rating on discount, price, popularity and category depth."""
    data = DataFolder(spark, data_dir)
    return fit_rating_regression(data.fact, data.categories)


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into six merchandising segments by price, discount, rating and popularity."""
    return segment_products(DataFolder(spark, data_dir).fact)


def fitted_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four price segments to each main category's price distribution."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(fit_price_tiers(data.fact, data.categories))


def review_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the review count forecast, returning each product's forecast and actual counts."""
    data = DataFolder(spark, data_dir)
    return backtest(data.history, data.fact)
