"""Named queries over the snapshot history of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.rounding import cast_decimals_to_double
from shelfline.history import indexes, observations, prices, trends
from shelfline.sources.tables import DataFolder


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived row per product, which is the grain the report queries expect."""
    return cast_decimals_to_double(
        observations.get_latest_observations(DataFolder(spark, data_dir).history)
    )


def fill_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each product's snapshot history with its last known values."""
    return cast_decimals_to_double(
        observations.forward_fill_gaps(DataFolder(spark, data_dir).history)
    )


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each main category's KPIs across snapshots."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(trends.kpi_trend(data.history, data.categories))


def catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, returning, dropped and recategorized products for each snapshot."""
    return trends.compute_catalog_churn(DataFolder(spark, data_dir).history)


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per main category by review velocity over about four weeks."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        trends.review_velocity(data.history, data.categories)
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for point-in-time price lookups."""
    return cast_decimals_to_double(
        prices.build_price_periods(DataFolder(spark, data_dir).history)
    )


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deep discounts caused by a raised list price rather than a lower selling price."""
    return cast_decimals_to_double(
        prices.inflated_discounts(DataFolder(spark, data_dir).history)
    )


def price_cut_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review growth before and after a price cut, rise or steady price, per price segment."""
    return prices.compute_price_cut_uplift(DataFolder(spark, data_dir).history)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per main category that is unaffected by assortment changes."""
    data = DataFolder(spark, data_dir)
    return indexes.compute_chained_index(data.history, data.categories)


def like_for_like_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price levels per main category and snapshot, fitting all dates jointly to avoid chain drift."""
    data = DataFolder(spark, data_dir)
    return indexes.compute_like_for_like_levels(data.history, data.categories)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate selling-price percentiles per main category and snapshot."""
    data = DataFolder(spark, data_dir)
    return prices.estimate_price_quantiles(data.history, data.categories)
