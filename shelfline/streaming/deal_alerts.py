"""Alerts for deals priced below the price stored in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline.functions.clock import utc_day
from shelfline.functions.retail import DEAL, DealRule
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import violates_any
from shelfline.operators.selection import filter_without_pushdown
from shelfline.runtime.scratch import checkpoint
from shelfline.schema import LISTINGS, PRICE_TYPE
from shelfline.sources.tables import DataFolder
from shelfline.streaming.job import StreamJob
from shelfline.streaming.tables import UpsertTable, aggregate_by_key
from shelfline.warehouse.current import newest_facts

_ALERT_KEY = ("product_id", "alert_date")
_ALERTS_SCHEMA = (
    f"product_id string, alert_date date, stored_price {PRICE_TYPE}, lowest_price {PRICE_TYPE}, "
    "first_seen_at timestamp"
)
_merge_daily_alerts = aggregate_by_key("min", *_ALERT_KEY)


class DealAlerts(StreamJob):
    """Maintains one alert per product and UTC day. Stored prices are snapshotted from `fact` at job creation.

    The join runs in `write_batch`, after listings are pre-aggregated by product, day and price to reduce hot-key skew.
    """

    source = LISTINGS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        fact: DataFrame,
        rule: DealRule = DEAL,
    ) -> None:
        super().__init__(spark, output_dir)
        self.alerts = UpsertTable(
            spark, f"{output_dir}/alerts", _ALERTS_SCHEMA, _merge_daily_alerts
        )
        self._rule = rule
        self._stored_prices = checkpoint(
            newest_facts(fact).select(
                "product_id", col("discounted_price").alias("stored_price")
            )
        )

    @classmethod
    def for_folder(cls, data: DataFolder, output_dir: str) -> "DealAlerts":
        return cls(data.spark, output_dir, data.fact)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_deal = (
            self._rule.holds()
            & (col("discounted_price") > 0)
            & ~violates_any("scrape_time", "rating_range")
        )
        return filter_without_pushdown(parse_listings(stream), is_deal).select(
            "product_id",
            utc_day(col("scraped_at")).alias("alert_date"),
            col("discounted_price").alias("lowest_price"),
            col("scraped_at").alias("first_seen_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_prices = batch_df.groupBy(*_ALERT_KEY, "lowest_price").agg(
            F.min("first_seen_at").alias("first_seen_at")
        )
        price_drops = daily_prices.join(self._stored_prices, "product_id").filter(
            "lowest_price < stored_price"
        )
        self.alerts.write(_merge_daily_alerts(price_drops), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
