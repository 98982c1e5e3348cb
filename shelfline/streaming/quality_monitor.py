"""Hourly data quality metrics for scraped listings."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from shelfline.functions.clock import period_start
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import violates_any
from shelfline.schema import LISTINGS
from shelfline.streaming.job import StreamJob
from shelfline.streaming.tables import UpsertTable, keep_latest

_RULES_BY_VIOLATION = {
    "missing_identity": ("identity",),
    "unreadable": ("parse",),
    "bad_price": ("price_order",),
    "bad_rating": ("rating_range",),
    "bad_category": ("depth", "path"),
}
_RULES_BY_COUNTER = {
    **_RULES_BY_VIOLATION,
    "failing": tuple(chain(*_RULES_BY_VIOLATION.values())),
}
_HOURLY_COUNTS_SCHEMA = "hour_start timestamp, listings bigint, " + ", ".join(
    f"{name} bigint" for name in _RULES_BY_COUNTER
)


class QualityMonitor(StreamJob):
    """Counts listings and rule violations per UTC hour. Listings without a timestamp are grouped into one row."""

    source = LISTINGS

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.hours = UpsertTable(
            spark,
            f"{output_dir}/hours",
            _HOURLY_COUNTS_SCHEMA,
            keep_latest("hour_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            parse_listings(stream)
            .groupBy(period_start(col("scraped_at"), hours=1).alias("hour_start"))
            .agg(
                count("*").alias("listings"),
                *(
                    count_if(violates_any(*rules)).alias(name)
                    for name, rules in _RULES_BY_COUNTER.items()
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
