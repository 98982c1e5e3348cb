"""Maintain a log of price changes in event-time order from listings that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, when

from shelfline.listings.parsing import parse_listings
from shelfline.operators.joins import join_null_safe
from shelfline.operators.running import with_running_aggregates, running_max
from shelfline.operators.selection import first_per_group, filter_without_pushdown
from shelfline.schema import LISTINGS, PRICE_TYPE
from shelfline.streaming.job import StreamJob
from shelfline.streaming.tables import ProductTable, UpsertTable, keep_all, keep_latest

_TIME_ORDER = ("scraped_at", "src_order")
_OBSERVATIONS_SCHEMA = f"product_id string, scraped_at timestamp, src_order bigint, discounted_price {PRICE_TYPE}"
_CHANGES_SCHEMA = f"src_order bigint, product_id string, changed_at timestamp, old_price {PRICE_TYPE}, new_price {PRICE_TYPE}"


class PriceChanges(StreamJob):
    """Maintains a row for each listing whose price differs from the product's previous listing.

    A late listing can fall between any two others, so all observations are retained in `sightings`. This is
    a table because per-product state would grow too large for frequently scraped products. A change that is
    invalidated by a late listing is overwritten with equal old and new prices, which `result` filters out.
    """

    source = LISTINGS

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.sightings = ProductTable(
            spark, f"{output_dir}/sightings", _OBSERVATIONS_SCHEMA, keep_all
        )
        self.changes = UpsertTable(
            spark, f"{output_dir}/changes", _CHANGES_SCHEMA, keep_latest("src_order")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = expr(
            "product_id IS NOT NULL AND scraped_at IS NOT NULL AND discounted_price > 0"
        )
        return filter_without_pushdown(parse_listings(stream), is_valid).select(
            "product_id", *_TIME_ORDER, "discounted_price"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_observations = self.sightings.write(batch_df, batch_id)
        context = _select_context_observations(
            new_observations, self.sightings.read_for(new_observations, before=batch_id)
        )
        timeline = with_running_aggregates(
            new_observations.withColumn("is_new", lit(True)).unionByName(
                context.withColumn("is_new", lit(False))
            ),
            ["product_id"],
            _TIME_ORDER,
            previous=running_max(struct(*_TIME_ORDER, "discounted_price", "is_new")),
        )
        transitions = timeline.withColumns(
            {
                "changed_at": col("scraped_at"),
                "old_price": col("previous.discounted_price"),
                "new_price": col("discounted_price"),
            }
        )
        # An existing listing is affected only if a new one now immediately precedes it.
        is_affected = when(col("is_new"), _is_price_change()).otherwise(
            col("previous.is_new")
        )
        self.changes.write(transitions.filter(is_affected), batch_id)

    def result(self) -> DataFrame:
        return self.changes.read().filter(_is_price_change())


def _is_price_change() -> Column:
    return col("old_price") != col("new_price")


def _select_context_observations(
    new_observations: DataFrame, stored_observations: DataFrame
) -> DataFrame:
    """Return each product's stored observations at or after its earliest new one, plus the last one before that."""
    earliest_times = new_observations.groupBy("product_id").agg(
        F.min("scraped_at").alias("since")
    )
    recent_group_key = when(col("scraped_at") >= col("since"), col("src_order"))
    candidates = join_null_safe(
        stored_observations, earliest_times, ["product_id"]
    ).withColumn("recent", recent_group_key)
    latest_first = [desc(name) for name in _TIME_ORDER]
    return first_per_group(candidates, ["product_id", "recent"], latest_first).drop(
        "since", "recent"
    )
