"""Maintain the best listing for each product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from shelfline.listings.dedupe import listing_rank
from shelfline.listings.intake import take_in
from shelfline.listings.parsing import parse_listings
from shelfline.runtime.actions import run_concurrently
from shelfline.schema import FACT, LISTINGS, UNROUNDED_RATING_TYPE
from shelfline.streaming.job import StreamJob
from shelfline.streaming.tables import AppendTable, UpsertTable
from shelfline.warehouse.star import round_rating

# The rating is stored unrounded because later listings are compared against it.
_PRODUCTS_SCHEMA = (
    "product_id string, src_order bigint, product_name string, category_path string, "
    f"{FACT.ddl_of(['discounted_price', 'actual_price', 'discount_percentage'])}, "
    f"rating {UNROUNDED_RATING_TYPE}, rating_count int, listings bigint"
)


class BestListing(StreamJob):
    """Upserts each product's best accepted listing into `products` and appends rejected listings to `quarantine`."""

    source = LISTINGS

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.products = UpsertTable(
            spark, f"{output_dir}/products", _PRODUCTS_SCHEMA, _select_best_listing
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", f"{LISTINGS.ddl}, reject_reason string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_listings(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with take_in(batch_df) as intake:
            run_concurrently(
                self.spark,
                lambda: self.products.write(intake.best, batch_id),
                lambda: self.quarantine.write(intake.rejected, batch_id),
            )

    def result(self) -> DataFrame:
        return round_rating(self.products.read())


def _select_best_listing(candidates: DataFrame) -> DataFrame:
    listing = struct(*candidates.drop("listings").columns)
    return (
        candidates.groupBy("product_id")
        .agg(
            min_by(listing, listing_rank()).alias("best"),
            F.sum("listings").alias("listings"),
        )
        .select("best.*", "listings")
    )
