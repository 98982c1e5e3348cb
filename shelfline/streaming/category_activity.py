"""Streaming metrics per main category over a 24-hour sliding window."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    stack,
    timestamp_seconds,
    unhex,
    unix_micros,
    unix_seconds,
    when,
)

from shelfline.functions import paths
from shelfline.functions.clock import period_start
from shelfline.functions.rounding import rounded_ratio
from shelfline.listings.parsing import TEXT_COLUMNS, parse_listings
from shelfline.operators.selection import filter_without_pushdown
from shelfline.schema import LISTINGS
from shelfline.streaming.job import StreamJob
from shelfline.streaming.tables import UpsertTable, aggregate_by_key

WINDOW_HOURS = 24
SLIDE_HOURS = 6

_SLIDE_SECONDS = SLIDE_HOURS * 3600
_WINDOWS_PER_LISTING = WINDOW_HOURS // SLIDE_HOURS
_WINDOWS_PER_KEY = 2 * _WINDOWS_PER_LISTING
_WINDOW_KEY = ("window_start", "cat_l1")
_WINDOWS_SCHEMA = (
    "window_start timestamp, cat_l1 string, listings bigint, products bigint, "
    "price_sum decimal(38,2), prices bigint, discount_sum decimal(38,2), discounts bigint"
)


class CategoryActivity(StreamJob):
    """Maintains listing and distinct product counts and mean price and discount per window and main category.

    Resent listings are deduplicated, as are products within a window. Each state store key tracks one listing
    or product across a range of consecutive windows, and counts toward each window the first time it appears there.
    """

    source = LISTINGS

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.windows = UpsertTable(
            spark,
            f"{output_dir}/windows",
            _WINDOWS_SCHEMA,
            aggregate_by_key("sum", *_WINDOW_KEY),
            compact_every=1,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _find_first_occurrences(_build_dedup_keys(stream))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            batch_df.withColumn("slide", explode("new_slides"))
            .groupBy(
                timestamp_seconds(col("slide") * _SLIDE_SECONDS).alias("window_start"),
                "cat_l1",
            )
            .agg(
                count("digest").alias("listings"),
                count("product_id").alias("products"),
                F.sum("price").alias("price_sum"),
                count("price").alias("prices"),
                F.sum("discount").alias("discount_sum"),
                count("discount").alias("discounts"),
            )
        )
        self.windows.write(increments, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().select(
            *_WINDOW_KEY,
            "listings",
            "products",
            rounded_ratio(col("price_sum"), col("prices")).alias("avg_selling_price"),
            rounded_ratio(col("discount_sum"), col("discounts")).alias("avg_discount"),
        )


def _build_dedup_keys(listings: DataFrame) -> DataFrame:
    """Expand each valid listing into a `digest` row and a `product_id` row for each window range it overlaps.

    A window is identified by its slide index: the number of slides from the Unix epoch to its start. A row's
    window range starts at `origin`, and the listing's own windows start at `first_slide`.
    """
    is_valid = expr(
        "product_id IS NOT NULL AND scraped_at IS NOT NULL AND category_path != ''"
    )
    slide_start = unix_seconds(period_start(col("scraped_at"), SLIDE_HOURS))
    observations = filter_without_pushdown(
        parse_listings(listings), is_valid
    ).withColumns(
        {
            "cat_l1": paths.level(col("category_path"), 1),
            "slide": (slide_start / _SLIDE_SECONDS).cast("bigint"),
        }
    )

    last_slide, null = col("slide"), lit(None)
    first_slide = last_slide - _WINDOWS_PER_LISTING + 1
    key_rows = [
        (
            first_slide,
            null,
            _listing_digest(),
            col("discounted_price"),
            col("discount_percentage"),
        )
    ]
    for slide in (first_slide, last_slide):
        key_rows.append(
            (slide - pmod(slide, _WINDOWS_PER_KEY), col("product_id"), null, null, null)
        )
    dedup_keys = stack(lit(len(key_rows)), *chain(*key_rows)).alias(
        "origin", "product_id", "digest", "price", "discount"
    )
    return observations.select("cat_l1", dedup_keys, first_slide.alias("first_slide"))


def _listing_digest() -> Column:
    """Return the SHA-256 of the raw listing. Field lengths are included to keep field boundaries unambiguous."""
    text_columns = [col(name) for name in TEXT_COLUMNS.values()]
    lengths = [coalesce(octet_length(column), lit(-1)) for column in text_columns]
    return unhex(
        sha2(concat_ws(",", unix_micros("scraped_at"), *lengths, *text_columns), 256)
    )


def _find_first_occurrences(dedup_keys: DataFrame) -> DataFrame:
    """Return each key in a micro-batch with `new_slides`, the windows in which no earlier batch contained it.

    Unlike streaming `dropDuplicates`, an aggregation combines duplicates before the shuffle. `batch_time` is
    the micro-batch timestamp, which Spark records and reuses on replay.
    """

    def slide_if_new(slide: Column) -> Column:
        in_window = (slide - col("first_slide")).between(0, _WINDOWS_PER_LISTING - 1)
        return when(
            F.min(when(in_window, col("batch_time"))) == F.max("batch_time"), slide
        )

    new_slides = array_compact(
        array(
            *(
                slide_if_new(col("origin") + offset)
                for offset in range(_WINDOWS_PER_KEY)
            )
        )
    )
    grouped = dedup_keys.withColumn("batch_time", current_timestamp()).groupBy(
        *dedup_keys.drop("first_slide").columns
    )
    return grouped.agg(new_slides.alias("new_slides"))
