"""Build the star schema from cleaned listings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions import paths
from shelfline.listings.dedupe import listing_rank
from shelfline.listings.parsing import parse_listings, add_level_columns
from shelfline.listings.rules import add_reject_reason
from shelfline.operators.joins import join_null_safe
from shelfline.operators.running import with_row_number
from shelfline.runtime.scratch import checkpoint
from shelfline.schema import (
    BRIDGE,
    CATEGORIES,
    FACT,
    LISTINGS,
    PRODUCTS,
    RATING_TYPE,
    STAR_TABLES,
)
from shelfline.sources.tables import Warehouse


def assign_category_keys(listings: DataFrame, by: str, first_key: int = 1) -> DataFrame:
    """Return one category row per distinct path, with consecutive surrogate keys ordered by its minimum `by`."""
    first_seen = listings.groupBy("category_path").agg(F.min(by).alias(by))
    keyed_paths = with_row_number(
        first_seen, [by, "category_path"], "category_key", start=first_key
    )
    path = col("category_path")
    categories = add_level_columns(keyed_paths).withColumns(
        {"cat_leaf": paths.leaf(path), "cat_depth": paths.depth(path)}
    )
    return categories.select(*CATEGORIES.columns)


def build_categories(deduped_listings: DataFrame) -> DataFrame:
    """Build the category dimension from deduplicated listings. Keys are ordered by each path's minimum product ID."""
    return assign_category_keys(deduped_listings, by="product_id")


def with_legacy_category_paths(categories: DataFrame) -> DataFrame:
    """Convert category paths and depths to the format of legacy reports. Keys and levels are unchanged."""
    path = paths.repeat_leaf(col("category_path"))
    return categories.withColumns(
        {"category_path": path, "cat_depth": paths.depth(path)}
    )


def build_products(deduped_listings: DataFrame) -> DataFrame:
    """Build the product dimension from deduplicated listings."""
    return deduped_listings.select(*PRODUCTS.columns)


def round_rating(listings: DataFrame) -> DataFrame:
    """Round the rating to the two decimal places stored in tables. Apply after validation and deduplication."""
    return listings.withColumn("rating", col("rating").cast(RATING_TYPE))


def _with_category_key(deduped_listings: DataFrame, categories: DataFrame) -> DataFrame:
    return deduped_listings.join(
        categories.select("category_path", "category_key"), "category_path"
    )


def build_bridge(deduped_listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the bridge table, with one row per deduplicated listing."""
    return _with_category_key(deduped_listings, categories).select(*BRIDGE.columns)


def build_fact(
    deduped_listings: DataFrame, categories: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Build the fact table, with one row per deduplicated listing, dated `run_date` (today by default)."""
    keyed_listings = _with_category_key(round_rating(deduped_listings), categories)
    return keyed_listings.withColumn(
        "ingestion_date", lit(run_date or date.today())
    ).select(*FACT.columns)


def build_star(deduped_listings: DataFrame, run_date: date | None = None) -> Warehouse:
    """Build all four star schema tables. Three of them read `deduped_listings`, so cache or persist it first."""
    categories = checkpoint(build_categories(deduped_listings))
    fact = checkpoint(build_fact(deduped_listings, categories, run_date))
    return Warehouse(
        build_products(deduped_listings), categories, fact.select(*BRIDGE.columns), fact
    )


def build_weighted_bridge(valid_listings: DataFrame) -> DataFrame:
    """Map each product to every category path it was listed in, using listings before deduplication.

    The path of the top-ranked listing is primary. A product's weights sum to 1, so a weighted sum over
    categories counts each product once.
    """
    product_paths = checkpoint(
        valid_listings.groupBy("product_id", "category_path").agg(
            count("*").alias("listings"), F.min(listing_rank()).alias("rank")
        )
    )
    product_stats = product_paths.groupBy("product_id").agg(
        count("*").alias("paths"), F.min("rank").alias("best_rank")
    )
    return join_null_safe(product_paths, product_stats, ["product_id"]).select(
        "product_id",
        "category_path",
        "listings",
        (col("rank") == col("best_rank")).alias("is_primary"),
        (1 / col("paths")).alias("weight"),
    )


def reconcile_row_counts(listings: DataFrame) -> DataFrame:
    """Count the rows that a run rejects, drops as duplicates and loads, in a single pass over the raw listings."""
    accepted_id = when(col("reject_reason").isNull(), col("product_id"))
    # All rejected listings fall into a single group with a null ID.
    listing_counts = (
        add_reject_reason(parse_listings(listings))
        .groupBy(accepted_id.alias("accepted_id"))
        .agg(
            count("*").alias("rows"),
            min_by("category_path", listing_rank()).alias("path"),
        )
    )
    is_accepted = col("accepted_id").isNotNull()
    group_size = col("rows")
    table_sizes = {
        LISTINGS.name: (F.sum(group_size), len(listings.columns)),
        "rejected": (F.sum(when(~is_accepted, group_size)), None),
        "duplicates": (F.sum(when(is_accepted, group_size - 1)), None),
        **{
            table.name: (count_if(is_accepted), len(table.fields))
            for table in STAR_TABLES
        },
        CATEGORIES.name: (
            count_distinct(when(is_accepted, col("path"))),
            len(CATEGORIES.fields),
        ),
    }
    summary_structs = [
        struct(
            lit(name).alias("table_name"),
            zeroifnull(row_count).alias("row_count"),
            lit(column_count).cast("int").alias("column_count"),
        )
        for name, (row_count, column_count) in table_sizes.items()
    ]
    return listing_counts.agg(array(*summary_structs).alias("lines")).select(
        inline("lines")
    )
