"""Batch jobs exposed as named queries: each reads a data directory and returns the output it wrote.

The data directory is never modified. Output goes to a new directory under the session's checkpoint
directory; to choose the location, call the job directly or use the CLI.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from shelfline.functions.clock import utc_day
from shelfline.functions.rounding import cast_decimals_to_double
from shelfline.insights.categories import get_best_rated, build_scorecard
from shelfline.listings.rules import ACCEPTANCE_RULES
from shelfline.plans import dimensions, refresh
from shelfline.plans.archive import SnapshotArchive
from shelfline.plans.backfill import backfill_snapshots, read_daily_snapshots
from shelfline.plans.etl import run_catalog_etl
from shelfline.plans.export import export_warehouse, flatten, join_dimensions
from shelfline.plans.gate import run_delivery_gate
from shelfline.plans.load import load_warehouse
from shelfline.plans.publish import publish_report, refresh_dashboard, summarize_report
from shelfline.plans.storefront import merge_storefront
from shelfline.runtime.scratch import new_scratch_path
from shelfline.schema import CATEGORIES, LISTING_COLUMNS, MEASURES, PRODUCTS
from shelfline.sources.deliveries import read_deliveries
from shelfline.sources.delivery_files import write_delivery_files
from shelfline.sources.tables import DataFolder, Warehouse, overwrite_parquet

# The jobs stamp facts with the current date. Named queries default to a fixed date for reproducible results.
RUN_DATE = date(2024, 1, 31)

_FLAT_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "img_link",
    "product_link",
    "category_key",
    "category_path",
)
_SNAPSHOT_COLUMNS = (*MEASURES, "ingestion_date")


def _stage_delivery_files(spark: SparkSession, data_dir: str) -> str:
    staging_dir = new_scratch_path(spark, "deliveries")
    write_delivery_files(DataFolder(spark, data_dir).deliveries, staging_dir)
    return staging_dir


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into one raw listings table, with each record's position in its file."""
    listings_df = read_deliveries(spark, _stage_delivery_files(spark, data_dir))
    return overwrite_parquet(
        listings_df.select("file_id", "record_no", *LISTING_COLUMNS),
        new_scratch_path(spark, "listings"),
    )


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each delivered file. One invalid record rejects the whole file."""
    results_df = run_delivery_gate(
        spark, _stage_delivery_files(spark, data_dir), new_scratch_path(spark, "gate")
    )
    file_names_df = DataFolder(spark, data_dir).deliveries.select(
        "file_id", "file_name"
    )
    return file_names_df.join(results_df.drop("file_name", "file_path"), "file_id")


def catalog_etl(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full ETL job on the delivered files, then read back and join its four exported tables."""
    input_dir = _stage_delivery_files(spark, data_dir)
    warehouse = run_catalog_etl(
        spark, input_dir, new_scratch_path(spark, "export"), run_date
    )
    matched_df = flatten(warehouse).join(
        warehouse.bridge, ["product_id", "category_key"], "left_semi"
    )
    return cast_decimals_to_double(
        matched_df.select(
            *_FLAT_PRODUCT_COLUMNS, "cat_leaf", "cat_depth", *_SNAPSHOT_COLUMNS
        )
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as CSV, then read back and join the tables to show the round trip is lossless."""
    export_result = export_warehouse(
        DataFolder(spark, data_dir).warehouse, new_scratch_path(spark, "export")
    )
    return cast_decimals_to_double(
        flatten(export_result.warehouse).select(
            *_FLAT_PRODUCT_COLUMNS, *_SNAPSHOT_COLUMNS, "bridge_rows"
        )
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into typed, constrained tables and return each line's outcome."""
    return load_warehouse(
        DataFolder(spark, data_dir).exports(), new_scratch_path(spark, "warehouse")
    )


def build_fact_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the feed's snapshot fact table with its bridge and dimensions, and return the fact table."""
    listings_df = DataFolder(spark, data_dir).listings
    warehouse_dir = new_scratch_path(spark, "warehouse")
    return cast_decimals_to_double(
        refresh.build_warehouse(
            listings_df, warehouse_dir, run_date, ACCEPTANCE_RULES
        ).fact
    )


def feed_to_best_categories(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a new warehouse from the raw feed and return the ten best-rated categories."""
    listings_df = DataFolder(spark, data_dir).listings
    warehouse_dir = new_scratch_path(spark, "warehouse")
    warehouse = refresh.build_warehouse(listings_df, warehouse_dir, run_date)
    return cast_decimals_to_double(
        get_best_rated(build_scorecard(warehouse.fact, warehouse.categories))
    )


def merge_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's new paths to a copy of the category dimension, preserving existing surrogate keys."""
    source = DataFolder(spark, data_dir)
    dimension_dir = new_scratch_path(spark, "categories")
    dimensions.import_dimension(CATEGORIES, source.categories, dimension_dir)
    return dimensions.refresh_categories(source.listings, dimension_dir)


def merge_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's deduplicated listings into a copy of the product dimension and return it with changes marked."""
    source = DataFolder(spark, data_dir)
    dimension_dir = new_scratch_path(spark, "products")
    dimensions.import_dimension(PRODUCTS, source.products, dimension_dir)
    return dimensions.refresh_products(source.listings, dimension_dir)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the feed into a copy of the warehouse and return each product's latest snapshot."""
    source = DataFolder(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    refresh.import_warehouse(source.warehouse, warehouse_dir)
    refreshed_df = join_dimensions(
        refresh.refresh_warehouse(source.listings, warehouse_dir, run_date)
    )
    return cast_decimals_to_double(
        refreshed_df.select(
            "product_id", "product_name", "category_path", *_SNAPSHOT_COLUMNS
        )
    )


def _with_bridge_pair_counts(warehouse: Warehouse) -> DataFrame:
    pair_counts_df = warehouse.bridge.groupBy("product_id").agg(
        count_distinct("category_key").alias("bridge_pairs")
    )
    return cast_decimals_to_double(
        join_dimensions(warehouse)
        .join(pair_counts_df, "product_id", "left")
        .fillna(0, ["bridge_pairs"])
    )


def daily_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each day's CSV deliveries to a copy of the warehouse and return each product's latest snapshot."""
    source = DataFolder(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    days_dir = new_scratch_path(spark, "days")
    write_delivery_files(
        source.deliveries, days_dir, subfolder=utc_day(col("delivered_at"))
    )
    refresh.import_warehouse(source.warehouse, warehouse_dir)
    refresh.apply_daily_deliveries(spark, days_dir, warehouse_dir)
    columns = (
        "product_id",
        "product_name",
        "category_key",
        "category_path",
        *_SNAPSHOT_COLUMNS,
        "bridge_pairs",
    )
    return _with_bridge_pair_counts(
        refresh.published(spark, warehouse_dir).warehouse
    ).select(*columns)


def storefront_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge another storefront's exports into a copy of the warehouse and return each product's latest snapshot."""
    source = DataFolder(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    refresh.import_warehouse(source.warehouse, warehouse_dir)
    merged_warehouse, exported_facts_df = merge_storefront(
        source.exports(), warehouse_dir
    )
    columns = (
        "product_id",
        "product_name",
        "category_key",
        "export_key",
        "category_path",
        *_SNAPSHOT_COLUMNS,
        "bridge_pairs",
    )
    return (
        _with_bridge_pair_counts(merged_warehouse)
        .join(exported_facts_df, "product_id", "left")
        .select(*columns)
    )


def backfill_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one snapshot per product and scrape date, as scheduled daily runs would have built them."""
    snapshots_dir = new_scratch_path(spark, "daily")
    backfill_snapshots(DataFolder(spark, data_dir).listings, snapshots_dir)
    return cast_decimals_to_double(read_daily_snapshots(spark, snapshots_dir))


def archive_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with corrections applied, duplicate loads removed and the current snapshot upserted."""
    source = DataFolder(spark, data_dir)
    archive = SnapshotArchive(spark, new_scratch_path(spark, "archive"))
    archive.start_from(source.history)
    archive.upsert(source.fact)
    return cast_decimals_to_double(archive.read())


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten sections of the merchandising report in one job and return a row-level summary."""
    tables = publish_report(
        DataFolder(spark, data_dir).warehouse, new_scratch_path(spark, "report")
    )
    return summarize_report(tables)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard table: platform KPIs for every combination of its three slicers."""
    source = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        refresh_dashboard(
            source.fact, source.categories, new_scratch_path(spark, "dashboard")
        )
    )
