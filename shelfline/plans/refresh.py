"""Build the warehouse from a listing feed and incrementally merge later scrapes into it.

A warehouse directory contains numbered versions (see `shelfline.sources.versions`). A build or refresh writes
and validates a new version before publishing it, so readers never see a partially merged or invalid table.
"""

import re
from collections.abc import Sequence
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.text import MISSING_MARKERS
from shelfline.listings.intake import IngestionResult, take_in
from shelfline.listings.parsing import parse_listings
from shelfline.listings.rules import WAREHOUSE_RULES, with_csv_rule
from shelfline.quality.star import assert_constraints
from shelfline.runtime.actions import run_concurrently
from shelfline.sources.deliveries import ARRIVAL_ORDER, read_deliveries
from shelfline.sources.filesystem import list_markers, set_marker
from shelfline.sources.tables import DataFolder, Tables, Warehouse
from shelfline.sources.versions import Versions
from shelfline.warehouse.merge import merge_scrape, find_duplicate_values
from shelfline.warehouse.star import build_star


def published(spark: SparkSession, folder: str) -> DataFolder:
    """Return the tables of the latest published version in `folder`."""
    return DataFolder(spark, Versions(spark, folder).latest())


def import_warehouse(warehouse: Warehouse, warehouse_dir: str) -> None:
    """Publish an unmodified copy of existing tables as the baseline for later refreshes."""
    spark = warehouse.fact.sparkSession
    with Versions(spark, warehouse_dir).publish() as version_dir:
        DataFolder(spark, version_dir).write_warehouse(warehouse)


def build_warehouse(
    listings_df: DataFrame,
    warehouse_dir: str,
    run_date: date | None = None,
    rules: Sequence[str] = WAREHOUSE_RULES,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> Warehouse:
    """Build and publish a warehouse from the raw listings alone, and return the written tables."""
    with take_in(parse_listings(listings_df, missing_markers), rules) as ingestion:
        return _publish_version(
            build_star(ingestion.best, run_date), ingestion, warehouse_dir
        )


def refresh_warehouse(
    listings_df: DataFrame,
    warehouse_dir: str,
    run_date: date | None = None,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> Warehouse:
    """Merge raw listings into the published warehouse and return the written tables of the new version."""
    existing_warehouse = published(listings_df.sparkSession, warehouse_dir).warehouse
    with take_in(
        parse_listings(listings_df, missing_markers), WAREHOUSE_RULES
    ) as ingestion:
        return _publish_version(
            merge_scrape(existing_warehouse, ingestion.best, run_date),
            ingestion,
            warehouse_dir,
            existing_warehouse.tables,
        )


def apply_deliveries(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str,
    run_date: date | None = None,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    facts_may_repeat: bool = True,
) -> Warehouse:
    """Merge a directory of CSV files into the published warehouse, like `refresh_warehouse`.

    As in the ETL job, new category paths are assigned keys in order of their minimum `product_id`.
    See `merge_scrape` for `facts_may_repeat`.
    """
    existing_warehouse = published(spark, warehouse_dir).warehouse
    parsed_df = parse_listings(
        read_deliveries(spark, csv_dir, missing_markers), missing_markers
    )
    with take_in(parsed_df, with_csv_rule(WAREHOUSE_RULES), ARRIVAL_ORDER) as ingestion:
        merged_warehouse = merge_scrape(
            existing_warehouse, ingestion.best, run_date, "product_id", facts_may_repeat
        )
        return _publish_version(
            merged_warehouse, ingestion, warehouse_dir, existing_warehouse.tables
        )


def apply_daily_deliveries(
    spark: SparkSession,
    days_dir: str,
    warehouse_dir: str,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> list[date]:
    """Apply the YYYY-MM-DD subdirectories of `days_dir` in date order and return the dates processed.

    Resumes from the first day not marked as applied. Later days take precedence, so if that day arrived late,
    all subsequent days are reprocessed.
    """
    progress_dir = f"{warehouse_dir}/_applied_days"
    applied_days = set(list_markers(spark, progress_dir))
    available_days = sorted(
        name
        for name in list_markers(spark, days_dir)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    )
    pending_days = [
        date.fromisoformat(day)
        for day in dropwhile(lambda day: day in applied_days, available_days)
    ]
    facts_may_repeat = True
    for day in pending_days:
        merged_warehouse = apply_deliveries(
            spark,
            f"{days_dir}/{day}",
            warehouse_dir,
            day,
            missing_markers,
            facts_may_repeat,
        )
        # Mark a late-arriving day as applied only after the subsequent days have been reprocessed.
        if str(day) >= max(applied_days, default=""):
            for completed_day in {
                str(pending_day) for pending_day in pending_days if pending_day <= day
            } - applied_days:
                set_marker(spark, progress_dir, completed_day)
                applied_days.add(completed_day)
        # A merge leaves one fact row per product unless its path has multiple keys, and never adds a second key to a path.
        if facts_may_repeat and day != pending_days[-1]:
            facts_may_repeat = not find_duplicate_values(
                merged_warehouse.categories, "category_path"
            ).isEmpty()
    return pending_days


def _publish_version(
    warehouse: Warehouse,
    ingestion: IngestionResult,
    warehouse_dir: str,
    predecessor: Tables | None = None,
) -> Warehouse:
    spark = warehouse.fact.sparkSession
    with Versions(spark, warehouse_dir).publish() as version_dir:
        written_warehouse, _ = run_concurrently(
            spark,
            lambda: DataFolder(spark, version_dir).write_warehouse(warehouse),
            lambda: ingestion.quarantine(version_dir),
        )
        assert_constraints(written_warehouse.tables, predecessor)
    return written_warehouse
