"""End-to-end batch ETL job, from delivered CSV listings to the four exported star schema tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from shelfline.functions.text import MISSING_MARKERS
from shelfline.listings.dedupe import assert_unique_products
from shelfline.listings.intake import take_in
from shelfline.listings.parsing import parse_listings
from shelfline.listings.repair import repair_values
from shelfline.listings.rules import ACCEPTANCE_RULES, with_csv_rule
from shelfline.plans.export import ExportResult, export_warehouse
from shelfline.runtime.actions import run_concurrently
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.schema import LISTING_COLUMNS, LISTINGS, PRODUCTS
from shelfline.sources.deliveries import ARRIVAL_ORDER, read_deliveries
from shelfline.sources.tables import Warehouse
from shelfline.warehouse.star import build_star, with_legacy_category_paths

logger = logging.getLogger(__name__)


def run_catalog_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date | None = None,
    *,
    strict: bool = False,
    repair: bool = False,
    repeat_leaf: bool = False,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> Warehouse:
    """Clean, validate and deduplicate the CSV files in `input_dir`, then build and export the star schema.

    Writes one CSV directory per table to `output_dir`, plus rejected records in `quarantine` and row and
    column counts in `summary`. A rerun overwrites all of them. With `repair`, invalid values are corrected
    before validation. With `strict`, any rejected record fails the job before output is written.
    With `repeat_leaf`, category paths and depths use the legacy report format, which repeats the leaf.

    Returns the tables as read back from the export.
    """
    parsed_df = parse_listings(
        read_deliveries(spark, input_dir, missing_markers), missing_markers
    )
    if repair:
        parsed_df = repair_values(parsed_df).drop("repaired")

    with take_in(
        parsed_df, with_csv_rule(ACCEPTANCE_RULES), ARRIVAL_ORDER
    ) as ingestion:
        if strict:
            ingestion.assert_none_rejected()
        star_schema, counts_by_reason, _ = run_concurrently(
            spark,
            lambda: build_star(ingestion.best, run_date),
            ingestion.tally,
            lambda: assert_unique_products(ingestion.best),
        )
        if repeat_leaf:
            star_schema = star_schema._replace(
                categories=with_legacy_category_paths(star_schema.categories)
            )
        export_result, _ = run_concurrently(
            spark,
            lambda: export_warehouse(star_schema, output_dir),
            lambda: ingestion.quarantine(output_dir),
        )

    if "quoting" in counts_by_reason:
        logger.warning(
            "%d quarantined records have broken quoting and may have swallowed others.",
            counts_by_reason["quoting"],
        )
    _write_size_report(spark, counts_by_reason, export_result, f"{output_dir}/summary")
    return export_result.warehouse


def _write_size_report(
    spark: SparkSession,
    counts_by_reason: dict[str | None, int],
    export_result: ExportResult,
    path: str,
) -> None:
    total_count = sum(counts_by_reason.values())
    accepted_count = counts_by_reason.get(None, 0)
    table_sizes = [
        (LISTINGS.name, total_count, len(LISTING_COLUMNS)),
        ("rejected", total_count - accepted_count, None),
        ("duplicates", accepted_count - export_result.row_counts[PRODUCTS], None),
        *(
            (table.name, row_count, len(table.fields))
            for table, row_count in export_result.row_counts.items()
        ),
    ]
    for name, row_count, column_count in table_sizes:
        logger.info(
            "%s: %d rows%s",
            name,
            row_count,
            f", {column_count} columns" if column_count else "",
        )
    summary_df = create_small_dataframe(
        spark, table_sizes, "table_name string, row_count bigint, column_count int"
    )
    summary_df.write.mode("overwrite").csv(path, header=True)
