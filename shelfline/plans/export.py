"""Export the warehouse as CSV."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shelfline.errors import DataQualityError
from shelfline.operators.joins import join_null_safe
from shelfline.runtime.actions import map_concurrently, run_concurrently
from shelfline.schema import STAR_TABLES, Table
from shelfline.sources.csv_tables import exporting, read_csv_table, write_csv_table
from shelfline.sources.tables import Warehouse


class ExportResult(NamedTuple):
    """The exported tables as read back from their files, and their row counts."""

    warehouse: Warehouse
    row_counts: dict[Table, int]


def export_warehouse(warehouse: Warehouse, output_dir: str) -> ExportResult:
    """Write one CSV directory per table, overwriting any previous export, and verify the row counts."""
    spark = warehouse.fact.sparkSession

    def export_table(table: Table) -> tuple[DataFrame, int]:
        source_df = warehouse.tables[table]
        write_csv_table(source_df, output_dir, table)
        exported_df = read_csv_table(spark, output_dir, table)
        expected_count, actual_count = run_concurrently(
            spark, source_df.count, exported_df.count
        )
        if actual_count != expected_count:
            raise DataQualityError(
                f"The export of {table.name} holds {actual_count} rows, not {expected_count}."
            )
        return exported_df, actual_count

    with exporting(spark, output_dir):
        tables, row_counts = zip(*map_concurrently(spark, export_table, STAR_TABLES))
    return ExportResult(Warehouse(*tables), dict(zip(STAR_TABLES, row_counts)))


def flatten(warehouse: Warehouse) -> DataFrame:
    """Denormalize the fact table with its dimensions and each product's `bridge_rows` count."""
    bridge_counts_df = warehouse.bridge.groupBy("product_id").agg(
        count("*").alias("bridge_rows")
    )
    fact_df = join_null_safe(
        warehouse.fact, bridge_counts_df, ["product_id"], "left"
    ).fillna(0, ["bridge_rows"])
    return join_dimensions(warehouse._replace(fact=fact_df))


def join_dimensions(warehouse: Warehouse) -> DataFrame:
    """Left join the fact table to the product and category dimensions."""
    with_products_df = join_null_safe(
        warehouse.fact, warehouse.products.drop("cat_leaf"), ["product_id"], "left"
    )
    return with_products_df.join(warehouse.categories, "category_key", "left")
