"""Merge another storefront's exported star schema into the warehouse so that one report covers both.

The storefront assigns its own category keys, so they are remapped by category path. Existing dimension and
bridge rows are preserved, and the merge is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    desc,
    desc_nulls_first,
    lit,
    try_element_at,
    when,
)

from shelfline.functions import paths
from shelfline.operators.running import with_row_number
from shelfline.operators.selection import first_per_group
from shelfline.plans.load import (
    judged_exports,
    select_loaded_lines,
    write_load_outcomes,
)
from shelfline.plans.refresh import published
from shelfline.quality.star import assert_constraints
from shelfline.runtime.actions import run_concurrently
from shelfline.runtime.scratch import checkpoint
from shelfline.schema import BRIDGE, CATEGORIES, EXPORTS, LEVEL_COLUMNS
from shelfline.sources.staging import staged
from shelfline.sources.tables import DataFolder, Tables, Warehouse, overwrite_parquet
from shelfline.sources.versions import Versions
from shelfline.warehouse.merge import next_category_key, append_missing_rows


def merge_storefront(
    exports: Tables, warehouse_dir: str
) -> tuple[Warehouse, DataFrame]:
    """Merge the valid export lines into a new warehouse version, keeping the latest fact row per product.

    Also writes rejected lines to `quarantine`, the `export_key` to `category_key` mapping to `category_map`,
    and the `export_key` of each product whose fact row came from the storefront to `exported_facts`.
    Returns the written tables and `exported_facts`.
    """
    spark = exports[EXPORTS[0]].sparkSession
    existing = published(spark, warehouse_dir).warehouse
    with judged_exports(exports) as validated_exports, Versions(
        spark, warehouse_dir
    ).publish() as version_dir:
        incoming = Warehouse(
            *(select_loaded_lines(table, validated_exports[table]) for table in EXPORTS)
        )
        incoming_categories_df = _remove_repeated_leaf(
            incoming.categories
        ).withColumnRenamed("category_key", "export_key")
        categories_df = checkpoint(
            _merge_categories(existing.categories, incoming_categories_df)
        )
        key_map_df = incoming_categories_df.join(categories_df, "category_path").select(
            "export_key", "category_key"
        )
        key_map_df = overwrite_parquet(key_map_df, f"{version_dir}/category_map")

        def remap_category_keys(df: DataFrame) -> DataFrame:
            return df.withColumnRenamed("category_key", "export_key").join(
                key_map_df, "export_key"
            )

        candidates_df = existing.fact.unionByName(
            remap_category_keys(incoming.fact), allowMissingColumns=True
        )
        latest_then_existing_order = [
            desc("ingestion_date"),
            desc_nulls_first("line_no"),
        ]
        with staged(
            first_per_group(candidates_df, ["product_id"], latest_then_existing_order)
        ) as fact_df:
            merged_warehouse = Warehouse(
                append_missing_rows(
                    existing.products, incoming.products, ["product_id"]
                ),
                categories_df,
                append_missing_rows(
                    existing.bridge,
                    remap_category_keys(incoming.bridge)
                    .select(BRIDGE.columns)
                    .distinct(),
                ),
                fact_df,
            )
            exported_facts_df = fact_df.filter("export_key IS NOT NULL").select(
                "product_id", "export_key"
            )
            written_warehouse, exported_facts_df, _ = run_concurrently(
                spark,
                lambda: DataFolder(spark, version_dir).write_warehouse(
                    merged_warehouse
                ),
                lambda: overwrite_parquet(
                    exported_facts_df, f"{version_dir}/exported_facts"
                ),
                lambda: write_load_outcomes(validated_exports, version_dir),
            )
        assert_constraints(written_warehouse.tables, existing.tables)
    return written_warehouse, exported_facts_df


def _remove_repeated_leaf(categories_df: DataFrame) -> DataFrame:
    """Normalize the path and depth of legacy rows, whose path is their levels with the leaf repeated."""
    levels = array_compact(array(*LEVEL_COLUMNS))
    normalized_path = array_join(levels, paths.SEPARATOR)
    has_repeated_leaf = col("category_path") == concat(
        normalized_path, lit(paths.SEPARATOR), try_element_at(levels, lit(-1))
    )
    return categories_df.withColumns(
        {
            "category_path": when(has_repeated_leaf, normalized_path).otherwise(
                col("category_path")
            ),
            "cat_depth": when(has_repeated_leaf, array_size(levels)).otherwise(
                col("cat_depth")
            ),
        }
    )


def _merge_categories(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    new_categories_df = first_per_group(
        incoming_df.join(existing_df, "category_path", "left_anti"),
        ["category_path"],
        ["line_no"],
    )
    keyed_df = with_row_number(
        new_categories_df,
        ["line_no"],
        "category_key",
        start=next_category_key(existing_df),
    )
    return existing_df.unionByName(keyed_df.select(*CATEGORIES.columns))
