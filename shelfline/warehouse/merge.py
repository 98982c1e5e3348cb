"""Idempotent merge of a new scrape into the existing star schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfline.operators.joins import build_bloom_filter, split_by_bloom_filter
from shelfline.operators.selection import union_all
from shelfline.runtime.scratch import checkpoint
from shelfline.schema import PRODUCTS
from shelfline.sources.tables import Warehouse
from shelfline.warehouse.current import newest_facts
from shelfline.warehouse.star import build_fact, assign_category_keys


def next_category_key(categories: DataFrame) -> int:
    """Return the maximum category key plus one, or 1 if the table is empty."""
    return (categories.agg(F.max("category_key")).first()[0] or 0) + 1


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of `column` that occur in more than one row."""
    return df.groupBy(column).count().filter("count > 1").drop("count")


def append_missing_rows(
    existing: DataFrame,
    incoming: DataFrame,
    join_keys: Sequence[str] | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Append the incoming rows that match no existing row on `join_keys` (all columns by default).

    If only a subset of the existing rows can match, pass it as `candidates` to restrict the anti join to it.
    """
    new_rows = incoming.join(
        existing if candidates is None else candidates,
        list(join_keys or existing.columns),
        "left_anti",
    )
    return existing.unionByName(new_rows.select(*existing.columns))


def merge_categories(
    existing: DataFrame, listings: DataFrame, order_by: str = "src_order"
) -> DataFrame:
    """Insert new category paths. `action` is 'kept' for existing categories and 'inserted' for new ones.

    Existing surrogate keys never change, since facts reference them. New keys continue from the current maximum,
    ordered by each path's minimum `order_by` value (arrival order by default).
    """
    first_seen = listings.groupBy("category_path").agg(F.min(order_by).alias(order_by))
    new_paths = first_seen.join(existing, "category_path", "left_anti")
    inserted = assign_category_keys(
        new_paths, order_by, first_key=next_category_key(existing)
    )
    return existing.withColumn("action", lit("kept")).unionByName(
        inserted.withColumn("action", lit("inserted"))
    )


def merge_products(existing: DataFrame, deduped_listings: DataFrame) -> DataFrame:
    """Upsert deduplicated listings into the product dimension.

    `action` is 'inserted', 'updated' or 'unchanged' for a scraped product and 'kept' for any other.
    """
    attributes = struct(*(name for name in PRODUCTS.columns if name != "product_id"))
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select("product_id", attributes.alias("old"))
        .join(
            deduped_listings.select("product_id", attributes.alias("new")),
            "product_id",
            "full",
        )
        .select(
            "product_id", coalesce(new, old).alias("details"), action.alias("action")
        )
        .select("product_id", "details.*", "action")
    )


def merge_scrape(
    existing: Warehouse,
    deduped_listings: DataFrame,
    run_date: date | None = None,
    category_order_by: str = "src_order",
    deduplicate_facts: bool = True,
) -> Warehouse:
    """Merge a scrape into the warehouse, leaving one fact row per product. Cache or persist `deduped_listings` first.

    A scraped product's new row replaces all its existing rows; any other product keeps its latest. Existing rows
    that cannot change bypass the joins, so join cost scales with the scrape rather than the warehouse.
    If the existing fact table is known to be unique by product, `deduplicate_facts=False` saves a pass over it.
    """
    categories = checkpoint(
        merge_categories(existing.categories, deduped_listings, category_order_by).drop(
            "action"
        )
    )
    scraped_facts = build_fact(deduped_listings, categories, run_date)
    scraped_ids = deduped_listings.select("product_id")
    join_keys = ["product_id"]
    bloom_filter = checkpoint(build_bloom_filter(scraped_ids, join_keys))
    candidate_products, unaffected_products = split_by_bloom_filter(
        existing.products.select(*PRODUCTS.columns),
        scraped_ids,
        join_keys,
        bloom_filter,
    )
    candidate_bridge_rows, _ = split_by_bloom_filter(
        existing.bridge, scraped_ids, join_keys, bloom_filter
    )
    if deduplicate_facts:
        duplicate_ids = find_duplicate_values(existing.fact, "product_id")
        candidate_facts, unaffected_facts = split_by_bloom_filter(
            existing.fact, scraped_ids.union(duplicate_ids), join_keys
        )
    else:
        candidate_facts, unaffected_facts = split_by_bloom_filter(
            existing.fact, scraped_ids, join_keys, bloom_filter
        )
    unmatched_facts = newest_facts(candidate_facts).join(
        scraped_ids, "product_id", "left_anti"
    )
    return Warehouse(
        products=merge_products(candidate_products, deduped_listings)
        .drop("action")
        .unionByName(unaffected_products),
        categories=categories,
        bridge=append_missing_rows(
            existing.bridge, scraped_facts, candidates=candidate_bridge_rows
        ),
        fact=union_all([scraped_facts, unmatched_facts, unaffected_facts]),
    )
