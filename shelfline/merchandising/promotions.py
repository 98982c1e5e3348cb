"""Select the deals and hidden gems to show in featured sections and on cart pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from shelfline.functions.retail import DEAL, GEM, DealRule, GemRule, value_score
from shelfline.operators.joins import join_null_safe
from shelfline.operators.selection import top_n_per_group
from shelfline.runtime.scratch import checkpoint
from shelfline.warehouse.current import newest_facts, join_categories


def with_value_score(latest_facts: DataFrame, condition: Column) -> DataFrame:
    """Filter to products that match `condition` and have a positive price, and add their `value_score`."""
    return latest_facts.filter(condition & (col("discounted_price") > 0)).withColumn(
        "value_score", value_score()
    )


def best_value_order() -> list[Column]:
    """Return the sort order for promoted products: highest `value_score` first, with ties broken by product ID."""
    return [desc("value_score"), asc("product_id")]


def select_featured_deals(
    fact: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    rule: DealRule = DEAL,
    limit: int = 3,
) -> DataFrame:
    """Return the top `limit` deals in each category by value score."""
    deals = with_value_score(newest_facts(fact), rule.holds()).join(
        products, "product_id"
    )
    featured = top_n_per_group(deals, ["category_key"], best_value_order(), limit)
    return join_categories(featured, categories, "category_path").select(
        "category_key",
        "position",
        "category_path",
        "product_id",
        "product_name",
        "discounted_price",
        "discount_percentage",
        "value_score",
    )


def find_related_category_gems(
    gems: DataFrame, categories: DataFrame, per_category: int, limit: int
) -> DataFrame:
    """For each category (`for_key`), return the top gems from other categories under the same main category.

    Each category contributes at most `per_category` gems, so one shortlist of `limit + per_category` gems
    covers every category under a main category. This avoids a product-level self-join.
    """
    category_lookup = categories.select("category_key", "cat_l1")
    top_gems = top_n_per_group(gems, ["category_key"], best_value_order(), per_category)
    shortlist = top_n_per_group(
        top_gems.join(category_lookup, "category_key"),
        ["cat_l1"],
        best_value_order(),
        limit + per_category,
    )
    candidates = category_lookup.withColumnRenamed("category_key", "for_key").join(
        shortlist, "cat_l1"
    )
    other_category_gems = candidates.filter(col("for_key") != col("category_key")).drop(
        "cat_l1"
    )
    return top_n_per_group(other_category_gems, ["for_key"], best_value_order(), limit)


def recommend_cross_sell_gems(
    fact: DataFrame, categories: DataFrame, rule: GemRule = GEM, limit: int = 3
) -> DataFrame:
    """For each product, recommend the top hidden gems from other categories under the same main category."""
    latest_facts = checkpoint(newest_facts(fact).drop("ingestion_date", "actual_price"))
    gems = find_related_category_gems(
        with_value_score(latest_facts, rule.holds()), categories, limit, limit
    ).select(
        col("for_key").alias("category_key"),
        "position",
        col("product_id").alias("gem_id"),
        col("value_score").alias("value_index"),
    )
    return join_null_safe(latest_facts, gems, ["category_key"]).select(
        "product_id", "position", "gem_id", "value_index"
    )
