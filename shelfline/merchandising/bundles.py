"""Build promotion bundles that pair each deal with complementary hidden gems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    some,
    struct,
    when,
)

from shelfline.functions.retail import DEAL, GEM, DealRule, GemRule, implied_discount
from shelfline.merchandising.promotions import (
    best_value_order,
    find_related_category_gems,
    with_value_score,
)
from shelfline.operators.joins import join_null_safe
from shelfline.operators.selection import first_per_group, top_n_per_group
from shelfline.runtime.scratch import checkpoint
from shelfline.sources.tables import Warehouse
from shelfline.warehouse.current import newest_facts, join_categories

_AMOUNT_TYPE = "decimal(20,2)"


def build_promotion_bundles(
    warehouse: Warehouse,
    deal_rule: DealRule = DEAL,
    gem_rule: GemRule = GEM,
    gems_per_bundle: int = 2,
    banners_per_main_category: int = 3,
) -> DataFrame:
    """Build a bundle for every deal that has companion gems: one row per item, with the deal at `position` 0.

    Each companion is the top hidden gem of a different category, so it complements the deal instead of
    competing with it. Categories that share products with the deal's category rank first, ordered by
    `affinity`, followed by others under the same main category. The top deals of each main category get the
    `placement` 'banner' and the rest get 'checkout'.
    """
    candidates = checkpoint(_select_bundle_candidates(warehouse, deal_rule, gem_rule))
    companions = checkpoint(
        _find_companion_gems(candidates, warehouse, gems_per_bundle)
    )
    deals = join_categories(
        candidates.filter("is_deal"), warehouse.categories, "cat_l1"
    )
    bundles = join_null_safe(deals, companions, ["category_key"])

    banners = top_n_per_group(
        bundles, ["cat_l1"], best_value_order(), banners_per_main_category
    )
    placed = bundles.join(
        banners.select("product_id", lit("banner").alias("placement")),
        "product_id",
        "left",
    )
    return _explode_bundle_items(placed.fillna({"placement": "checkout"}))


def _select_bundle_candidates(
    warehouse: Warehouse, deal_rule: DealRule, gem_rule: GemRule
) -> DataFrame:
    """Select the products eligible for a bundle, each with an `item` struct of its display fields."""
    latest_facts = join_categories(
        newest_facts(warehouse.fact), warehouse.categories, "category_path"
    )
    list_price = greatest("actual_price", "discounted_price").alias("list_price")
    return (
        with_value_score(latest_facts, deal_rule.holds() | gem_rule.holds())
        .join(warehouse.products, "product_id")
        .select(
            "product_id",
            "category_key",
            "value_score",
            deal_rule.holds().alias("is_deal"),
            gem_rule.holds().alias("is_gem"),
            struct(
                "product_id",
                "product_name",
                "category_path",
                "discounted_price",
                list_price,
            ).alias("item"),
        )
    )


def _slot(position: Column, affinity: Column) -> Column:
    return struct(
        position.alias("position"), affinity.cast("double").alias("affinity"), "item"
    )


def _compute_category_affinities(candidates: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute product-set Jaccard similarity between categories with a deal (`for_key`) and others with a gem."""
    flags = candidates.groupBy("category_key").agg(
        some("is_deal").alias("has_deal"), some("is_gem").alias("has_gem")
    )
    memberships = checkpoint(bridge.join(flags, "category_key").distinct())
    key_sets = (
        expr(f"sort_array(collect_set(if(has_{role}, category_key, NULL))) AS {role}s")
        for role in ("deal", "gem")
    )
    pairs = (
        memberships.groupBy("product_id")
        .agg(*key_sets)
        .groupBy("deals", "gems")
        .count()
        .select(explode("deals").alias("for_key"), "gems", "count")
        # Rebalance so that exploding one very large category set is spread across many tasks.
        .hint("rebalance", "for_key")
        .withColumn("category_key", explode("gems"))
        .filter("for_key != category_key")
        .groupBy("for_key", "category_key")
        .agg(F.sum("count").alias("shared"))
    )
    sizes = memberships.groupBy("category_key").count()
    pairs_with_sizes = pairs.join(sizes.toDF("for_key", "own"), "for_key").join(
        sizes, "category_key"
    )
    return pairs_with_sizes.selectExpr(
        "for_key", "category_key", "shared / (own + count - shared) AS affinity"
    )


def _find_companion_gems(
    candidates: DataFrame, warehouse: Warehouse, limit: int
) -> DataFrame:
    """For each category with a deal, collect the top gem of each of its `limit` most related categories as `gems`."""
    gems = candidates.filter("is_gem")
    top_gems = first_per_group(gems, ["category_key"], best_value_order())
    affinity_gems = _compute_category_affinities(candidates, warehouse.bridge).join(
        top_gems, "category_key"
    )
    related_gems = find_related_category_gems(
        gems, warehouse.categories, per_category=1, limit=limit
    ).drop("position")
    candidate_gems = (
        affinity_gems.unionByName(related_gems.withColumn("affinity", lit(0.0)))
        .groupBy("for_key", *gems.columns)
        .agg(F.max("affinity").alias("affinity"))
    )
    return (
        top_n_per_group(
            candidate_gems, ["for_key"], [desc("affinity"), *best_value_order()], limit
        )
        .groupBy(col("for_key").alias("category_key"))
        .agg(collect_list(_slot(col("position"), col("affinity"))).alias("gems"))
    )


def _explode_bundle_items(bundles: DataFrame) -> DataFrame:
    def sum_prices(price_field: str) -> Column:
        zero = lit(0).cast(_AMOUNT_TYPE)
        return aggregate(
            f"slots.item.{price_field}",
            zero,
            lambda acc, x: (acc + x).cast(_AMOUNT_TYPE),
        )

    slots = bundles.withColumn(
        "slots", array_prepend("gems", _slot(lit(0), lit(None)))
    ).select(
        col("product_id").alias("bundle_id"),
        "placement",
        sum_prices("discounted_price").alias("bundle_price"),
        implied_discount(
            sum_prices("discounted_price"), sum_prices("list_price")
        ).alias("bundle_discount"),
        inline("slots"),
    )
    role = when(col("position") == 0, "deal").otherwise("gem").alias("role")
    return slots.select(
        "bundle_id",
        "placement",
        "position",
        role,
        "item.*",
        "affinity",
        "bundle_price",
        "bundle_discount",
    )
