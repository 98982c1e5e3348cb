"""Category tree rollups and category overlap, computed from the product-category bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    sort_array,
)

from shelfline.functions import paths
from shelfline.functions.rounding import rounded_ratio
from shelfline.runtime.scratch import checkpoint
from shelfline.warehouse.current import newest_facts, join_categories


def roll_up_category_tree(
    bridge: DataFrame, categories: DataFrame, fact: DataFrame
) -> DataFrame:
    """Aggregate products, reviews and ratings at each category tree node, counting each product once per node."""
    ancestors = posexplode(paths.ancestor_paths(col("category_path"))).alias(
        "index", "node_path"
    )
    nodes = categories.select("category_key", ancestors).withColumn(
        "node_depth", col("index") + 1
    )
    measures = ("rating", "rating_count", "ingestion_date")
    node_products = (
        bridge.join(
            newest_facts(fact).select("product_id", *measures), "product_id", "left"
        )
        .join(nodes, "category_key")
        .select("product_id", "node_path", *measures)
        .distinct()
    )
    node_metrics = node_products.groupBy("node_path").agg(
        count("*").alias("products"),
        count("ingestion_date").alias("active_products"),
        F.sum("rating_count").alias("total_reviews"),
        rounded_ratio(F.sum("rating"), count("rating")).alias("avg_rating"),
    )
    tree = (
        nodes.select("node_path", "node_depth")
        .distinct()
        .join(node_metrics, "node_path", "left")
    )
    return tree.fillna(0, ["products", "active_products", "total_reviews"])


def category_overlap(bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each pair of categories that share products, with the Jaccard `overlap` of their product sets.

    To avoid a product-level self-join, products are first counted by their set of categories. Each distinct set,
    which is no larger than the category dimension, is then exploded once into pairs that all appear in the output.
    """
    category_sets = (
        join_categories(bridge, categories)
        .groupBy("product_id")
        .agg(sort_array(collect_set("category_key")).alias("keys"))
        .groupBy("keys")
        .count()
    )
    exploded = checkpoint(category_sets).select(
        "*", posexplode("keys").alias("index", "category_key")
    )
    later_keys = F.slice("keys", col("index") + 2, array_size("keys"))
    pairs = (
        exploded.select(
            col("category_key").alias("key_a"), later_keys.alias("later_keys"), "count"
        )
        # Rebalance so that exploding one very large category set is spread across many tasks.
        .hint("rebalance", "key_a")
        .withColumn("key_b", explode("later_keys"))
        .groupBy("key_a", "key_b")
        .agg(F.sum("count").alias("shared_products"))
    )

    sizes = join_categories(
        exploded.groupBy("category_key").agg(F.sum("count")),
        categories,
        "category_path",
    )
    for side in "ab":
        pairs = pairs.join(
            sizes.toDF(f"key_{side}", f"products_{side}", f"path_{side}"), f"key_{side}"
        )
    shared_count = col("shared_products")
    overlap = shared_count / (col("products_a") + col("products_b") - shared_count)
    return pairs.select(
        "key_a",
        "key_b",
        "path_a",
        "path_b",
        shared_count,
        "products_a",
        "products_b",
        overlap.alias("overlap"),
    )
