"""Suggest which similarly named categories are duplicates to merge and which should stay separate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    log1p,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions import paths
from shelfline.functions.labels import first_matching_label
from shelfline.functions.words import words
from shelfline.operators.joins import join_null_safe
from shelfline.runtime.scratch import checkpoint

# Scopes searched for a larger category with the same normalized leaf name, from narrowest to widest.
_MATCH_SCOPES = ("same_path", "same_main_category", "same_leaf")


def suggest_category_merges(
    categories: DataFrame,
    bridge: DataFrame,
    products: DataFrame,
    min_shared_ratio: float = 0.5,
    min_similarity: float = 0.33,
) -> DataFrame:
    """Suggest 'merge' or 'keep_separate' for each category whose leaf name matches that of a larger category.

    Leaf names are matched ignoring case, punctuation and a plural s. Each category is compared with a single
    target: the largest match in the narrowest scope that has a larger one. A merge is suggested if their normalized
    paths are equal or if at least `min_shared_ratio` of the category's products are in both. Within one main
    category, it is also enough that the category is empty, or that the TF-IDF cosine similarity of their product names
    reaches `min_similarity`. Unrelated categories with a generic leaf, such as Kits, rarely reach the default.
    """
    bridge = checkpoint(bridge.distinct())
    pairs = checkpoint(_find_merge_candidates(categories, bridge))
    pair_keys = pairs.select("category_key", "target_key")
    scored_pairs = (
        pairs.join(_count_shared_products(pair_keys, bridge), "category_key", "left")
        .join(
            _compute_name_similarity(pair_keys, bridge, products),
            "category_key",
            "left",
        )
        .fillna(0, ["shared_products", "name_similarity"])
    )

    scope = col("circle")
    shared_count = col("shared_products")
    reason_to_merge = first_matching_label(
        {
            "spelling_variant": scope == "same_path",
            "shared_products": (shared_count > 1)
            & (shared_count >= min_shared_ratio * col("products")),
            "unused_duplicate": (scope != "same_leaf") & (col("products") == 0),
            "similar_products": (scope != "same_leaf")
            & (col("name_similarity") >= min_similarity),
        }
    )
    reason_to_keep = when(scope == "same_leaf", "other_main_category").otherwise(
        "different_products"
    )
    return scored_pairs.select(
        "category_key",
        "category_path",
        "target_key",
        "target_path",
        when(reason_to_merge.isNull(), "keep_separate")
        .otherwise("merge")
        .alias("suggestion"),
        coalesce(reason_to_merge, reason_to_keep).alias("reason"),
        "products",
        "target_products",
        shared_count,
        F.round("name_similarity", 4).alias("name_similarity"),
    )


def _normalize_path(path: Column) -> Column:
    stripped = regexp_replace(lower(path), r"\band\b|[^\p{L}\p{M}\p{N}|]", "")
    return regexp_replace(stripped, r"s(?=\||\z)", "")


def _find_merge_candidates(categories: DataFrame, bridge: DataFrame) -> DataFrame:
    """Pair each category with the largest match in the narrowest scope where it is not itself the largest, if any."""
    normalized_path = col("spelling")
    leaf = paths.leaf(normalized_path)
    match_keys = array(
        normalized_path,
        concat_ws(paths.SEPARATOR, paths.level(normalized_path, 1), leaf),
        leaf,
    )
    scoped_categories = (
        categories.join(bridge.groupBy("category_key").count(), "category_key", "left")
        .withColumns(
            {
                "products": zeroifnull("count"),
                "spelling": _normalize_path(col("category_path")),
            }
        )
        .filter(leaf != "")
        .select(
            "category_key",
            "category_path",
            "products",
            posexplode(match_keys).alias("width", "name"),
        )
    )
    target = struct(
        col("category_key").alias("target_key"),
        col("category_path").alias("target_path"),
        col("products").alias("target_products"),
    )
    merge_targets = scoped_categories.groupBy("width", "name").agg(
        min_by(target, struct(-col("products"), "category_key")).alias("target")
    )
    return (
        join_null_safe(scoped_categories, merge_targets, ["width", "name"])
        .filter(col("category_key") != col("target.target_key"))
        .groupBy("category_key", "category_path", "products")
        .agg(min_by("target", "width").alias("target"), F.min("width").alias("width"))
        .select("*", "target.*", get(lit(list(_MATCH_SCOPES)), "width").alias("circle"))
        .drop("target", "width")
    )


def _count_shared_products(pairs: DataFrame, bridge: DataFrame) -> DataFrame:
    target_bridge = bridge.withColumnRenamed("category_key", "target_key")
    shared_products = bridge.join(pairs, "category_key").join(
        target_bridge, ["product_id", "target_key"], "left_semi"
    )
    return shared_products.groupBy("category_key").agg(
        count("*").alias("shared_products")
    )


def _compute_name_similarity(
    pairs: DataFrame, bridge: DataFrame, products: DataFrame
) -> DataFrame:
    category_keys = pairs.select(
        explode(array("category_key", "target_key")).alias("category_key")
    ).distinct()
    term_counts = checkpoint(
        join_null_safe(bridge, category_keys, ["category_key"], "left_semi")
        .join(products, "product_id")
        .select("category_key", explode(words(col("product_name"))).alias("word"))
        .groupBy("category_key", "word")
        .count()
    )
    idf = term_counts.groupBy("word").agg(
        log1p(category_keys.count() / count("*")).alias("rarity")
    )
    tfidf = join_null_safe(term_counts, idf, ["word"]).select(
        "category_key", "word", (col("count") * col("rarity")).alias("weight")
    )
    l2_norms = tfidf.groupBy("category_key").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    unit_vectors = join_null_safe(tfidf, l2_norms, ["category_key"]).select(
        "category_key", "word", (col("weight") / col("length")).alias("weight")
    )
    return (
        pairs.join(unit_vectors, "category_key")
        .join(
            unit_vectors.toDF("target_key", "word", "target_weight"),
            ["target_key", "word"],
        )
        .groupBy("category_key")
        .agg(F.sum(col("weight") * col("target_weight")).alias("name_similarity"))
    )
