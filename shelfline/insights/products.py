"""Top-N product rankings. Fact rows are ranked individually, so a product loaded twice can appear twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, col, desc, desc_nulls_first, lit

from shelfline.functions.retail import DEAL, GEM, DealRule, GemRule, value_score
from shelfline.operators.selection import top_n_per_group
from shelfline.schema import MEASURES

_CANDIDATES_PER_RESULT = 20


def _top_n_with_names(
    df: DataFrame, products: DataFrame, score_col: str, limit: int
) -> DataFrame:
    """Return the top rows by `score_col` (nulls first) that have a match in `products`, with product names.

    `product_name` is the widest column, so it is joined to the top rows only and never shuffled.
    """
    sort_cols = [desc_nulls_first(score_col), asc("product_id"), desc("ingestion_date")]
    # Duplicate rows compress so well that skew join detection would miss them, so cap the rows per product first.
    candidates = top_n_per_group(df, ["product_id"], sort_cols, limit)
    top_rows = (
        candidates.join(products, "product_id", "left_semi")
        .orderBy(*sort_cols)
        .limit(limit)
    )
    with_names = products.select("product_id", "product_name").join(
        top_rows, "product_id"
    )
    return with_names.orderBy(*sort_cols).limit(limit)


def _join_leaf_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    return fact.join(
        categories.select("category_key", col("cat_leaf").alias("category")),
        "category_key",
    )


def best_deals(
    fact: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    rule: DealRule = DEAL,
    limit: int = 15,
) -> DataFrame:
    """Return the deals with the highest value score. Free products have a null score and rank first."""
    deals = _join_leaf_category(fact.filter(rule.holds()), categories).withColumn(
        "value_score", value_score()
    )
    top_deals = _top_n_with_names(deals, products, "value_score", limit)
    return top_deals.select("product_name", "category", *MEASURES, "value_score")


def hidden_gems(
    fact: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    rule: GemRule = GEM,
    limit: int = 15,
) -> DataFrame:
    """Return the hidden gems with the highest value score. Free products have a null score and rank first."""
    gems = _join_leaf_category(fact.filter(rule.holds()), categories).withColumn(
        "value_index", value_score()
    )
    measure_cols = ("rating", "rating_count", "discounted_price", "discount_percentage")
    top_gems = _top_n_with_names(gems, products, "value_index", limit)
    return top_gems.select("product_name", "category", *measure_cols, "value_index")


def get_most_reviewed_products(
    fact: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the products with the most reviews. Null review counts rank first.

    A shuffle-free first pass over the top candidates finds the review count threshold, which is used to
    filter the fact table before the join. If too few candidates match `products`, the filter is skipped.
    """
    sort_cols = [
        desc_nulls_first("rating_count"),
        asc("product_id"),
        desc("ingestion_date"),
    ]
    candidates = broadcast(
        fact.orderBy(*sort_cols).limit(_CANDIDATES_PER_RESULT * limit)
    )
    matched_rows = (
        products.join(candidates, "product_id")
        .orderBy(*sort_cols)
        .limit(limit)
        .select("rating_count")
        .collect()
    )
    if matched_rows and len(matched_rows) == limit:
        fact = fact.filter(
            col("rating_count").isNull()
            | (col("rating_count") >= lit(matched_rows[-1][0]))
        )
    top_products = (
        top_n_per_group(fact, ["product_id"], sort_cols, limit)
        .join(products, "product_id")
        .orderBy(*sort_cols)
        .limit(limit)
    )
    return top_products.select(
        "product_id", "product_name", "rating_count", "rating", "discounted_price"
    )
