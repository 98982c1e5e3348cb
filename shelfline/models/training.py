"""Feature preparation and the train/holdout split shared by the supervised models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, transform, xxhash64

from shelfline.functions import paths
from shelfline.functions.words import words
from shelfline.runtime.scratch import checkpoint
from shelfline.warehouse.current import newest_facts, join_categories

HOLDOUT_FRACTION = 0.2
# Limits the model size, since the model is copied to every executor.
NUM_FEATURES = 2**16


def with_holdout(examples: DataFrame, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Flag a fraction of the products with a non-null `label` as `held_out`.

    The split hashes only the product ID, so it is independent of feature and label values and is
    deterministic across runs and task retries.
    """
    normalised_hash = xxhash64("product_id") / 2.0**64 + 0.5
    return examples.withColumn(
        "held_out", col("label").isNotNull() & (normalised_hash < fraction)
    )


def select_training_rows(examples: DataFrame) -> DataFrame:
    """Return the labelled examples that are not held out."""
    return examples.filter(col("label").isNotNull() & ~col("held_out"))


def build_product_terms(
    products: DataFrame, fact: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each product's latest fact row with `terms`: its name tokens and its category's ancestor paths."""
    # Prefix with the separator so that a main category cannot collide with an identical name token.
    category_terms = transform(
        paths.ancestor_paths(col("category_path")), lambda path: concat(lit("|"), path)
    )
    return (
        join_categories(
            newest_facts(fact),
            categories.withColumn("shelves", category_terms),
            "shelves",
        )
        .join(products.select("product_id", "product_name"), "product_id")
        .withColumn("terms", concat(words(col("product_name")), "shelves"))
        .drop("shelves", "product_name")
    )


def create_term_hasher() -> HashingTF:
    """Create a transformer from `terms` to binary `features`. Hashing avoids a pass to build a vocabulary."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )


def prepare_examples(labelled: DataFrame) -> DataFrame:
    """Add `held_out` based on `label`, replace `terms` with hashed `features`, and checkpoint for reuse."""
    return checkpoint(
        create_term_hasher().transform(with_holdout(labelled)).drop("terms")
    )
