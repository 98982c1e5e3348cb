"""The current state of each product. The fact table has no primary key, so a product may have several rows."""

from pyspark.sql import DataFrame

from shelfline.operators.selection import latest_per_group


def newest_facts(fact: DataFrame) -> DataFrame:
    """Return one fact row per product, the latest by ingestion date."""
    return latest_per_group(fact, ["product_id"], by="ingestion_date")


def join_categories(df: DataFrame, categories: DataFrame, *columns: str) -> DataFrame:
    """Inner join to the category dimension on `category_key`, adding the given category columns."""
    return df.join(categories.select("category_key", *columns), "category_key")
