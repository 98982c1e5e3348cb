"""Data quality checks for the listing feed. They run before deduplication, so invalid duplicates are counted too."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfline.errors import DataQualityError
from shelfline.functions.labels import explode_matching_labels
from shelfline.functions.retail import implied_discount
from shelfline.listings.parsing import scraped
from shelfline.listings.rules import GATE_RULES, violates_any
from shelfline.operators.selection import filter_without_pushdown
from shelfline.schema import MEASURES


def build_gate_report(
    parsed_df: DataFrame,
    rules: Sequence[str] = GATE_RULES,
    order_col: str = "src_order",
) -> DataFrame:
    """Return each rule's violation count and the `order_col` value of its first violation, in a single pass."""
    rule_stats = [
        struct(
            lit(rule).alias("rule"),
            lit(rule_order).alias("rule_order"),
            count("*").alias("rows_checked"),
            count_if(violates_any(rule)).alias("violations"),
            F.min(when(violates_any(rule), col(order_col))).alias(f"first_{order_col}"),
        )
        for rule_order, rule in enumerate(rules, start=1)
    ]
    report_df = parsed_df.agg(array(*rule_stats).alias("results")).select(
        inline("results")
    )
    return report_df.withColumn("passed", col("violations") == 0)


def enforce_gate(report_df: DataFrame) -> None:
    """Raise `DataQualityError` for the first failed rule in a report from `build_gate_report`."""
    first_failure = report_df.filter(~col("passed")).orderBy("rule_order").first()
    if first_failure:
        raise DataQualityError(
            f"{first_failure.violations} of {first_failure.rows_checked} listings break the rule '{first_failure.rule}'."
        )


def find_rule_violations(
    parsed_df: DataFrame, rules: Sequence[str] = GATE_RULES
) -> DataFrame:
    """Return one row per listing and violated rule, with the listing's raw values."""
    return parsed_df.select(
        "src_order",
        explode_matching_labels({rule: violates_any(rule) for rule in rules}).alias(
            "rule"
        ),
        *map(scraped, ("product_id", "category", *MEASURES)),
    )


def find_duplicate_products(parsed_df: DataFrame) -> DataFrame:
    """Return duplicate product IDs with their counts of distinct names, category paths and prices."""
    category_path = col("category_path")
    return (
        parsed_df.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("product_name").alias("distinct_names"),
            count_distinct(when(category_path != "", category_path)).alias(
                "distinct_paths"
            ),
            count_distinct("discounted_price").alias("distinct_prices"),
            F.min("src_order").alias("first_src_order"),
        )
        .filter(col("copies") > 1)
    )


def find_discount_mismatches(parsed_df: DataFrame, tolerance: int = 1) -> DataFrame:
    """Return listings whose stated and price-implied discounts differ by more than `tolerance` percentage points.

    The default tolerance allows for discounts that are rounded to whole percentages.
    """
    stated = col("stated_discount")
    implied = col("implied_discount")
    list_price = col("actual_price")
    discounts_df = parsed_df.select(
        "src_order",
        "product_id",
        col("discount_percentage").alias("stated_discount"),
        when(
            list_price > 0, implied_discount(col("discounted_price"), list_price)
        ).alias("implied_discount"),
    )
    finding = when(stated > implied, "overstated").otherwise("understated")
    return filter_without_pushdown(
        discounts_df, F.abs(stated - implied) > tolerance
    ).withColumn("finding", finding)
