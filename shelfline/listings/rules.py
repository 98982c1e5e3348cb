"""Validation rules for listings, and helpers that apply them to a feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfline.functions.labels import first_matching_label
from shelfline.listings.parsing import (
    TEXT_COLUMNS,
    restore_raw_listings,
    parse_listings,
)
from shelfline.operators.selection import optimization_barrier
from shelfline.schema import MAX_ID_LENGTH, MAX_LEVEL_LENGTH, MAX_LEVELS

# Maps each rule to a SQL predicate that is true when a parsed listing violates it.
_VIOLATION_CONDITIONS = {
    "quoting": "broken_quoting",
    "scrape_time": "scraped_at IS NULL",
    "identity": "product_id IS NULL OR product_name IS NULL",
    "parse": "unreadable",
    "price_order": "(discounted_price <= actual_price) IS NOT TRUE",
    "rating_range": "rating < 0 OR rating > 5",
    "level_parent": "startswith(category_path, '|') OR contains(category_path, '||')",
    "depth": f"cat_depth > {MAX_LEVELS}",
    "path": "cat_depth = 0",
    "id_length": f"length(product_id) > {MAX_ID_LENGTH}",
    "level_length": (
        f"octet_length(category_path) > {MAX_LEVEL_LENGTH}"
        f" AND category_path RLIKE '(?:^|[|])[^|]{{{MAX_LEVEL_LENGTH + 1}}}'"
    ),
}

# Rule sets, each listed in evaluation order.
GATE_RULES = ("parse", "price_order", "rating_range", "level_parent", "depth", "path")
ACCEPTANCE_RULES = ("identity", *GATE_RULES)
WAREHOUSE_RULES = (*ACCEPTANCE_RULES, "id_length", "level_length")


def with_csv_rule(rules: Sequence[str]) -> tuple[str, ...]:
    """Prepend the CSV-only `quoting` rule to `rules`."""
    return ("quoting", *rules)


def violates_any(*rules: str) -> Column:
    """Return a predicate that is true when a parsed listing violates any of the rules."""
    return expr(" OR ".join(f"({_VIOLATION_CONDITIONS[rule]})" for rule in rules))


def add_reject_reason(
    parsed: DataFrame, rules: Sequence[str] = ACCEPTANCE_RULES
) -> DataFrame:
    """Add `reject_reason`: the first rule the listing violates, or null if it is valid.

    Raw text is kept only for rejected listings, which halves the data shuffled or cached downstream.
    """
    validated = parsed.withColumn(
        "reject_reason",
        optimization_barrier(
            first_matching_label({rule: violates_any(rule) for rule in rules})
        ),
    )
    raw_text_exprs = {
        text_col: expr(f"if(reject_reason IS NULL, NULL, {text_col})")
        for text_col in TEXT_COLUMNS.values()
    }
    return validated.withColumns(raw_text_exprs)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the listings that passed validation, without the validation and raw text columns."""
    valid_df = validated.filter(col("reject_reason").isNull())
    return valid_df.drop(
        "reject_reason", "unreadable", "broken_quoting", *TEXT_COLUMNS.values()
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the listings that failed validation, with their raw values and `reject_reason`."""
    return restore_raw_listings(validated.filter(col("reject_reason").isNotNull()))


def parse_valid_listings(
    listings: DataFrame, rules: Sequence[str] = ACCEPTANCE_RULES
) -> DataFrame:
    """Parse raw listings and keep those that pass all the rules."""
    return accepted(add_reject_reason(parse_listings(listings), rules))
