"""Evaluate a list of missing-value markers against the feed before using it in the load jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfline.functions.text import is_missing, parse_rating_number
from shelfline.listings.parsing import (
    TEXT_COLUMNS,
    restore_raw_listings,
    parse_listings,
)
from shelfline.listings.rules import ACCEPTANCE_RULES, violates_any
from shelfline.operators.selection import optimization_barrier
from shelfline.schema import LISTING_COLUMNS, MEASURES

# Missing-value placeholders used by spreadsheets, DataFrame libraries and product pages.
COMMON_MISSING_MARKERS = (
    *(
        "NA",
        "N/A",
        "n/a",
        "null",
        "NULL",
        "nan",
        "NaN",
        "-nan",
        "-NaN",
        "None",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
    ),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "unrated", "many"),
)


def audit_missing_markers(
    listings_df: DataFrame, markers: Sequence[str] = COMMON_MISSING_MARKERS
) -> DataFrame:
    """Return the values in each column that match `markers` or are unparseable numbers (labeled 'junk').

    Each row includes the number of listings with that value, and how many of them are accepted with the default
    markers and with the given `markers`.
    """
    is_accepted = optimization_barrier(~violates_any(*ACCEPTANCE_RULES))
    baseline_df = restore_raw_listings(
        parse_listings(listings_df).withColumn("by_default", is_accepted)
    )
    comparison_df = parse_listings(baseline_df, markers).withColumn(
        "by_custom", is_accepted
    )
    findings = inline(
        array_compact(
            array(*(_classify_value(name, markers) for name in LISTING_COLUMNS))
        )
    )
    return (
        comparison_df.select(findings, "by_default", "by_custom")
        .groupBy("column_name", "value", "kind")
        .agg(
            count("*").alias("listings"),
            count_if("by_default").alias("accepted_default"),
            count_if("by_custom").alias("accepted_custom"),
        )
    )


def _classify_value(column_name: str, markers: Sequence[str]) -> Column:
    raw_value = col(TEXT_COLUMNS[column_name])

    def build_finding(kind: str) -> Column:
        return struct(
            lit(column_name).alias("column_name"),
            raw_value.alias("value"),
            lit(kind).alias("kind"),
        )

    finding = when(raw_value.isin(list(markers)), build_finding("marker"))
    if column_name not in MEASURES:
        return finding
    parsed_value = (
        parse_rating_number(raw_value) if column_name == "rating" else col(column_name)
    )
    return finding.when(
        parsed_value.isNull() & ~is_missing(raw_value, markers), build_finding("junk")
    )
