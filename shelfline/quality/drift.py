"""Detect distribution drift between a scrape and the warehouse, which row-level validation cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfline.functions import paths
from shelfline.operators.joins import join_null_safe
from shelfline.operators.running import with_running_aggregates, running_sum
from shelfline.runtime.scratch import checkpoint
from shelfline.schema import MEASURES, UNROUNDED_RATING_TYPE
from shelfline.warehouse.current import newest_facts, join_categories

# The squared Kolmogorov-Smirnov critical value at the 1% significance level.
KS_CRITICAL_VALUE_SQUARED = 2.65

_GROUP_COLUMNS = ["cat_l1", "measure"]


def detect_feed_drift(
    deduplicated_df: DataFrame,
    fact_df: DataFrame,
    categories_df: DataFrame,
    critical_value_squared: float = KS_CRITICAL_VALUE_SQUARED,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov `distance` between listings and facts per top-level category and measure.

    `drifted` is true if the distance is statistically significant or either side has no values. The empirical
    CDFs are computed over ranges of distinct values, so a large category is not sorted in a single task.
    """
    feed_df = _unpivot_measures(
        deduplicated_df.withColumn("cat_l1", paths.level(col("category_path"), 1)),
        in_feed=True,
    )
    baseline_df = _unpivot_measures(
        join_categories(
            newest_facts(fact_df), categories_df.filter("cat_l1 IS NOT NULL"), "cat_l1"
        ),
        in_feed=False,
    )
    value_counts_df = checkpoint(
        feed_df.unionByName(baseline_df)
        .groupBy(*_GROUP_COLUMNS, "value")
        .agg(
            expr("count(if(in_feed, value, NULL)) AS feed"),
            expr("count(if(in_feed, NULL, value)) AS stored"),
        )
    )
    totals_df = value_counts_df.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("feed").alias("feed_values"), F.sum("stored").alias("stored_values")
    )
    cumulative_df = with_running_aggregates(
        value_counts_df,
        _GROUP_COLUMNS,
        ["value"],
        feed_below=running_sum(col("feed")),
        stored_below=running_sum(col("stored")),
    )
    cdf_difference = expr(
        "abs(try_divide(feed_below + feed, feed_values) - try_divide(stored_below + stored, stored_values))"
    )
    distances_df = (
        join_null_safe(cumulative_df, totals_df, _GROUP_COLUMNS)
        .groupBy(*totals_df.columns)
        .agg(F.max(cdf_difference).alias("distance"))
    )
    threshold_squared = critical_value_squared * expr(
        "try_divide(1, feed_values) + try_divide(1, stored_values)"
    )
    return distances_df.withColumn(
        "drifted",
        coalesce(col("distance") * col("distance") > threshold_squared, lit(True)),
    )


def _unpivot_measures(df: DataFrame, in_feed: bool) -> DataFrame:
    measures_df = df.select(
        "cat_l1", *(col(name).cast(UNROUNDED_RATING_TYPE) for name in MEASURES)
    )
    return measures_df.unpivot("cat_l1", list(MEASURES), "measure", "value").withColumn(
        "in_feed", lit(in_feed)
    )
