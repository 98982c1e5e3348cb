"""Catalog and review trends across snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from shelfline.functions.rounding import rounded_ratio
from shelfline.history.observations import observations, product_date_window
from shelfline.insights.subtotals import (
    compute_category_subtotals,
    mean,
    row_count,
    total,
)
from shelfline.operators.selection import top_n_per_group
from shelfline.warehouse.current import join_categories


def kpi_trend(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute KPIs per top-level category and snapshot, with deltas from the category's previous snapshot."""

    def delta_from_previous(col_name: str) -> Column:
        return col(col_name) - lag(col_name).over(
            Window.partitionBy("cat_l1").orderBy("ingestion_date")
        )

    return (
        compute_category_subtotals(observations(history), categories, "ingestion_date")
        .groupBy("cat_l1", "ingestion_date")
        .agg(
            row_count().alias("total_products"),
            total("rating_count").alias("total_reviews"),
            mean("rating").alias("avg_rating"),
            mean("discount_percentage").alias("avg_discount"),
            mean("discounted_price").alias("avg_selling_price"),
        )
        .withColumns(
            {
                "products_change": delta_from_previous("total_products"),
                "rating_change": delta_from_previous("avg_rating"),
            }
        )
    )


def compute_catalog_churn(history: DataFrame) -> DataFrame:
    """Count active, added, retained, returned, dropped and recategorised products per snapshot."""
    transitions = observations(history).select(
        "ingestion_date",
        lag("ingestion_date").over(product_date_window()).alias("last_seen"),
        (col("category_key") != lag("category_key").over(product_date_window())).alias(
            "moved"
        ),
    )
    cohorts = transitions.groupBy("ingestion_date", "last_seen").agg(
        count("*").alias("products"), count_if("moved").alias("moved")
    )
    # Only the cohort with the latest `last_seen` can come from the previous run.
    run_counts = cohorts.groupBy("ingestion_date").agg(
        F.sum("products").alias("active"),
        F.sum(when(col("last_seen").isNull(), col("products")).otherwise(0)).alias(
            "added"
        ),
        F.max(struct("last_seen", "products", "moved")).alias("recent"),
    )

    # There is now one row per run date, so an unpartitioned window is safe.
    run_date_window = Window.orderBy("ingestion_date")
    is_from_previous_run = col("recent.last_seen") == lag("ingestion_date").over(
        run_date_window
    )
    retained = when(is_from_previous_run, col("recent.products")).otherwise(0)
    return run_counts.select(
        "ingestion_date",
        "active",
        "added",
        retained.alias("retained"),
        (col("active") - col("added") - retained).alias("returned"),
        (lag("active", default=0).over(run_date_window) - retained).alias("dropped"),
        when(is_from_previous_run, col("recent.moved"))
        .otherwise(0)
        .alias("recategorised"),
    )


def review_velocity(
    history: DataFrame, categories: DataFrame, min_days: int = 28, limit: int = 10
) -> DataFrame:
    """Return the top products per top-level category by reviews gained per day, as of the latest snapshot.

    The baseline is the product's most recent observation that has a non-null review count and is at least
    `min_days` older than the latest snapshot.
    """
    snapshot_date = col("ingestion_date")
    latest_date = lit(history.agg(F.max(snapshot_date)).first()[0]).cast("date")
    is_latest = snapshot_date == latest_date
    is_baseline_candidate = snapshot_date <= date_sub(latest_date, min_days)
    start_date = when(is_baseline_candidate, snapshot_date)
    end_date = when(is_latest, snapshot_date)

    review_growth = (
        observations(history.filter(is_latest | is_baseline_candidate))
        .filter(col("rating_count").isNotNull())
        .withColumn("reviews", col("rating_count").cast("bigint"))
        .groupBy("product_id")
        .agg(
            max_by("category_key", end_date).alias("category_key"),
            (max_by("reviews", end_date) - max_by("reviews", start_date)).alias(
                "reviews_gained"
            ),
            datediff(F.max(end_date), F.max(start_date)).alias("days"),
        )
        .filter(col("reviews_gained") > 0)
        .withColumn(
            "reviews_per_day",
            rounded_ratio(col("reviews_gained"), col("days"), places=4),
        )
    )
    sort_cols = [desc("reviews_per_day"), "product_id"]
    trending = top_n_per_group(
        join_categories(review_growth, categories, "cat_l1"),
        ["cat_l1"],
        sort_cols,
        limit,
    )
    return trending.select(
        "cat_l1", "position", "product_id", "reviews_gained", "days", "reviews_per_day"
    )
