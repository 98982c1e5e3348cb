"""Fit the fixed price segments to each main category's price distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    when,
)

from shelfline.functions.retail import PRICE_SEGMENTS, Buckets
from shelfline.operators.joins import join_null_safe
from shelfline.runtime.actions import cached
from shelfline.runtime.scratch import checkpoint
from shelfline.warehouse.current import newest_facts, join_categories

_TIERS = Buckets(PRICE_SEGMENTS.limits, tuple(range(1, len(PRICE_SEGMENTS.labels) + 1)))
_MAX_CATEGORIES_TO_BROADCAST = 100_000
_CHECKPOINT_INTERVAL = 2
# Distances within this tolerance count as ties, to allow for floating-point rounding.
_TIE_TOLERANCE = 1e-13


def fit_price_tiers(
    fact: DataFrame, categories: DataFrame, iterations: int = 20
) -> DataFrame:
    """Run one-dimensional k-means on log prices per main category, initialised from the fixed segments.

    Each iteration updates all main categories at once, using distinct prices weighted by product count.
    """
    price = col("discounted_price")
    points = checkpoint(
        join_categories(newest_facts(fact).filter(price > 0), categories, "cat_l1")
        .groupBy("cat_l1", price)
        .agg(count("*").alias("products"), log(price).alias("log_price"))
    )
    centroid_exprs = [
        _mean_log_price(col("tier") == tier).alias(f"centre_{tier}")
        for tier in _TIERS.labels
    ]
    assignment_exprs = [*map(col, points.columns), _nearest_tier().alias("tier")]

    with cached(points):
        can_broadcast = (
            points.select("cat_l1").distinct().count() <= _MAX_CATEGORIES_TO_BROADCAST
        )
        assignments = points.withColumn("tier", _TIERS.of(price))
        for remaining_iterations in reversed(range(iterations)):
            centroids = assignments.groupBy("cat_l1").agg(*centroid_exprs)
            if remaining_iterations % _CHECKPOINT_INTERVAL == 0:
                centroids = checkpoint(centroids)
            assignments = join_null_safe(
                points, broadcast(centroids) if can_broadcast else centroids, ["cat_l1"]
            ).select(assignment_exprs)

    return assignments.groupBy("cat_l1", "tier").agg(
        F.sum("products").alias("product_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        exp(_mean_log_price(lit(True))).alias("typical_price"),
    )


def _mean_log_price(condition: Column) -> Column:
    weight = when(condition, col("products"))
    return F.sum(weight * col("log_price")) / F.sum(weight)


def _nearest_tier() -> Column:
    """Return the tier with the nearest centroid, the lowest on ties. Empty tiers have no centroid and stay empty."""
    distances = {
        tier: F.abs(col("log_price") - col(f"centre_{tier}")) for tier in _TIERS.labels
    }
    tie_threshold = least(*distances.values()) + _TIE_TOLERANCE
    return coalesce(
        *(when(distance <= tie_threshold, tier) for tier, distance in distances.items())
    )
