"""Cluster products into merchandising segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from shelfline.runtime.scratch import checkpoint
from shelfline.warehouse.current import newest_facts

_FEATURES = {
    "log_price": "ln(discounted_price)",
    "discount": "double(discount_percentage)",
    "stars": "double(rating)",
    "log_reviews": "log1p(rating_count)",
}


def segment_products(
    fact: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each product a k-means `segment` using standardised price, discount, rating and review count.

    `distance` is the Euclidean distance from the product to its segment's centroid.
    """
    products = checkpoint(
        newest_facts(fact)
        .filter(
            "rating > 0 AND discounted_price > 0 AND discount_percentage IS NOT NULL AND rating_count >= 0"
        )
        .selectExpr(
            "product_id", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
        )
    )
    feature_stats = products.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in _FEATURES
        )
    ).first()
    if not any(has_variance for *_, has_variance in feature_stats):
        return products.select(
            "product_id", lit(1).alias("segment"), lit(0.0).alias("distance")
        )

    scaled = products.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(_FEATURES, feature_stats)
        }
    ).withColumn("features", array_to_vector(array(*_FEATURES)))
    # The block solver fails when there are fewer distinct products than segments.
    assignments = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02, solver="row")
        .fit(scaled)
        .transform(scaled)
    )

    centroids = assignments.groupBy("prediction").agg(
        *(avg(name).alias(f"mean_{name}") for name in _FEATURES)
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in _FEATURES))
    # Safe to broadcast: there is only one centroid per segment.
    return assignments.join(broadcast(centroids), "prediction").select(
        "product_id",
        (col("prediction") + 1).alias("segment"),
        distance.alias("distance"),
    )
