"""Predict a product's list price and its probability of a high rating from its attributes."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    when,
)

from shelfline.functions.retail import GOOD_RATING, rated_at_least
from shelfline.models.training import (
    build_product_terms,
    prepare_examples,
    select_training_rows,
)

_LOG_PRICE_BOUNDS = (math.log(0.01), math.log(10**8))
_SOLVER_PARAMS = {"maxIter": 15, "tol": 1e-4, "standardization": False}


def predict_list_prices(
    products: DataFrame, fact: DataFrame, categories: DataFrame, shrinkage: float = 3.0
) -> DataFrame:
    """Predict each product's `expected_price` by ridge regression of the log list price on name and category.

    A term that occurs in about `shrinkage` products has its coefficient shrunk by half.
    """
    label = when(col("actual_price") > 0, log("actual_price")).alias("label")
    product_terms = build_product_terms(products, fact, categories)
    examples = prepare_examples(
        product_terms.select("product_id", "actual_price", "terms", label)
    )
    training = select_training_rows(examples)

    if training_count := training.count():
        regression = LinearRegression(
            solver="l-bfgs", regParam=shrinkage / training_count, **_SOLVER_PARAMS
        )
        scored = regression.fit(training).transform(examples)
    else:
        scored = examples.withColumn("prediction", lit(0.0))

    lower_bound, upper_bound = map(lit, _LOG_PRICE_BOUNDS)
    expected_price = exp(least(greatest("prediction", lower_bound), upper_bound))
    return scored.select(
        "product_id", "actual_price", "held_out", expected_price.alias("expected_price")
    )


def _bucket_term(name: str, scaled_value: Column) -> Column:
    """Encode a numeric value as a categorical term for its bucket. Nulls get a separate term."""
    return concat_ws("=", lit(f"#{name}"), floor(scaled_value).cast("string"))


def predict_high_rating_probability(
    products: DataFrame,
    fact: DataFrame,
    categories: DataFrame,
    model_dir: str,
    shrinkage: float = 4.0,
) -> DataFrame:
    """Predict each product's `probability` of a high rating by logistic regression.

    Only features available at onboarding are used: name, category, prices and discount, never rating or
    reviews. The model is saved in `model_dir`.
    """
    price_terms = array(
        _bucket_term("price", log2("discounted_price")),
        _bucket_term("list_price", log2("actual_price")),
        _bucket_term("discount", col("discount_percentage") / 20),
    )
    high_rated = when(col("rating") > 0, rated_at_least(GOOD_RATING))
    labelled = build_product_terms(products, fact, categories).select(
        "product_id",
        high_rated.alias("high_rated"),
        high_rated.cast("double").alias("label"),
        concat("terms", price_terms).alias("terms"),
    )
    examples = prepare_examples(labelled)
    training = select_training_rows(examples)

    if training_count := training.count():
        regression = LogisticRegression(
            family="binomial", regParam=shrinkage / training_count, **_SOLVER_PARAMS
        )
        model_path = f"{model_dir}/high_rating"
        regression.fit(training).write().overwrite().save(model_path)
        # Reload the model: a freshly fitted one serialises its training summary and SparkSession into every task.
        scored = LogisticRegressionModel.load(model_path).transform(examples)
        probability = vector_to_array(col("probability"))[1]
    else:
        scored, probability = examples, lit(0.5)
    return scored.select(
        "product_id", "high_rated", "held_out", probability.alias("probability")
    )
