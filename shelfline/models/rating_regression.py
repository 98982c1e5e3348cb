"""Multiple linear regression of rating on discount, price, popularity and category depth."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, least

from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.warehouse.current import newest_facts, join_categories

_PREDICTORS = {
    "discount": "discount_percentage",
    "log_price": "ln(discounted_price)",
    "log_reviews": "log1p(rating_count)",
    "depth": "cat_depth",
}
# Predictors are collinear, up to rounding error, if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-11


def fit_rating_regression(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each term's least-squares coefficient, or nulls if the fit is not unique or rating is constant.

    A single aggregation computes the covariance matrix of the predictors and rating, and the fit is solved from it.
    """
    variables = {**_PREDICTORS, "rating": "rating"}
    products = (
        join_categories(newest_facts(fact), categories, "cat_depth")
        .filter(
            "rating > 0 AND discounted_price > 0 AND discount_percentage IS NOT NULL AND rating_count >= 0"
        )
        .selectExpr(*(f"double({expr}) AS {name}" for name, expr in variables.items()))
    )
    product_count, all_have_variance, means, covariances = products.agg(
        count("*"),
        least(*(F.min(name) < F.max(name) for name in variables)),
        array(*map(avg, variables)),
        array(
            *(
                array(*(covar_pop(*sorted((x, y))) for y in variables))
                for x in variables
            )
        ),
    ).first()

    fit = (
        _solve_least_squares(np.array(means), np.array(covariances))
        if all_have_variance
        else None
    )
    coefficients, r_squared = fit or ([None] * (1 + len(_PREDICTORS)), None)
    return create_small_dataframe(
        fact.sparkSession,
        [
            (term, value, product_count, r_squared)
            for term, value in zip(["intercept", *_PREDICTORS], coefficients)
        ],
        "term string, coefficient double, product_count bigint, r_squared double",
    )


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> tuple[list[float], float] | None:
    """Regress the last variable on the others. Return ([intercept, *slopes], R-squared), or None if collinear."""
    stddevs = np.sqrt(np.diag(covariances))
    correlations = covariances / np.outer(stddevs, stddevs)
    predictor_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr)[0] < _MIN_EIGENVALUE:
        return None
    standardised_slopes = np.linalg.solve(predictor_corr, target_corr)
    slopes = standardised_slopes * stddevs[-1] / stddevs[:-1]
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], float(
        standardised_slopes @ target_corr
    )
