"""Estimate each host's bad-page rate with a hierarchical empirical Bayes model.

Host rates follow a beta distribution around their registered domain's rate, domain rates around their suffix's,
and suffix rates around the crawl-wide rate. The dispersion at each level is estimated from the labels by the
method of moments. A host with few labelled pages is therefore shrunk toward its parent's rate, while one with many
stays close to its observed rate.

The bottom-up pass downweights each group's pages by their intraclass correlation, so that one huge host cannot
dominate its suffix. The top-down pass gives each group a leave-one-out prior, which excludes the group's own pages
and is no more concentrated than its parent's posterior.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, sqrt, when

from shelfline.llm.support.frames import stored
from shelfline.llm.urls.parts import (
    COMPOUND_SUFFIXES,
    extract_registered_domain,
    extract_host,
    normalize_host,
    extract_public_suffix,
)
from shelfline.operators.joins import join_null_safe

_HIERARCHY_LEVELS = ("crawl", "suffix", "domain", "site")
# Bounds on the intraclass correlation. They correspond to a prior strength of 1 to 199 pages.
_LEAST_CORRELATION, _MOST_CORRELATION = 0.005, 0.5
_DEFAULT_CORRELATION = 0.1
_UNIFORM_PRIOR = 1.0


def compute_host_reputation(
    labelled_pages: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return one row per `site` in `labelled_pages`, which has a `url` and a boolean `bad` (null if unknown).

    Each row has the site's `domain` and `suffix`, the page counts `n_labelled` and `n_bad`, the posterior parameters
    `alpha` and `beta`, the posterior mean `bad_rate`, and `bad_rate_bound`, the lower credible bound at the given
    `confidence`. Input rows are not deduplicated, and URLs without a host are ignored.
    """
    counts = labelled_pages.groupBy(
        normalize_host(extract_host(col("url"))).alias("site")
    ).agg(count("bad").alias("n_labelled"), count_if("bad").alias("n_bad"))
    sites = counts.filter("site != ''").withColumn(
        "suffix", extract_public_suffix(col("site"), compound_suffixes)
    )
    sites = sites.withColumns(
        {
            "domain": extract_registered_domain(col("site"), col("suffix")),
            "crawl": lit(""),
        }
    )
    groups = sites.withColumns(
        {"n": col("n_labelled").cast("double"), "bad": col("n_bad").cast("double")}
    )

    levels = []
    for depth in range(len(_HIERARCHY_LEVELS) - 1, 0, -1):
        groups = stored(groups)
        parent_keys = _HIERARCHY_LEVELS[:depth]
        correlation = _estimate_intraclass_correlation(groups, parent_keys)
        groups = groups.withColumn(
            "worth", 1 / (1 + greatest(col("n") - 1, lit(0)) * correlation)
        )
        levels.append((groups, parent_keys, correlation))
        groups = groups.groupBy(*parent_keys).agg(
            *(F.sum(col("worth") * col(c)).alias(c) for c in ("n", "bad"))
        )

    posteriors = _update_posterior(groups, lit(_UNIFORM_PRIOR), lit(_UNIFORM_PRIOR))
    for groups, parent_keys, correlation in reversed(levels):
        posteriors = _shrink_toward_parent(
            join_null_safe(
                groups, posteriors.select(*parent_keys, "alpha", "beta"), parent_keys
            ),
            correlation,
        )
    alpha, beta = col("alpha"), col("beta")
    return posteriors.select(
        *_HIERARCHY_LEVELS[:0:-1],
        "n_labelled",
        "n_bad",
        alpha,
        beta,
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_quantile(alpha, beta, 1 - confidence).alias("bad_rate_bound"),
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Compute a lower quantile of the beta distribution using Paulson's cube-root approximation.

    At a probability of 0.05 the error is within 0.01 if both parameters are at least 1. Otherwise it is biased toward 0.
    """
    z = NormalDist().inv_cdf(probability)
    beta = greatest(beta, lit(1.0))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    radicand = mean_a**2 * var_b + mean_b**2 * var_a - z * z * var_a * var_b
    root = (mean_a**2 - z * z * var_a) / (
        mean_a * mean_b - z * sqrt(greatest(radicand, lit(0.0)))
    )
    odds = alpha / beta * greatest(root, lit(0.0)) ** 3
    return when(alpha >= 1, odds / (1 + odds)).otherwise(0.0)


def _estimate_intraclass_correlation(
    groups: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the overdispersion of group rates around their parents' rates, as a correlation between 0 and 1."""
    parent_stats = (
        groups.filter("n > 0")
        .groupBy(*parent_keys)
        .agg(
            expr("count(*) - 1 AS freedom"),
            expr("sum(n) AS pages"),
            expr("sum(bad) / sum(n) AS rate"),
            expr("sum(n * n) / sum(n) AS typical_pages"),
            expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n) AS scatter"),
        )
        .filter("freedom > 0")
        .withColumn("variance", expr("rate * (1 - rate) * pages / (pages - 1)"))
    )
    excess_dispersion, max_excess_dispersion = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)",
        "sum(variance * (pages - typical_pages - freedom))",
    ).first()
    if max_excess_dispersion is None or max_excess_dispersion < 1e-9:
        return _DEFAULT_CORRELATION
    return round(
        min(
            max(excess_dispersion / max_excess_dispersion, _LEAST_CORRELATION),
            _MOST_CORRELATION,
        ),
        9,
    )


def _shrink_toward_parent(groups: DataFrame, correlation: float) -> DataFrame:
    """Replace the parent's posterior in `alpha` and `beta` with the group's own, using a leave-one-out prior."""
    leave_one_out_count = expr("alpha + beta - worth * n")
    prior_mean = expr("alpha - worth * bad") / leave_one_out_count
    prior_strength = (
        1 / (correlation + (1 - correlation) / (leave_one_out_count + 1)) - 1
    )
    return _update_posterior(
        groups, prior_strength * prior_mean, prior_strength * (1 - prior_mean)
    )


def _update_posterior(
    groups: DataFrame, prior_alpha: Column, prior_beta: Column
) -> DataFrame:
    return groups.withColumns(
        {"alpha": prior_alpha + col("bad"), "beta": prior_beta + col("n") - col("bad")}
    )
