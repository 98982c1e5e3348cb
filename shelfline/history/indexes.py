"""Matched-product price indexes per main category."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    lag,
    log,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shelfline.history.observations import (
    date_array,
    observations,
    product_date_window,
    get_snapshot_dates,
)
from shelfline.warehouse.current import join_categories

# Pickle this module's pandas functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _select_log_prices(history_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    priced_df = join_categories(
        observations(history_df).where(col("discounted_price") > 0),
        categories_df,
        "cat_l1",
    )
    return priced_df.select(
        "cat_l1",
        "product_id",
        "ingestion_date",
        log("discounted_price").alias("log_price"),
    )


def compute_chained_index(history_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Compute a Jevons index: the geometric mean price change between consecutive runs, chained from 100."""
    run_dates = date_array(get_snapshot_dates(history_df))
    run_index = array_position(run_dates, col("ingestion_date"))
    log_price = col("log_price")
    in_previous_run = lag(run_index).over(product_date_window()) == run_index - 1
    log_change = when(
        in_previous_run, log_price - lag(log_price).over(product_date_window())
    )

    links_df = (
        _select_log_prices(history_df, categories_df)
        .withColumn("log_change", log_change)
        .groupBy("cat_l1", "ingestion_date")
        .agg(
            struct(
                count("log_change").alias("matched"), avg("log_change").alias("log")
            ).alias("link")
        )
    )
    # Densify to one row per category and run, including runs in which the category had no products.
    dense_links_df = (
        links_df.groupBy("cat_l1")
        .agg(
            map_from_entries(collect_list(struct("ingestion_date", "link"))).alias(
                "links"
            )
        )
        .withColumn("ingestion_date", explode(run_dates))
        .select(
            "cat_l1",
            "ingestion_date",
            try_element_at("links", "ingestion_date").alias("link"),
        )
    )
    log_link = zeroifnull("link.log")
    cumulative_window = Window.partitionBy("cat_l1").orderBy("ingestion_date")
    return dense_links_df.select(
        "cat_l1",
        "ingestion_date",
        zeroifnull("link.matched").alias("matched_products"),
        exp(log_link).alias("link"),
        (100 * exp(F.sum(log_link).over(cumulative_window))).alias("price_index"),
    )


def compute_like_for_like_levels(
    history_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Compute a time-product dummy index by regressing log price on product and date fixed effects.

    Eliminating the product effects leaves one normal equation per date, to which each product
    contributes additive terms. Tasks compute partial sums of those terms. Only the aggregated system,
    whose size depends on the number of run dates, is solved in a single task per category.
    """
    dates = get_snapshot_dates(history_df)
    run_dates = date_array(dates)
    run_index = (array_position(run_dates, col("ingestion_date")) - 1).cast("int")
    product_series_df = (
        _select_log_prices(history_df, categories_df)
        .groupBy("cat_l1", "product_id")
        .agg(collect_list(struct(run_index.alias("run"), "log_price")).alias("seen"))
        .select(
            "cat_l1",
            col("seen.run").alias("runs"),
            col("seen.log_price").alias("log_prices"),
        )
    )
    terms_df = product_series_df.mapInPandas(
        partial(_sum_equation_terms, run_count=len(dates)),
        "cat_l1 string, run int, other_run int, weight double, deviation double, observations bigint",
    )
    return (
        terms_df.groupBy("cat_l1", "run", "other_run")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("weight", "deviation", "observations")
            )
        )
        .groupBy("cat_l1")
        .applyInPandas(
            _solve_price_levels,
            "cat_l1 string, run int, observations bigint, price_level double",
        )
        .select(
            "cat_l1",
            get(run_dates, "run").alias("ingestion_date"),
            "observations",
            "price_level",
        )
    )


def _sum_equation_terms(
    batches: Iterator[pd.DataFrame], run_count: int
) -> Iterator[pd.DataFrame]:
    """Sum the normal-equation terms for each batch and category.

    A product observed n times adds 1/n to the `weight` of each pair of its runs. Diagonal entries also hold the
    run's `observations` count and `deviation`, the sum of its log prices' deviations from their product means.
    """
    for batch in batches:
        for _, products in batch.groupby("cat_l1", dropna=False):
            observation_counts = products["runs"].map(len).to_numpy()
            product_index = np.repeat(np.arange(len(products)), observation_counts)
            run_index = np.concatenate(products["runs"].to_list())
            log_price = np.concatenate(products["log_prices"].to_list())

            incidence = np.zeros((len(products), run_count))
            incidence[product_index, run_index] = 1
            weight = incidence.T @ (incidence / observation_counts[:, None])
            product_mean = np.bincount(product_index, log_price) / observation_counts
            deviation = np.bincount(
                run_index, log_price - product_mean[product_index], run_count
            )

            rows, columns = weight.nonzero()
            yield pd.DataFrame(
                {
                    "cat_l1": products["cat_l1"].iloc[0],
                    "run": rows,
                    "other_run": columns,
                    "weight": weight[rows, columns],
                    "deviation": np.where(rows == columns, deviation[rows], 0),
                    "observations": np.where(
                        rows == columns, np.bincount(run_index)[rows], 0
                    ),
                }
            )


def _solve_price_levels(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one category's normal equations. The earliest run is the base (100); runs not connected to it are null."""
    diagonal = terms[terms["run"] == terms["other_run"]].sort_values("run")
    weight = (
        terms.pivot(index="run", columns="other_run", values="weight")
        .fillna(0)
        .to_numpy()
    )

    connected = np.arange(len(diagonal)) == 0
    while (reachable := weight[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    unknowns = np.flatnonzero(connected)[1:]

    matrix = np.diag(diagonal["observations"]) - weight
    effects = np.where(connected, 0.0, np.nan)
    effects[unknowns] = np.linalg.solve(
        matrix[np.ix_(unknowns, unknowns)], diagonal["deviation"].to_numpy()[unknowns]
    )
    return diagonal[["cat_l1", "run", "observations"]].assign(
        price_level=100 * np.exp(effects)
    )
